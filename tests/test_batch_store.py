"""Tests that batches are visible only after commit and are never overwritten."""

import pytest
from pyspark.sql.types import StructType

from sheetfold.errors import MissingTableError, StoreError
from sheetfold.filesystem import literal
from sheetfold.sources.batch_store import BatchStore, Kind
from tests.support import row_multiset, snapshot_files, rows, stopped_before_commit

SCHEMA = StructType().add("id", "long")


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "odd [name] 5%"))


def add(store, number, kind=Kind.UPDATE):
    with store.new_batch(kind) as batch:
        batch.write("numbers", store.spark.range(number, number + 1))


def test_new_store_is_empty(store):
    assert store.read("numbers", SCHEMA).collect() == []
    with pytest.raises(MissingTableError):
        store.last_batch()


def test_uncommitted_batch_is_invisible_and_its_number_is_reused(store):
    add(store, 10)
    with stopped_before_commit():
        add(store, 20)
    add(store, 30)
    assert rows(store.read("numbers", SCHEMA)) == row_multiset((10, 1), (30, 2))
    (uncommitted_folder,) = store.obsolete_folders()
    assert rows(store.spark.read.parquet(literal(uncommitted_folder))) == row_multiset(
        (20,)
    )


def test_snapshot_supersedes_earlier_batches_without_modifying_them(store, tmp_path):
    add(store, 10)
    files_before = snapshot_files(tmp_path)
    add(store, 20, Kind.SNAPSHOT)
    add(store, 30)
    assert rows(store.read("numbers", SCHEMA)) == row_multiset((20, 2), (30, 3))
    assert files_before.items() <= snapshot_files(tmp_path).items()
    assert store.obsolete_folders() == ["file:" + store.history()[0].folder("numbers")]


def test_second_commit_of_concurrent_writers_is_rejected(store):
    with pytest.raises(StoreError), store.new_batch() as batch:
        batch.write("numbers", store.spark.range(1))
        add(store, 10)
    assert rows(store.read("numbers", SCHEMA)) == row_multiset((10, 1))
