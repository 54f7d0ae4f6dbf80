"""Tests that incremental jobs match the batch result despite interruptions and replays."""

import json
import os
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sheetfold import ResultStore, Settings
from sheetfold.errors import StoreError
from sheetfold.sources import schemas
from sheetfold.sources.batch_store import BatchStore
from sheetfold.sources.sheet_store import SheetStore
from sheetfold.streaming.arrivals import land_stream, read_parquet_stream
from sheetfold.streaming.averages import RunningAverages
from sheetfold.streaming.dictionary import LiveDictionary
from sheetfold.streaming.inbox import regroup_arrivals
from sheetfold.streaming.running_table import RunningTable
from sheetfold.streaming.staging import QualityMonitor, merge_arrivals
from tests.support import (
    make_arrow_table,
    row_multiset,
    lookups,
    rows,
    session_options,
    stopped_before_commit,
    table,
    arrow_to_tuples,
)

SCHEMAS = {
    "staged_rows": schemas.staged_rows(Settings()),
    "id_dictionary": schemas.DICTIONARY,
}


@pytest.fixture
def feed(tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    return folder


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "store 5%+é")


@pytest.fixture
def deliver(spark, feed):
    """Return a helper that feeds batches to a streaming job.

    The job runs once on empty input, twice per batch (interrupted before commit, then retried),
    and once more with no new data.
    """

    def run_batches(job, table_name, *batches):
        def run_once():
            job(read_parquet_stream(spark, str(feed), SCHEMAS[table_name]))

        run_once()
        for index, batch in enumerate(batches):
            pq.write_table(
                make_arrow_table(table_name, batch), feed / f"{index}.parquet"
            )
            with stopped_before_commit():
                run_once()
            run_once()
        run_once()

    return run_batches


def test_each_new_id_is_merged_once(spark, location, deliver):
    store = SheetStore(spark, location)
    store.start_from(table(spark, "sheet_rows", [("a", "old")]))
    deliver(
        lambda stream: merge_arrivals(stream, store),
        "staged_rows",
        [(2, "a", "X", "2"), (1, "a", "x", "1"), (3, "a", "OLD"), (4, "a", None)],
        [(5, "a", "x", "5"), (6, "b", "x", "6")],
    )
    expected = row_multiset((1, "a", "x", "1"), (6, "b", "x", "6"))
    assert rows(store.appended_rows()) == expected
    store.compact()
    assert len(store.live_batches()) == 1
    assert (rows(store.appended_rows()), store.rows().count()) == (expected, 3)


def test_applied_landing_partitions_are_obsolete_and_never_reread(
    spark, feed, location
):
    store = SheetStore(spark, location)
    for number in (1, 2):
        pq.write_table(
            make_arrow_table("staged_rows", [(number, "a", str(number))]),
            feed / str(number),
        )
        merge_arrivals(
            read_parquet_stream(spark, str(feed), SCHEMAS["staged_rows"]), store
        )
        assert store.obsolete_folders() == [f"file:{location}/landed/turn={number}"]
        shutil.rmtree(f"{location}/landed/turn={number}")
    assert rows(store.appended_rows()) == row_multiset((1, "a", "1"), (2, "a", "2"))


def test_land_stream_is_idempotent_on_replay(spark, feed, location):
    def land_all():
        return land_stream(
            read_parquet_stream(spark, str(feed), schemas.DICTIONARY),
            BatchStore(spark, location),
        )

    pq.write_table(make_arrow_table("id_dictionary", [("a", "k")]), feed / "0.parquet")
    land_all()
    # Delete the checkpoint's commit log so that the stream replays the same micro-batch.
    for commit_file in Path(location, "stream_progress", "commits").iterdir():
        commit_file.unlink()
    assert rows(land_all()) == row_multiset(("a", "k"))


def test_rejects_store_path_with_glob_characters(spark, feed, tmp_path):
    stream = read_parquet_stream(spark, str(feed), schemas.DICTIONARY)
    with pytest.raises(StoreError):
        land_stream(stream, BatchStore(spark, str(tmp_path / "[a]")))


def test_dictionary_keeps_minimum_name_rather_than_latest(spark, location, deliver):
    dictionary = LiveDictionary(spark, location)
    dictionary.start_from(
        table(spark, "id_dictionary", [("A", "m"), ("b", "m"), ("c", None)])
    )
    deliver(
        dictionary.advance,
        "id_dictionary",
        [("a", "z"), ("b", "k"), ("d", None), (None, "x")],
        [("B", "l"), ("c", "n" * 300), ("d", "y"), ("a", None)],
    )
    assert rows(dictionary.entries()) == row_multiset(
        ("a", "m", "unchanged"),
        ("b", "k", "renamed"),
        ("c", "n" * 255, "renamed"),
        ("d", "y", "added"),
    )


def test_running_averages_include_existing_and_new_rows_exactly_once(
    spark, location, deliver
):
    sheet = [
        ("s", "Flop_hand", "BET 1", "FOLD", "BET 2"),
        ("s", "a", "1", None, "1"),
        ("s", "z"),
    ]
    names = lookups(spark, [("a", "K"), ("b", "k"), ("c", "k"), ("z", "idle")]).names
    running_averages = RunningAverages(
        spark, location, table(spark, "sheet_rows", sheet), names
    )
    deliver(
        running_averages.advance,
        "staged_rows",
        [
            (1, "s", "b", "2", None, "2"),
            (2, "s", "A", "9", "9", "9"),
            (3, "other", "b", "9"),
        ],
        [
            (4, "s", "B", "9", "9", "9"),
            (5, "s", "c", "6", "junk", "3"),
            (6, "s", "unmapped", "9"),
        ],
    )
    expected = row_multiset(("s", "k", "BET", 2, 3, 5.0), ("s", "k", "FOLD", 2, 0))
    assert rows(running_averages.averages()) == expected
    running_averages.compact()
    assert rows(running_averages.averages()) == expected


def test_late_row_is_counted_in_its_utc_event_time_hour(spark, location, deliver):
    def make_staged_row(pk, id_, cell, day, minute):
        return (
            pk,
            "s",
            id_,
            cell,
            *[None] * 5,
            datetime(2025, 3, day, 8, minute, tzinfo=UTC),
        )

    monitor = QualityMonitor(spark, location, lookups(spark, [("a", "k")]).names)
    with session_options(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        deliver(
            monitor.advance,
            "staged_rows",
            [
                make_staged_row(1, "A", "-1", 1, 0),
                make_staged_row(2, None, "x", 20, 5),
                (3, "s", "no time"),
            ],
            [
                make_staged_row(4, "b", "x", 1, 59),
                make_staged_row(5, "Flop_hand", "x", 1, 30),
            ],
        )
    assert row_multiset(*arrow_to_tuples(monitor.counts().toArrow())) == row_multiset(
        ("s", datetime(2025, 3, 1, 8), 3, 0, 1, 1, 1),
        ("s", datetime(2025, 3, 20, 8), 1, 1, 0, 0, 0),
    )


def test_running_table_auto_compaction_preserves_totals(spark, location):
    totals = RunningTable(
        spark, location, "id long, n long", ["id"], F.sum, max_batches=3
    )
    for size in range(1, 5):
        totals.apply(spark.range(size).withColumn("n", lit(1)))
    assert len(totals.live_batches()) == 2
    assert rows(totals.current()) == row_multiset((0, 4), (1, 3), (2, 2), (3, 1))


def test_sheet_files_are_processed_exactly_once_across_restarts_regardless_of_age(
    spark, feed, location
):
    def write_sheet_file(name, cell):
        sheet = [{"id": "Flop_hand", "valeur1": "FOLD"}, {"id": "i", "valeur1": cell}]
        (feed / name).write_text("\n".join(map(json.dumps, sheet)))

    def run():
        return regroup_arrivals(str(feed), ResultStore(spark, location), lookup_tables)

    lookup_tables = lookups(spark, [("i", "k"), ("Flop_hand", "")])
    assert run() == 0
    write_sheet_file("a.mdb", "1")
    write_sheet_file("_b.mdb", "2")
    with stopped_before_commit():
        run()
    write_sheet_file("c.mdb", "junk")
    assert run() == 3
    write_sheet_file("d.mdb", "4")
    os.utime(feed / "d.mdb", (1e9, 1e9))
    write_sheet_file("e.ldb", "5")
    (feed / "f.mdb").touch()
    assert run() == 2
    assert run() == 0

    store = ResultStore(spark, location)
    packed = store.results().filter("row_kind = 'packed'").select("sheet_id", "valeur1")
    assert rows(packed) == row_multiset(("a.mdb", "1"), ("_b.mdb", "2"), ("d.mdb", "4"))
    assert rows(store.quarantine()) == row_multiset(
        ("c.mdb", "bad_value", "Flop_hand", "FOLD"),
        ("c.mdb", "bad_value", "i", "junk"),
        ("f.mdb", "unreadable"),
    )
