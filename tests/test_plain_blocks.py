"""Tests for the fast path that decodes whole blocks. The corrupt contents are synthetic."""

from unittest.mock import patch

import pyarrow as pa
import pytest

from sheetfold import ResultStore
from sheetfold.settings import DEFAULT_SETTINGS
from sheetfold.sources import plain_blocks, sheet_files, task_files
from sheetfold.streaming import inbox
from tests.support import row_multiset, flatten, lookups, rows, make_sheet_set

COLUMNS = DEFAULT_SETTINGS.row_columns[1:]
PLAIN_BLOCKS = [
    b"{}",
    b'{"id":"a","valeur1":"1"}\n{}\n{"valeur6":"","id":null}\n',
    b'{"Valeur2": "2020-01-01", "ID": " a "}\r\n{"ID": "null"}',
    r'{"id":"é🂡\"\\\/\b\f\n\r\t","valeur1":"}{"}'.encode(),
]
NON_PLAIN_BLOCKS = [
    b"",
    b'{"id":"a"}{"id":"b"}',
    b'{"id":\n"a"}',
    b'{"id":"a",}',
    b'{"id":null,"id":"a"}',
    b'{"id":"a","ID":"b"}',
    b'{"id":"a"}\n{"ID":"b"}',
    b'{"id":"a","note":"b"}',
    b'{"id":"a","valeur1":1.50}',
    b'{"id":"\xff"}',
    rb'{"id":"\ud800"}',
]


def test_plain_file_is_passed_to_spark_as_decoded_rows(tmp_path):
    (tmp_path / "a.mdb").write_bytes(b'{"valeur1":"1","ID":"a"}\n{}\n')
    (entry,) = task_files.list_entries(f"file:{tmp_path}", None, iter(()))
    byte_ranges = pa.RecordBatch.from_pylist(
        [entry.to_pylist()[0] | {"start": 0, "end": 100}]
    )
    (batch,) = plain_blocks.read_decoded(
        f"file:{tmp_path}", COLUMNS[:2], iter([byte_ranges])
    )
    assert batch["block"].to_pylist() == [None, None]
    assert batch["row"].to_pylist() == [{"0": "a", "1": "1"}, {"0": None, "1": None}]


@pytest.mark.parametrize("block", NON_PLAIN_BLOCKS)
def test_non_plain_block_falls_back_to_spark_parser(block):
    assert plain_blocks.parse_plain_block(block, COLUMNS) is None


def test_plain_block_decoding_matches_spark_line_parsing(spark, tmp_path):
    rows_by_parser = []
    for is_plain, suffix in ((True, b""), (False, b"\n \n")):
        folder = tmp_path / str(is_plain)
        folder.mkdir()
        for index, block in enumerate(PLAIN_BLOCKS):
            assert (
                plain_blocks.parse_plain_block(block + suffix, COLUMNS) is not None
            ) == is_plain
            (folder / f"{index}.mdb").write_bytes(block + suffix)
        df = sheet_files.read_sheet_files(spark, str(folder)).table
        assert df.count() == 7
        rows_by_parser.append(rows(df))
    assert rows_by_parser[0] == rows_by_parser[1]


def test_ingestion_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    sheets = {f"{index}.mdb": [("a",)] for index in range(16 * n_cores)}
    folder = tmp_path / "inbox"
    store = ResultStore(spark, str(tmp_path / "store"))
    sheet_files.write_sheet_files(make_sheet_set(spark, sheets), str(folder))
    monkeypatch.setattr(
        sheet_files, "_TASK_BYTES", 4 * (folder / "0.mdb").stat().st_size
    )
    with patch.object(inbox, "handle_sheets") as mock_handle_sheets:
        inbox.regroup_arrivals(str(folder), store, lookups(spark, [("i", "n_A")]))
    ingested_df = mock_handle_sheets.call_args.args[1].table
    assert len(ingested_df.inputFiles()) > n_cores
    assert rows(ingested_df) == row_multiset(*flatten(sheets))
