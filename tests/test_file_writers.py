"""Tests for writing very large sheets and large numbers of sheets."""

import json
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from sheetfold.settings import DEFAULT_SETTINGS
from sheetfold.sources import sheet_files
from sheetfold.sources.csv_export import CsvExport
from tests.support import row_multiset, rows, make_sheet_set, table


def test_large_sheet_is_split_across_partitions_for_sorting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sheet_files, "_PIECE_ROWS", 50)
    contents = {
        "big.mdb": [(f"é{n // 2}", "1") for n in range(3000)],
        "a.mdb": [("x",)],
        "b": [],
    }
    sheets = make_sheet_set(spark, contents)
    partition_sizes = rows(
        sheet_files._partition_for_write(sheets, DEFAULT_SETTINGS).select(
            spark_partition_id()
        )
    )
    assert max(partition_sizes.values()) < 1500

    sheet_files.write_sheet_files(sheets, str(tmp_path))
    for name, expected in contents.items():
        lines = (tmp_path / name).read_bytes().splitlines()
        assert row_multiset(
            *(json.loads(line).values() for line in lines)
        ) == row_multiset(*expected)


def test_export_writes_one_partition_folder_for_any_sheet_name(spark, tmp_path):
    input_rows = [
        (name, "x") for name in ("a", "../up", "k=v:#?*", "{[^]}\\'\"", "%41 +", None)
    ]
    export = CsvExport(spark, str(tmp_path))
    folder = Path(export.replace(table(spark, "sheet_rows", input_rows)))
    assert rows(export.rows()) == row_multiset(*input_rows)
    assert len(list(folder.iterdir())) == len(input_rows)
    (file,) = (folder / "sheet_id=a").iterdir()
    assert file.read_text().splitlines()[1:] == ['"x","","","","","",""']
