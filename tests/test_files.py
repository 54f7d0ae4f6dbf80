"""Tests for sheet files, CSV exports and CSV lines. The corrupt file contents are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from sheetfold.errors import InputError, StoreError
from sheetfold.operators.sheets import UNREAD_VERSION
from sheetfold.plans.inbox import read_sheet
from sheetfold.sources.csv_export import CsvExport
from sheetfold.sources.csv_lines import read_csv_lines
from sheetfold.sources.sheet_files import (
    list_sheet_files,
    read_listed_files,
    read_sheet_files,
    write_sheet_files,
)
from tests.support import (
    row_multiset,
    flatten,
    rows,
    session_options,
    make_sheet_set,
    table,
)

EDGE_CASE_ROWS = [
    ("", None, " pad ", 'a,"b"', "line\nbreak", "cr\r\nlf\r", "é🂡\\"),
    ("#hash", '"', "\\N", "null", '\\"', "\t", " "),
    (None,),
    (None,),
]
ONE_ROW = '{"id": "x"}\n'
BLOCK_BYTES_TARGET = "sheetfold.sources.sheet_files._BLOCK_BYTES"


def test_sheet_files_round_trip_special_names_and_values(spark, tmp_path):
    names = [
        "a b+%20[1]{2}.mdb",
        "é♠.accdb",
        "_hidden.mdb",
        ".dot.mdb",
        "ab:c.mdb",
        "k=v.mdb",
    ]
    sheets = dict.fromkeys(names, EDGE_CASE_ROWS) | {"empty.mdb": []}
    folder = tmp_path / "in box [1] 5%"
    write_sheet_files(make_sheet_set(spark, sheets), str(folder))
    assert {file.name for file in folder.iterdir()} == set(sheets)

    result = read_sheet_files(spark, str(folder))
    assert sorted(row.sheet_id for row in result.sheet_ids.collect()) == sorted(sheets)
    assert rows(result.rows()) == row_multiset(*flatten(sheets))


def test_large_sheet_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    sheets = {"big.mdb": [(f"id{number}", "1") for number in range(30_000)]}
    write_sheet_files(make_sheet_set(spark, sheets), str(tmp_path))
    monkeypatch.setattr(BLOCK_BYTES_TARGET, 20_000)
    result = read_sheet_files(spark, str(tmp_path))
    assert len(result.table.inputFiles()) > 5
    assert rows(result.rows()) == row_multiset(*flatten(sheets))


@pytest.mark.parametrize("part_bytes", [5, len(ONE_ROW), 100])
def test_hidden_file_splits_have_no_gaps_or_overlaps(
    spark, tmp_path, monkeypatch, part_bytes
):
    (tmp_path / "_a.mdb").write_text(ONE_ROW * 30)
    monkeypatch.setattr(BLOCK_BYTES_TARGET, part_bytes)
    assert rows(read_sheet_files(spark, str(tmp_path)).rows()) == row_multiset(
        *[("_a.mdb", "x")] * 30
    )


def test_column_names_are_case_insensitive_and_must_be_unique(spark, tmp_path):
    (tmp_path / "a.mdb").write_text(
        '{"ID": "x", "Valeur1": "7", "VALEUR3": 8, "note": null}'
    )
    (tmp_path / "twice.mdb").write_text('{"id": "x", "Valeur1": "7", "valeur1": "8"}')
    assert rows(read_sheet_files(spark, str(tmp_path)).table) == row_multiset(
        ("a.mdb", "x", "7", None, "8")
    )


@pytest.mark.parametrize(
    "mishap", [Path.unlink, lambda file: file.write_text(ONE_ROW * 2)]
)
def test_file_deleted_or_modified_after_listing_does_not_block_others(
    spark, tmp_path, mishap
):
    for name in ("a.mdb", "b.mdb"):
        (tmp_path / name).write_text(ONE_ROW)
    files = list_sheet_files(spark, str(tmp_path))
    mishap(tmp_path / "b.mdb")
    result = read_listed_files(files, str(tmp_path))
    assert rows(result.rows()) == row_multiset(("a.mdb", "x"))
    assert dict(result.sheet_ids.collect())["b.mdb"] == UNREAD_VERSION


def test_reads_single_file_without_listing_others(spark, tmp_path):
    for name in ("a.mdb", "b.mdb"):
        (tmp_path / name).write_text(ONE_ROW)
    assert rows(read_sheet(spark, str(tmp_path), "b.mdb").table) == row_multiset(
        ("b.mdb", "x")
    )
    missing_sheet = read_sheet(spark, str(tmp_path), "c.mdb")
    assert (rows(missing_sheet.sheet_ids), rows(missing_sheet.table)) == (
        row_multiset(("c.mdb",)),
        row_multiset(),
    )


def test_only_well_formed_files_with_sheet_extension_yield_rows(spark, tmp_path):
    contents = {
        "good.mdb": f"\ufeff{ONE_ROW}\r\n\n{ONE_ROW.strip()}".encode(),
        "_good.mdb": f"\ufeff{ONE_ROW}".encode(),
        "cut.mdb": (ONE_ROW + ONE_ROW[:6]).encode(),
        "binary.mdb": bytes(range(256)),
        "list.mdb": b"[1, 2]\n",
        "upper.MDB": ONE_ROW.encode(),
        "old.mdb.bak": ONE_ROW.encode(),
        "folder.mdb/good.mdb": ONE_ROW.encode(),
        "part=1/inner.mdb": ONE_ROW.encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    result = read_sheet_files(spark, str(tmp_path))
    assert sorted(row.sheet_id for row in result.sheet_ids.collect()) == sorted(
        list(contents)[:5]
    )
    assert rows(result.rows()) == row_multiset(
        ("good.mdb", "x"), ("good.mdb", "x"), ("_good.mdb", "x")
    )


def test_empty_folder_has_no_sheets_and_missing_folder_raises(spark, tmp_path):
    assert read_sheet_files(spark, str(tmp_path)).sheet_ids.count() == 0
    with pytest.raises(InputError):
        read_sheet_files(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("name", ["taken.mdb", "../outside.mdb", ".."])
def test_write_rejects_overwrite_and_path_traversal(spark, tmp_path, name):
    (tmp_path / "taken.mdb").write_text(ONE_ROW)
    with pytest.raises(StoreError):
        write_sheet_files(make_sheet_set(spark, {name: EDGE_CASE_ROWS}), str(tmp_path))
    assert (tmp_path / "taken.mdb").read_text() == ONE_ROW


def test_export_replaces_previous_export_and_round_trips_non_empty_strings(
    spark, tmp_path
):
    export = CsvExport(spark, str(tmp_path))
    export.replace(table(spark, "sheet_rows", [("earlier", "x")]))
    input_rows = flatten({"007": EDGE_CASE_ROWS, "a/b 5% [é]": EDGE_CASE_ROWS})
    folder = export.replace(table(spark, "sheet_rows", input_rows))
    assert rows(export.rows()) == row_multiset(
        *([text or None for text in row] for row in input_rows)
    )
    manifest = json.loads(max(tmp_path.glob("manifests/*.json")).read_text())
    assert tmp_path / manifest["folder"] == Path(folder)

    (file,) = Path(folder).glob("sheet_id=007/*.csv")
    with file.open(newline="", encoding="utf-8") as stream:
        assert stream.readline().startswith('"ID","Valeur1","Valeur2"')
        written_rows = row_multiset(
            *([text or None for text in row] for row in csv.reader(stream))
        )
    assert written_rows == row_multiset(
        *([text or None for text in row] for row in EDGE_CASE_ROWS)
    )


def test_csv_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    line_counts = {"b.csv": 3, "a.csv": 2000}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name},{n}\n" for n in range(1, n_lines + 1))
        )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        lines_df = read_csv_lines(spark, str(tmp_path), "s").select(
            "line_id", "line_no", "line_text"
        )

    expected_lines = [
        (n, f"{name},{n}")
        for name in sorted(line_counts)
        for n in range(1, line_counts[name] + 1)
    ]
    assert rows(lines_df) == row_multiset(
        *((line_id, *line) for line_id, line in enumerate(expected_lines, 1))
    )
