"""Tests that merges and loads insert each row exactly once, even when interrupted or rerun."""

import pytest

from sheetfold import ResultStore
from sheetfold.plans.merging import (
    bulk_load,
    merge_staged,
    regroup_appended_sheets,
    dry_run_load,
)
from sheetfold.sources.sheet_store import SheetStore
from tests.support import (
    row_multiset,
    lookups,
    rows,
    make_sheet_set,
    stopped_before_commit,
    table,
)

HEADER = ("Flop_hand", "FOLD")
STAGED = [
    (9, "a", "N", "late", "late"),
    (2, "a", "n", "2"),
    (3, "a", "OLD", "3"),
    (4, "a", None, "4"),
    (5, "new", "old", "5"),
]


def load_lines(spark, *targets_and_texts):
    lines = [
        (number, "f.csv", number, *line)
        for number, line in enumerate(targets_and_texts, 2)
    ]
    return table(spark, "load_lines", lines)


@pytest.fixture
def sheets(spark):
    return make_sheet_set(spark, {"a": [HEADER, ("old", "1")], "b": [("old", "1")]})


@pytest.fixture
def store(spark, tmp_path, sheets):
    store = SheetStore(spark, str(tmp_path / "sheets"))
    store.start_from(sheets.table)
    return store


def test_merge_report_accounts_for_every_staged_row(spark, store):
    report = merge_staged(store, table(spark, "staged_rows", STAGED))
    assert rows(report.counts) == row_multiset(
        ("a", 2, 4, 1, 1, 1, 1, 3), ("new", 0, 1, 0, 0, 0, 1, 1)
    )
    assert rows(report.repeated_ids) == row_multiset((2, "a", "n", 2))
    assert rows(report.existing_ids) == row_multiset((3, "a", "OLD"))


def test_interrupted_or_repeated_merge_inserts_no_duplicates(spark, store, sheets):
    staged_df = table(spark, "staged_rows", STAGED)
    with stopped_before_commit():
        merge_staged(store, staged_df)
    assert store.appended_rows().count() == 0
    for _ in range(2):
        store.start_from(sheets.table)
        merge_staged(store, staged_df)
    assert rows(store.appended_rows()) == row_multiset(STAGED[1], STAGED[4])
    assert store.rows().count() == 5


def test_bulk_load_reports_skip_reasons_and_is_idempotent(spark, store):
    # Synthetic CSV lines, some of them deliberately invalid.
    csv_lines = ['"n","say ""hi""",,3', "N,2", "OLD", '"open', ",1"]
    lines_df = load_lines(spark, *(("a", line) for line in csv_lines))
    assert rows(
        bulk_load(store, lines_df).select("line_id", "reason", "kept_line_id")
    ) == row_multiset(
        (3, "earlier_in_load", 2), (4, "in_target"), (5, "malformed"), (6, "null_id")
    )
    assert bulk_load(store, lines_df).count() == len(csv_lines)
    assert rows(store.appended_rows()) == row_multiset(
        (2, "a", "n", 'say "hi"', None, "3")
    )


def test_sheets_are_regrouped_once_per_append(spark, tmp_path, store, sheets):
    result_store = ResultStore(spark, str(tmp_path / "results"))
    shared_lookups = lookups(spark, [("old", "k"), ("n", "k")])
    merge_staged(
        store, table(spark, "staged_rows", [(1, "a", "n", "3"), (2, "stray", "n", "3")])
    )
    assert (
        regroup_appended_sheets(store, result_store, sheets.sheet_ids, shared_lookups)
        == 1
    )
    assert (
        regroup_appended_sheets(store, result_store, sheets.sheet_ids, shared_lookups)
        == 0
    )
    assert ("k", "2") in rows(result_store.result_of("a"))


def test_dry_run_load_reports_validation_status_changes(spark, sheets):
    lines_df = load_lines(
        spark, ("a", "n,junk"), ("b", "Flop_hand,CALL"), ("stray", "n,1")
    )
    assert rows(
        dry_run_load(sheets, lines_df, lookups(spark, [("n", "k")]))
    ) == row_multiset(
        ("a", 1, None, "bad_value", "broken"),
        ("b", 1, "missing_header", None, "mended"),
    )
