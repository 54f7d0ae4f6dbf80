"""Tests that incoming sheets are not copied or scanned unnecessarily."""

from unittest.mock import patch

from sheetfold import ResultStore
from sheetfold.plans import cycle
from sheetfold.sources.sheet_files import write_sheet_files
from sheetfold.streaming import inbox
from tests.support import row_multiset, lookups, rows, make_sheet_set

HEADER = ("Flop_hand", "BET")


def test_valid_files_are_regrouped_directly_from_landing_folder(spark, tmp_path):
    folder = str(tmp_path / "inbox")
    store = ResultStore(spark, str(tmp_path / "store"))
    write_sheet_files(
        make_sheet_set(spark, {"a.mdb": [HEADER, ("i", "1")], "empty.mdb": []}), folder
    )
    with patch.object(
        inbox, "handle_sheets", wraps=inbox.handle_sheets
    ) as handle_sheets_spy:
        assert (
            inbox.regroup_arrivals(folder, store, lookups(spark, [("i", "n_A")])) == 2
        )
    files = handle_sheets_spy.call_args.args[1].table.inputFiles()
    assert files and all("/store/landed/" in file for file in files)
    assert rows(store.processed()) == row_multiset(
        ("a.mdb", *HEADER), ("a.mdb", "i", "1")
    )


def test_only_candidate_sheets_are_scanned_for_invalid_rows(spark, tmp_path):
    sheets = {str(n): [HEADER, ("i", "1" if n else "x")] for n in range(100)}
    store = ResultStore(spark, str(tmp_path))
    with patch.object(
        cycle, "bad_value_rows", wraps=cycle.bad_value_rows
    ) as bad_value_rows_spy:
        cycle.handle_sheets(
            store, make_sheet_set(spark, sheets), lookups(spark, [("i", "n_A")])
        )
    assert bad_value_rows_spy.call_args.args[0].count() < 10
    assert rows(store.offending()) == row_multiset(("0", "i", "x"))
