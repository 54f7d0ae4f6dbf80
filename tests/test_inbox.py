"""Tests for jobs that persist results: reruns, interruptions, redeliveries and dictionary updates."""

import pytest

from sheetfold import ResultStore, run_cycle, run_inbox
from sheetfold.errors import (
    CategoryListError,
    MissingColumnError,
    MissingDictionaryError,
)
from sheetfold.operators.sheets import select_sheet
from sheetfold.plans.deliveries import apply_deliveries
from sheetfold.plans.dictionary import extend_and_refresh, get_dictionary_location
from sheetfold.plans.inbox import audit_store, regroup_into, regroup_sheet, route_sheets
from sheetfold.sources.batch_store import BatchStore
from sheetfold.sources.tables import read_dictionary
from tests.support import (
    row_multiset,
    snapshot_files,
    lookups,
    rows,
    make_sheet_set,
    stopped_before_commit,
    table,
    write_data_folder,
)

DICTIONARY = [("Flop_hand", ""), ("i", "k"), ("j", "m")]


def sheet(cell, id_="i"):
    return [("Flop_hand", "FOLD"), (id_, cell)]


def collect_packed_rows(store):
    return rows(store.results().filter("row_kind = 'packed'").drop("row_kind"))


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path / "results"))


@pytest.fixture
def shared(spark):
    return lookups(spark, DICTIONARY)


@pytest.mark.parametrize(
    ("dictionary", "categories", "error"),
    [
        ("absent.parquet", "filled.txt", MissingDictionaryError),
        ("sheet_rows.parquet", "filled.txt", MissingColumnError),
        ("id_dictionary.parquet", "absent.txt", CategoryListError),
        ("id_dictionary.parquet", "empty.txt", CategoryListError),
    ],
)
@pytest.mark.parametrize("job", [run_inbox, run_cycle])
def test_job_fails_fast_on_invalid_lookups(
    spark, tmp_path, job, dictionary, categories, error
):
    write_data_folder(tmp_path)
    (tmp_path / "filled.txt").write_text("A\n")
    (tmp_path / "empty.txt").write_text("")
    locations = (
        str(tmp_path / name) for name in ("no inbox", dictionary, categories, "out")
    )
    with pytest.raises(error):
        job(spark, *locations)
    assert not (tmp_path / "out").exists()


def test_rerun_overwrites_results_only_for_accepted_sheets(spark, store, shared):
    regroup_into(store, make_sheet_set(spark, dict.fromkeys("abc", sheet("1"))), shared)
    regroup_into(
        store, make_sheet_set(spark, {"a": sheet("2", "j"), "b": sheet("junk")}), shared
    )
    expected = row_multiset(("a", "m", "2"), ("b", "k", "1"), ("c", "k", "1"))
    assert collect_packed_rows(store) == expected

    ledger_rows = rows(store.ledger())
    store.compact()
    assert len(store.live_batches()) == 1
    assert (collect_packed_rows(store), rows(store.ledger())) == (expected, ledger_rows)


def test_interrupted_run_resumes_from_persisted_state(spark, tmp_path, store, shared):
    sheets = make_sheet_set(
        spark, {"c": sheet("3"), "B": sheet("junk"), "a": sheet("1")}
    )
    assert regroup_into(store, sheets, shared, max_sheets=2) == 2
    with stopped_before_commit():
        regroup_into(store, sheets, shared, resume=True)
    assert collect_packed_rows(store) == row_multiset(("a", "k", "1"))

    reopened_store = ResultStore(spark, store.location)
    assert regroup_into(reopened_store, sheets, shared, resume=True) == 1
    snapshot = snapshot_files(tmp_path)
    assert regroup_into(reopened_store, sheets, shared, resume=True) == 0
    assert snapshot_files(tmp_path) == snapshot
    assert rows(audit_store(reopened_store)) == row_multiset(
        ("B", 1, "rejected", "bad_value", 0),
        ("a", 1, "accepted", None, 2),
        ("c", 2, "accepted", None, 2),
    )


def test_regroup_sheet_saves_result_or_returns_rejection_reason(spark, store, shared):
    sheets = make_sheet_set(
        spark, {"good": sheet("1"), "bad": sheet("-1"), "other": sheet("2")}
    )
    assert (
        regroup_sheet(store, select_sheet(sheets.table, "bad"), shared) == "bad_value"
    )
    assert regroup_sheet(store, select_sheet(sheets.table, "good"), shared) is None
    assert rows(store.result_of("good")) == row_multiset(
        ("Flop_hand", "FOLD"), ("k", "1")
    )
    assert store.results().count() == 2


def test_sheets_are_routed_whole_and_leave_quarantine_when_fixed(spark, store, shared):
    route_sheets(
        store,
        make_sheet_set(spark, {"a": sheet("x"), "b": sheet("y"), "c": []}),
        shared,
    )
    route_sheets(store, make_sheet_set(spark, {"a": sheet("1")}), shared)
    assert rows(store.processed()) == row_multiset(
        ("a", "Flop_hand", "FOLD"), ("a", "i", "1")
    )
    assert rows(store.quarantine()) == row_multiset(
        ("b", "bad_value", "Flop_hand", "FOLD"),
        ("b", "bad_value", "i", "y"),
        ("c", "unreadable"),
    )
    all_sheet_ids = make_sheet_set(spark, dict.fromkeys("abc", [])).sheet_ids
    assert rows(store.unfinished(all_sheet_ids)) == row_multiset(("a",))


def test_highest_accepted_delivery_is_kept_regardless_of_arrival_order(
    spark, tmp_path, store, shared
):
    def deliver(*deliveries):
        resent_rows = [
            (sheet_id, delivery, *row)
            for sheet_id, delivery, cell in deliveries
            for row in sheet(cell)
        ]
        apply_deliveries(store, table(spark, "resent_rows", resent_rows), shared)

    regroup_into(
        store, make_sheet_set(spark, {"a/1": sheet("1"), "b": sheet("junk")}), shared
    )
    deliver(
        ("a/1", 3, "3"), ("a/1", 10, "10"), ("a/1", 11, "junk"), ("unknown", 2, "2")
    )
    deliver(("a/1", 2, "2"), ("b", 2, "2"))
    snapshot = snapshot_files(tmp_path)
    deliver(("a/1", 2, "2"), ("a/1", 11, "junk"), ("b", 2, "2"))

    assert snapshot_files(tmp_path) == snapshot
    assert collect_packed_rows(store) == row_multiset(
        ("a/1", "k", "10"), ("b", "k", "2")
    )
    rejected_df = (
        store.ledger()
        .filter("status = 'rejected'")
        .select("sheet_id", "delivery", "reason")
    )
    assert rows(rejected_df) == row_multiset(
        ("a/1", 11, "bad_value"), ("b", 1, "bad_value")
    )


def test_redelivery_job_is_idempotent(spark, store, shared):
    resent_df = table(spark, "resent_rows", [("a", 2, *row) for row in sheet("22")])
    for _ in range(2):
        regroup_into(store, make_sheet_set(spark, {"a": sheet("1")}), shared)
        apply_deliveries(store, resent_df, shared)
        assert collect_packed_rows(store) == row_multiset(("a", "k", "22"))
    store.compact()
    assert set(rows(store.with_delivery("results").select("delivery"))) == {(2,)}


def test_regroup_and_compaction_preserve_routed_rows(spark, store, shared):
    sheets = make_sheet_set(spark, {"good": sheet("1"), "bad": sheet("x")})
    route_sheets(store, sheets, shared)
    routed_rows = rows(store.processed()), rows(store.quarantine())
    assert [row_counts.total() for row_counts in routed_rows] == [2, 2]
    for step in (lambda: regroup_into(store, sheets, shared), store.compact):
        step()
        assert (rows(store.processed()), rows(store.quarantine())) == routed_rows
    assert collect_packed_rows(store) == row_multiset(("good", "k", "1"))
    assert store.categories() == ("A", "B", "C")


def test_new_dictionary_entries_reprocess_only_affected_sheets(
    spark, tmp_path, store, shared
):
    sheets = make_sheet_set(
        spark, {"a": sheet("1"), "b": sheet("2", "j"), "c": sheet("junk", "new")}
    )
    regroup_into(store, sheets, shared)
    dictionary_store = BatchStore(spark, str(tmp_path / "dictionary"))
    existing_df = table(spark, "id_dictionary", DICTIONARY)
    additions_df = table(
        spark, "id_dictionary", [("I", "K"), ("j", "z"), ("new", "n"), (None, "x")]
    )

    assert (
        extend_and_refresh(
            dictionary_store, existing_df, additions_df, store, sheets, ["A"]
        )
        == 2
    )
    assert collect_packed_rows(store) == row_multiset(("a", "K", "1"), ("b", "m", "2"))
    assert rows(
        store.latest_outcomes().select("sheet_id", "saved_in", "reason")
    ) == row_multiset(("a", 2), ("b", 1), ("c", 2, "bad_value"))
    assert rows(
        read_dictionary(spark, get_dictionary_location(dictionary_store))
    ) == row_multiset(("Flop_hand", ""), ("I", "K"), ("j", "m"), ("new", "n"))
