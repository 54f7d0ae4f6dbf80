"""End-to-end tests for the inbox cycle, reprocessing of corrected files, and repacking."""

import json
from unittest.mock import Mock, patch

import pytest

from sheetfold import ResultStore, run_cycle, run_inbox
from sheetfold.errors import CategoryListError
from sheetfold.plans.cycle import read_delivery_history, read_stored_rows
from sheetfold.plans.inbox import regroup_into
from sheetfold.plans.repack import repack
from sheetfold.sources import sheet_files
from sheetfold.streaming.inbox import regroup_arrivals
from tests.support import (
    row_multiset,
    snapshot_files,
    lookups,
    rows,
    make_sheet_set,
    stopped_before_commit,
    write_data_folder,
)

HEADER = ("Flop_hand", "FOLD")
DICTIONARY = [("Flop_hand", ""), ("i", "k_B"), ("j", "bare"), ("l", "odd_x")]


@pytest.fixture
def inbox(tmp_path):
    write_data_folder(tmp_path, id_dictionary=DICTIONARY)
    (tmp_path / "categories").write_text("A\nB\n")
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def locations(tmp_path, inbox):
    return [
        str(tmp_path / name)
        for name in ("inbox", "id_dictionary.parquet", "categories", "out")
    ]


def drop(file, *sheet_rows):
    file.write_text(
        "\n".join(json.dumps(dict(zip(("ID", "Valeur1"), row))) for row in sheet_rows)
    )


def collect_packed_rows(store):
    return rows(
        store.results().filter("row_kind = 'packed'").select("sheet_id", "valeur1")
    )


def test_cycle_is_atomic_and_idempotent(spark, inbox, locations):
    drop(inbox / "a.mdb", HEADER, ("j", "1"), ("l", "2"), ("BARE", "x"))
    drop(inbox / "b.mdb", ("i", "-1"), ("unmapped", "x"))
    drop(inbox / "c.mdb", ("i", "-1"), (None,))
    drop(inbox / "d.mdb")
    with stopped_before_commit():
        run_cycle(spark, *locations)
    assert read_stored_rows(ResultStore(spark, locations[-1])).isEmpty()

    store = run_cycle(spark, *locations)
    assert rows(read_stored_rows(store)) == row_multiset(
        ("a.mdb", "verdict", "accepted"),
        ("a.mdb", "result", "header", *HEADER),
        ("a.mdb", "result", "packed", "bare", "1"),
        ("a.mdb", "result", "packed", "odd_x", "2"),
        ("a.mdb", "result", "copied", "BARE", "x"),
        ("a.mdb", "processed", None, *HEADER),
        ("a.mdb", "processed", None, "j", "1"),
        ("a.mdb", "processed", None, "l", "2"),
        ("a.mdb", "processed", None, "BARE", "x"),
        ("a.mdb", "name_warning", "no_suffix", "bare"),
        ("a.mdb", "name_warning", "unknown_suffix", "odd_x"),
        ("a.mdb", "key_warning"),
        ("b.mdb", "verdict", "bad_value"),
        ("b.mdb", "quarantine", "bad_value", "i", "-1"),
        ("b.mdb", "quarantine", "bad_value", "unmapped", "x"),
        ("b.mdb", "offending", None, "i", "-1"),
        ("c.mdb", "verdict", "null_key"),
        ("c.mdb", "quarantine", "null_key", "i", "-1"),
        ("c.mdb", "quarantine", "null_key"),
        ("d.mdb", "verdict", "unreadable"),
    )
    files_before_rerun = snapshot_files(inbox.parent)
    run_cycle(spark, *locations)
    assert snapshot_files(inbox.parent) == files_before_rerun


@pytest.mark.parametrize(
    "job", [run_cycle, lambda *args: run_inbox(*args, resume=True)]
)
def test_corrected_file_is_reprocessed_exactly_once(spark, inbox, locations, job):
    drop(inbox / "a.mdb", HEADER, ("i", "junk"))
    job(spark, *locations)
    drop(inbox / "a.mdb", HEADER, ("i", "7"))
    job(spark, *locations)
    store = job(spark, *locations)
    assert rows(store.ledger().select("delivery", "reason")) == row_multiset(
        (1, "bad_value"), (2,)
    )
    assert collect_packed_rows(store) == row_multiset(("a.mdb", "_7"))
    assert store.quarantine().isEmpty() and store.offending().isEmpty()


def test_watcher_records_every_delivery_and_retries_failed_reads(
    spark, inbox, locations
):
    store = ResultStore(spark, locations[-1])
    file = inbox / "a.mdb"
    load_lookups = Mock(return_value=lookups(spark, DICTIONARY, ["A", "B"]))
    list_files = sheet_files.list_sheet_files

    def list_then_move_file(*args):
        files = list_files(*args)
        file.rename(inbox / "away")
        return files

    def poll_inbox():
        return regroup_arrivals(str(inbox), store, load_lookups)

    drop(file, HEADER, ("i", "junk"))
    assert poll_inbox() == 1
    drop(file, HEADER, ("i", "7"), ("j", None))
    with patch.object(sheet_files, "list_sheet_files", list_then_move_file):
        assert poll_inbox() == 1
    assert store.latest_outcomes().first().reason == "unreadable"
    (inbox / "away").rename(file)
    assert (poll_inbox(), poll_inbox(), load_lookups.call_count) == (1, 0, 3)

    assert collect_packed_rows(store) == row_multiset(("a.mdb", "_7"), ("a.mdb", ""))
    assert rows(read_delivery_history(store)) == row_multiset(
        ("a.mdb", 1, "rejected", "bad_value", 2, 0, 2),
        ("a.mdb", 2, "accepted", None, 2, 3, 0),
    )


def test_repack_migrates_all_values_and_rejects_new_key_collisions(spark, tmp_path):
    names = ["k_A", "k_B", "k_new", "m_A", "x", "x_new"]
    header = ("Flop_hand", "BET", "FOLD")
    sheets = {
        "s": [
            header,
            ("k_A", "1", "0"),
            ("k_B", "2"),
            ("k_new", "3", "4"),
            ("m_A",),
            ("u", "5_6"),
        ],
        "clash": [header, ("x", "1"), ("x_new", "2")],
    }
    source_store, target_store = (
        ResultStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    lookup_tables = lookups(spark, [("Flop_hand", ""), *zip(names, names)], ["A", "B"])
    regroup_into(source_store, make_sheet_set(spark, sheets), lookup_tables)
    files_before = snapshot_files(tmp_path / "old")

    with pytest.raises(CategoryListError):
        repack(source_store, target_store, [])
    repack(source_store, target_store, ["new", "unused", "A"])
    assert rows(target_store.results()) == row_multiset(
        ("s", "header", *header),
        ("s", "packed", "k", "3__1", "4__0"),
        ("s", "packed", "k_B", "2", ""),
        ("s", "copied", "u", "5_6"),
    )
    verdicts_df = target_store.ledger().select("sheet_id", "reason")
    assert rows(verdicts_df) == row_multiset(("s",), ("clash", "key_collision"))
    assert target_store.categories() == ("new", "unused", "A")
    assert snapshot_files(tmp_path / "old") == files_before
