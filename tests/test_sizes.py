"""Tests that small sheets run in one task each and large ones in many, with identical results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, spark_partition_id

from sheetfold import regroup
from sheetfold.operators import sizes
from sheetfold.operators.packing import pack_cells, unpack_cells
from sheetfold.queries import regrouping
from sheetfold.queries.definitions import load_query_sql
from sheetfold.settings import DEFAULT_SETTINGS
from tests.support import (
    assert_matches_sql,
    row_multiset,
    lookups,
    rows,
    session_options,
    make_sheet_set,
    table,
)
from tests.test_scale import NO_BROADCAST_NO_AQE_CONF, capture_write_plans

SHEET = [("Flop_hand", "BET"), ("i", "1")]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_shuffle_below(plan, operator):
    """Return the first Exchange line that follows ``operator`` in the plan."""
    return next(
        line for line in plan[plan.index(operator) :].splitlines() if "Exchange" in line
    )


def test_small_sheets_are_colocated_and_large_sheets_stay_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(sizes, "_SMALL_SHEET_ROWS", 20)
    monkeypatch.setattr(sizes, "_MOST_TASK_ROWS", 20)
    sheet_ids = [("a",), ("b",), (None,), ("large",), ("large",)] * 20
    small, large = sizes.split_by_size(
        table(spark, "sheet_rows", sheet_ids).repartition(4)
    )
    sheets_per_partition = [
        size_class.gather()
        .select("sheet_id", spark_partition_id())
        .distinct()
        .select("sheet_id")
        for size_class in (small, large)
    ]
    assert small.n_tasks == 4 and rows(sheets_per_partition[0]) == row_multiset(
        ("a",), ("b",), (None,)
    )
    assert rows(sheets_per_partition[1]) == row_multiset(*[("large",)] * 4)


def test_packing_is_lossless_and_halves_size_of_plain_numbers(spark):
    packable = [
        (),
        ("0",),
        ("00", "0.50"),
        (None, "2"),
        (".", None, "1..2"),
        ("12.25",) * 6,
    ]
    non_packable = [
        ("",),
        ("1", ""),
        ("1A", "B"),
        ("1e3",),
        ("1\n",),
        (" 1",),
        ("-0",),
        ("١", None, "é"),
    ]
    sheet = table(
        spark, "sheet_rows", [("s", "i", *cells) for cells in packable + non_packable]
    )
    packed = pack_cells(sheet, DEFAULT_SETTINGS).repartition(2)
    assert rows(unpack_cells(packed, DEFAULT_SETTINGS)) == rows(sheet)
    assert rows(packed.agg(count("row"), F.max(length("row")))) == row_multiset(
        (len(packable), 18)
    )


def test_short_rows_are_packed_to_fixed_width(spark):
    short_rows = [(), ("0",), ("00", "0.50"), (None, "2"), ("12.5",) * 6]
    sheet = table(spark, "sheet_rows", [("s", "i", *cells) for cells in short_rows])
    packed = pack_cells(sheet, DEFAULT_SETTINGS).repartition(2)
    assert rows(packed.select(length("row")).distinct()) == row_multiset((16,))
    assert rows(unpack_cells(packed, DEFAULT_SETTINGS)) == rows(sheet)


def test_small_sheets_aggregate_by_stem_without_extra_shuffle(spark):
    sheets = make_sheet_set(spark, {"s": SHEET})
    lookup_tables = lookups(spark, [("i", "n_A")])
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        _, draft_plan, *_ = capture_write_plans(lambda: regroup(sheets, lookup_tables))
    assert "REPARTITION_BY_NUM" in find_shuffle_below(
        draft_plan, "collect_list(struct(slot"
    )


@pytest.mark.parametrize(
    "name",
    [
        "regroup_resent_sheets",
        "repack_for_new_categories",
        "inbox_run_report",
        "regroup_custom_settings",
    ],
)
def test_mixed_sheet_sizes_match_reference_sql(
    spark, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(sizes, "_SMALL_SHEET_ROWS", 8)
    size_classes = sizes.split_by_size(
        spark.read.parquet(f"{awkward_folder}/sheet_rows.parquet")
    )
    assert [size_class.rows.isEmpty() for size_class in size_classes] == [False, False]
    with session_options(spark, NO_BROADCAST_CONF):
        actual = getattr(regrouping, name)(spark, awkward_folder)
        assert_matches_sql(actual, awkward_folder, load_query_sql(name))
