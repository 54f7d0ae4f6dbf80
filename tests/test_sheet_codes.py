"""Tests that sheet-level metadata (name and labels) is not shuffled with every row."""

import re

from pyspark.sql.functions import length

from sheetfold import SheetSet, regroup
from sheetfold.operators.pivot import unpack_results
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS
from tests.support import row_multiset, lookups, rows, session_options, make_sheet_set
from tests.test_scale import (
    NO_BROADCAST_NO_AQE_CONF,
    get_executed_plan,
    capture_write_plans,
)

HEADER = ("Flop_hand", "BET")
SHEETS = {
    "s": [HEADER, ("i", "1"), ("x", "2")],
    "t": [HEADER, ("i", "3"), ("x", "4")],
    "other": [HEADER, ("i", "5"), ("x", "6")],
    "empty": [],
    "repeated": [HEADER, ("x", "7"), ("X", "8")],
}
EXPECTED_RESULTS = row_multiset(
    ("s", "packed", "n", "1__"),
    ("s", "copied", "x", "2"),
    ("t", "packed", "n", "3__"),
    ("t", "copied", "x", "4"),
    ("other", "packed", "n", "5__"),
    ("other", "copied", "x", "6"),
)


def collect_data_results(spark):
    sheets = make_sheet_set(spark, SHEETS)
    staged_sheets = SheetSet(sheets.sheet_ids, stage(sheets.table))
    regrouped = regroup(staged_sheets, lookups(spark, [("i", "n_A")]))
    return rows(regrouped.results.filter("id != 'Flop_hand'"))


def test_small_sheets_are_shuffled_by_numeric_sheet_code(spark):
    results = []
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        plans = capture_write_plans(lambda: results.append(collect_data_results(spark)))
    (draft_plan,) = (plan for plan in plans if "collect_list(struct(slot" in plan)
    assert re.search(r"ReusedExchange \[sheet_id#\d+L, .*row#", draft_plan)
    assert re.search(
        r"hashpartitioning\(sheet_id#\d+L, \d+\), REPARTITION_BY_NUM", draft_plan
    )
    assert results == [EXPECTED_RESULTS]


def test_sheet_code_collisions_do_not_affect_results(spark, monkeypatch):
    for module in ("sheetfold.operators.sizes", "sheetfold.plans.regroup"):
        monkeypatch.setattr(f"{module}.sheet_code", lambda: length("sheet_id"))
    assert collect_data_results(spark) == EXPECTED_RESULTS


def test_large_results_with_few_headers_are_unpacked_without_shuffle(spark):
    null_columns = (
        f"string(NULL) AS {name}" for name in DEFAULT_SETTINGS.value_columns[1:]
    )
    results = spark.range(50_001).selectExpr(
        "'s' AS sheet_id",
        "if(id = 0, 'header', 'packed') AS row_kind",
        "md5(string(id)) AS id",
        "if(id = 0, 'BET', '_7') AS valeur1",
        *null_columns,
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        unpacked = unpack_results(stage(results), ["A", "B"])
        assert "Exchange hashpartitioning" not in get_executed_plan(unpacked)
    counts = unpacked.groupBy(
        "sheet_id", "measure", "slot", "category", "average"
    ).count()
    assert rows(counts) == row_multiset(("s", "BET", 1, "B", 7, 50_000))
