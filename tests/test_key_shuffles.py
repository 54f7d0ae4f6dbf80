"""Tests that key validation takes one shuffle for small sheets and one for their results."""

from sheetfold.operators.validation import inspect_sheets
from sheetfold.plans.regroup import check_results
from sheetfold.settings import DEFAULT_SETTINGS
from tests.support import row_multiset, rows, session_options, make_sheet_set
from tests.test_scale import NO_BROADCAST_NO_AQE_CONF, get_executed_plan

SHEETS = {"sound": [("a",), ("b",)], "repeated": [("a",), ("A",), ("b",)]}


def test_small_sheet_key_check_partitions_by_sheet_id(spark):
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        validation_df = inspect_sheets(make_sheet_set(spark, SHEETS))
        shuffles = [
            line
            for line in get_executed_plan(validation_df).splitlines()
            if "Exchange" in line
        ]
    assert shuffles and all("hashpartitioning(sheet_id" in line for line in shuffles)
    assert rows(validation_df.select("sheet_id", "key_ok")) == row_multiset(
        ("sound", True), ("repeated", False)
    )


def test_small_result_key_check_shuffles_once(spark):
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        validation_df = check_results(
            make_sheet_set(spark, SHEETS).table, DEFAULT_SETTINGS
        )
        assert get_executed_plan(validation_df).count("Exchange") == 1
    assert rows(validation_df) == row_multiset(
        ("sound", 2, True), ("repeated", 3, False)
    )
