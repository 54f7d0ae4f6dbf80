"""Tests that jobs shuffle only the rows and columns their results require."""

import re
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id, substring_index

from sheetfold.analysis import previews, slot_gaps, suggestions, summaries
from sheetfold.operators import dictionary, groups, headers, joins, validation
from sheetfold.plans import inbox
from tests.support import (
    row_multiset,
    lookups,
    rows,
    session_options,
    make_sheet_set,
    table,
)
from tests.test_scale import (
    NO_BROADCAST_NO_AQE_CONF,
    get_executed_plan,
    capture_write_plans,
)

HEADER = ("Flop_hand", "BET")
ENTRIES = [(f"{stem}{slot}", f"n{stem}_{slot}") for stem in range(20) for slot in "ABC"]
SHEET = [HEADER, *((row_id, "1") for row_id, _ in ENTRIES)]


def test_large_dictionary_uses_shuffled_hash_join_and_preserves_cells(
    spark, monkeypatch
):
    for module in (dictionary, joins):
        monkeypatch.setattr(module, "HASHED_ROWS", 10)
    cells = [
        (),
        ("",),
        ("1", ""),
        (None, "2"),
        ("1", None, "3"),
        ("a;b", ";"),
        tuple("é🂡 456"),
    ]
    sheet = table(spark, "sheet_rows", [("s", "0a", *row) for row in cells])
    mapped = dictionary.map_ids_to_names(sheet, lookups(spark, ENTRIES).names)
    assert "ShuffledHashJoin" in get_executed_plan(
        mapped
    ) and "_key_hash" not in get_executed_plan(mapped)
    assert rows(mapped.filter("name = 'n0_A'").drop("name")) == rows(sheet)


def test_groups_with_same_stem_share_a_partition(spark):
    sheet = make_sheet_set(spark, {"s": SHEET}).table
    lookup_tables = lookups(spark, ENTRIES)
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        mapped = dictionary.map_ids_to_names(sheet, lookup_tables.names)
        layouts = headers.get_labelled_layouts(sheet)
        means = groups.compute_group_means(
            mapped, layouts, categories=lookup_tables.categories
        )
        stem_partitions = rows(
            means.select(substring_index("name", "_", 1), spark_partition_id())
        )
    assert list(stem_partitions.values()) == [3] * 20


def test_group_aggregation_excludes_label_column(spark):
    sheet = make_sheet_set(spark, {"s": SHEET}).table
    lookup_tables = lookups(spark, ENTRIES)
    lines = get_executed_plan(
        groups.group_averages(sheet, lookup_tables.names)
    ).splitlines()
    assert not any(re.search(r"Aggregate.*\bmeasures#", line) for line in lines)


def test_find_first_accepted_stops_at_first_matching_batch(spark, monkeypatch):
    monkeypatch.setattr(inbox, "_SEARCH_STEP", 3)
    sheets = make_sheet_set(spark, {f"{n:02}": [HEADER] * (n >= 5) for n in range(50)})
    with patch.object(inbox, "judge", wraps=inbox.judge) as judge_spy:
        assert inbox.find_first_accepted(sheets, lookups(spark, [])) == "05"
    assert [call.args[0].sheet_ids.count() for call in judge_spy.call_args_list] == [
        3,
        6,
    ]


def test_cross_sheet_aggregation_looks_up_only_names_with_case_variants(spark):
    sheets = make_sheet_set(spark, {"s": SHEET, "t": [HEADER, ("other", "3")]})
    with patch.object(summaries, "join_lookup", wraps=joins.join_lookup) as join_spy:
        aggregated = summaries.aggregate_across_sheets(
            sheets, lookups(spark, [*ENTRIES, ("other", "N0_A")])
        )
    assert rows(join_spy.call_args.args[1]) == row_multiset(("n0_a", "N0_A"))
    assert rows(aggregated.filter("stem = 'N0'")) == row_multiset(
        ("N0", True, "BET", "2__", 2, 2)
    )


def test_preview_unpacks_only_changed_rows(spark):
    sheets = make_sheet_set(spark, {"s": [*SHEET, ("new", "3")]})
    existing, additions = (
        table(spark, "id_dictionary", entries)
        for entries in (ENTRIES, [("new", "n0_A")])
    )
    with patch.object(
        previews, "unpack_results", wraps=previews.unpack_results
    ) as unpack_spy:
        changes = previews.preview_metric_changes(
            sheets, lookups(spark, ENTRIES), existing, additions
        )
    assert rows(changes) == row_multiset(("s", "n0", "BET", 0, 1, 2, "changed"))
    assert [call.args[0].count() for call in unpack_spy.call_args_list] == [2, 2]


def test_slot_imputation_does_not_shuffle_after_explode(spark):
    sheet = make_sheet_set(spark, {"s": SHEET}).table
    lookup_tables = lookups(spark, ENTRIES)
    plan = get_executed_plan(
        slot_gaps.impute_missing_slots(
            sheet, lookup_tables.names, lookup_tables.categories
        )
    )
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_label_join_and_feature_aggregation_share_one_shuffle(spark):
    sheet = make_sheet_set(spark, {"s": SHEET}).table
    lookup_tables = lookups(spark, ENTRIES)
    plans = capture_write_plans(
        lambda: suggestions.suggest_categories(sheet, lookup_tables.names, "ABC")
    )
    (plan,) = (plan for plan in plans if "posexplode(measures" in plan)
    assert "SortMergeJoin" in plan and "REBALANCE" not in plan


def test_value_validation_scans_source_once(spark, tmp_path):
    make_sheet_set(spark, {"s": [*SHEET, ("0a", "x")]}).table.write.parquet(
        str(tmp_path / "source")
    )
    sheet = spark.read.parquet(str(tmp_path / "source"))
    invalid_rows = validation.bad_value_rows(sheet, lookups(spark, ENTRIES).names)
    assert not set(invalid_rows.inputFiles()) & set(sheet.inputFiles())
    assert rows(invalid_rows.select("id", "bad_columns")) == row_multiset(("0a", [1]))
