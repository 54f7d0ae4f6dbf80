"""Tests for the query plan properties that determine scalability on a large cluster."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from sheetfold import ResultStore, SheetSet, regroup
from sheetfold.analysis import copies
from sheetfold.operators import validation
from sheetfold.operators.joins import join_lookup, join_salted
from sheetfold.operators.merge import find_new_rows
from sheetfold.operators.ordering import with_row_number
from sheetfold.plans.inbox import regroup_into
from sheetfold.queries import regrouping, reports, steps
from sheetfold.queries.definitions import load_query_sql
from sheetfold.queries.inputs import Inputs
from sheetfold.sources.sheet_store import SheetStore
from tests.support import (
    assert_matches_sql,
    lookups,
    rows,
    session_options,
    make_sheet_set,
    table,
)

# Simulate large tables: disable broadcast joins and lower the skew threshold to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "40",
}
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(job):
    """Run the job and return the physical plan of each Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        job()
    return plans


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts = (
        spark.range(90_000, numPartitions=8)
        .select(key, xxhash64("id"))
        .toDF("key", "x")
    )
    lookup = spark.range(5000).groupBy((col("id") % 1000).alias("key")).count()
    joined = join_lookup(facts, lookup, ["key"], how)
    with session_options(spark, LARGE_SCALE_CONF):
        totals = joined.groupBy("key").agg(count("*"), *map(F.max, joined.columns))
        assert sum(row[1] for row in totals.collect()) == 90_000
        assert "skew=true" in get_executed_plan(totals)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(spark, how):
    # A matched key, an unmatched key and the null key each account for a quarter of the rows.
    key = array(lit(0), lit(-1), lit(None), col("id"))[(col("id") % 4).cast("int")]
    facts = spark.range(200_000, numPartitions=50).select(key.alias("key"))
    lookup = spark.range(100_000).select(
        col("id").alias("key"), lit("x").alias("found")
    )
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        joined = join_salted(facts, lookup, ["key"], how)
        per_task = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes = [size for _, size in per_task.collect()]
        expected = facts.join(lookup, "key", how)
        row_counts = [df.groupBy(*df.columns).count() for df in (joined, expected)]
        assert rows(row_counts[0]) == rows(row_counts[1])
    assert max(partition_sizes) < 45_000


def test_salted_join_distributes_every_hot_key(spark):
    facts = spark.range(150_000, numPartitions=20).select(
        (col("id") % 150).alias("key")
    )
    with session_options(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": "200"}
    ):
        joined = join_salted(facts, spark.range(150).toDF("key"), ["key"])
        row_counts = (
            joined.select("key", spark_partition_id()).toPandas().value_counts()
        )
    assert row_counts.sum() == 150_000 and row_counts.max() <= 500


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_options(spark, LARGE_SCALE_CONF):
        numbered = with_row_number(spark.range(50_000), "position", desc("id"))
    assert len(numbered.inputFiles()) > 10
    assert numbered.where("position + id = 50000").count() == 50_000


def test_regroup_avoids_broadcasts_python_udfs_cross_joins_and_windows(
    spark, sample_folder
):
    inputs = Inputs(spark, sample_folder)
    lookup_tables = inputs.lookups

    def job():
        results = regroup(inputs.inbox, lookup_tables).results
        assert_matches_sql(results, sample_folder, load_query_sql("regroup_inbox"))

    with session_options(spark, LARGE_SCALE_CONF):
        plans = capture_write_plans(job)
    assert len(plans) == 4
    for operator in ("Broadcast", "Python", "Cartesian", "NestedLoop", "Window"):
        assert not any(operator in plan for plan in plans)


def test_regroup_shuffles_rows_once_and_uses_hash_aggregation(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    lookup_tables = inputs.lookups
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        _, draft_plan, *_ = capture_write_plans(
            lambda: regroup(inputs.inbox, lookup_tables)
        )
    lines = draft_plan.splitlines()
    agg_lines = [
        line for line in lines if "partial_count(1)" in line and "name#" in line
    ]
    assert agg_lines and all("HashAggregate" in line for line in agg_lines)
    assert not any("copied#" in line for line in lines)
    assert any("ReusedExchange [sheet_id" in line and "row#" in line for line in lines)


@pytest.mark.parametrize(
    "query", [steps.family_sums, steps.group_averages, steps.category_pivot]
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, sample_folder, capsys, query
):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, sample_folder).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) <= 8000 for size in method_sizes)


@pytest.mark.parametrize(
    "query",
    [steps.group_averages, steps.category_pivot, reports.approx_measure_quantiles],
)
def test_hot_key_subqueries_contain_no_joins(spark, sample_folder, query):
    subqueries = (
        query(spark, sample_folder)
        ._jdf.queryExecution()
        .optimizedPlan()
        .subqueriesAll()
    )
    assert subqueries.size() > 0 and "Join" not in subqueries.toString()


def test_single_sheet_filter_is_pushed_down_to_scan(spark, sample_folder):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = capture_write_plans(
            lambda: regrouping.regroup_one_sheet(spark, sample_folder)
        )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "sheet_rows.parquet" in line
    ]
    assert scans and all("EqualTo(sheet_id," in scan for scan in scans)


@pytest.mark.parametrize("n_wanted", [3, 101])
def test_regroup_validates_only_rows_of_requested_sheets(spark, tmp_path, n_wanted):
    sheets = make_sheet_set(
        spark, {str(n): [("Flop_hand", "BET"), ("i", "1")] for n in range(1000)}
    )
    requested_ids = spark.range(n_wanted).select(
        (col("id") * 9).cast("string").alias("sheet_id")
    )
    row_counts = []
    original_check_keys = validation.check_keys

    def check_keys_spy(df, settings):
        row_counts.append(df.count())
        return original_check_keys(df, settings)

    with patch.object(validation, "check_keys", check_keys_spy):
        store = ResultStore(spark, str(tmp_path))
        regroup_into(store, SheetSet(requested_ids, sheets.table), lookups(spark, []))
    assert row_counts == [2 * n_wanted]


@pytest.mark.parametrize("n_wanted", [0, 3, 300])
def test_bucket_pruning_returns_all_requested_sheets_and_few_others(
    spark, tmp_path, n_wanted
):
    store = SheetStore(spark, str(tmp_path))
    store.start_from(table(spark, "sheet_rows", [(str(n),) for n in range(1000)]))
    requested_ids = spark.range(n_wanted).select(
        (col("id") * 3).cast("string").alias("sheet_id")
    )
    pruned = store.rows_for(requested_ids)
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert ("PushedFilters: [In(sheet_bucket," in get_executed_plan(pruned)) == (
            n_wanted > 0
        )
    assert pruned.join(requested_ids, "sheet_id").count() == n_wanted
    assert pruned.count() <= 1.1 * n_wanted


def test_half_similar_sheets_are_rarely_candidate_pairs(spark):
    rng = random.Random(0)
    half_similar = [
        (str(sheet), str(row))
        for sheet in range(600)
        for row in rng.sample(range(300), 200)
    ]
    near_duplicates = [
        (f"{n}/{end}", f"{n} {i}")
        for n in range(200)
        for end in (40, 50)
        for i in range(end)
    ]
    with patch.object(copies, "_scored", wraps=copies._scored) as score_spy:
        pairs = copies.find_similar_sheets(
            table(spark, "sheet_rows", half_similar + near_duplicates).repartition(8)
        )
    assert score_spy.call_args.args[0].count() < 0.02 * 600 * 599 / 2
    similarities = [pair.similarity for pair in pairs.collect()]
    assert len(similarities) >= 194 and set(similarities) == {0.8}


def test_key_check_reads_only_key_columns(spark, sample_folder):
    plan = get_executed_plan(steps.sheet_key_check(spark, sample_folder))
    assert "ReadSchema: struct<sheet_id:string,id:string>" in plan


def test_small_merge_semi_joins_target_before_any_shuffle(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            find_new_rows(inputs.sheet_rows, inputs.staged_rows, "pk")
        )
    above_scan = plan[: plan.index("sheet_rows.parquet")]
    assert above_scan.rindex("LeftSemi") > above_scan.rindex("Exchange")
