"""Low-cost statistics from mergeable sketches, for sizing a run and detecting outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from sheetfold.functions.ids import normalise_case
from sheetfold.operators.dictionary import with_names
from sheetfold.operators.groups import build_named_values, with_slots
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.measures import explode_measures
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# 2**14 HyperLogLog registers give a standard error of 0.8%; small cardinalities are nearly exact.
_HLL_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct ids and names in the data rows, per sheet and overall."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = when(
            col(column).isNotNull(), xxhash64(normalise_case(column, settings))
        )
        return hll_sketch_agg(hashed, _HLL_BITS).alias(column)

    named_df = with_names(filter_data_rows(rows, settings), names, settings)
    sketches_df = named_df.groupBy("sheet_id").agg(
        count("*").alias("n"), build_hll_sketch("id"), build_hll_sketch("name")
    )
    estimates_df = sketches_df.rollup("sheet_id").agg(
        F.sum("n").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("id")).alias("est_ids"),
        hll_sketch_estimate(hll_union_agg("name")).alias("est_names"),
    )

    # A rollup over empty input has no grand total row, so add a row of zeros as a fallback.
    metric_cols = estimates_df.columns[1:]
    zeros_df = rows.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in metric_cols)
    )
    return (
        estimates_df.unionByName(zeros_df, allowMissingColumns=True)
        .groupBy(
            when(col("sheet_id").isNull(), "all").otherwise("sheet").alias("scope"),
            coalesce("sheet_id", lit("")).alias("sheet_id"),
        )
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )


def estimate_measure_quantiles(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the quantiles of each measure's values per slot, over all labelled sheets."""
    layouts_df = get_labelled_layouts(rows, settings)
    name_slots_df = with_slots(names, categories, settings)
    values_df = build_named_values(
        rows, layouts_df, name_slots_df, settings, "measures"
    )
    projected_df = values_df.select(
        "measures", "slot", array(*settings.measure_columns).alias("value")
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        explode_measures(projected_df, "value")
        .filter(col("value").isNotNull())
        .groupBy("measure", "slot")
        .agg(
            count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitter_names(
    rows: DataFrame,
    names: DataFrame,
    min_share: float = 0.0015,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find names that account for at least ``min_share`` of all mapped data rows.

    Rows are pre-aggregated by id before the dictionary join, which keeps the join small enough to
    use exact counts.
    """
    id_counts_df = filter_data_rows(rows, settings).groupBy("id").count()
    mapped_df = with_names(id_counts_df, names, settings, distinct=True).dropna(
        subset="name"
    )
    grouped = mapped_df.groupBy(normalise_case("name", settings).alias("name"))
    name_counts_df = stage(grouped.agg(F.sum("count").alias("est_rows")))
    n_mapped = name_counts_df.agg(F.sum("est_rows")).scalar()
    return name_counts_df.filter(col("est_rows") >= n_mapped * min_share)
