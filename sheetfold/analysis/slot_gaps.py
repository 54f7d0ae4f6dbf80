"""Impute missing slot values in pivoted rows.

An additive model is fitted to the stem-by-slot matrix of each sheet and measure:

    estimate = slot baseline + mean residual of the stem's other slots

A slot's baseline is its mean over the sheet's other stems, shrunk towards its mean over all sheets.
Both terms are ratios of sums, so a cell's own value can be excluded exactly. Observed cells thus
get leave-one-out estimates, computed as if they were missing, which measure imputation accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from sheetfold.analysis.percentages import MAX_PERCENTAGE, compute_percentage_totals
from sheetfold.operators.joins import join_lookup
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# Number of pseudo-observations used to shrink each mean towards its prior.
_PRIOR_WEIGHT = 1.0
_SHEET_MEASURE_KEY = ["sheet_id", "measure"]


def impute_missing_slots(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``observed`` and ``estimate`` for each stem and slot used in a sheet and measure."""
    totals_df = compute_percentage_totals(
        rows, names, categories, ["stem", "slot"], settings
    )
    mean = (col("total") / col("n_values")).alias("observed")
    # The list is bounded: a stem has at most one cell per category.
    cells = collect_list(struct("slot", mean))
    stems_df = stage(
        totals_df.groupBy("stem", *_SHEET_MEASURE_KEY).agg(cells.alias("cells"))
    )

    def add_residual(acc: Column, slot_sums: Column) -> Column:
        value = try_element_at("by_slot", slot_sums["slot"])
        return when(value.isNull(), acc).otherwise(
            acc + (value - _estimate_slot_level(value, slot_sums))
        )

    # Sum each stem's residuals before exploding, to avoid shuffling the much larger grid.
    grid_df = (
        join_lookup(
            stems_df, _aggregate_slot_sums(stems_df), _SHEET_MEASURE_KEY, "left"
        )
        .select(
            *_SHEET_MEASURE_KEY,
            "stem",
            map_from_entries("cells").alias("by_slot"),
            "slots",
        )
        .withColumn("residuals", aggregate("slots", lit(0.0), add_residual))
        .withColumn("sums", explode("slots"))
        .withColumn("slot", col("sums.slot"))
        .withColumn("observed", try_element_at("by_slot", "slot"))
    )

    observed = col("observed")
    baseline_df = grid_df.withColumn(
        "level", _estimate_slot_level(observed, col("sums"))
    )

    residual = observed - col("level")
    stem_effect = _leave_one_out_mean(residual, col("residuals"), size("by_slot"), 0.0)
    estimate = greatest(
        lit(0.0), least(lit(MAX_PERCENTAGE), col("level") + stem_effect)
    )
    return baseline_df.select(
        *_SHEET_MEASURE_KEY, "stem", "slot", "observed", estimate.alias("estimate")
    )


def _aggregate_slot_sums(stems_df: DataFrame) -> DataFrame:
    """Collect the ``slots`` of each sheet and measure, with per-sheet and global sums and counts."""
    sheet_sums_df = stage(
        stems_df.select(*_SHEET_MEASURE_KEY, inline("cells"))
        .groupBy(*_SHEET_MEASURE_KEY, "slot")
        .agg(F.sum("observed").alias("sum"), F.count("*").alias("n"))
    )
    global_sums_df = sheet_sums_df.groupBy("measure", "slot").agg(
        F.sum("sum").alias("overall_sum"), F.sum("n").alias("overall_n")
    )
    slots = collect_list(struct("slot", "sum", "n", "overall_sum", "overall_n"))
    joined_df = join_lookup(sheet_sums_df, global_sums_df, ["measure", "slot"])
    return joined_df.groupBy(*_SHEET_MEASURE_KEY).agg(slots.alias("slots"))


def _estimate_slot_level(held_out: Column, slot_sums: Column) -> Column:
    """Estimate a slot's baseline from :func:`_aggregate_slot_sums`, excluding ``held_out``."""
    global_mean = _leave_one_out_mean(
        held_out, slot_sums["overall_sum"], slot_sums["overall_n"], MAX_PERCENTAGE / 2
    )
    return _leave_one_out_mean(held_out, slot_sums["sum"], slot_sums["n"], global_mean)


def _leave_one_out_mean(
    held_out: Column, total: Column, count: Column, prior: Column | float
) -> Column:
    """Return the mean excluding ``held_out`` (if not null), shrunk towards ``prior``."""
    n_remaining = count - held_out.isNotNull().cast("int")
    return (total - zeroifnull(held_out) + _PRIOR_WEIGHT * prior) / (
        n_remaining + _PRIOR_WEIGHT
    )
