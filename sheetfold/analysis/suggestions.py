"""Suggest a category for every id from its measure values.

The model is Gaussian naive Bayes with one variance per measure. Sheets need not share a schema: a
measure with no values for an id contributes nothing to its score. The parameters are sums, so an
id's own contribution can be subtracted exactly (leave-one-out) and its known slot never leaks into
its suggestion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from sheetfold.analysis.dictionary import name_slots
from sheetfold.functions.ids import normalise_case
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.measures import (
    map_measures,
    explode_measures,
    with_layout,
    with_measure_values,
)
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# Pseudo-count that shrinks each slot's mean towards 0, the mean over all ids.
_SHRINKAGE = 3.0
_MIN_VARIANCE = 1e-6


def suggest_categories(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each id in the labelled sheets with its ``known_slot`` and ``suggested_slot``, if any."""
    known_slots = name_slots(names, categories, settings).select(
        "id", col("slot").alias("known_slot")
    )
    # A sort-merge join co-locates each id's features, so its scores are summed before a shuffle.
    features = stage(
        join_lookup(
            _build_features(rows, settings), known_slots.hint("merge"), ["id"], "left"
        )
    )
    ids = features.select("id", "known_slot").distinct()

    # Safe to collect: at most one row per category.
    slot_counts = dict(ids.dropna().groupBy("known_slot").count().collect())
    if not slot_counts:
        return ids.withColumn("suggested_slot", lit(None).cast("int"))

    x, known_slot = col("x"), col("known_slot")
    known_slot_stats = try_element_at("by_slot", known_slot)
    log_likelihood_ratios = (
        join_lookup(features, _fit_slot_statistics(features), ["measure"], "left")
        .groupBy("id", "known_slot")
        .agg(
            _log_likelihood_ratio(
                known_slot_stats["total"] - x, known_slot_stats["n"] - 1
            ).alias("own"),
            *(
                _slot_log_likelihood_ratio(slot).alias(f"slot{slot}")
                for slot in slot_counts
            ),
        )
    )

    candidates = []
    for slot, n_ids in slot_counts.items():
        leave_one_out_score = col("own") + log(lit(n_ids - 1))
        full_score = col(f"slot{slot}") + log(lit(n_ids))
        score = when(known_slot == slot, leave_one_out_score).otherwise(full_score)
        candidates.append(struct(score.alias("score"), lit(slot).alias("slot")))
    # log(0) is null, which sorts lowest, so a slot with no other ids is never suggested.
    scored = log_likelihood_ratios.withColumn("best", array_max(array(*candidates)))
    suggestion = when(col("best.score").isNotNull(), col("best.slot"))
    return scored.select("id", "known_slot", suggestion.alias("suggested_slot"))


def _build_features(rows: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``x`` per id and measure: the mean deviation from the sheet mean, on a log scale."""

    def build_log_values(layouts: DataFrame, *extra_columns: str) -> DataFrame:
        values = with_measure_values(
            with_layout(filter_data_rows(rows, settings), layouts, *extra_columns),
            settings,
        )
        return values.withColumns(
            {name: log1p(name) for name in settings.measure_columns}
        )

    layouts = get_labelled_layouts(rows, settings)
    sheet_means = (
        build_log_values(layouts)
        .groupBy("sheet_id")
        .agg(map_measures(avg, settings).alias("level"))
    )
    values_with_means = build_log_values(
        stage(layouts.join(sheet_means, "sheet_id")), "measures", "level"
    ).select(
        normalise_case("id", settings).alias("id"),
        array(*settings.measure_columns).alias("value"),
        "level",
        "measures",
    )
    exploded = explode_measures(values_with_means, "value", "level")
    deviation = col("value") - col("level")
    return exploded.groupBy("id", "measure").agg(avg(deviation).alias("x"))


def _fit_slot_statistics(features: DataFrame) -> DataFrame:
    """Compute, per measure, the overall ``variance`` of ``x`` and its sum and count ``by_slot``."""
    x = col("x")
    slot_stats = (
        features.filter(x.isNotNull())
        .groupBy("measure", "known_slot")
        .agg(
            F.sum(x).alias("total"),
            count("*").alias("n"),
            F.sum(x * x).alias("squares"),
        )
    )
    map_entry = when(
        col("known_slot").isNotNull(), struct("known_slot", struct("total", "n"))
    )
    return stage(
        slot_stats.groupBy("measure").agg(
            map_from_entries(collect_list(map_entry)).alias("by_slot"),
            (F.sum("squares") / F.sum("n") + _MIN_VARIANCE).alias("variance"),
        )
    )


def _slot_log_likelihood_ratio(slot: int) -> Column:
    slot_stats = try_element_at("by_slot", lit(slot))
    return _log_likelihood_ratio(slot_stats["total"], slot_stats["n"])


def _log_likelihood_ratio(total: Column, n: Column) -> Column:
    """Aggregate an id's features into the log-likelihood ratio of a slot versus all ids."""
    mean = total / (n + _SHRINKAGE)
    return coalesce(F.sum(mean * (col("x") - mean / 2) / col("variance")), lit(0.0))
