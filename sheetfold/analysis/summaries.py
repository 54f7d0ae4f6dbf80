"""Aggregate metrics across all sheets, aligning measures by label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_distinct, when

from sheetfold.functions.figures import exact_mean, pack_metrics, to_rounded_metric
from sheetfold.functions.ids import normalise_case, name_key
from sheetfold.functions.names import NO_SLOT
from sheetfold.operators.groups import TOTAL_COLUMNS, build_named_values, with_slots
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.measures import mask_values, measure_totals, unpivot_measures
from sheetfold.operators.pivot import collect_slots, slot_vector
from sheetfold.operators.sheets import SheetSet
from sheetfold.plans.regroup import Lookups, compute_accepted_totals
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def aggregate_across_sheets(sheets: SheetSet, lookups: Lookups) -> DataFrame:
    """Regroup all accepted sheets as a single dataset, weighting every row equally."""
    settings = lookups.settings
    totals = compute_accepted_totals(sheets, lookups)
    non_empty_totals = totals.filter(col("n_values") > 0)
    with_spellings = join_lookup(
        non_empty_totals,
        _resolve_spelling_conflicts(totals, settings),
        ["name_key"],
        "left",
    )
    slot_totals = with_slots(
        with_spellings.withColumn("name", coalesce("spelling", "name")),
        lookups.categories,
        settings,
    ).withColumn("categorised", col("slot") != NO_SLOT)

    group_keys = ["stem", "categorised", "measure"]
    n_values = F.sum("n_values").alias("n_values")
    mean = exact_mean(*map(F.sum, TOTAL_COLUMNS))
    slot_metrics = (
        slot_totals.groupBy(*group_keys, "slot")
        .agg(to_rounded_metric(mean, settings).alias("figure"), n_values)
        .groupBy(*group_keys)
        .agg(collect_slots(array("figure")).alias("by_slot"), n_values)
    )
    sheet_counts = slot_totals.groupBy(*group_keys).agg(
        count_distinct("sheet_id").alias("n_sheets")
    )
    packed = pack_metrics(
        slot_vector(col("by_slot"), 0, len(lookups.categories)), settings
    )
    return slot_metrics.join(sheet_counts, group_keys).select(
        *group_keys, packed.alias("packed"), "n_values", "n_sheets"
    )


def category_rollup(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Average each measure by header id and slot, with subtotals. Exclude values that overflow."""
    layouts = get_labelled_layouts(rows, settings)
    named_values = build_named_values(
        rows, layouts, with_slots(names, categories, settings), settings
    )
    sheet_totals = (
        mask_values(
            named_values, lambda value: value < settings.max_average + 0.5, settings
        )
        .groupBy("sheet_id", "slot")
        .agg(*measure_totals(settings))
    )
    unpivoted = (
        unpivot_measures(sheet_totals, layouts, "total", "n_values")
        .filter(col("n_values") > 0)
        .withColumn("header_id", normalise_case("header_id", settings))
    )

    grouping_sets = [
        ["measure", *keys]
        for keys in (["header_id", "slot"], ["header_id"], ["slot"], [])
    ]
    summary = unpivoted.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n_values").alias("n_values"),
        count_distinct("sheet_id").alias("n_sheets"),
        (F.sum("total") / F.sum("n_values")).alias("mean"),
    )
    has_header = col("header_id").isNotNull()
    has_slot = col("slot").isNotNull()
    level = (
        when(has_header & has_slot, "detail")
        .when(has_header, "header")
        .when(has_slot, "slot")
    )
    return summary.select(
        "measure", level.otherwise("total").alias("level"), *summary.columns[1:]
    )


def _resolve_spelling_conflicts(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return the lexicographically smallest ``spelling`` of each name that has several.

    Conflicts are usually rare, so Spark can broadcast them even if the full name table is too large.
    """
    names_by_key = totals.select("name").distinct().groupBy(name_key(settings))
    spelling_counts = names_by_key.agg(
        F.min("name").alias("spelling"), count("*").alias("n_spellings")
    )
    return stage(spelling_counts.filter(col("n_spellings") > 1).drop("n_spellings"))
