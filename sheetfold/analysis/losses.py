"""Row-level reports on data that regrouping leaves unpivoted, drops or cannot key uniquely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    get,
    sort_array,
    transform,
    when,
)

from sheetfold.functions.figures import overflows
from sheetfold.functions.ids import normalise_case
from sheetfold.functions.names import NO_SLOT, extract_suffix, suffix_warning
from sheetfold.operators.dictionary import map_ids_to_names
from sheetfold.operators.groups import group_by_name, compute_group_means, with_slots
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.measures import explode_measures
from sheetfold.operators.pivot import COPIED, HEADER, PACKED
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def uncategorised_names(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find group names in use that are not pivoted because their suffix is missing or unknown."""
    counts_df = (
        _build_groups_with_slots(rows, names, categories, settings)
        .filter(col("slot") == NO_SLOT)
        .groupBy("name")
        .agg(count("*").alias("n_sheets"), F.sum("n_rows").alias("n_rows"))
    )
    suffix = extract_suffix(col("name"), settings)
    warning = suffix_warning(col("name"), settings)
    return counts_df.select(
        "name", warning.alias("warning"), suffix.alias("suffix"), "n_sheets", "n_rows"
    )


def stem_collisions(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find stems shared by an uncategorised name and categorised names within the same sheet."""
    is_uncategorised = col("slot") == NO_SLOT
    n_rows = col("n_rows")
    stems_df = (
        _build_groups_with_slots(rows, names, categories, settings)
        .groupBy("sheet_id", "stem")
        .agg(
            # The list is bounded: a stem has at most one group per category.
            sort_array(collect_list(when(~is_uncategorised, col("slot")))).alias(
                "slots"
            ),
            F.sum(when(is_uncategorised, n_rows)).alias("n_bare_rows"),
            F.sum(when(~is_uncategorised, n_rows)).alias("n_slot_rows"),
        )
    )
    return stems_df.dropna(subset=["n_bare_rows", "n_slot_rows"])


def lost_averages(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find means omitted from the results because they overflow or follow a null measure."""
    named_df = map_ids_to_names(rows, names, settings)
    layouts_df = get_labelled_layouts(rows, settings)
    groups_df = compute_group_means(named_df, layouts_df, "measures", settings=settings)
    groups_df = groups_df.withColumn("mean", array(*settings.measure_columns))
    null_indices = transform("mean", lambda mean, index: when(mean.isNull(), index))
    groups_df = groups_df.withColumn("first_gap", array_min(null_indices))
    measures_df = explode_measures(groups_df, "mean")

    mean = col("mean")
    first_null_index = col("first_gap")
    is_hidden = (first_null_index < col("measure_index")) & settings.hide_after_null
    cause = when(overflows(mean, settings), "overflow").when(is_hidden, "hidden")
    return measures_df.filter(mean.isNotNull() & cause.isNotNull()).select(
        "sheet_id",
        "name",
        "measure",
        "mean",
        cause.alias("cause"),
        when(is_hidden, get("measures", first_null_index)).alias("hidden_by"),
    )


def result_duplicate_ids(
    results: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find ids that occur more than once in a sheet's result, with counts per row kind."""
    row_kind = col("row_kind")
    kind_counts = [
        count_if(row_kind == kind).alias(f"n_{kind}")
        for kind in (HEADER, PACKED, COPIED)
    ]
    grouped = results.groupBy("sheet_id", normalise_case("id", settings).alias("id"))
    return (
        grouped.agg(*kind_counts, count("*").alias("n")).filter(col("n") > 1).drop("n")
    )


def _build_groups_with_slots(
    rows: DataFrame, names: DataFrame, categories: Sequence[str], settings: Settings
) -> DataFrame:
    groups_df = group_by_name(
        map_ids_to_names(rows, names, settings), settings=settings
    )
    return with_slots(groups_df, categories, settings)
