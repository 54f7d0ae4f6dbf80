"""Reports that profile the sheets and preview the effects of regrouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.analysis import (
    copies,
    losses,
    previews,
    sheets,
    sketches,
    slot_gaps,
    summaries,
)
from sheetfold.queries.inputs import Inputs


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each sheet's columns to find those that are empty, invalid or unlabelled."""
    return sheets.column_profile(Inputs(spark, folder).sheet_rows)


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the resolved header layouts to show which results have matching columns."""
    return sheets.header_layouts(Inputs(spark, folder).sheet_rows)


def resent_sheet_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Show what each new delivery of a sheet added, removed or changed."""
    inputs = Inputs(spark, folder)
    return sheets.diff_deliveries(inputs.sheet_rows, inputs.resent_rows)


def figure_changes_after_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Show which published averages the dictionary additions would change, add or remove."""
    inputs = Inputs(spark, folder)
    dictionary_dfs = (inputs.dictionary, inputs.dictionary_additions)
    return previews.preview_metric_changes(
        inputs.inbox, inputs.lookups, *dictionary_dfs
    )


def decimal_comma_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish sheets rejected only for decimal commas from those with other errors too."""
    inputs = Inputs(spark, folder)
    return previews.decimal_comma_sheets(inputs.inbox, inputs.lookups)


def identical_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sheets that were delivered under different names."""
    return copies.find_identical_sheets(Inputs(spark, folder).sheet_rows)


def similar_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate sheets, such as a truncated export under a new name."""
    return copies.find_similar_sheets(Inputs(spark, folder).sheet_rows)


def uncategorised_names(spark: SparkSession, folder: str) -> DataFrame:
    """List names in use that are not pivoted because their suffix is missing or unknown."""
    inputs = Inputs(spark, folder)
    return losses.uncategorised_names(
        inputs.sheet_rows, inputs.names, inputs.categories
    )


def stem_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find names that break the pivot by colliding with the stem of categorised names."""
    inputs = Inputs(spark, folder)
    return losses.stem_collisions(inputs.sheet_rows, inputs.names, inputs.categories)


def lost_averages(spark: SparkSession, folder: str) -> DataFrame:
    """List averages that are dropped because they overflow or follow a null measure."""
    inputs = Inputs(spark, folder)
    return losses.lost_averages(inputs.sheet_rows, inputs.names)


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each measure across all sheets by header type and category, with subtotals."""
    inputs = Inputs(spark, folder)
    return summaries.category_rollup(inputs.sheet_rows, inputs.names, inputs.categories)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct id and group counts per sheet and overall, to size a run cheaply."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_distinct_counts(inputs.sheet_rows, inputs.names)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the values being averaged, per measure and category."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_measure_quantiles(
        inputs.sheet_rows, inputs.names, inputs.categories
    )


def approx_heavy_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: catch-all names that cover so many rows their averages lose detail."""
    inputs = Inputs(spark, folder)
    return sketches.find_heavy_hitter_names(inputs.sheet_rows, inputs.names)


def estimate_slot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing slots in pivoted rows, also estimating populated ones to measure accuracy."""
    inputs = Inputs(spark, folder)
    return slot_gaps.impute_missing_slots(
        inputs.sheet_rows, inputs.names, inputs.categories
    )
