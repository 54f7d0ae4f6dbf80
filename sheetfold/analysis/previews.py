"""Dry-run previews of proposed changes, computed only for the affected sheets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, when

from sheetfold.functions.cells import (
    is_decimal_comma_number,
    normalise_decimal_separator,
)
from sheetfold.functions.ids import is_header
from sheetfold.operators.dictionary import (
    find_changed_entries,
    mapped_rows,
    build_name_lookup,
)
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.pivot import HEADER, PACKED, unpack_results
from sheetfold.operators.sheets import SheetSet
from sheetfold.operators.validation import ACCEPTED
from sheetfold.plans.dictionary import find_affected_sheets
from sheetfold.plans.regroup import Lookups, Regrouped, compare_verdicts, regroup
from sheetfold.scratch import stage
from sheetfold.settings import Settings

_METRIC_KEY = ["sheet_id", "stem", "measure", "slot"]


def preview_metric_changes(
    sheets: SheetSet, lookups: Lookups, dictionary: DataFrame, additions: DataFrame
) -> DataFrame:
    """Return the published metrics that appending dictionary entries would change, add or remove.

    ``lookups`` must be built from the current dictionary. A sheet can also gain or lose all its
    metrics if the new entries make it pass or fail validation.
    """
    settings = lookups.settings
    entries_df = dictionary.select("id", "name").union(additions.select("id", "name"))
    new_names = build_name_lookup(entries_df, settings)
    changed_entries_df = stage(find_changed_entries(lookups.names, new_names))
    affected_sheets = find_affected_sheets(sheets, changed_entries_df, settings)
    # Pad with a duplicate category, whose slot stays empty, so that a single category's slot can
    # be distinguished from no slot.
    categories = (*lookups.categories, lookups.categories[0])

    def get_metrics_and_statuses(
        prefix: str, regrouped: Regrouped, other: Regrouped
    ) -> tuple[DataFrame, DataFrame]:
        changed_rows_df = _drop_unchanged_rows(
            regrouped.results, other.results, settings
        )
        metrics_df = unpack_results(changed_rows_df, categories, settings)
        return (
            metrics_df.select(*_METRIC_KEY, col("average").alias(f"{prefix}_average")),
            regrouped.outcomes.select(
                "sheet_id", col("status").alias(f"{prefix}_status")
            ),
        )

    old_run, new_run = (
        regroup(affected_sheets, replace(lookups, names=names, categories=categories))
        for names in (lookups.names, new_names)
    )
    old_metrics_df, old_status_df = get_metrics_and_statuses("old", old_run, new_run)
    new_metrics_df, new_status_df = get_metrics_and_statuses("new", new_run, old_run)
    old_average = col("old_average")
    new_average = col("new_average")
    diff_df = old_metrics_df.join(new_metrics_df, _METRIC_KEY, "full").filter(
        ~old_average.eqNullSafe(new_average)
    )
    change_type = (
        when(col("new_status") != ACCEPTED, "sheet_rejected")
        .when(col("old_status") != ACCEPTED, "sheet_accepted")
        .when(old_average.isNull(), "added")
        .when(new_average.isNull(), "removed")
        .otherwise("changed")
    )
    with_status_df = join_lookup(
        diff_df, old_status_df.join(new_status_df, "sheet_id"), ["sheet_id"]
    )
    return with_status_df.select(
        *_METRIC_KEY, old_average, new_average, change_type.alias("change")
    )


def decimal_comma_sheets(sheets: SheetSet, lookups: Lookups) -> DataFrame:
    """Find sheets with decimal commas (``12,5``) in mapped rows and revalidate after conversion."""
    settings = lookups.settings
    cells = {name: col(name) for name in settings.value_columns}
    n_comma_cells = sum(
        is_decimal_comma_number(cell).cast("int") for cell in cells.values()
    )
    counts_df = stage(
        mapped_rows(sheets.table.filter(n_comma_cells > 0), lookups.names, settings)
        .groupBy("sheet_id")
        .agg(count("*").alias("n_rows"), F.sum(n_comma_cells).alias("n_cells"))
    )

    def convert_decimal_comma(cell: Column) -> Column:
        # Unmapped rows are converted too, which is safe because their cells never affect validation.
        needs_conversion = ~is_header(settings) & is_decimal_comma_number(cell)
        return when(needs_conversion, normalise_decimal_separator(cell)).otherwise(cell)

    affected_sheets = sheets.only(counts_df)
    converted_df = affected_sheets.table.withColumns(
        {name: convert_decimal_comma(cell) for name, cell in cells.items()}
    )
    reasons_df = compare_verdicts(
        affected_sheets, replace(affected_sheets, table=converted_df), lookups
    )
    return counts_df.join(reasons_df, "sheet_id").withColumn(
        "convertible", isnull("reason_after")
    )


def _drop_unchanged_rows(
    results: DataFrame, other: DataFrame, settings: Settings
) -> DataFrame:
    """Keep the headers and the packed rows not in ``other``; only these can contain a change."""
    row_kind = col("row_kind")
    cells = array(*settings.value_columns)
    packed_df, other_packed_df = (
        df.filter(row_kind == PACKED).withColumn("cells", cells)
        for df in (results, other)
    )
    changed_df = packed_df.join(
        other_packed_df, ["sheet_id", "id", "cells"], "left_anti"
    ).drop("cells")
    return stage(results.filter(row_kind == HEADER).unionByName(changed_df))
