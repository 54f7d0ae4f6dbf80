"""Resolve each sheet's header row into its output measures.

Column labels vary by sheet. Each layout is stored as data, one row per sheet, so a single query
plan can process any number of sheets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from sheetfold.functions.cells import is_measure_family, label_to_measure
from sheetfold.operators.sheets import filter_header_rows
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def build_layouts(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the layout of each sheet that has exactly one header row.

    Columns:
        sheet_id, header_id: The sheet id and the original id of its header row.
        labels: The header cell values.
        measures: The distinct measures the labels map to, in order of first occurrence.
        targets: The 1-based measure index of each column, or 0 if the column has no label.
        has_repeated_label: Whether any label outside a measure family is duplicated.
    """
    labels = array(*settings.value_columns).alias("labels")
    header = struct(col("id").alias("header_id"), labels)
    single_header_df = (
        filter_header_rows(rows, settings)
        .groupBy("sheet_id")
        .agg(count("*").alias("n_headers"), F.min(header).alias("header"))
        .filter(col("n_headers") == 1)
        .select("sheet_id", "header.*")
    )
    column_measures = transform(
        "labels", lambda label: label_to_measure(label, settings)
    )
    measures = array_distinct(array_compact(column_measures))
    non_family_measures = F.filter(
        array_compact(column_measures),
        lambda measure: ~is_measure_family(measure, settings),
    )

    def get_measure_position(measure: Column) -> Column:
        return coalesce(array_position(measures, measure), lit(0))

    return single_header_df.withColumns(
        {
            "measures": measures,
            "targets": transform(column_measures, get_measure_position).cast(
                "array<short>"
            ),
            "has_repeated_label": size(non_family_measures)
            > size(array_distinct(non_family_measures)),
        }
    )


def get_labelled_layouts(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return layouts with at least one measure, staged so joins get accurate size statistics."""
    return stage(build_layouts(rows, settings).filter(size("measures") > 0))


def header_measures(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per sheet and measure, with the 1-based positions of its source columns."""
    measures_df = build_layouts(rows, settings).select(
        "sheet_id", "targets", posexplode("measures").alias("index", "measure")
    )
    measure_no = col("index") + 1
    column_numbers = sequence(lit(1), size("targets"))
    source_columns = F.filter(
        column_numbers, lambda number: element_at("targets", number) == measure_no
    )
    return measures_df.select(
        "sheet_id",
        measure_no.alias("measure_no"),
        "measure",
        is_measure_family(col("measure"), settings).alias("is_family"),
        source_columns.alias("source_columns"),
    )


def array_to_cells(
    array_col: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> list[Column]:
    """Expand an array into the value columns, padding on the right with nulls."""
    return [
        get(array_col, index).alias(name)
        for index, name in enumerate(settings.value_columns)
    ]


def build_result_headers(
    layouts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each sheet's output header row from its original header id and measure labels."""
    cells = array_to_cells("measures", settings)
    return layouts.select("sheet_id", col("header_id").alias("id"), *cells)


def build_source_headers(
    layouts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct each sheet's original header row."""
    return build_result_headers(layouts.withColumn("measures", col("labels")), settings)
