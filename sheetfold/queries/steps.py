"""Queries that run individual steps of the main job on all sheets, including invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators import (
    dictionary,
    groups,
    headers,
    measures,
    pivot,
    sheets,
    validation,
)
from sheetfold.queries.inputs import Inputs


def sheet_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sheet's rows, null ids, duplicate ids and headers."""
    return sheets.check_keys(Inputs(spark, folder).sheet_rows)


def bad_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List mapped rows with non-numeric or negative values, which fail their sheet's validation."""
    inputs = Inputs(spark, folder)
    return validation.bad_value_rows(inputs.sheet_rows, inputs.names)


def header_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the measures and their source columns from each sheet's header."""
    return headers.header_measures(Inputs(spark, folder).sheet_rows)


def rewritten_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Build each labelled sheet's result header, with measures left-aligned and null-padded."""
    return headers.build_result_headers(
        headers.get_labelled_layouts(Inputs(spark, folder).sheet_rows)
    )


def family_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each data row's values into the measures defined by its sheet."""
    return measures.family_sums(Inputs(spark, folder).sheet_rows)


def rekey_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add the dictionary name to each mapped data row, without aggregating."""
    inputs = Inputs(spark, folder)
    mapped_df = dictionary.map_ids_to_names(inputs.sheet_rows, inputs.names)
    return mapped_df.select("sheet_id", "id", "name", *inputs.settings.value_columns)


def mapped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmodified data rows with a dictionary match, which a run would validate."""
    inputs = Inputs(spark, folder)
    return dictionary.mapped_rows(inputs.sheet_rows, inputs.names)


def unmapped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data rows with no dictionary match, which a run would pass through unchanged."""
    inputs = Inputs(spark, folder)
    return dictionary.unmapped_rows(inputs.sheet_rows, inputs.names)


def group_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average and range of each measure per sheet and name."""
    inputs = Inputs(spark, folder)
    return groups.group_averages(inputs.sheet_rows, inputs.names)


def category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the rounded averages into typed slot arrays, which need no unpacking."""
    inputs = Inputs(spark, folder)
    return pivot.category_pivot(inputs.sheet_rows, inputs.names, inputs.categories)
