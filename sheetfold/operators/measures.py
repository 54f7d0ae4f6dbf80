"""Sum each row's cells into the measures defined by its sheet's layout."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    expr,
    get,
    posexplode,
    when,
)

from sheetfold.functions.cells import to_number
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.joins import join_lookup, join_salted
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def with_layout(
    rows: DataFrame,
    layouts: DataFrame,
    *extra_columns: str,
    distinct: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Inner join ``layouts``, adding ``extra_columns`` and those :func:`sum_by_measure` requires.

    Set ``distinct`` if the rows have no duplicates, to skip hot key detection. Set ``gathered`` if
    they are already partitioned by sheet, to join without reshuffling them.
    """
    n_measures = array_size("measures").alias("n_measures")
    lookup_df = layouts.select("sheet_id", "targets", n_measures, *extra_columns)
    if gathered:
        return rows.join(lookup_df, "sheet_id")
    join_fn = join_lookup if distinct else join_salted
    return join_fn(rows, lookup_df, ["sheet_id"])


def sum_by_measure(rows: DataFrame, **figures: Sequence[Column]) -> DataFrame:
    """Sum per-column values by measure, for rows returned by :func:`with_layout`.

    Each keyword is an output column prefix: ``v`` adds ``v1``, ``v2``, ... A sum is null if any of
    its terms is null or if its index is beyond the sheet's last measure.
    """
    indexes = range(max(map(len, figures.values())))
    sums = {}
    # Simple non-nullable columns keep the generated code small enough to compile.
    temp_columns = {
        f"_target{i}": expr(f"zeroifnull(get(targets, {i}))") for i in indexes
    }
    for prefix, columns in figures.items():
        for i, column in enumerate(columns):
            temp_columns[f"_{prefix}{i}"] = column
            # Measures are numbered by first occurrence, so no earlier column can map to this one.
            terms = (
                f"if(_target{j} = {i + 1}, _{prefix}{j}, 0)"
                for j in range(i, len(columns))
            )
            sums[f"{prefix}{i + 1}"] = expr(
                f"if(n_measures > {i}, {' + '.join(terms)}, NULL)"
            )
    return rows.withColumns(temp_columns).withColumns(sums).drop(*temp_columns)


def with_measure_values(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the measure values ``v1``, ``v2``, ... to rows returned by :func:`with_layout`.

    Each value is the sum of its measure's cells, or null if any of them is null or invalid.
    """
    return sum_by_measure(
        rows, v=[to_number(col(name)) for name in settings.value_columns]
    )


def cast_cells_to_numbers(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cast each cell to a number, or null if it is invalid, and add ``has_bad_cell``."""
    cells = {name: col(name) for name in settings.value_columns}
    n_non_null = reduce(
        operator.add, (cell.isNotNull().cast("int") for cell in cells.values())
    )
    numeric_cells = {name: to_number(cell) for name, cell in cells.items()}
    # Invalid cells become null, so they lower the non-null count after the cast.
    parsed_df = rows.withColumns({"_n_cells": n_non_null, **numeric_cells})
    return parsed_df.withColumn("has_bad_cell", n_non_null < col("_n_cells")).drop(
        "_n_cells"
    )


def family_sums(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute the measure values for every data row of every labelled sheet."""
    labelled_df = with_layout(
        filter_data_rows(rows, settings), get_labelled_layouts(rows, settings)
    )
    return with_measure_values(labelled_df, settings).select(
        "sheet_id", "id", *settings.measure_columns
    )


def mask_values(
    df: DataFrame,
    condition: Callable[[Column], Column],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set measure values that fail ``condition`` to null so that aggregates ignore them."""
    values = {name: col(name) for name in settings.measure_columns}
    return df.withColumns({name: when(condition(v), v) for name, v in values.items()})


def map_measures(
    func: Callable[[str], Column], settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Apply ``func`` to ``v1``, ``v2``, ... and return the results as an array column.

    Aggregating all measures in wide format before calling :func:`unpivot_measures` hashes and
    shuffles each grouping key once instead of once per measure.
    """
    return array(*map(func, settings.measure_columns))


def measure_totals(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Return the ``total`` and ``n_values`` array aggregates, which unlike means are additive."""
    return [
        map_measures(F.sum, settings).alias("total"),
        map_measures(count, settings).alias("n_values"),
    ]


def unpivot_measures(
    df: DataFrame, layouts: DataFrame, *array_columns: str
) -> DataFrame:
    """Explode each row into one row per ``measure`` of its sheet, with the matching array elements."""
    labelled_df = join_lookup(
        df, layouts.select("sheet_id", "header_id", "measures"), ["sheet_id"]
    )
    return explode_measures(labelled_df, *array_columns)


def explode_measures(labelled_df: DataFrame, *array_columns: str) -> DataFrame:
    """Unpivot like :func:`unpivot_measures`, for rows that already have a ``measures`` column."""
    exploded_df = labelled_df.select(
        "*", posexplode("measures").alias("measure_index", "measure")
    )
    return exploded_df.withColumns(
        {name: get(name, col("measure_index")) for name in array_columns}
    )
