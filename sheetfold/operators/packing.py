"""Compact binary encoding of a row's cells, used to reduce shuffle size."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    replace,
    split,
    unhex,
    when,
)

from sheetfold.settings import Settings

# Hex digits that encode a decimal point and the start of a cell.
_POINT, _NEXT_CELL = "A", "B"
# Shorter rows are padded to this many bytes, since fixed-width rows compress better.
_MIN_BYTES = 16


def pack_cells(rows: DataFrame, settings: Settings) -> DataFrame:
    """Encode the cells as one binary ``row`` column, using four bits per digit or decimal point.

    If any cell is an empty string or contains another character, all of the row's cells are stored
    unencoded in ``odd_cells`` instead.
    """
    cells = [col(name) for name in settings.value_columns]
    fallback_conditions = [
        concat_ws("", *cells).rlike("[^0-9.]"),
        *(cell == "" for cell in cells),
    ]
    # Start with a delimiter so that the leading zero padding does not become part of the first cell.
    text = concat_ws(_NEXT_CELL, lit(""), *(coalesce(cell, lit("")) for cell in cells))
    packed = unhex(replace(text, lit("."), lit(_POINT)))
    width = greatest(length("row"), lit(_MIN_BYTES))
    return (
        rows.withColumn(
            "odd_cells", when(reduce(operator.or_, fallback_conditions), array(*cells))
        )
        .withColumn("row", when(col("odd_cells").isNull(), packed))
        .withColumn("row", lpad("row", width, lit(b"\0")))
        .drop(*settings.value_columns)
    )


def unpack_cells(packed_df: DataFrame, settings: Settings) -> DataFrame:
    """Decode the output of :func:`pack_cells` back into the value columns."""
    text = replace(F.hex("row"), lit(_POINT), lit("."))
    cells = {
        name: coalesce(nullif(get("row", index + 1), lit("")), get("odd_cells", index))
        for index, name in enumerate(settings.value_columns)
    }
    split_df = packed_df.withColumn("row", split(text, _NEXT_CELL))
    return split_df.withColumns(cells).drop("row", "odd_cells")
