"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sheetfold.errors import MissingColumnError
from sheetfold.settings import Settings


def string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


DICTIONARY = string_schema(["id", "name"])
DICTIONARY_ADDITIONS = string_schema(["id", "name"]).add("entry_no", LongType())
CATEGORY_LINES = string_schema(["category"]).add("line_no", LongType())
INBOX_FILES = (
    string_schema(["sheet_id"])
    .add("is_file", BooleanType())
    .add("arrived_at", TimestampType())
)
LOAD_LINES = (
    string_schema(["load_file", "sheet_id", "line_text"])
    .add("line_id", LongType())
    .add("line_no", LongType())
)


def sheet_rows(settings: Settings) -> StructType:
    """Return the schema for a table holding the rows of multiple sheets."""
    return string_schema(settings.row_columns)


def resent_rows(settings: Settings) -> StructType:
    """Return the schema for fully redelivered sheets, numbered by ``delivery``."""
    return sheet_rows(settings).add("delivery", IntegerType())


def staged_rows(settings: Settings) -> StructType:
    """Return the schema for rows awaiting a merge into sheets, with ``pk`` in arrival order."""
    return sheet_rows(settings).add("pk", LongType()).add("staged_at", TimestampType())


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the schema's columns, raising ``MissingColumnError`` if any are missing."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )
    return df.to(schema)
