"""Select sheets, filter their header and data rows, and validate their keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    split,
    when,
)

from sheetfold.functions.ids import normalise_case, is_header
from sheetfold.operators.joins import join_salted
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

FIRST_DELIVERY = 1
# Sentinel version for unreadable files. It never matches a real version, so the file stays pending.
UNREAD_VERSION = "unread"


@dataclass(frozen=True)
class SheetSet:
    """The set of sheets a job processes.

    Attributes:
        sheet_ids: One ``sheet_id`` per sheet. Stored separately from the rows because an unreadable
            sheet has no rows but must still be reported. Sheets loaded from files also have their
            file's ``version``.
        table: A table containing the sheets' rows. Rows from other sheets are ignored, but only
            after aggregation; use :meth:`only` to filter a large table to a subset up front.
    """

    sheet_ids: DataFrame
    table: DataFrame

    def rows(self) -> DataFrame:
        """Return only the rows that belong to these sheets."""
        return filter_rows_by_sheets(self.table, self.sheet_ids)

    def only(self, selected_sheets: DataFrame) -> SheetSet:
        """Return the subset whose ``sheet_id`` is in ``selected_sheets``, with only its rows.

        The rows are filtered in a single pass and staged, so downstream cost scales with the subset.
        """
        selected_ids = selected_sheets.select("sheet_id").distinct()
        sheet_ids = stage(self.sheet_ids.join(selected_ids, "sheet_id", "left_semi"))
        return SheetSet(sheet_ids, stage(filter_rows_by_sheets(self.table, sheet_ids)))


def select_sheet(table: DataFrame, sheet_id: str) -> SheetSet:
    """Select a single sheet from a table, using a filter that is pushed down to the scan."""
    sheet_ids = table.sparkSession.range(1, numPartitions=1).select(
        lit(sheet_id).alias("sheet_id")
    )
    return SheetSet(sheet_ids, table.filter(col("sheet_id") == sheet_id))


def get_sheet_key_columns(sheets: DataFrame) -> list[str]:
    """Return the columns that identify a sheet: ``sheet_id`` and, if present, ``version``."""
    return [name for name in ("sheet_id", "version") if name in sheets.columns]


def filter_rows_by_sheets(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the rows that belong to ``sheets``, which must have one row per sheet."""
    return join_salted(rows, sheets.select("sheet_id"), ["sheet_id"], "left_semi")


def filter_header_rows(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows whose id is a header id."""
    return rows.filter(is_header(settings))


def filter_data_rows(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows whose id is neither null nor a header id."""
    return rows.filter(~is_header(settings))


def count_rows_per_sheet(rows: DataFrame, column_name: str = "n_rows") -> DataFrame:
    """Count the rows in each non-empty sheet."""
    return rows.groupBy("sheet_id").agg(count("*").alias(column_name))


def find_largest_sheet(rows: DataFrame) -> str | None:
    """Return the id of the sheet with the most rows, breaking ties by id, or None for empty input."""
    largest = count_rows_per_sheet(rows).orderBy(desc("n_rows"), "sheet_id").first()
    return largest.sheet_id if largest else None


def check_keys(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count key violations (null and duplicate ids) and header rows per sheet."""
    id_counts = rows.groupBy(
        normalise_case("id", settings).alias("id"), "sheet_id"
    ).count()
    n_rows = col("count")
    is_null = col("id").isNull()
    is_duplicate = ~is_null & (n_rows > 1)
    sheet_counts = id_counts.groupBy("sheet_id").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(when(is_null, n_rows).otherwise(0)).alias("n_null_ids"),
        count_if(is_duplicate).alias("n_repeated_ids"),
        F.sum(when(is_duplicate, n_rows - 1).otherwise(0)).alias("n_surplus_rows"),
        F.sum(when(is_header(settings), n_rows).otherwise(0)).alias("n_headers"),
    )
    return sheet_counts.withColumn(
        "key_ok", col("n_null_ids") + col("n_repeated_ids") == 0
    )


def encode_version_in_sheet_id(df: DataFrame, version_column: str) -> DataFrame:
    """Prefix ``sheet_id`` with the integer ``version_column`` and drop that column.

    This lets one job process several versions of a sheet as separate sheets.
    """
    versioned_id = concat_ws("/", col(version_column).cast("string"), "sheet_id")
    return df.withColumn("sheet_id", versioned_id).drop(version_column)


def union_versions(*versions: DataFrame) -> DataFrame:
    """Union versions of a table, numbered from 0, and apply :func:`encode_version_in_sheet_id`."""
    versioned_dfs = (df.withColumn("_version", lit(n)) for n, df in enumerate(versions))
    return encode_version_in_sheet_id(
        reduce(DataFrame.unionByName, versioned_dfs), "_version"
    )


def decode_version_from_sheet_id(df: DataFrame, version_column: str) -> DataFrame:
    """Reverse :func:`encode_version_in_sheet_id`."""
    parts = split("sheet_id", "/", 2)
    return df.withColumns({version_column: parts[0].cast("int"), "sheet_id": parts[1]})
