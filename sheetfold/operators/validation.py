"""Validate sheets, accept or reject each as a whole, and route their rows accordingly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    lit,
    size,
    transform,
    when,
)

from sheetfold.functions.cells import has_invalid_cell, has_minus, is_bad
from sheetfold.operators.dictionary import mapped_rows
from sheetfold.operators.headers import build_layouts
from sheetfold.operators.joins import join_salted
from sheetfold.operators.sheets import (
    SheetSet,
    check_keys,
    get_sheet_key_columns,
    filter_rows_by_sheets,
)
from sheetfold.operators.sieve import bloom_might_contain
from sheetfold.operators.sizes import SizeClass, split_by_size, union_all
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

ACCEPTED, REJECTED = "accepted", "rejected"
UNREADABLE = "unreadable"
BAD_VALUE = "bad_value"
KEY_COLLISION = "key_collision"


def inspect_sheets(
    sheets: SheetSet,
    settings: Settings = DEFAULT_SETTINGS,
    size_classes: Sequence[SizeClass] = (),
) -> DataFrame:
    """Return one row per sheet with its key checks and layout, which do not need the dictionary.

    Unlisted sheets in the table are dropped only after aggregation to one row each. With too many
    sheets to broadcast, filtering their rows first would need a shuffle as large as the check
    itself. Jobs that process part of a table filter it beforehand with ``SheetSet.only``. Pass the
    table's ``size_classes`` if they have already been computed.
    """
    sheet_keys = sheets.sheet_ids.select(*get_sheet_key_columns(sheets.sheet_ids))
    key_checks = union_all(
        check_keys(size_class.gather(), settings)
        for size_class in size_classes or split_by_size(sheets.table)
    )
    checked_df = sheet_keys.join(key_checks, "sheet_id", "left")
    return checked_df.join(build_layouts(sheets.table, settings), "sheet_id", "left")


def with_verdict(check_results: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and ``n_input`` to the per-sheet check results.

    The input is the output of :func:`inspect_sheets` plus ``has_bad_cell``, ``has_overflow`` and
    ``has_collision``, which can only be detected while the sheet is regrouped.
    """
    rules_by_priority = {
        UNREADABLE: col("n_rows").isNull(),
        "null_key": col("n_null_ids") > 0,
        "duplicate_key": col("n_repeated_ids") > 0,
        "multiple_headers": col("n_headers") > 1,
        BAD_VALUE: col("has_bad_cell"),
        "missing_header": col("n_headers") == 0,
        "empty_header": size("measures") == 0,
        "duplicate_label": col("has_repeated_label"),
        "overflow": col("has_overflow"),
        KEY_COLLISION: col("has_collision"),
    }
    reason = coalesce(
        *(
            when(condition, reason_code)
            for reason_code, condition in rules_by_priority.items()
        )
    )
    return check_results.withColumns(
        {
            "status": when(reason.isNull(), ACCEPTED).otherwise(REJECTED),
            "reason": reason,
            "n_input": coalesce("n_rows", lit(0)),
        }
    )


def bad_value_rows(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mapped data rows with an invalid cell, adding ``bad_columns`` and ``has_minus``."""
    cells = array(*settings.value_columns)
    invalid_positions = transform(
        cells, lambda cell, index: when(is_bad(cell), index + 1)
    )
    # Stage first: the lookup reads its input several times and would reparse every cell each time.
    invalid_df = stage(rows.filter(has_invalid_cell(settings)))
    return mapped_rows(invalid_df, names, settings).select(
        *settings.row_columns,
        array_compact(invalid_positions).alias("bad_columns"),
        exists(array_compact(cells), has_minus).alias("has_minus"),
    )


def filter_accepted_rows(rows: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the rows of accepted sheets."""
    return filter_rows_by_sheets(
        rows, validation_results.filter(col("status") == ACCEPTED)
    )


def filter_rejected_rows(rows: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return rejected sheets' rows with their ``reason``, plus a placeholder per unreadable sheet."""
    rejected_sheets = validation_results.filter(col("status") == REJECTED).select(
        "sheet_id", "reason"
    )
    placeholder_rows = rejected_sheets.filter(col("reason") == UNREADABLE)
    candidate_rows = rows.filter(
        bloom_might_contain(rejected_sheets.select("sheet_id"), "sheet_id")
    )
    rejected_rows = join_salted(candidate_rows, rejected_sheets, ["sheet_id"])
    return rejected_rows.unionByName(placeholder_rows, allowMissingColumns=True)
