"""Jobs that add rows to sheets, from a staging table or from CSV lines.

Each job compares incoming rows with stored rows and commits once. This makes it idempotent: it can
be interrupted at any point and rerun without inserting duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from sheetfold.concurrency import run_concurrently
from sheetfold.operators.csv_load import parse_records, find_skipped_lines
from sheetfold.operators.merge import (
    filter_rows_to_insert,
    merge_counts,
    find_new_rows,
    classify_incoming_rows,
)
from sheetfold.operators.sheets import (
    SheetSet,
    count_rows_per_sheet,
    filter_rows_by_sheets,
)
from sheetfold.plans.inbox import regroup_all_into
from sheetfold.plans.regroup import Lookups, compare_verdicts
from sheetfold.scratch import stage, working_area
from sheetfold.sources.result_store import ResultStore
from sheetfold.sources.sheet_store import SheetStore


@dataclass(frozen=True)
class MergeReport:
    """Audit tables for a merge, stored in the same batch as the inserted rows.

    Attributes:
        counts: Per-sheet row counts: before, staged, dropped, added and after.
        repeated_ids: Ids that were staged more than once, with their row counts.
        existing_ids: Staged ids that already existed in the target sheet.
    """

    counts: DataFrame
    repeated_ids: DataFrame
    existing_ids: DataFrame


def merge_staged(store: SheetStore, staged: DataFrame) -> MergeReport:
    """Insert each staged id missing from its sheet, keeping the row with the smallest ``pk``.

    The job uses its own deduplicated copy of the staging table and deletes it after the commit.
    The staging table itself is not modified.
    """
    target = store.rows_for(staged)
    with working_area(store.spark), store.new_batch() as batch:
        classified = stage(classify_incoming_rows(target, staged, "pk", store.settings))
        non_null_ids = classified.filter(col("id").isNotNull())
        duplicates = non_null_ids.filter(col("n_rows") > 1).select(
            "pk", "sheet_id", "id", "n_rows"
        )
        existing = non_null_ids.filter("in_target").select("pk", "sheet_id", "id")
        _, *reports = run_concurrently(
            store.spark,
            lambda: store.append(batch, filter_rows_to_insert(classified), "pk"),
            lambda: batch.write("merge_counts", merge_counts(target, classified)),
            lambda: batch.write("repeated_ids", duplicates),
            lambda: batch.write("existing_ids", existing),
        )
        return MergeReport(*reports)


def bulk_load(store: SheetStore, lines: DataFrame) -> DataFrame:
    """Load CSV lines into their sheets, and return the stored table of skipped lines and reasons.

    For each id missing from a sheet, the record with the smallest ``line_id`` is inserted.
    Duplicate ids and malformed lines never fail the load.
    """
    with working_area(store.spark), store.new_batch() as batch:
        records = stage(parse_records(lines, store.settings))
        classified = stage(
            classify_incoming_rows(
                store.rows_for(records), records, "line_id", store.settings
            )
        )
        _, skipped = run_concurrently(
            store.spark,
            lambda: store.append(batch, filter_rows_to_insert(classified), "line_id"),
            lambda: batch.write(
                "skipped_lines", find_skipped_lines(records, classified, store.settings)
            ),
        )
        return skipped


def regroup_appended_sheets(
    sheet_store: SheetStore,
    result_store: ResultStore,
    inbox_ids: DataFrame,
    lookups: Lookups,
) -> int:
    """Fully revalidate and regroup the inbox sheets that merges or loads have appended rows to.

    Pending work is derived from the two stores alone: sheets are append-only, so a sheet is up to
    date if the ledger has an entry with its current row count. An interruption after a merge
    therefore loses no updates.
    """
    rows = sheet_store.rows()
    row_counts = rows.groupBy("sheet_id").agg(
        count("*").alias("n_input"), count("source_no").alias("n_appended")
    )
    appended_sheets = row_counts.filter(col("n_appended") > 0)
    pending = appended_sheets.join(
        result_store.ledger(), ["sheet_id", "n_input"], "left_anti"
    )
    return regroup_all_into(
        result_store, SheetSet(inbox_ids, rows).only(pending), lookups
    )


def dry_run_load(sheets: SheetSet, lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Report which sheets a CSV load would make invalid or valid, without committing anything."""
    settings = lookups.settings
    before = sheets.only(lines)
    records = stage(
        parse_records(filter_rows_by_sheets(lines, before.sheet_ids), settings)
    )
    rows = before.table.select(*settings.row_columns)
    new_rows = stage(find_new_rows(rows, records, "line_id", settings))
    added_counts = stage(count_rows_per_sheet(new_rows, "n_added"))
    after = SheetSet(added_counts, rows.union(new_rows.select(*settings.row_columns)))
    reasons = compare_verdicts(SheetSet(before.sheet_ids, rows), after, lookups)

    valid_before = col("reason_before").isNull()
    valid_after = col("reason_after").isNull()
    effect = (
        when(valid_before & valid_after, "still_good")
        .when(valid_before, "broken")
        .when(valid_after, "mended")
        .otherwise("still_bad")
    )
    return (
        reasons.join(added_counts, "sheet_id", "left")
        .fillna({"n_added": 0})
        .select(
            "sheet_id",
            "n_added",
            "reason_before",
            "reason_after",
            effect.alias("effect"),
        )
    )
