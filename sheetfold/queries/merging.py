"""Queries that merge staged rows and CSV lines into the sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators import csv_load, merge
from sheetfold.plans import merging
from sheetfold.queries.inputs import Inputs
from sheetfold.scratch import stage


def merge_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged rows into a stored copy of the sheets (insert-only) and return all rows."""
    inputs = Inputs(spark, folder)
    store = inputs.new_sheet_store()
    merging.merge_staged(store, inputs.staged_rows)
    return store.rows().withColumnRenamed("source_no", "pk")


def merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sheet's staged rows by merge outcome: null, duplicate, existing or added."""
    inputs = Inputs(spark, folder)
    classified_df = merge.classify_incoming_rows(
        inputs.sheet_rows, inputs.staged_rows, "pk"
    )
    return merge.merge_counts(inputs.sheet_rows, classified_df)


def merge_then_regroup(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged rows, then validate and regroup the inbox sheets that gained rows."""
    inputs = Inputs(spark, folder)
    sheet_store = inputs.new_sheet_store()
    result_store = inputs.new_result_store()
    merging.merge_staged(sheet_store, inputs.staged_rows)
    merging.regroup_appended_sheets(
        sheet_store, result_store, inputs.inbox.sheet_ids, inputs.lookups
    )
    return result_store.results()


def staged_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged rows, keeping the earliest row for each id."""
    return merge.deduplicate_by_id(Inputs(spark, folder).staged_rows, "pk")


def staged_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List each sheet's duplicate staged ids and whether their rows conflict."""
    return merge.repeated_ids(Inputs(spark, folder).staged_rows)


def staged_existing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List staged ids that already exist in their sheet, flagging changes a merge would ignore."""
    inputs = Inputs(spark, folder)
    return merge.existing_ids(inputs.sheet_rows, inputs.staged_rows)


def parse_load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV lines into sheet rows, padding short records and flagging malformed ones."""
    return csv_load.parse_records(Inputs(spark, folder).load_lines).drop(
        "load_file", "line_no"
    )


def bulk_load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV lines into a stored copy of the sheets and return the inserted rows."""
    inputs = Inputs(spark, folder)
    store = inputs.new_sheet_store()
    merging.bulk_load(store, inputs.load_lines)
    return store.appended_rows("line_id")


def bulk_load_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the lines that a CSV load skips, with the reason for each."""
    inputs = Inputs(spark, folder)
    records_df = stage(csv_load.parse_records(inputs.load_lines))
    return csv_load.find_skipped_lines(
        records_df,
        merge.classify_incoming_rows(inputs.sheet_rows, records_df, "line_id"),
    )


def load_then_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the CSV load to show which inbox sheets would become invalid or valid."""
    inputs = Inputs(spark, folder)
    return merging.dry_run_load(inputs.inbox, inputs.load_lines, inputs.lookups)
