"""Queries that run the main regrouping job and its variants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetfold.analysis import losses, summaries
from sheetfold.concurrency import run_concurrently
from sheetfold.operators import pivot
from sheetfold.operators.sheets import find_largest_sheet, select_sheet
from sheetfold.plans import cycle, deliveries, dictionary, inbox
from sheetfold.plans.regroup import judge, regroup
from sheetfold.plans.repack import repack
from sheetfold.queries.inputs import Inputs
from sheetfold.scratch import new_location
from sheetfold.settings import Family, Settings
from sheetfold.sources.batch_store import BatchStore
from sheetfold.sources.csv_export import CsvExport
from sheetfold.sources.result_store import ResultStore

# Aggregates the same sheets into coarser families, without the default result format's limits.
AGGRESSION_SETTINGS = Settings(
    families=(Family("AGGRESSIVE", ("RAI", "BET")), Family("PASSIVE", ("CAL", "CHE"))),
    slot_separator="|",
    case_sensitive=True,
    hide_after_null=False,
    max_average=2**31 - 1,
    copy_old_header=False,
)
# Placeholder suffixes that editors assign to names that have no category yet.
HOLDING_CATEGORIES = ("misc", "tbd")


def regroup_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and regroup every inbox sheet, and store one result per accepted sheet."""
    return _run_inbox(Inputs(spark, folder)).results()


def run_inbox_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, regroup and route the inbox in one run, and return all stored rows."""
    return cycle.read_stored_rows(_run_inbox(Inputs(spark, folder), cycle.run_cycle))


def repack_for_new_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Repack stored results for a cleaned, sorted category list that includes the placeholders."""
    inputs = Inputs(spark, folder)
    target_store = inputs.new_result_store()
    repack(
        _run_inbox(inputs),
        target_store,
        sorted({*inputs.categories, *HOLDING_CATEGORIES} - {""}),
    )
    return target_store.results()


def regroup_custom_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job with aggressive/passive families, case sensitivity and no masking."""
    return _run_inbox(Inputs(spark, folder, AGGRESSION_SETTINGS)).results()


def regroup_one_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Regroup only the largest sheet and return a result with the same columns as the sheet."""
    inputs = Inputs(spark, folder)
    store = inputs.new_result_store()
    sheet_id, lookups = run_concurrently(
        spark,
        lambda: find_largest_sheet(inputs.sheet_rows) or "",
        lambda: inputs.lookups,
    )
    inbox.regroup_sheet(store, select_sheet(inputs.sheet_rows, sheet_id), lookups)
    return store.result_of(sheet_id)


def regroup_resent_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Process the inbox, then replace the results of redelivered sheets."""
    inputs = Inputs(spark, folder)
    store = _run_inbox(inputs)
    deliveries.apply_deliveries(store, inputs.resent_rows, inputs.lookups)
    return store.with_delivery("results")


def refresh_after_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the dictionary and regroup only the sheets whose mapping has changed."""
    inputs = Inputs(spark, folder)
    result_store = inputs.new_result_store()
    dictionary.extend_and_refresh(
        BatchStore(spark, new_location(spark, "dictionary")),
        inputs.dictionary,
        inputs.dictionary_additions,
        result_store,
        inputs.inbox,
        inputs.categories,
    )
    return result_store.results()


def regroup_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all accepted sheets into one packed table, aligning measures by label."""
    inputs = Inputs(spark, folder)
    return summaries.aggregate_across_sheets(inputs.inbox, inputs.lookups)


def sheet_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inbox sheet's validation status and the first check it fails, if any."""
    inputs = Inputs(spark, folder)
    return judge(inputs.inbox, inputs.lookups).select("sheet_id", "status", "reason")


def inbox_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sheet's status, row counts and whether its result has a key, sorted by name."""
    ledger_df = _run_inbox(Inputs(spark, folder)).ledger()
    return inbox.write_run_report(ledger_df, new_location(spark, "report"))


def quarantine_bad_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Route entire inbox sheets to processed or quarantine, and return the quarantine table."""
    inputs = Inputs(spark, folder)
    store = inputs.new_result_store()
    inbox.route_sheets(store, inputs.inbox, inputs.lookups)
    return store.quarantine()


def result_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the duplicate ids within each result and the row kinds that collide."""
    inputs = Inputs(spark, folder)
    return losses.result_duplicate_ids(regroup(inputs.inbox, inputs.lookups).results)


def unpack_results(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the stored results to one value per sheet, stem, measure and category."""
    inputs = Inputs(spark, folder)
    return pivot.unpack_results(_run_inbox(inputs).results(), inputs.categories)


def export_packed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each sheet's new header and packed rows as quoted CSV, and read them back."""
    inputs = Inputs(spark, folder)
    results_df = regroup(inputs.inbox, inputs.lookups).results
    export = CsvExport(spark, new_location(spark, "export"))
    export.replace(results_df.filter(col("row_kind") != pivot.COPIED))
    return export.rows()


def _run_inbox(
    inputs: Inputs, job: Callable[..., ResultStore] = inbox.run_inbox
) -> ResultStore:
    return job(
        inputs.spark,
        inputs.folder,
        inputs.location("id_dictionary"),
        inputs.category_file,
        new_location(inputs.spark, "results"),
        inputs.settings,
    )
