"""Jobs that regroup, route and report on the sheets in an inbox."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sheetfold import filesystem
from sheetfold.errors import StoreError
from sheetfold.operators.ordering import with_row_number
from sheetfold.operators.sheets import SheetSet, select_sheet, count_rows_per_sheet
from sheetfold.operators.validation import (
    ACCEPTED,
    filter_accepted_rows,
    filter_rejected_rows,
)
from sheetfold.plans.regroup import Lookups, judge, regroup
from sheetfold.scratch import stage, working_area
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources.categories import read_category_file
from sheetfold.sources.result_store import ResultStore
from sheetfold.sources.sheet_files import list_sheet_files, read_listed_files
from sheetfold.sources.tables import Tables, read_dictionary, read_table

log = logging.getLogger(__name__)

# Initial batch size of a search, and the factor by which its range grows on each iteration.
_SEARCH_STEP = 32


def run_inbox(
    spark: SparkSession,
    inbox: str,
    dictionary: str,
    category_file: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    resume: bool = False,
    max_sheets: int | None = None,
) -> ResultStore:
    """Run the main job: read the inputs, regroup the sheets and store the results.

    Fails before reading any sheet if the dictionary is missing, or if the category list is
    missing or empty. See :func:`read_inbox` for ``inbox`` and :func:`regroup_into` for the options.
    """
    store = ResultStore(spark, output, settings)
    with working_area(spark):
        lookups = load_lookups(spark, dictionary, category_file, settings)
        process_all = not resume and max_sheets is None
        choose = (
            None
            if process_all
            else partial(_select_pending_sheets, store, resume, max_sheets)
        )
        regroup_all_into(store, read_inbox(spark, inbox, settings, choose), lookups)
    return store


def load_lookups(
    spark: SparkSession,
    dictionary: str,
    category_file: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Lookups:
    """Read the dictionary table and the category file, failing if either is unusable."""
    entries = read_dictionary(spark, dictionary)
    return Lookups.of(entries, read_category_file(spark, category_file), settings)


def read_inbox(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> SheetSet:
    """Read sheets from a folder's ``inbox_files`` and ``sheet_rows`` tables, or else its files.

    ``choose`` filters the listing to the sheets to read. Other files are not opened, and
    a table's rows are copied only if some of its sheets are filtered out.
    """
    if _has_inbox_tables(spark, folder):
        sheets = Tables(spark, folder, settings).inbox
        if choose is None:
            return sheets
        selected = stage(choose(sheets.sheet_ids))
        all_selected = sheets.sheet_ids.join(
            selected, "sheet_id", "left_anti"
        ).isEmpty()
        return sheets if all_selected else sheets.only(selected)
    files = list_sheet_files(spark, folder, settings)
    return read_listed_files(choose(files) if choose else files, folder, settings)


def read_sheet(
    spark: SparkSession,
    folder: str,
    sheet_id: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> SheetSet:
    """Read one sheet without listing or reading the others. A missing sheet has no rows."""
    if _has_inbox_tables(spark, folder):
        return select_sheet(Tables(spark, folder, settings).sheet_rows, sheet_id)
    sheets = read_listed_files(
        list_sheet_files(spark, folder, settings, sheet_id), folder, settings
    )
    return (
        select_sheet(sheets.table, sheet_id) if sheets.sheet_ids.isEmpty() else sheets
    )


def regroup_into(
    store: ResultStore,
    sheets: SheetSet,
    lookups: Lookups,
    *,
    resume: bool = False,
    max_sheets: int | None = None,
) -> int:
    """Regroup sheets, commit their results and outcomes together, and return the number processed.

    If no sheets are pending, the job succeeds and leaves the store unchanged.

    Args:
        resume: Skip sheets that the store has already rejected or has a result for, unless their
            file has changed since.
        max_sheets: Maximum number of sheets to process, in name order. Combine with ``resume`` to
            process a large inbox in batches, so that an interruption loses at most one batch.
    """
    with working_area(store.spark):
        pending = _select_pending_sheets(store, resume, max_sheets, sheets.sheet_ids)
        return regroup_all_into(store, sheets.only(pending), lookups)


def regroup_all_into(store: ResultStore, sheets: SheetSet, lookups: Lookups) -> int:
    """Like :func:`regroup_into`, but process every sheet in the set.

    The underlying table should contain few sheets outside the set.
    """
    n_sheets = sheets.sheet_ids.count()
    log.info("%d sheets to regroup into %s", n_sheets, store.location)
    if n_sheets:
        with working_area(store.spark):
            regrouped = regroup(sheets, lookups)
            store.save(
                regrouped.outcomes,
                categories=lookups.categories,
                results=regrouped.results,
            )
    return n_sheets


def regroup_sheet(store: ResultStore, sheet: SheetSet, lookups: Lookups) -> str | None:
    """Regroup a single sheet of any size, and return the rejection reason, if any."""
    with working_area(store.spark):
        regrouped = regroup(sheet, lookups)
        store.save(
            regrouped.outcomes, categories=lookups.categories, results=regrouped.results
        )
        outcome = regrouped.outcomes.first()
    if outcome.reason:
        log.warning("%s was rejected: %s", outcome.sheet_id, outcome.reason)
    return outcome.reason


def route_sheets(store: ResultStore, sheets: SheetSet, lookups: Lookups) -> None:
    """Validate each sheet and write it unchanged to the processed or the quarantine output."""
    with working_area(store.spark):
        verdicts = stage(judge(sheets, lookups))
        store.save(
            verdicts,
            processed=filter_accepted_rows(sheets.table, verdicts),
            quarantine=filter_rejected_rows(sheets.table, verdicts),
        )


def find_first_accepted(sheets: SheetSet, lookups: Lookups) -> str | None:
    """Return the id of the first accepted sheet in name order, if any.

    Sheets are validated in exponentially growing batches, stopping at the first batch with a match.
    """
    numbered = with_row_number(sheets.sheet_ids, "turn", "sheet_id")
    n_sheets, n_validated = numbered.count(), 0
    while n_validated < n_sheets:
        batch_end = max(n_validated, 1) * _SEARCH_STEP
        batch = sheets.only(
            numbered.filter(col("turn").between(n_validated + 1, batch_end))
        )
        accepted = judge(batch, lookups).filter(col("status") == ACCEPTED)
        (sheet_id,) = accepted.agg(F.min("sheet_id")).first()
        if sheet_id is not None:
            return sheet_id
        n_validated = batch_end
    return None


def write_run_report(outcomes: DataFrame, location: str) -> DataFrame:
    """Write one run's outcomes as a new table, numbered and sorted by sheet name, and return it."""
    if filesystem.exists(outcomes.sparkSession, location):
        raise StoreError(f"{location} exists already")
    report = with_row_number(outcomes, "run_order", "sheet_id").select(
        "sheet_id",
        "run_order",
        "status",
        "reason",
        "n_input",
        "n_result",
        "result_key_unique",
    )
    report.orderBy("run_order").write.parquet(location)
    return read_table(outcomes.sparkSession, location, report.schema).orderBy(
        "run_order"
    )


def audit_store(store: ResultStore) -> DataFrame:
    """Return each sheet's latest outcome, the batch that recorded it, and its result row count."""
    finished_in = col("saved_in").alias("finished_in")
    latest = store.latest_outcomes().select("sheet_id", finished_in, "status", "reason")
    row_counts = count_rows_per_sheet(store.results(), "n_stored")
    return latest.join(row_counts, "sheet_id", "left").fillna({"n_stored": 0})


def _has_inbox_tables(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, Tables(spark, folder).location("inbox_files"))


def _select_pending_sheets(
    store: ResultStore, resume: bool, max_sheets: int | None, sheets: DataFrame
) -> DataFrame:
    if resume:
        sheets = store.unfinished(sheets)
    if max_sheets is None:
        return sheets
    return (
        with_row_number(sheets, "turn", "sheet_id")
        .filter(col("turn") <= max_sheets)
        .drop("turn")
    )
