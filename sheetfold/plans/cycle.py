"""End-to-end inbox run in a single commit: validate, regroup, route, and record diagnostics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from sheetfold.operators.sheets import SheetSet, filter_rows_by_sheets
from sheetfold.operators.sieve import bloom_might_contain
from sheetfold.operators.validation import (
    ACCEPTED,
    BAD_VALUE,
    UNREADABLE,
    filter_accepted_rows,
    bad_value_rows,
    filter_rejected_rows,
)
from sheetfold.plans.inbox import read_inbox, load_lookups
from sheetfold.plans.regroup import Lookups, regroup
from sheetfold.scratch import stage, working_area
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources.batch_store import Kind
from sheetfold.sources.result_store import ResultStore

REPEATED_ID = "repeated_id"
_ACCEPTED_OUTPUTS = ["results", "processed", "warnings"]
_REJECTED_OUTPUTS = ["quarantine", "offending"]


def run_cycle(
    spark: SparkSession,
    inbox: str,
    dictionary: str,
    category_file: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> ResultStore:
    """Process every inbox sheet that no cycle has processed yet, including corrected files.

    Fails before reading any sheet if the dictionary is missing, or if the category list is
    missing or empty. If no sheets are pending, the run succeeds and leaves the store unchanged.
    """
    store = ResultStore(spark, output, settings)
    with working_area(spark):
        lookups = load_lookups(spark, dictionary, category_file, settings)
        sheets = read_inbox(spark, inbox, settings, partial(awaiting_cycle, store))
        if not sheets.sheet_ids.isEmpty():
            handle_sheets(store, sheets, lookups)
    return store


def awaiting_cycle(store: ResultStore, sheets: DataFrame) -> DataFrame:
    """Return the sheets that no cycle has accepted or rejected. Only cycles store diagnostics."""
    return store.unfinished(store.unfinished(sheets, "warnings"), "offending")


def handle_sheets(
    store: ResultStore,
    sheets: SheetSet,
    lookups: Lookups,
    kind: Kind = Kind.UPDATE,
    *,
    keep_other_route: bool = False,
) -> None:
    """Validate the sheets once, and commit their outcomes and all derived outputs in one batch.

    For an accepted sheet, store its result, an unchanged copy and its warnings. A rejected sheet is
    quarantined, and if invalid cells caused the rejection, the offending rows are stored too.
    A sheet is removed from its previous route (processed or quarantine) unless
    ``keep_other_route`` is set. A rejection never removes an earlier result.
    """
    settings, rows = lookups.settings, sheets.table
    regrouped = regroup(sheets, lookups)
    outcomes = regrouped.outcomes
    duplicate_id_sheets = outcomes.filter(~col("result_key_unique")).select("sheet_id")
    bad_value_sheets = outcomes.filter(col("reason") == BAD_VALUE).select("sheet_id")
    candidate_rows = rows.filter(bloom_might_contain(bad_value_sheets, "sheet_id"))
    invalid_rows = stage(bad_value_rows(candidate_rows, lookups.names, settings))

    if_accepted = (
        _ACCEPTED_OUTPUTS
        if keep_other_route
        else [*_ACCEPTED_OUTPUTS, *_REJECTED_OUTPUTS]
    )
    if_rejected = (
        _REJECTED_OUTPUTS if keep_other_route else [*_REJECTED_OUTPUTS, "processed"]
    )
    replaces = when(col("status") == ACCEPTED, lit(if_accepted)).otherwise(
        lit(if_rejected)
    )
    n_cells = sum(map(count, settings.value_columns)).alias("n_cells")
    store.save(
        outcomes.join(rows.groupBy("sheet_id").agg(n_cells), "sheet_id", "left")
        .fillna({"n_cells": 0})
        .withColumn("replaces", replaces),
        kind,
        lookups.categories,
        results=regrouped.results,
        processed=filter_accepted_rows(rows, outcomes),
        quarantine=filter_rejected_rows(rows, outcomes),
        offending=filter_rows_by_sheets(invalid_rows, bad_value_sheets),
        warnings=regrouped.warnings.unionByName(
            duplicate_id_sheets.withColumn("warning", lit(REPEATED_ID)),
            allowMissingColumns=True,
        ),
    )


def read_stored_rows(store: ResultStore) -> DataFrame:
    """Union the store's outputs into one DataFrame, tagged with ``store`` and ``detail``."""

    def tag_rows(name: str, rows: DataFrame, detail: Column | None = None) -> DataFrame:
        return rows.withColumns(
            {"store": lit(name), "detail": lit(detail).cast("string")}
        )

    reason = col("reason")
    warning = col("warning")
    warnings = store.warnings().withColumnRenamed("name", "id")
    outputs = [
        tag_rows("verdict", store.latest_outcomes(), coalesce(reason, "status")),
        tag_rows("result", store.results(), col("row_kind")),
        tag_rows("processed", store.processed()),
        tag_rows("quarantine", store.quarantine().filter(reason != UNREADABLE), reason),
        tag_rows("offending", store.offending()),
        tag_rows("name_warning", warnings.filter(warning != REPEATED_ID), warning),
        tag_rows("key_warning", warnings.filter(warning == REPEATED_ID)),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outputs)
    return combined.select(
        "sheet_id", "store", "detail", "id", *store.settings.value_columns
    )


def read_delivery_history(store: ResultStore) -> DataFrame:
    """Return each delivery's latest verdict and its current result and quarantine row counts."""
    key = ["sheet_id", "delivery"]
    verdict = max_by(struct("status", "reason"), "saved_in").alias("verdict")
    history = (
        store.ledger().groupBy(key).agg(verdict, F.max("n_cells").alias("n_cells"))
    )
    rows_to_count = {
        "n_result": store.with_delivery("results"),
        "n_quarantined": store.with_delivery("quarantine").filter(
            col("reason") != UNREADABLE
        ),
    }
    for name, rows in rows_to_count.items():
        history = history.join(
            rows.groupBy(key).agg(count("*").alias(name)), key, "left"
        )
    return history.select(*key, "verdict.*", "n_cells", *rows_to_count).fillna(
        0, list(rows_to_count)
    )
