"""Jobs that check, repair and extend the id dictionary."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when

from sheetfold.errors import StoreError
from sheetfold.functions.ids import normalise_case, id_key
from sheetfold.operators.dictionary import (
    to_lookup,
    find_changed_entries,
    has_primary_key,
    mapped_rows,
    build_name_lookup,
    repair_dictionary,
)
from sheetfold.operators.sheets import SheetSet
from sheetfold.operators.sieve import bloom_might_contain
from sheetfold.plans.inbox import regroup_all_into
from sheetfold.plans.regroup import Lookups
from sheetfold.scratch import stage, working_area
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources.batch_store import Batch, BatchStore, Kind
from sheetfold.sources.categories import read_category_file
from sheetfold.sources.result_store import ResultStore
from sheetfold.sources.tables import read_dictionary

log = logging.getLogger(__name__)


def run_preflight_checks(
    spark: SparkSession,
    dictionary: str,
    category_file: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a one-row report on whether the dictionary needs repair and a run can start.

    Raises:
        MissingDictionaryError: The dictionary does not exist.
        CategoryListError: The category file does not exist.
    """
    entries = read_dictionary(spark, dictionary)
    categories = read_category_file(spark, category_file)

    is_too_long = length("name") > settings.max_name_length
    counts_by_id = entries.groupBy(id_key(settings)).agg(
        count("*").alias("n"), count_if(is_too_long).alias("n_long")
    )
    has_id = col("id_key").isNotNull()
    n_duplicate_ids = count_if(has_id & (col("n") > 1))
    return counts_by_id.agg(
        F.sum("n").alias("n_entries"),
        F.sum(when(~has_id, col("n"))).alias("n_null_ids"),
        count("id_key").alias("n_ids"),
        n_duplicate_ids.alias("n_repeated_ids"),
        (n_duplicate_ids > 0).alias("needs_repair"),
        F.sum("n_long").alias("n_long_names"),
        lit(len(categories)).cast("long").alias("n_slots"),
        lit(len(set(categories))).cast("long").alias("n_categories"),
        lit(bool(categories)).alias("can_run"),
    ).fillna(0)


def repair_and_store(
    store: BatchStore, dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the dictionary to one name per id, store it, and return the stored table."""
    if not has_primary_key(dictionary, settings):
        log.warning(
            "id is no key of the dictionary: null ids are dropped and repeats merged"
        )
    with working_area(store.spark), store.new_batch(Kind.SNAPSHOT) as batch:
        return _write_repaired(batch, dictionary, settings)


def get_dictionary_location(store: BatchStore) -> str:
    """Return the path of the latest dictionary Parquet table.

    The table is written by :func:`repair_and_store` or :func:`extend_and_refresh`.
    """
    return store.last_batch().folder("dictionary")


def extend_and_refresh(
    store: BatchStore,
    dictionary: DataFrame,
    new_entries: DataFrame,
    result_store: ResultStore,
    sheets: SheetSet,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> int:
    """Append entries to the dictionary, and reprocess only sheets with an id whose name changed.

    The extended dictionary is committed after the new results. If the job is interrupted between
    the two commits, a rerun still compares against the old dictionary and finds the same sheets.
    Returns the number of sheets reprocessed.
    """
    with working_area(store.spark), store.new_batch(Kind.SNAPSHOT) as batch:
        entries = dictionary.select("id", "name").unionByName(
            new_entries.select("id", "name")
        )
        names = to_lookup(_write_repaired(batch, entries, settings), settings)
        changed = stage(
            find_changed_entries(build_name_lookup(dictionary, settings), names)
        )
        affected = find_affected_sheets(sheets, changed, settings)
        return regroup_all_into(
            result_store, affected, Lookups(names, categories, settings)
        )


def _write_repaired(
    batch: Batch, dictionary: DataFrame, settings: Settings
) -> DataFrame:
    written = batch.write("dictionary", repair_dictionary(dictionary, settings))
    if not has_primary_key(written, settings):
        raise StoreError(f"id is no key of the dictionary written to {batch.location}")
    return written


def find_affected_sheets(
    sheets: SheetSet, entries: DataFrame, settings: Settings
) -> SheetSet:
    """Return the sheets with a data row whose id matches one of the staged lookup ``entries``."""
    may_be_mapped = bloom_might_contain(
        entries.select("id_key"), normalise_case("id", settings)
    )
    candidates = stage(sheets.table.filter(may_be_mapped).select("sheet_id", "id"))
    return sheets.only(mapped_rows(candidates, entries, settings))
