"""Insert-only merge: keep the first incoming row per id and never overwrite existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from sheetfold.functions.ids import id_key
from sheetfold.operators.joins import join_salted
from sheetfold.operators.sheets import count_rows_per_sheet
from sheetfold.operators.sieve import bloom_might_contain
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

ROW_KEY = ["id_key", "sheet_id"]


def deduplicate_with_counts(
    incoming: DataFrame, order: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first row by ``order`` and the count ``n_rows`` per sheet and ``id_key``.

    Null keys are included. This uses an aggregate instead of a window so that partial aggregation
    reduces the duplicates of a hot id before the shuffle.
    """
    first_row = min_by(struct(*incoming.drop("sheet_id", order).columns), order)
    return (
        incoming.groupBy(id_key(settings), "sheet_id")
        .agg(
            F.min(order).alias(order),
            first_row.alias("first"),
            count("*").alias("n_rows"),
        )
        .select(*ROW_KEY, order, "first.*", "n_rows")
    )


def deduplicate_by_id(
    incoming: DataFrame, order: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first row by ``order`` for each sheet and non-null id."""
    deduplicated_df = deduplicate_with_counts(incoming, order, settings).filter(
        col("id_key").isNotNull()
    )
    return deduplicated_df.select(order, *settings.row_columns)


def classify_incoming_rows(
    target: DataFrame,
    incoming: DataFrame,
    order: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run :func:`deduplicate_with_counts` and flag ids their sheet already has as ``in_target``.

    When the incoming batch is small, Spark turns the semi join into a filter on the scan of the
    target's two key columns, and the target is never shuffled.
    """
    incoming_keys = incoming.select(id_key(settings), "sheet_id").distinct()
    matched_keys = (
        target.select(id_key(settings), "sheet_id")
        .distinct()
        .join(incoming_keys, ROW_KEY, "left_semi")
    )
    return (
        deduplicate_with_counts(incoming, order, settings)
        .join(matched_keys.withColumn("in_target", lit(True)), ROW_KEY, "left")
        .fillna({"in_target": False})
    )


def filter_rows_to_insert(classified_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`classify_incoming_rows` to the rows the merge inserts."""
    is_new = col("id_key").isNotNull() & ~col("in_target")
    return classified_df.filter(is_new).drop("id_key", "n_rows", "in_target")


def find_new_rows(
    target: DataFrame,
    incoming: DataFrame,
    order: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first incoming row for each non-null id that is not yet in its target sheet."""
    return filter_rows_to_insert(
        classify_incoming_rows(target, incoming, order, settings)
    )


def merge_counts(target: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Count incoming rows by merge outcome for each sheet that received any."""
    n_rows = col("n_rows")
    has_id = col("id_key").isNotNull()
    in_target = col("in_target")
    staged_counts = classified_df.groupBy("sheet_id").agg(
        F.sum(n_rows).alias("n_staged"),
        F.sum(when(has_id, 0).otherwise(n_rows)).alias("n_null_id"),
        F.sum(when(has_id, n_rows - 1).otherwise(0)).alias("n_repeated"),
        count_if(in_target).alias("n_existing"),
        count_if(has_id & ~in_target).alias("n_added"),
    )
    counts = staged_counts.join(
        count_rows_per_sheet(target, "n_before"), "sheet_id", "left"
    ).fillna({"n_before": 0})
    n_after = (col("n_before") + col("n_added")).alias("n_after")
    return counts.select("sheet_id", "n_before", *staged_counts.columns[1:], n_after)


def repeated_ids(staged: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the ids staged more than once for a sheet, with their number of distinct versions."""
    version_counts = (
        staged.filter(col("id").isNotNull())
        .groupBy(id_key(settings), "sheet_id", *settings.value_columns)
        .agg(count("*").alias("n_rows"), F.min("pk").alias("pk"))
    )
    id_counts = version_counts.groupBy("sheet_id", col("id_key").alias("id")).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("pk").alias("kept_pk"),
    )
    return id_counts.filter(col("n_rows") > 1)


def existing_ids(
    target: DataFrame, staged: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the staged ids already in their sheet, and whether the first staged row ``differs``.

    A Bloom filter drops nearly all target rows whose id was not staged during the scan.
    """
    cells = struct(*settings.value_columns)
    existing_df = target.select(id_key(settings), "sheet_id", cells.alias("held"))
    incoming_df = stage(deduplicate_by_id(staged, "pk", settings)).select(
        id_key(settings), "sheet_id", "pk", "id", cells.alias("offered")
    )
    existing_df = stage(
        existing_df.filter(bloom_might_contain(incoming_df.select(*ROW_KEY), *ROW_KEY))
    )
    differs = bool_and(~col("held").eqNullSafe(col("offered"))).alias("differs")
    return (
        join_salted(existing_df, incoming_df, ROW_KEY)
        .groupBy("pk", "sheet_id", "id")
        .agg(differs)
    )
