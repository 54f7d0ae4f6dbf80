"""Streaming merge and data quality monitoring for staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from sheetfold.functions.cells import has_invalid_cell
from sheetfold.functions.ids import id_key, is_header
from sheetfold.operators.dictionary import filter_lookup_by_keys
from sheetfold.operators.joins import join_salted
from sheetfold.operators.merge import find_new_rows
from sheetfold.scratch import working_area
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources.batch_store import Kind
from sheetfold.sources.sheet_store import SheetStore
from sheetfold.streaming.arrivals import land_stream
from sheetfold.streaming.running_table import RunningTable


def merge_arrivals(staged_df: DataFrame, store: SheetStore) -> None:
    """Append incoming rows whose id is new to their sheet, keeping the smallest ``pk`` per id.

    Rows are deduplicated against the stored sheets, so even very late duplicates are dropped.
    """
    with working_area(store.spark):
        incoming_df = land_stream(staged_df.filter(col("id").isNotNull()), store)
        if not incoming_df.isEmpty():
            target_df = store.rows_for(incoming_df)
            with store.new_batch(Kind.ARRIVALS) as batch:
                store.append(
                    batch,
                    find_new_rows(target_df, incoming_df, "pk", store.settings),
                    "pk",
                )


class QualityMonitor:
    """Counts staged rows with data quality issues, per sheet and UTC hour."""

    _SCHEMA = (
        "sheet_id string, hour_start timestamp, n_rows long, "
        "n_null_id long, n_headers long, n_unmapped long, n_bad long"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        names: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._table = RunningTable(
            spark, location, self._SCHEMA, ["sheet_id", "hour_start"], F.sum
        )
        self._names = names
        self._settings = settings

    def advance(self, staged_df: DataFrame) -> None:
        """Add new rows to the counts, windowed hourly by event time (``staged_at``), if set."""
        flagged_df = staged_df.select(
            "sheet_id",
            window("staged_at", "1 hour").start.alias("hour_start"),
            id_key(self._settings),
            is_header(self._settings).alias("is_header"),
            has_invalid_cell(self._settings).alias("has_bad_cell"),
        )
        with working_area(self._table.spark):
            incoming_df = land_stream(flagged_df, self._table)
            if not incoming_df.isEmpty():
                self._table.apply(self._hourly_counts(incoming_df))

    def counts(self) -> DataFrame:
        """Return the cumulative counts per sheet and hour."""
        return self._table.current()

    def _hourly_counts(self, incoming_df: DataFrame) -> DataFrame:
        lookup_df = filter_lookup_by_keys(self._names, incoming_df)
        is_data = ~col("is_header")
        is_mapped = col("name").isNotNull()
        return (
            join_salted(incoming_df, lookup_df, ["id_key"], "left")
            .groupBy("sheet_id", "hour_start")
            .agg(
                count("*").alias("n_rows"),
                count_if(col("id_key").isNull()).alias("n_null_id"),
                count_if("is_header").alias("n_headers"),
                count_if(is_data & ~is_mapped).alias("n_unmapped"),
                count_if(is_data & is_mapped & col("has_bad_cell")).alias("n_bad"),
            )
        )
