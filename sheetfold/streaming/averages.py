"""Incrementally update group averages as staged rows arrive, without recomputing whole sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, try_divide
from pyspark.sql.types import StructType

from sheetfold.functions.ids import normalise_case, id_key
from sheetfold.operators.dictionary import filter_lookup_by_keys
from sheetfold.operators.groups import build_named_values
from sheetfold.operators.headers import build_layouts
from sheetfold.operators.measures import measure_totals, unpivot_measures
from sheetfold.operators.merge import find_new_rows
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.scratch import stage, working_area
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources.batch_store import Batch, BatchStore, Kind
from sheetfold.sources.clustering import BUCKET, cluster_by_bucket, prune_to_buckets
from sheetfold.streaming.arrivals import land_stream
from sheetfold.streaming.running_table import MAX_BATCHES

_GROUP_KEY = ["sheet_id", "name"]
_SCHEMAS = {
    "layouts": "sheet_id string, header_id string, measures array<string>, targets array<short>",
    "ids": f"sheet_id string, id string, {BUCKET} int",
    "totals": (
        "sheet_id string, name string, n_added long, total array<double>, n_values array<long>"
    ),
}


class RunningAverages:
    """Maintains the running mean of each measure for every group that has received new rows.

    The sheets are read once and aggregated by group. Each incremental batch then stores only the
    sums and counts of its new rows, plus their ids so that later duplicates are not counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sheet_rows: DataFrame,
        names: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._store = BatchStore(spark, location)
        self._sheet_rows = sheet_rows
        self._names = names
        self._settings = settings

    def advance(self, staged_rows: DataFrame) -> None:
        """Add newly arrived, mapped data rows to the totals, skipping ids already in their sheet."""
        if not self._store.history():
            self._start()
        with working_area(self._store.spark):
            incoming = land_stream(
                filter_data_rows(staged_rows, self._settings), self._store
            )
            if not incoming.isEmpty():
                self._count_in(incoming)
        if len(self._store.live_batches()) >= MAX_BATCHES:
            self.compact()

    def compact(self) -> None:
        """Merge the accumulated batches into a snapshot with one row of totals per group."""
        indexes = range(len(self._settings.value_columns))
        sums = [
            array(*(F.sum(get(name, index)) for index in indexes)).alias(name)
            for name in ("total", "n_values")
        ]
        groups = self._read("totals").groupBy(*_GROUP_KEY)
        with self._store.new_batch(Kind.SNAPSHOT) as batch:
            batch.write("totals", groups.agg(F.sum("n_added").alias("n_added"), *sums))
            batch.write("layouts", self._read("layouts"))
            _write_ids(batch, self._read("ids"))

    def averages(self) -> DataFrame:
        """Return the added row count and overall mean per sheet, updated group and measure."""
        totals = self._read("totals")
        updated_groups = (
            totals.filter(col("n_added") > 0).select(*_GROUP_KEY).distinct()
        )
        partial_totals = totals.join(updated_groups, _GROUP_KEY, "left_semi")
        return (
            unpivot_measures(partial_totals, self._read("layouts"), "n_values", "total")
            .groupBy(*_GROUP_KEY, "measure")
            .agg(
                F.sum("n_added").alias("n_added"),
                F.sum("n_values").alias("n_values"),
                try_divide(F.sum("total"), F.sum("n_values")).alias("mean"),
            )
        )

    def _start(self) -> None:
        with self._store.new_batch(Kind.SNAPSHOT) as batch:
            layouts = batch.write(
                "layouts", build_layouts(self._sheet_rows, self._settings)
            )
            named_values = build_named_values(
                self._sheet_rows, layouts, self._names, self._settings
            )
            batch.write(
                "totals",
                self._totals(named_values).withColumn("n_added", lit(0).cast("long")),
            )
            _write_ids(batch, self._sheet_rows)

    def _count_in(self, incoming: DataFrame) -> None:
        """Commit the ids and group totals of the new rows in ``incoming``.

        Deduplication runs first, so the join involves only new rows and their dictionary entries.
        """
        settings = self._settings
        new_rows = stage(
            find_new_rows(
                prune_to_buckets(self._read("ids"), incoming), incoming, "pk", settings
            )
        )
        names = filter_lookup_by_keys(self._names, new_rows.select(id_key(settings)))
        named_values = build_named_values(
            new_rows, self._read("layouts"), names, settings
        )
        with self._store.new_batch(Kind.ARRIVALS) as batch:
            _write_ids(batch, new_rows)
            batch.write("totals", self._totals(named_values))

    def _totals(self, named_values: DataFrame) -> DataFrame:
        return named_values.groupBy(
            "sheet_id", normalise_case("name", self._settings).alias("name")
        ).agg(count("*").alias("n_added"), *measure_totals(self._settings))

    def _read(self, table: str) -> DataFrame:
        return self._store.read(table, StructType.fromDDL(_SCHEMAS[table])).drop(
            "batch_no"
        )


def _write_ids(batch: Batch, df: DataFrame) -> None:
    batch.write("ids", cluster_by_bucket(df.select("sheet_id", "id")))
