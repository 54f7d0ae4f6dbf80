"""Upsert streaming entries into a stored dictionary that is normalised and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sheetfold.functions.ids import normalise_case
from sheetfold.functions.names import truncate_name
from sheetfold.scratch import working_area
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.streaming.arrivals import land_stream
from sheetfold.streaming.running_table import RunningTable, latest


class LiveDictionary:
    """Maintains one entry per id, with the minimum name seen so far and its change type."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        schema = "id string, name string, change string"
        self._table = RunningTable(spark, location, schema, ["id"], latest)
        self._settings = settings

    def start_from(self, dictionary: DataFrame) -> None:
        """Normalise, deduplicate and store the initial dictionary, unless already initialised."""
        if not self._table.history():
            deduplicated = _min_name_per_id(self._normalised(dictionary))
            self._table.replace(deduplicated.withColumn("change", lit("unchanged")))

    def advance(self, additions: DataFrame) -> None:
        """Upsert new entries: insert unseen ids and update those whose new name sorts lower."""
        with working_area(self._table.spark):
            incoming = land_stream(self._normalised(additions), self._table)
            if not incoming.isEmpty():
                self._table.apply(self._updates(incoming))

    def entries(self) -> DataFrame:
        """Return every ``id`` with its ``name`` and its ``change`` since initialisation."""
        return self._table.current()

    def _updates(self, incoming: DataFrame) -> DataFrame:
        candidates = _min_name_per_id(incoming).withColumnRenamed("name", "offer")
        existing = self._table.current(only=candidates)

        new_name = col("offer")
        name = col("name")
        change = col("change")
        should_update = (new_name < name) | (name.isNull() & new_name.isNotNull())
        new_change = when(change.isNull() | (change == "added"), "added").otherwise(
            "renamed"
        )
        return (
            candidates.join(existing, "id", "left")
            .filter(change.isNull() | should_update)
            .select("id", new_name.alias("name"), new_change.alias("change"))
        )

    def _normalised(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("id").isNotNull()).select(
            normalise_case("id", self._settings).alias("id"),
            truncate_name(col("name"), self._settings).alias("name"),
        )


def _min_name_per_id(entries: DataFrame) -> DataFrame:
    return entries.groupBy("id").agg(F.min("name").alias("name"))
