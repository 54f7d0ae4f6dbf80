"""Store for regrouping output: results, an outcome ledger, routed inputs and diagnostics.

Each ledger entry lists the tables in which it replaces its sheet's rows. For each table, the entry
with the highest delivery number is current, with ties broken by the latest batch. Saving a sheet
therefore atomically updates only the tables the job affects, and a replay never overwrites a later
delivery.

Results are sorted by ``sheet_id`` within large files rather than partitioned by sheet, which would
be slow to write and list for millions of small sheets. Sorting lets Parquet skip the pages of other
sheets and needs no shuffle. Only compaction also colocates a sheet's rows in the same file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from sheetfold import filesystem
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.sheets import (
    FIRST_DELIVERY,
    UNREAD_VERSION,
    get_sheet_key_columns,
)
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources.batch_store import Batch, BatchStore, Kind
from sheetfold.sources.categories import read_category_file, write_category_file
from sheetfold.sources.schemas import string_schema

# Every row records the batch that originally saved it; compaction preserves this value.
_ORIGIN_SCHEMA = string_schema(["sheet_id"]).add("saved_in", IntegerType())
_OUTCOME_SCHEMA = (
    string_schema(["version", "status", "reason"])
    .add("delivery", IntegerType())
    .add("n_input", LongType())
    .add("n_cells", LongType())
    .add("n_result", LongType())
    .add("result_key_unique", BooleanType())
    .add("replaces", ArrayType(StringType()))
)
_CATEGORIES = "categories"


class ResultStore(BatchStore):
    """Tables keyed by ``sheet_id``, plus a ledger that tracks which rows are current."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, location)
        self.settings = settings
        data_columns = ["id", *settings.value_columns]
        self._columns = {
            "results": ["row_kind", *data_columns],
            "processed": data_columns,
            "quarantine": ["reason", *data_columns],
            "offending": data_columns,
            "warnings": ["warning", "name"],
        }

    def save(
        self,
        outcomes: DataFrame,
        kind: Kind = Kind.UPDATE,
        categories: Sequence[str] | None = None,
        **tables: DataFrame,
    ) -> None:
        """Commit outcomes and their sheets' new rows for the given tables in one batch.

        If ``outcomes`` has a ``replaces`` column, each outcome replaces its sheet's rows in the
        tables listed there. Otherwise it replaces them in all given tables, skipping ``results``
        when ``n_result`` is null. Without a ``delivery`` column, a new file ``version`` gets the
        next delivery number, a known one keeps its number, and unversioned outcomes get the first.
        ``categories`` records the category list used to pack the results.
        """
        if "replaces" not in outcomes.columns:
            replaced_tables = lit(list(tables)).cast("array<string>")
            if "results" in tables:
                other_tables = array_remove(replaced_tables, "results")
                replaced_tables = when(
                    col("n_result").isNull(), other_tables
                ).otherwise(replaced_tables)
            outcomes = outcomes.withColumn("replaces", replaced_tables)
        with self.new_batch(kind) as batch:
            tables["ledger"] = self._with_delivery(outcomes)
            batch_metadata = {"saved_in": lit(batch.number)}
            self._write(
                batch,
                {table: df.withColumns(batch_metadata) for table, df in tables.items()},
            )
            self._write_categories(batch, categories)

    def compact(self) -> None:
        """Rewrite the full ledger and all current rows as a single snapshot batch."""
        with self.new_batch(Kind.SNAPSHOT) as batch:
            current_tables = {table: self._current(table) for table in self._columns}
            current_tables["results"] = current_tables["results"].hint(
                "rebalance", "sheet_id"
            )
            self._write(batch, {**current_tables, "ledger": self.ledger()})
            self._write_categories(batch, self.categories())

    def ledger(self) -> DataFrame:
        """Return every recorded outcome, with its batch number in ``saved_in``."""
        return self._all("ledger")

    def latest_outcomes(self) -> DataFrame:
        """Return the latest ledger entry for each sheet's highest delivery."""
        ledger = self.ledger()
        latest_entry = max_by(struct(*ledger.columns), _recency())
        return (
            ledger.groupBy("sheet_id")
            .agg(latest_entry.alias("entry"))
            .select("entry.*")
        )

    def unfinished(self, sheets: DataFrame, table: str = "results") -> DataFrame:
        """Return the sheets not yet saved to ``table``, also matching on ``version`` if present.

        For ``results``, a sheet whose latest outcome is a rejection counts as finished.
        """
        finished = self._replacing(table)
        if table == "results":
            finished = finished.union(
                self.latest_outcomes().filter(col("reason").isNotNull())
            )
        return sheets.join(
            finished.filter(_was_read()), get_sheet_key_columns(sheets), "left_anti"
        )

    def categories(self) -> tuple[str, ...] | None:
        """Return the most recently stored category list, if any."""
        paths = (_category_file(batch) for batch in reversed(self.live_batches()))
        existing_paths = (path for path in paths if filesystem.exists(self.spark, path))
        return next(
            (read_category_file(self.spark, path) for path in existing_paths), None
        )

    def results(self) -> DataFrame:
        """Return each sheet's current result. A rejection leaves an earlier result in place."""
        return self._current("results").drop("saved_in")

    def result_of(self, sheet_id: str) -> DataFrame:
        """Return one sheet's current result, with only the id and value columns."""
        return (
            self.results()
            .filter(col("sheet_id") == sheet_id)
            .drop("sheet_id", "row_kind")
        )

    def processed(self) -> DataFrame:
        """Return the unmodified rows of the sheets routed to processed."""
        return self._current("processed").drop("saved_in")

    def quarantine(self) -> DataFrame:
        """Return the rows of quarantined sheets, with the rejection reason."""
        return self._current("quarantine").drop("saved_in")

    def offending(self) -> DataFrame:
        """Return the rows whose invalid cells caused their sheet to be rejected."""
        return self._current("offending").drop("saved_in")

    def warnings(self) -> DataFrame:
        """Return warnings for accepted sheets: an unpivoted ``name`` or a duplicate id."""
        return self._current("warnings").drop("saved_in")

    def with_delivery(self, table: str) -> DataFrame:
        """Return a table's current rows with their source delivery number."""
        df = join_lookup(
            self._all(table), self._current_entries(table), _ORIGIN_SCHEMA.names
        )
        return df.select("sheet_id", "delivery", *self._columns[table])

    def _with_delivery(self, outcomes: DataFrame) -> DataFrame:
        if "delivery" in outcomes.columns:
            return outcomes
        if "version" not in outcomes.columns:
            return outcomes.withColumn("delivery", lit(FIRST_DELIVERY))
        successful_reads = self.ledger().filter(_was_read())
        known_versions = successful_reads.groupBy("sheet_id", "version").agg(
            F.max("delivery").alias("delivery")
        )
        max_deliveries = successful_reads.groupBy("sheet_id").agg(
            F.max("delivery").alias("highest")
        )
        delivery = coalesce("delivery", col("highest") + 1, lit(FIRST_DELIVERY))
        return (
            outcomes.join(known_versions, ["sheet_id", "version"], "left")
            .join(max_deliveries, "sheet_id", "left")
            .withColumn("delivery", delivery)
        )

    def _schema(self, table: str) -> StructType:
        table_schema = (
            _OUTCOME_SCHEMA
            if table == "ledger"
            else string_schema(self._columns[table])
        )
        return StructType([*_ORIGIN_SCHEMA, *table_schema])

    def _write(self, batch: Batch, tables: dict[str, DataFrame]) -> None:
        batch.write_all(
            **{table: self._arranged(table, df) for table, df in tables.items()}
        )

    def _arranged(self, table: str, df: DataFrame) -> DataFrame:
        df = df.to(self._schema(table))
        if table == "results":
            df = df.sortWithinPartitions("sheet_id")
        return df

    def _write_categories(self, batch: Batch, categories: Sequence[str] | None) -> None:
        if categories is not None:
            write_category_file(self.spark, categories, _category_file(batch))

    def _all(self, table: str) -> DataFrame:
        return self.read(table, self._schema(table)).drop("batch_no")

    def _replacing(self, table: str) -> DataFrame:
        return self.ledger().filter(array_contains("replaces", table))

    def _current_entries(self, table: str) -> DataFrame:
        """Return the ``delivery`` and ``saved_in`` of each sheet's current entry for ``table``.

        Failed reads carry no information about a sheet, so they rank below all other entries.
        """
        latest = max_by(_recency(), struct(_was_read(), _recency())).alias("latest")
        return (
            self._replacing(table)
            .groupBy("sheet_id")
            .agg(latest)
            .select("sheet_id", "latest.*")
        )

    def _current(self, table: str) -> DataFrame:
        df = self._all(table)
        if len(self.live_batches()) <= 1:
            return df
        return join_lookup(
            df, self._current_entries(table), _ORIGIN_SCHEMA.names, "left_semi"
        )


def _recency() -> Column:
    return struct("delivery", "saved_in")


def _was_read() -> Column:
    return ~col("version").eqNullSafe(UNREAD_VERSION)


def _category_file(batch: Batch) -> str:
    return f"{batch.folder(_CATEGORIES)}/{_CATEGORIES}.txt"
