"""Sheet storage that merge and load jobs append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources import schemas
from sheetfold.sources.batch_store import Batch, BatchStore, Kind
from sheetfold.sources.clustering import BUCKET, cluster_by_bucket, prune_to_buckets


class SheetStore(BatchStore):
    """A store for the rows of multiple sheets, clustered by sheet.

    Appended rows keep their sequence number from staging or from their load in ``source_no``.
    It is null for the rows the store was initialised with.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, location)
        self.settings = settings
        self._schema = (
            schemas.sheet_rows(settings)
            .add("source_no", LongType())
            .add(BUCKET, IntegerType())
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialise the store with a copy of ``df``. Does nothing if already initialised."""
        if not self.history():
            self._replace(df)

    def compact(self) -> None:
        """Rewrite all rows as a single snapshot batch, clustered by sheet."""
        self._replace(self.rows())

    def append(self, batch: Batch, df: DataFrame, source_no_col: str) -> None:
        """Append rows to an open batch, storing ``source_no_col`` as ``source_no``."""
        self._write(batch, df.withColumnRenamed(source_no_col, "source_no"))

    def rows(self) -> DataFrame:
        """Return all rows of all sheets."""
        return self.read("rows", self._schema).drop("batch_no", BUCKET)

    def rows_for(self, incoming: DataFrame) -> DataFrame:
        """Read only the buckets of the sheets in ``incoming``. Other sheets may be included."""
        return prune_to_buckets(self.read("rows", self._schema), incoming).drop(
            "batch_no", BUCKET
        )

    def appended_rows(self, source_no_col: str = "source_no") -> DataFrame:
        """Return the appended rows, with ``source_no`` first and aliased to ``source_no_col``."""
        appended = self.rows().filter(col("source_no").isNotNull())
        return appended.select(
            col("source_no").alias(source_no_col), *self.settings.row_columns
        )

    def _replace(self, df: DataFrame) -> None:
        with self.new_batch(Kind.SNAPSHOT) as batch:
            self._write(batch, df)

    def _write(self, batch: Batch, df: DataFrame) -> None:
        batch.write("rows", cluster_by_bucket(df.to(self._schema)))
