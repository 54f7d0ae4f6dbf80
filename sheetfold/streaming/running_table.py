"""An incrementally updated keyed table, whose write cost scales with the size of the update."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from sheetfold.sources.batch_store import BatchStore, Kind

# Number of batches at which a stream's store is compacted.
MAX_BATCHES = 32


def latest(column: str) -> Column:
    """Aggregate a key's updates by taking the latest value; an alternative to ``F.sum``."""
    return max_by(column, "batch_no")


class RunningTable(BatchStore):
    """A merge-on-read table in which each batch stores only the keys it updates.

    Once there are ``max_batches`` live batches, they are compacted into a single snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        agg_func: Callable[[str], Column],
        max_batches: int = MAX_BATCHES,
    ) -> None:
        super().__init__(spark, location)
        self._schema = StructType.fromDDL(schema)
        self._keys = keys
        self._combine = agg_func
        self._max_batches = max_batches

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current state, one row per key, optionally limited to the keys in ``only``."""
        value_cols = [name for name in self._schema.names if name not in self._keys]
        updates_df = self.read("rows", self._schema)
        if only is not None:
            updates_df = updates_df.join(only, list(self._keys), "left_semi")
        return updates_df.groupBy(*self._keys).agg(
            *(self._combine(c).alias(c) for c in value_cols)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a snapshot of ``df``."""
        with self.new_batch(Kind.SNAPSHOT) as batch:
            batch.write("rows", df.to(self._schema))

    def apply(self, updates_df: DataFrame) -> None:
        """Commit the updates from newly ingested rows, compacting the table if needed."""
        with self.new_batch(Kind.ARRIVALS) as batch:
            batch.write("rows", updates_df.to(self._schema))
        if len(self.live_batches()) >= self._max_batches:
            self.replace(self.current())
