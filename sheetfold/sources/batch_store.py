"""An append-only store with atomic batch commits.

A job often has to update several tables atomically, such as the results and the ledger of
processed sheets. Each batch is therefore written to its own directories and becomes visible only
once an empty commit marker exists::

    <location>/<table>/batch_no=<n>/<attempt>/part-*.parquet
    <location>/_commits/<n>.<attempt>.<kind>

Nothing is ever overwritten or deleted. An interrupted job leaves uncommitted directories, which
readers ignore, and the next attempt rewrites that batch. Cleanup is left to the store's owner; see
:meth:`BatchStore.obsolete_folders`. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from sheetfold import filesystem
from sheetfold.concurrency import run_concurrently
from sheetfold.errors import MissingTableError, StoreError


class Kind(StrEnum):
    """The write mode of a batch."""

    UPDATE = "update"
    """Appends to the previous batches."""
    ARRIVALS = "arrivals"
    """Appends the data ingested by one run of the store's stream."""
    SNAPSHOT = "snapshot"
    """Supersedes all previous batches."""


@dataclass(frozen=True)
class Batch:
    """A single write attempt for a numbered batch."""

    location: str
    number: int
    attempt: str
    kind: Kind

    def folder(self, table: str) -> str:
        """Return the directory of this batch's partition of the table."""
        return f"{self.location}/{table}/batch_no={self.number}/{self.attempt}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write this batch's partition of the table and read it back."""
        df.write.parquet(self.folder(table))
        reader = df.sparkSession.read.schema(df.schema)
        return reader.parquet(filesystem.literal(self.folder(table)))

    def write_all(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Call :meth:`write` for one or more tables concurrently."""
        spark = next(iter(dfs.values())).sparkSession
        write_tasks = (partial(self.write, table, df) for table, df in dfs.items())
        return dict(zip(dfs, run_concurrently(spark, *write_tasks)))


class BatchStore:
    """Parquet tables under ``location`` that are updated atomically, one batch at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def history(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        batches = []
        for marker_path in self._find("_commits/*"):
            batch_no, attempt_id, kind = marker_path.rpartition("/")[2].split(".")
            batches.append(Batch(self.location, int(batch_no), attempt_id, Kind(kind)))
        return sorted(batches, key=lambda batch: batch.number)

    def live_batches(self) -> list[Batch]:
        """Return the committed batches that have not been superseded by a snapshot."""
        history = self.history()
        snapshot_indices = [
            i for i, batch in enumerate(history) if batch.kind is Kind.SNAPSHOT
        ]
        return history[max(snapshot_indices, default=0) :]

    def last_batch(self) -> Batch:
        """Return the latest committed batch, or raise ``MissingTableError`` if there is none."""
        history = self.history()
        if not history:
            raise MissingTableError(f"nothing is stored at {self.location}")
        return history[-1]

    def next_turn(self) -> int:
        """Return the next ``ARRIVALS`` sequence number, under which a stream stages its input."""
        return 1 + sum(batch.kind is Kind.ARRIVALS for batch in self.history())

    @contextmanager
    def new_batch(self, kind: Kind = Kind.UPDATE) -> Iterator[Batch]:
        """Open the next batch and commit it if the ``with`` block succeeds."""
        initial_history = self.history()
        batch = Batch(self.location, len(initial_history) + 1, uuid.uuid4().hex, kind)
        yield batch
        if self.history() != initial_history:
            raise StoreError(f"another job wrote to {self.location} in the meantime")
        marker_path = f"{self.location}/_commits/{batch.number}.{batch.attempt}.{kind}"
        filesystem.create_file(self.spark, marker_path)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table from all live batches, including the ``batch_no`` partition column."""
        schema = StructType([*schema, StructField("batch_no", IntegerType())])
        batch_dirs = [batch.folder(table) for batch in self.live_batches()]
        existing_dirs = [
            path for path in batch_dirs if filesystem.exists(self.spark, path)
        ]
        if not existing_dirs:
            return self.spark.range(0).select().to(schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/{table}"
        )
        return reader.parquet(*map(filesystem.literal, existing_dirs))

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded batches, aborted attempts and processed stream input.

        The result is only valid while no job is running.
        """
        live_ids = {batch.attempt for batch in self.live_batches()}
        next_turn = self.next_turn()
        attempt_dirs = self._find("*/batch_no=*/*")
        staging_dirs = self._find("*/turn=*")
        return [
            *(path for path in attempt_dirs if path.rpartition("/")[2] not in live_ids),
            *(
                path
                for path in staging_dirs
                if int(path.rpartition("=")[2]) < next_turn
            ),
        ]

    def _find(self, pattern: str) -> list[str]:
        return filesystem.glob(
            self.spark, f"{filesystem.literal(self.location)}/{pattern}"
        )
