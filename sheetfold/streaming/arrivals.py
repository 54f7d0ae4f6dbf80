"""Shared pattern for incremental jobs: write new data to a landing table, then apply it once.

A streaming query runs the stateless row-level transformations and writes its output exactly once to
a landing table in the job's store. Keyed operations then run on the landed rows and are committed
as one store batch, so a job's state is its stored table. No watermark is needed, late rows are never
dropped, and joins and aggregations use adaptive query execution, which stateful streams cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sheetfold import filesystem
from sheetfold.errors import StoreError
from sheetfold.scratch import stage
from sheetfold.sources.batch_store import BatchStore


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the Parquet files that arrive in the folder as a streaming DataFrame."""
    # By default, Spark ignores new files that are more than a week older than the latest file.
    reader = spark.readStream.options(maxFileAge="36500d", **options)
    return reader.schema(schema).parquet(filesystem.literal(folder))


def land_stream(
    stream: DataFrame, store: BatchStore, *, staged: bool = True
) -> DataFrame:
    """Write all available data to the landing table and return the rows not yet applied.

    Rows are partitioned by ``turn``, the number of the store's next ``ARRIVALS`` batch, and the
    caller applies them by committing that batch. If the job stops before committing, the number is
    unchanged, so the next call returns the same rows plus any newer ones. Each store supports one
    input stream. Applied partitions are never reread, and the store lists them as obsolete.

    With ``staged=False``, rows are read directly from the landing table, which avoids a copy.
    """
    if filesystem.literal(store.location) != store.location:
        # With a glob path, Spark would bypass the sink's metadata log of committed files.
        raise StoreError(
            f"a stream cannot feed {store.location}, which looks like a glob pattern"
        )
    turn = store.next_turn()
    tagged_stream = stream.withColumn("turn", lit(turn))
    landing_path = f"{store.location}/landed"
    query = (
        tagged_stream.writeStream.format("parquet")
        .partitionBy("turn")
        .option("checkpointLocation", f"{store.location}/stream_progress")
        .trigger(availableNow=True)
        .start(landing_path)
    )
    query.awaitTermination()

    # The filter prunes the other partitions, and staging gives joins an accurate size estimate.
    landed_rows = store.spark.read.schema(tagged_stream.schema).parquet(landing_path)
    pending_rows = landed_rows.filter(col("turn") == turn).drop("turn")
    return stage(pending_rows) if staged else pending_rows
