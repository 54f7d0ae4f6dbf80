"""Cluster stored rows by sheet to enable data skipping for jobs that read only a few sheets.

Rows are clustered and sorted by a hash bucket of ``sheet_id``. A job filters on the buckets of its
sheets, so the predicate has at most ``N_BUCKETS`` values regardless of the number of sheets or
their names. Predicate pushdown then skips every Parquet row group and page with no matching bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

BUCKET = "sheet_bucket"
N_BUCKETS = 1 << 14


def cluster_by_bucket(df: DataFrame) -> DataFrame:
    """Add the ``BUCKET`` column and cluster by it for writing. Large sheets span several files."""
    bucketed_df = df.withColumn(BUCKET, _bucket())
    return bucketed_df.hint("rebalance", BUCKET).sortWithinPartitions(
        BUCKET, "sheet_id"
    )


def prune_to_buckets(stored_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Filter to the buckets of the sheets in ``sheets_df``. Other sheets in them are kept too."""
    buckets = [
        str(bucket) for bucket, in sheets_df.select(_bucket()).distinct().collect()
    ]
    return stored_df.filter(f"{BUCKET} IN ({', '.join(buckets) or 'NULL'})")


def _bucket() -> Column:
    return pmod(xxhash64("sheet_id"), lit(N_BUCKETS)).cast("int")
