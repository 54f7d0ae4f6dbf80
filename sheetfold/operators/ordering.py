"""Assign global row numbers without moving all rows into a single partition."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from sheetfold.scratch import stage


def with_row_number(df: DataFrame, column_name: str, *order: Column | str) -> DataFrame:
    """Add a 1-based row number as ``column_name``, following the given total order.

    Rows are range-partitioned and numbered within each partition. Only one row per shuffle
    partition is collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = stage(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.min("_serial").alias("_first_serial"), count("*").alias("_size")
    )
    partitions = partition_stats.toArrow().sort_by("_range")
    offsets = list(accumulate(partitions["_size"].to_pylist(), initial=1))[:-1]
    partitions = partitions.append_column("_start", pa.array(offsets, pa.int64()))

    row_number = col("_start") + col("_serial") - col("_first_serial")
    joined_df = sorted_df.join(df.sparkSession.createDataFrame(partitions), "_range")
    return joined_df.select(*df.columns, row_number.alias(column_name))
