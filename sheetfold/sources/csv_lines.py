"""Read CSV files as numbered raw lines for loading into sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from sheetfold import filesystem
from sheetfold.errors import InputError
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.ordering import with_row_number


def read_csv_lines(spark: SparkSession, location: str, sheet_id: str) -> DataFrame:
    """Read the lines of a file, or a directory's files in name order, tagged with ``sheet_id``.

    ``line_id`` numbers the lines across all files and ``line_no`` within each file, both from 1.
    A large file is split across tasks, so block offsets are used to restore the line order.
    """
    if not filesystem.exists(spark, location):
        raise InputError(f"no CSV files at {location}")
    lines_df = spark.read.schema("line_text string").text(filesystem.literal(location))
    with_offsets_df = lines_df.select(
        col("_metadata.file_path").alias("load_file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        "line_text",
    )
    numbered_df = with_row_number(
        with_offsets_df, "line_id", "load_file", "block", "serial"
    )
    file_starts_df = numbered_df.groupBy("load_file").agg(
        F.min("line_id").alias("first_line_id")
    )
    return join_lookup(numbered_df, file_starts_df, ["load_file"]).select(
        "line_id",
        "load_file",
        (col("line_id") - col("first_line_id") + 1).alias("line_no"),
        lit(sheet_id).alias("sheet_id"),
        "line_text",
    )
