"""Corpus table reader and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from sheetfold import filesystem

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
# Explode duplicates in batches of this size, so billions of copies never need one huge array.
_EXPLODE_BATCH_SIZE = 1 << 16


def read_corpus_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data folder."""
    return spark.read.parquet(filesystem.literal(f"{folder}/{table}.parquet"))


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def document_key() -> Column:
    """Return a document's join and grouping key: a struct of its id and a hash of its text.

    Unlike the id alone, this key is null-safe and distinguishes different texts that share an id.
    Duplicate rows have the same key.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(sanitised_text()).alias("text_hash"))


def explode_duplicates(documents: DataFrame) -> DataFrame:
    """Repeat each deduplicated row ``n_rows`` times and drop the ``n_rows`` column."""
    n_rows = col("n_rows")
    remaining_counts = sequence(n_rows, lit(1), lit(-_EXPLODE_BATCH_SIZE))
    row_numbers = sequence(lit(1), least(n_rows, lit(_EXPLODE_BATCH_SIZE)))
    batches = documents.withColumn("n_rows", explode(remaining_counts))
    return batches.withColumn("n_rows", explode(row_numbers)).drop("n_rows")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
