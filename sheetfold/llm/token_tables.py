"""Count token frequencies in a corpus and sum per-token lookup values for each document.

A ``Tokenisation`` defines what a token is, such as a word or a byte with its context. Neither step
creates a Spark row per token occurrence, and the lookup table can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    first,
    floor,
    inline,
    lit,
    log2,
    octet_length,
)

from sheetfold.llm.blocks import build_list_array, map_blocks
from sheetfold.llm.documents import DOCUMENT_KEY_TYPE, document_key, sanitised_text
from sheetfold.operators.joins import join_lookup
from sheetfold.scratch import stage

BROADCAST_BYTES = 16 << 20
# Number of partial counts a task buffers before aggregating and flushing them.
_MAX_BUFFERED_COUNTS = 1 << 20
# Size of a broadcast entry, excluding its token.
_ENTRY_BYTES = 12
# Number of log-scale frequency buckets per doubling of the count.
_LEVELS_PER_DOUBLING = 4


class Tokenisation(NamedTuple):
    """A function that splits each text in a block into one or more tokens, and their Spark type."""

    split: Callable[[pa.Array], pa.ListArray]
    token_type: str


def count_occurrences(docs: DataFrame, tokenisation: Tokenisation) -> DataFrame:
    """Return each distinct ``token`` in the full texts with its ``count``."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_token = pa.concat_tables(tables).group_by("token", use_threads=False)
        return (
            by_token.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "count"})
            .to_batches()
        )

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in blocks:
            counts = _count_distinct_tokens(tokenisation.split(block["text"]).values)
            buffer.append(pa.table(list(counts), ["token", "n"]))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    texts = docs.select(sanitised_text().alias("text"))
    partial_counts = map_blocks(
        texts, count_partition, f"token {tokenisation.token_type}, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def sum_token_values(
    docs: DataFrame,
    tokenisation: Tokenisation,
    lookup: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    compute_values: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sum the lookup values of each document's tokens.

    Returns one row per ``document`` with ``n_tokens``, ``n_found`` (tokens matched in the lookup)
    and ``total`` (the sum of their values).

    ``lookup`` is a materialised table with one row per ``token``, its ``value`` and its frequency
    ``count``. The most frequent tokens are broadcast, up to ``broadcast_bytes``, and looked up
    map-side. The remaining tokens are counted per document and joined. The limit does not affect
    the result. If given, ``compute_values`` supplies the values of those remaining tokens instead.

    Duplicate rows are summed once, and ``n_rows`` holds the number of copies.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _select_most_frequent(lookup, broadcast_bytes)
    )

    def look_up_frequent_tokens(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast.value["token"].to_numpy())
        values = np.append(broadcast.value["value"].to_numpy(), 0.0)
        for block in blocks:
            tokens = tokenisation.split(block["text"])
            offsets = tokens.offsets.to_numpy()
            codes, uniques = _factorize_tokens(tokens.values)
            lookup_indices = index.get_indexer(uniques.to_numpy(zero_copy_only=False))
            rare_positions = np.flatnonzero((lookup_indices < 0).take(codes))
            rare_offsets = np.searchsorted(rare_positions, offsets)
            yield pa.record_batch(
                {
                    "document": block["document"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "total": np.add.reduceat(
                        values[lookup_indices].take(codes), offsets[:-1]
                    ),
                    "rare": _build_token_bags(
                        uniques, codes[rare_positions], rare_offsets
                    ),
                }
            )

    texts = docs.select(
        document_key().alias("document"), sanitised_text().alias("text")
    )
    schema = f"""document {DOCUMENT_KEY_TYPE}, n_tokens long, total double,
        rare array<struct<token: {tokenisation.token_type}, n: long>>"""
    first_values = (first(name).alias(name) for name in ("n_tokens", "total", "rare"))
    by_document = map_blocks(texts, look_up_frequent_tokens, schema).groupBy("document")
    partial_sums = stage(by_document.agg(count("*").alias("n_rows"), *first_values))
    broadcast.destroy()

    n_rare = aggregate("rare.n", lit(0).cast("long"), lambda acc, n: acc + n)
    n_frequent = (col("n_tokens") - n_rare).alias("n_found")
    rare_tokens = partial_sums.select("document", inline("rare"))
    if compute_values:
        lookup = stage(compute_values(rare_tokens.select("token").distinct()))
    joined = join_lookup(rare_tokens, lookup.select("token", "value"), ["token"])
    return (
        partial_sums.select("document", "n_rows", "n_tokens", n_frequent, "total")
        .union(joined.select("document", lit(0), lit(0), "n", col("n") * col("value")))
        .groupBy("document")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_tokens", "n_found", "total")
            )
        )
    )


def _build_token_bags(
    uniques: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert each text's codes to a list of its distinct ``token`` values with counts ``n``."""
    text_keys = np.arange(len(offsets)) << 32
    keys, counts = np.unique_counts(np.repeat(text_keys[:-1], np.diff(offsets)) + codes)
    entries = pa.StructArray.from_arrays(
        [uniques.take(keys % (1 << 32)), counts], ["token", "n"]
    )
    return build_list_array(entries, np.searchsorted(keys, text_keys))


def _count_distinct_tokens(tokens: pa.Array) -> Sequence[np.ndarray | pa.Array]:
    """Return the distinct tokens and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(tokens.type):
        return np.unique(tokens.to_numpy(), return_counts=True)
    return tokens.value_counts().flatten()


def _factorize_tokens(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode tokens as ``(codes, uniques)``. pandas is faster only for integers."""
    if pa.types.is_integer(tokens.type):
        codes, uniques = pd.factorize(tokens.to_numpy(), size_hint=1 << 16)
        return codes, pa.array(uniques)
    encoded = tokens.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _select_most_frequent(lookup: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent entries, in whole frequency buckets, up to ``max_bytes``."""
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    entry_bytes = octet_length(col("token").cast("string")) + _ENTRY_BYTES
    bucket_sizes = sorted(
        lookup.groupBy(bucket).agg(F.sum(entry_bytes)).collect(), reverse=True
    )
    n_buckets = np.count_nonzero(
        np.cumsum([n_bytes for _, n_bytes in bucket_sizes]) <= max_bytes
    )
    is_frequent = bucket.isin([bucket_id for bucket_id, _ in bucket_sizes[:n_buckets]])
    return lookup.where(is_frequent).select("token", "value").toArrow().combine_chunks()
