"""Split a corpus into size-balanced shards using sample-based range partitioning.

Rows are ordered by text hash, which randomises the training order and keeps identical texts
adjacent. Quantiles from a size-weighted sample of the keys split the key space into small ranges.
The exact size of each range is then computed, and oversized ranges are resampled and split again.
A shard consists of consecutive ranges. Tasks process ranges, so no task has to hold an entire
shard.
"""

from __future__ import annotations

from bisect import bisect
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from sheetfold.llm.blocks import lengths_to_offsets
from sheetfold.llm.documents import unique_column_name, sanitised_text
from sheetfold.llm.expressions import large_literal, find_range_index
from sheetfold.operators.ordering import with_row_number
from sheetfold.scratch import stage

TOLERANCE = 0.02
MAX_RANGE_BYTES = 1 << 30
# The low bits of a key come from the id, so a large group of identical texts can still be split.
_ID_BITS = 24
# Bounds the sample size to this many keys per split.
_SAMPLES_PER_SPLIT = 16


class _KeyRange(NamedTuple):
    first_key: int
    last_key: int
    n_bytes: int
    n_rows: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = TOLERANCE,
    max_range_bytes: int = MAX_RANGE_BYTES,
) -> DataFrame:
    """Add each row's ``size``, 0-based ``shard`` and contiguous 0-based ``slot`` in that shard.

    ``size`` is the text's UTF-8 byte length plus one, with null text treated as empty. A shard's
    size deviates from the mean by at most ``tolerance`` times the mean or the size of the largest
    row, whichever is greater. Identical texts share a shard unless their total size exceeds that
    bound. Rows with the same id (null included) and text are all kept and assigned like other
    identical texts, in arbitrary relative order.

    The result is independent of input order and partitioning. Empty input returns no rows, and
    small inputs may leave shards empty. Existing ``size``, ``shard`` and ``slot`` columns are
    overwritten and all others pass through.
    """
    if n_shards < 1 or tolerance <= 0 or max_range_bytes < 1:
        raise ValueError(
            "the number of shards, the tolerance and the range size must be positive"
        )
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed = docs.withColumns(
        {key_col: _sort_key(col("doc_id").cast("long")), "size": _row_size()}
    )
    key_sizes = _aggregate_key_sizes(keyed, key_col)
    total_bytes = key_sizes.agg(zeroifnull(F.sum("n_bytes"))).first()[0]
    size_limit = min(max_range_bytes, tolerance / n_shards * total_bytes)
    hot_keys = key_sizes.filter((col("n_rows") > 1) & (col("n_bytes") > size_limit))
    if not hot_keys.isEmpty():
        keyed = _salt_hot_keys(
            keyed, key_col, stage(hot_keys.select(col("key").alias(key_col)))
        )
        key_sizes = _aggregate_key_sizes(keyed, key_col)
    ranges = _partition_into_ranges(key_sizes, size_limit)
    assignments = large_literal(
        _assign_ranges_to_shards(ranges, n_shards),
        "array<struct<shard: int, first_slot: long>>",
    )

    with_range = keyed.withColumn(
        range_col, find_range_index(col(key_col), _get_range_boundaries(ranges))
    )
    assignment = get(assignments, range_col)
    rank = row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
    sharded = with_range.withColumns(
        {"shard": assignment["shard"], "slot": assignment["first_slot"] + rank - 1}
    )
    return sharded.drop(key_col, range_col)


def write_shards(docs: DataFrame, location: str, n_shards: int) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet table partitioned by shard."""
    sharded = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(location)


def _row_size() -> Column:
    return zeroifnull(octet_length("text")).cast("long") + 1


def _sort_key(row_id: Column) -> Column:
    id_hash = xxhash64(row_id).bitwiseAND((1 << _ID_BITS) - 1)
    # Two spare bits keep keys non-negative and leave room for a boundary after the largest key.
    text_hash = shiftrightunsigned(xxhash64(sanitised_text()), _ID_BITS + 2)
    return shiftleft(text_hash, _ID_BITS) + id_hash


def _aggregate_key_sizes(keyed: DataFrame, key_col: str) -> DataFrame:
    grouped = keyed.groupBy(col(key_col).alias("key"))
    return stage(
        grouped.agg(F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows"))
    )


def _salt_hot_keys(keyed: DataFrame, key_col: str, hot_keys: DataFrame) -> DataFrame:
    """Salt keys whose duplicates exceed the range size limit, using a row number instead of the id.

    The assignment of salts to duplicate rows is arbitrary, but the set of salts is deterministic.
    """
    row = struct("*").alias("row")
    hot_rows = keyed.join(hot_keys, key_col, "left_semi").select(
        row, col(key_col).alias("key")
    )
    # Materialise the non-deterministic order so that retried tasks see the same values.
    hot_rows = stage(hot_rows.withColumn("arrival", monotonically_increasing_id()))
    salt_col = unique_column_name(keyed, "number")
    numbered = with_row_number(hot_rows, salt_col, "key", "arrival").select(
        "row.*", salt_col
    )
    salted = numbered.withColumn(key_col, _sort_key(col(salt_col))).drop(salt_col)
    return keyed.join(hot_keys, key_col, "left_anti").union(salted)


def _get_text_hash(key: int) -> int:
    return key >> _ID_BITS


def _get_range_boundaries(ranges: list[_KeyRange]) -> list[int]:
    return [r.first_key for r in ranges[1:]]


def _partition_into_ranges(key_sizes: DataFrame, size_limit: float) -> list[_KeyRange]:
    """Return sorted, non-empty ranges that each fit in ``size_limit`` bytes or hold a single key."""
    ranges = _collect_range_stats(key_sizes, [])
    for attempt in count():
        oversized = [
            r.n_bytes > size_limit and r.first_key < r.last_key for r in ranges
        ]
        if not any(oversized):
            return ranges
        current_boundaries = _get_range_boundaries(ranges)
        is_oversized = get(
            large_literal(oversized, "array<boolean>"),
            find_range_index(col("key"), current_boundaries),
        )
        boundaries = set(current_boundaries)
        for key in _sample_quantiles(
            key_sizes.filter(is_oversized), size_limit / 2, seed=attempt
        ):
            # Isolate the key's text-hash group. Split within a group only if it spans the range.
            enclosing_range = ranges[bisect(current_boundaries, key)]
            if _get_text_hash(enclosing_range.first_key) == _get_text_hash(
                enclosing_range.last_key
            ):
                boundaries |= {key, key + 1}
            else:
                boundaries |= {
                    _get_text_hash(key) << _ID_BITS,
                    (_get_text_hash(key) + 1) << _ID_BITS,
                }
        ranges = _collect_range_stats(key_sizes, sorted(boundaries))


def _collect_range_stats(
    key_sizes: DataFrame, boundaries: list[int]
) -> list[_KeyRange]:
    stats = key_sizes.groupBy(
        find_range_index(col("key"), boundaries).alias("range")
    ).agg(F.min("key"), F.max("key"), F.sum("n_bytes"), F.sum("n_rows"))
    return sorted(_KeyRange(*row) for row in stats.drop("range").collect())


def _sample_quantiles(key_sizes: DataFrame, split_bytes: float, seed: int) -> list[int]:
    """Estimate the keys at which the cumulative size crosses each multiple of ``split_bytes``.

    Keys are sampled with probability proportional to size and weighted by size / probability.
    """
    bytes_per_sample = split_bytes / _SAMPLES_PER_SPLIT
    uniform = xxhash64("key", lit(seed)) / 2.0**64 + 0.5
    sample = (
        key_sizes.filter(uniform * bytes_per_sample < col("n_bytes"))
        .toArrow()
        .sort_by("key")
    )
    split_idx = (
        np.cumsum(np.maximum(sample["n_bytes"].to_numpy(), bytes_per_sample))
        // split_bytes
    )
    return sample["key"].to_numpy()[np.diff(split_idx, prepend=0) > 0].tolist()


def _assign_ranges_to_shards(
    ranges: list[_KeyRange], n_shards: int
) -> list[dict[str, int]]:
    """Return each range's shard and first slot, keeping identical texts together if balance allows."""
    byte_offsets = lengths_to_offsets([r.n_bytes for r in ranges])
    is_group_boundary = [
        _get_text_hash(a.last_key) != _get_text_hash(b.first_key)
        for a, b in zip(ranges, ranges[1:])
    ]
    group_offsets = np.concatenate(
        [byte_offsets[:1], byte_offsets[1:-1][is_group_boundary], byte_offsets[-1:]]
    )
    target_offsets = byte_offsets[-1] * np.arange(1, n_shards) / n_shards
    aligned_offsets = _find_nearest(group_offsets, target_offsets)
    is_close = (
        abs(aligned_offsets - target_offsets)
        <= np.diff(byte_offsets).max(initial=0) / 2
    )
    shard_starts = np.sort(
        np.where(is_close, aligned_offsets, _find_nearest(byte_offsets, target_offsets))
    )

    shards = np.searchsorted(shard_starts, byte_offsets[:-1], side="right")
    row_offsets = lengths_to_offsets([r.n_rows for r in ranges])
    first_slots = row_offsets[:-1] - row_offsets[np.searchsorted(shards, shards)]
    return [
        {"shard": s, "first_slot": f}
        for s, f in zip(shards.tolist(), first_slots.tolist())
    ]


def _find_nearest(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return sorted_values[
        np.searchsorted((sorted_values[:-1] + sorted_values[1:]) / 2, targets)
    ]
