"""Hamming-distance self-join of 64-bit fingerprints, using deletion variants.

Each fingerprint is split into ``k // 2 + 1`` segments. If two fingerprints differ in at most ``k``
bits, some segment differs in at most one bit, and matches once that bit is treated as a wildcard
(Zhang et al., "HmSearch", 2013). Each fingerprint is therefore indexed under 64 signatures, one per
wildcard position, the index is self-joined on the signature, and the candidate pairs are verified.
There are no false negatives.

A variant has only about twenty bits, so with billions of fingerprints thousands collide on each one
by chance. These candidates are pruned using their remaining bits before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from sheetfold.operators.joins import join_lookup
from sheetfold.scratch import stage
from sheetfold.shipping import ship_package

N_BITS = 64
_SIGNATURE_COLUMNS = ["wildcard", "variant"]
# Bounds memory use during candidate verification, regardless of tile size.
_COMPARISON_BATCH_SIZE = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_key_threshold: int = 16,
    tile_size: int = 1 << 14,
) -> DataFrame:
    """Return edges ``high > low`` that span each cluster of near-duplicate fingerprints.

    The edges give the distinct ``fingerprint`` values the same connected components as the full set
    of pairs within ``max_distance``. Signatures shared by at most ``hot_key_threshold`` fingerprints
    are joined row by row. Hot keys are split into tiles of about ``tile_size``, and each tile pair
    emits only a spanning forest, so a large cluster neither overloads one task nor expands into all
    its pairs. Both settings affect only how work is distributed, not the resulting components.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be from 0 to {N_BITS - 1}")
    segment_masks = build_segment_masks(max_distance)
    index = _build_variant_index(fingerprints, segment_masks)
    hot_keys = stage(
        index.groupBy(*_SIGNATURE_COLUMNS)
        .count()
        .filter(col("count") > hot_key_threshold)
    )
    regular_rows = join_lookup(index, hot_keys, _SIGNATURE_COLUMNS, "left_anti")
    hot_key_rows = join_lookup(index, hot_keys, _SIGNATURE_COLUMNS)
    return _join_rows(regular_rows, segment_masks, max_distance).union(
        _join_tile_pairs(hot_key_rows, tile_size, max_distance)
    )


def build_segment_masks(max_distance: int) -> list[int]:
    """Return the bitmask of each segment, least significant first.

    By the pigeonhole principle, a pair within ``max_distance`` differs by at most one bit in at
    least one segment.
    """
    segments = np.array_split(np.arange(N_BITS), max_distance // 2 + 1)
    return [sum(1 << bit for bit in bits.tolist()) for bits in segments]


def _build_variant_index(
    fingerprints: DataFrame, segment_masks: list[int]
) -> DataFrame:
    masks = [
        mask ^ (1 << bit)
        for mask in segment_masks
        for bit in range(N_BITS)
        if mask >> bit & 1
    ]
    wildcards = posexplode(array(*map(_mask_literal, masks))).alias("wildcard", "mask")
    variant = col("fingerprint").bitwiseAND(col("mask")).alias("variant")
    return fingerprints.select("fingerprint", wildcards).select(
        "wildcard", variant, "fingerprint"
    )


def _join_rows(
    index: DataFrame, segment_masks: list[int], max_distance: int
) -> DataFrame:
    """Self-join to find near pairs, emitting each only under its first shared signature."""
    high_df, low_df = (
        index.withColumnRenamed("fingerprint", side) for side in ("high", "low")
    )
    difference = col("high").bitwiseXOR(col("low"))
    return (
        high_df.join(low_df.hint("merge"), _SIGNATURE_COLUMNS)
        .filter((col("high") > col("low")) & (bit_count(difference) <= max_distance))
        .filter(col("wildcard") == _first_shared_wildcard(difference, segment_masks))
        .select("high", "low")
    )


def _first_shared_wildcard(difference: Column, segment_masks: list[int]) -> Column:
    def find_shared_wildcard(segment_mask: int) -> Column:
        differing_bits = difference.bitwiseAND(_mask_literal(segment_mask))
        lowest_bit = (segment_mask & -segment_mask).bit_length() - 1
        return when(differing_bits == 0, lowest_bit).when(
            bit_count(differing_bits) == 1, length(F.bin(differing_bits)) - 1
        )

    return coalesce(*map(find_shared_wildcard, segment_masks))


def _join_tile_pairs(index: DataFrame, tile_size: int, max_distance: int) -> DataFrame:
    n_tiles = ceil(col("count") / tile_size)
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    tiles = index.groupBy(
        *_SIGNATURE_COLUMNS, n_tiles.alias("n_tiles"), tile.alias("tile")
    ).agg(collect_list("fingerprint").alias("members"))
    tile_id = col("tile")
    later_ids = sequence(tile_id, col("n_tiles") - 1)
    earlier_ids = sequence(lit(0).cast("long"), tile_id)
    join_keys = [*_SIGNATURE_COLUMNS, "first_tile", "second_tile"]
    first_tiles = tiles.select(
        *_SIGNATURE_COLUMNS, tile_id, explode(later_ids), "members"
    ).toDF(*join_keys, "firsts")
    second_tiles = tiles.select(
        *_SIGNATURE_COLUMNS, explode(earlier_ids), tile_id, "members"
    ).toDF(*join_keys, "seconds")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _build_spanning_forest(
                    first.values.to_numpy(), second.values.to_numpy(), max_distance
                )
                for first, second in zip(*batch.columns)
            ]
            high, low = np.unique(np.concatenate(forests), axis=0).T
            yield pa.record_batch({"high": high, "low": low})

    ship_package(index.sparkSession)
    tile_pairs = first_tiles.join(second_tiles.hint("merge"), join_keys).select(
        "firsts", "seconds"
    )
    return tile_pairs.mapInArrow(verify_candidates, "high long, low long")


def _build_spanning_forest(
    first_tile: np.ndarray, second_tile: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find on two tiles and return an edge from each non-root fingerprint to its root.

    The root is the smallest fingerprint in a connected component of near pairs.
    """
    nodes = np.union1d(first_tile, second_tile)
    roots = np.arange(len(nodes))
    for pairs in _iter_near_pairs(nodes.view(np.uint64), max_distance):
        pair_roots = roots[pairs]
        while (pair_roots := pair_roots[:, pair_roots[0] != pair_roots[1]]).size:
            np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pair_roots = roots[pair_roots]
    return np.stack([nodes, nodes[roots]], axis=1)[nodes != nodes[roots]]


def _iter_near_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of near pairs among distinct fingerprints, as ``(2, n)`` index arrays."""
    if len(fingerprints) < 2:
        return
    for order, lookahead in _plan_sorted_scans(fingerprints, max_distance):
        wrapped_order = np.concatenate([order, order[:lookahead]])
        windows = sliding_window_view(fingerprints[wrapped_order], lookahead + 1)
        n_rows = max(1, _COMPARISON_BATCH_SIZE // lookahead)
        for start in range(0, len(fingerprints), n_rows):
            rows = windows[start : start + n_rows]
            matches = np.flatnonzero(
                np.bitwise_count(rows[:, 1:] ^ rows[:, :1]) <= max_distance
            )
            row, offset = np.divmod(matches, lookahead)
            yield wrapped_order[start + np.stack([row, row + offset + 1])]


def _plan_sorted_scans(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple[np.ndarray, int]]:
    """Return circular ``(order, lookahead)`` scans that together cover every near pair.

    The varying bits are assigned round-robin to ``max_distance + 1`` blocks. A near pair matches on
    at least one whole block, so sorting by that block puts both in the same run. For small or
    tightly clustered inputs, one all-pairs scan with a lookahead of half the input is cheaper.
    """
    all_pairs_plan = [(np.arange(len(fingerprints)), len(fingerprints) // 2)]
    if len(fingerprints) ** 2 <= _COMPARISON_BATCH_SIZE:
        return all_pairs_plan
    varying_mask = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    bits = [1 << bit for bit in range(N_BITS) if varying_mask >> bit & 1]
    block_plan = []
    for block_index in range(max_distance + 1):
        block = fingerprints & np.uint64(sum(bits[block_index :: max_distance + 1]))
        longest_run = int(np.unique_counts(block).counts.max())
        if longest_run > 1:
            block_plan.append((block.argsort(), longest_run - 1))
    return min(
        all_pairs_plan,
        block_plan,
        key=lambda scans: sum(lookahead for _, lookahead in scans),
    )


def _mask_literal(mask: int) -> Column:
    return lit(np.uint64(mask).view(np.int64).item()).cast("long")
