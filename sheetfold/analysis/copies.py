"""Detect exact and near-duplicate sheets delivered under different names.

Each sheet is aggregated to a fixed-size summary in a single pass, so raw rows are never shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    zip_with,
)

from sheetfold.functions.ids import normalise_case
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# Each LSH band is a fixed subset of the MinHash values. Two sheets collide in at least one band
# 99% of the time at similarity 0.8, but only 5% of the time at 0.5.
_N_MINIMA, _N_BANDS, _BAND_WIDTH = 96, 72, 10
# Prune candidates whose MinHash similarity estimate is more than this far below the threshold.
_SIGNATURE_MARGIN = 0.08
# A theta sketch retains 2**12 row hashes: exact for smaller sheets, within 0.02 for larger ones.
_SKETCH_BITS = 12
# Approximate number of members per block when expanding groups into pairs.
_BLOCK_SIZE = 256
_SIDES = ("a", "b")


def find_identical_sheets(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sheets that have the same multiset of rows as another sheet, ignoring row order.

    The fingerprint is the row count plus the exact sums of two 64-bit row hashes, so the collision
    probability for two different sheets is about 2**-128.
    """
    columns = [col(name) for name in ("id", *settings.value_columns)]
    hash_sums = [
        F.sum(_row_hash(columns, seed).cast("decimal(28, 0)")) for seed in (1, 2)
    ]
    fingerprints_df = stage(
        rows.groupBy("sheet_id").agg(
            count("*").alias("n_rows"), array(*hash_sums).alias("sums")
        )
    )
    groups_df = fingerprints_df.groupBy("n_rows", "sums").agg(
        F.min("sheet_id").alias("first_sheet_id"), count("*").alias("n_copies")
    )
    duplicates_df = join_lookup(
        fingerprints_df, groups_df.filter(col("n_copies") > 1), ["n_rows", "sums"]
    )
    return duplicates_df.select("sheet_id", "first_sheet_id", "n_copies", "n_rows")


def find_similar_sheets(
    rows: DataFrame, min_similarity: float = 0.7, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find near-duplicate sheet pairs, with the Jaccard similarity of their distinct data rows.

    Sheets are first deduplicated by content digest, and MinHash LSH generates candidate pairs.
    Candidates are pruned on their MinHash signatures before being scored on the much larger theta
    sketches. Matching digests are then expanded back to sheet pairs, which produces only as many
    rows as the final result.
    """
    signatures_df = stage(_build_minhash_signatures(rows, settings))
    deduped_df = stage(
        signatures_df.groupBy("content").agg(
            first("sketch").alias("sketch"), F.min("minima").alias("minima")
        )
    )
    members_df = signatures_df.select(
        col("content").alias("group"), col("sheet_id").alias("member")
    )
    exact_matches_df = _build_self_edges(members_df).withColumn("similarity", lit(1.0))
    scored_df = _scored(
        _find_lsh_candidates(deduped_df, min_similarity - _SIGNATURE_MARGIN), deduped_df
    )
    near_matches_df = stage(scored_df).filter(col("similarity") >= min_similarity)
    pairs = _expand_to_member_pairs(
        near_matches_df.unionByName(exact_matches_df), members_df
    )
    return pairs.withColumnsRenamed({"a": "sheet_a", "b": "sheet_b"})


def _row_hash(columns: list[Column], seed: int) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(lit(seed), *columns, *(column.isNull() for column in columns))


def _build_minhash_signatures(rows: DataFrame, settings: Settings) -> DataFrame:
    """Compute each sheet's theta sketch, sketch digest and MinHash signature from its data rows."""
    columns = [normalise_case("id", settings), *map(col, settings.value_columns)]
    hashed_df = filter_data_rows(rows, settings).select(
        "sheet_id", _row_hash(columns, 0).alias("row")
    )
    minhashes = array(*(F.min(xxhash64(lit(seed), "row")) for seed in range(_N_MINIMA)))
    signatures_df = hashed_df.groupBy("sheet_id").agg(
        theta_sketch_agg("row", _SKETCH_BITS).alias("sketch"), minhashes.alias("minima")
    )
    return signatures_df.withColumn("content", sha2("sketch", 256))


def _find_lsh_candidates(signatures_df: DataFrame, min_match_ratio: float) -> DataFrame:
    """Find digest pairs that share a band and at least ``min_match_ratio`` of their MinHashes."""
    band_indices = (
        random.Random(n).sample(range(_N_MINIMA), _BAND_WIDTH) for n in range(_N_BANDS)
    )
    band_hashes = (
        expr(f"xxhash64({', '.join(f'minima[{i}]' for i in band)})")
        for band in band_indices
    )
    buckets_df = stage(
        signatures_df.select(explode(array(*band_hashes)), "content").toDF(
            "group", "member"
        )
    )
    pairs = _join_pair_attributes(
        _expand_to_member_pairs(_build_self_edges(buckets_df), buckets_df).distinct(),
        signatures_df,
        "minima",
    )
    matches = array_remove(zip_with("minima_a", "minima_b", lambda a, b: a == b), False)
    return pairs.filter(size(matches) >= min_match_ratio * _N_MINIMA).select(*_SIDES)


def _join_pair_attributes(
    pairs: DataFrame, signatures_df: DataFrame, column: str
) -> DataFrame:
    for side in _SIDES:
        lookup_df = signatures_df.select("content", column).toDF(
            side, f"{column}_{side}"
        )
        pairs = join_lookup(pairs, lookup_df, [side])
    return pairs


def _scored(candidates_df: DataFrame, signatures_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard ``similarity`` of each candidate pair from its theta sketches."""
    candidates_df = _join_pair_attributes(candidates_df, signatures_df, "sketch")
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS + 2)
    )
    return candidates_df.select(
        "a", "b", (intersection_size / union_size).alias("similarity")
    )


def _build_self_edges(members_df: DataFrame) -> DataFrame:
    """Return a self-edge for each group with more than one member."""
    multi_member_df = members_df.groupBy("group").count().filter(col("count") > 1)
    return multi_member_df.select(col("group").alias("a"), col("group").alias("b"))


def _expand_to_member_pairs(edges_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand edges between groups ``a`` and ``b`` into ordered pairs of their members.

    To limit skew, large groups are split into blocks that salt the join key. No pair is dropped.
    """
    block_counts_df = members_df.groupBy("group").agg(
        ceil(count("*") / _BLOCK_SIZE).alias("n_blocks")
    )
    block_id = pmod(xxhash64("member"), col("n_blocks"))
    salted_df = join_lookup(members_df, block_counts_df, ["group"]).select(
        "group", block_id, "member"
    )

    pairs = edges_df
    for side in _SIDES:
        block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
        with_counts_df = join_lookup(
            pairs, block_counts_df.toDF(side, "n_blocks"), [side]
        )
        pairs = with_counts_df.withColumn(f"block_{side}", block_ids).drop("n_blocks")
    pairs = pairs.hint("rebalance", "a", "block_a", "b", "block_b")
    for side in _SIDES:
        join_keys = [side, f"block_{side}"]
        pairs = pairs.join(salted_df.toDF(*join_keys, f"member_{side}"), join_keys)

    is_canonical_pair = (col("a") != col("b")) | (col("member_a") < col("member_b"))
    return pairs.filter(is_canonical_pair).select(
        least("member_a", "member_b").alias("a"),
        greatest("member_a", "member_b").alias("b"),
        *edges_df.drop(*_SIDES).columns,
    )
