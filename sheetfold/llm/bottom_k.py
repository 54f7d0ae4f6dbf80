"""Document fingerprints as bottom-k sketches (Broder, 1997), using only native Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles. A
sketch with fewer than ``k`` hashes contains all of them, so its estimates are exact. The sketch of
a union is the ``k`` smallest hashes of the input sketches, so sketches are mergeable across chunks
and across texts. Sketches that are merged or compared must have the same ``k``. A null sketch gives
null estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sheetfold.llm.documents import unique_column_name, sanitised_text
from sheetfold.llm.expressions import evaluate_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
# Long texts are sketched in chunks of this many shingles to avoid holding all hashes in memory.
SHINGLES_PER_CHUNK = 4096
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HEX_DIGITS = 16


def add_sketches(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each document's ``sketch`` and its estimated distinct shingle count, ``n_shingles``.

    Null, empty and blank texts get an empty sketch, and identical texts get identical sketches. All
    rows are preserved, including duplicates and null ids; empty input gives empty output. Existing
    columns with these two names are overwritten and all others pass through. No shuffle is needed.
    """
    with_sketches = docs.withColumn(
        "sketch", build_sketch(sanitised_text(), k, shingle_words)
    )
    return with_sketches.withColumn(
        "n_shingles", estimate_distinct_count(col("sketch"), k)
    )


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return the keys and merged ``sketch`` of each group, such as a source or a book's chapters.

    For ``k`` up to 1,000, each task keeps only its ``k`` smallest hashes per group before the
    shuffle, so skewed groups are safe. Null keys are grouped like any other value, and null
    sketches are treated as empty.
    """
    hash_col = unique_column_name(sketches, "hash")
    rank_col = unique_column_name(sketches, "rank")
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    return (
        sketches.select(*keys, explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )


def build_sketch(
    text: Column,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    part_shingles: int = SHINGLES_PER_CHUNK,
) -> Column:
    """Build the sketch of the lowercased text. A text with too few words forms a single shingle."""
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs at least two hashes, and a shingle at least one word"
        )

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_words, lit(0))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            shingle_starts = sequence(
                chunk_start, least(chunk_start + part_shingles - 1, last_start)
            )
            return merge_sketches(acc, transform(shingle_starts, hash_shingle), k)

        empty_sketch = array().cast("array<long>")
        chunk_starts = sequence(lit(0), last_start, lit(part_shingles))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty_sketch, merge_chunk)
        ).otherwise(empty_sketch)

    return evaluate_once(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), sketch_words
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; return 1 if both are empty."""
    return _overlap_fraction(
        merge_sketches(left, right, k), array_intersect(left, right), lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the query's shingles in the reference; 1 if the query is empty.

    Only hashes within the range of both sketches are comparable. The estimate is null if there are
    none, which happens when the reference text is roughly ``k`` or more times as long as the query.
    """
    comparable_hashes = F.filter(
        query, lambda value: coalesce(value <= get(reference, k - 1), lit(True))
    )
    return _overlap_fraction(comparable_hashes, reference, when(size(query) == 0, 1.0))


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (Beyer et al., 2007)."""
    normalised_kth_hash = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), normalised_kth_hash), array_size(hashes).cast("double")
    )


def to_fingerprint(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    hex_hashes = transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
    return lower(array_join(hex_hashes, ""))


def _overlap_fraction(sample: Column, reference: Column, if_empty: Column) -> Column:
    def compute_fraction(hashes: Column) -> Column:
        n_matches = array_size(array_intersect(hashes, reference))
        return when(size(hashes) == 0, if_empty).otherwise(n_matches / size(hashes))

    return evaluate_once(sample, compute_fraction)
