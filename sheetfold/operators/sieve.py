"""Bloom filter that drops non-matching rows at scan time, before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

# Each key sets a few bits in one 64-bit word. The false positive rate is about 1%.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
# Every task holds the filter, so cap it at 16 MB. Beyond that capacity, false positives increase.
_MAX_WORDS = 1 << 21
_WORDS_PER_PAGE = 1 << 12


def bloom_might_contain(keys_df: DataFrame, *key: Column | str) -> Column:
    """Return a Bloom filter predicate that is true if ``key`` matches a row of ``keys_df``.

    It may give occasional false positives and is never null. The columns must match in order and
    type. ``keys_df`` is counted eagerly and read again later, so it should be staged.
    """
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    zero_words_df = keys_df.sparkSession.range(n_words).select("id", lit(0))
    words_df = (
        keys_df.select(*_word_index_and_mask(xxhash64(*keys_df.columns), n_words))
        .union(zero_words_df)
        .toDF("position", "bits")
        .groupBy("position")
        .agg(bit_or("bits").alias("bits"))
    )
    ordered_bits = sort_array(collect_list(struct("position", "bits")))["bits"]
    page_index = floor(col("position") / _WORDS_PER_PAGE)
    pages_df = words_df.groupBy(page_index).agg(ordered_bits).toDF("position", "bits")
    word_index, mask = _word_index_and_mask(xxhash64(*key), n_words)
    word = get(pages_df.agg(flatten(ordered_bits)).scalar(), word_index)
    return word.bitwiseAND(mask).eqNullSafe(mask)


def _word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and its bitmask within that word."""
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return pmod(shiftright(key_hash, 32), n_words).cast("int"), mask
