"""Near-duplicate detection with SimHash (Charikar, 2002).

The similarity graph is built over distinct fingerprints, so a group of exact duplicates costs the
same as a single document. Near-duplicate groups are the connected components of that graph.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, first, lit, struct
from xxhash import xxh64_intdigest

from sheetfold.llm.blocks import make_block_udf, concat_to_buffer, split_words
from sheetfold.llm.documents import document_key, sanitised_text
from sheetfold.llm.hamming_join import N_BITS, find_spanning_edges
from sheetfold.operators.graphs import connected_components
from sheetfold.operators.joins import join_salted
from sheetfold.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Shingles per batch, small enough that the per-bit counts fit in 16 bits.
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and are
    grouped like any other. Duplicate rows are all returned. Null ids sort last, so ``component_id``
    is null only if every id in the group is null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return join_salted(
        fingerprints,
        _select_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, with columns unchanged.

    The row with the smallest id is kept. Ties between equal or null ids are broken by text hash,
    and an arbitrary row is kept among those with the same id and text.
    """
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    rows = docs.select(document_key().alias("document"), struct("*").alias("row"))
    keys_to_keep = representatives.select(
        col("keeper").alias("document"), lit(True).alias("wanted")
    )
    # Deduplicate and select representatives in one aggregation so the text is shuffled only once.
    return (
        rows.unionByName(keys_to_keep, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            bool_or("wanted").alias("wanted"),
        )
        .filter("wanted")
        .select("row.*")
    )


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces.
    Repeated shingles count each time. A text with fewer words forms a single shingle, and a text
    with no words has none.
    """
    words = split_words(texts)
    word_bytes, offsets = concat_to_buffer(words.values)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))
    row_offsets = words.offsets.to_numpy()

    fingerprint_bits = np.zeros((len(texts), N_BITS), bool)
    for row in np.flatnonzero(np.diff(row_offsets)):
        word_bounds = word_starts[row_offsets[row] : row_offsets[row + 1] + 1]
        width = min(shingle_words, len(word_bounds) - 1)
        fingerprint_bits[row] = _majority_bits(
            joined_words, word_bounds[:-width], word_bounds[width:] - 1
        )
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))


def _majority_bits(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(N_BITS, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(starts)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_fn = partial(simhashes, shingle_words=shingle_words)
    fingerprint = make_block_udf(docs.sparkSession, simhash_fn, "long")(
        sanitised_text()
    )
    return stage(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``keeper``, the key of its group's representative."""
    sort_key = struct(col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_root = stage(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = with_root.groupBy("root").agg(
        F.min("first")["document"].alias("keeper")
    )
    return join_salted(with_root.drop("first"), representatives, ["root"]).drop("root")
