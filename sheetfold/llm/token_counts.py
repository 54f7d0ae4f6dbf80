"""Exact token counting that distributes very large documents across tasks.

A long text is split into overlapping chunks, which are encoded independently. Tokens near the ends
of a chunk may be wrong, so adjacent chunks are merged at a word boundary in their overlap that is
guaranteed to be a boundary of the full text. By induction:

* The first chunk starts at a true boundary. The word pattern looks only a few characters ahead, so
  the chunk's boundaries are correct except within that lookahead margin of its end.
* The pattern has no lookbehind, and tokens never span words. Starting from a shared true boundary,
  the next chunk's tokens are therefore also correct, up to its own margin.

If an overlap contains no shared boundary, for example inside a very long word, the document is
retried with a larger overlap. In the worst case the whole document becomes a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    lead,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from sheetfold.llm.blocks import build_list_array, map_blocks, lengths_to_offsets
from sheetfold.llm.bpe import BytePairCodec
from sheetfold.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    sanitised_text,
    explode_duplicates,
)
from sheetfold.scratch import stage

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 128
_OVERLAP_GROWTH_FACTOR = 16
# Maximum lookahead of the word pattern past a boundary, in addition to a special token's length.
_LOOKAHEAD_CHARS = 3

_CHUNK_FIELDS = f"document {DOCUMENT_KEY_TYPE}, n_bytes long, chunk_no int"
_ENCODED_CHUNK_SCHEMA = f"""{_CHUNK_FIELDS}, n_tokens long,
    head_boundaries array<long>, tokens_before array<long>,
    tail_boundaries array<long>, tokens_after array<long>"""


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    Counts match the ``tokenizers`` library on the full text, regardless of chunk and overlap size.
    No tokens are added, and a special token in the text counts as one token. Null or empty text has
    zero bytes and zero tokens. Duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    codec = BytePairCodec.from_file(tokenizer_path)
    texts = pending = docs.select(
        document_key().alias("document"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        lit(0).alias("chunk_no"),
        sanitised_text().alias("text"),
    )
    aligned_counts = []
    while True:
        chunks = _split_into_chunks(pending, chunk_chars, overlap_chars)
        encode = partial(_encode_chunks, codec, chunk_chars, overlap_chars)
        merged = stage(
            _merge_chunk_counts(map_blocks(chunks, encode, _ENCODED_CHUNK_SCHEMA))
        )
        aligned_counts.append(merged.filter("aligned"))
        unaligned = merged.filter(~col("aligned")).select("document")
        if unaligned.isEmpty():
            break
        pending = texts.join(stage(unaligned), "document", "left_semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)

    rows = explode_duplicates(reduce(DataFrame.union, aligned_counts))
    return rows.select("document.doc_id", "n_bytes", "n_tokens", "n_chunks")


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks starting ``stride`` characters apart. Only long texts are shuffled."""

    def split_long_texts(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            chunks = [
                row
                | {
                    "chunk_no": chunk_no,
                    "text": row["text"][start : start + stride + overlap],
                }
                for row in block.to_pylist()
                for chunk_no, start in enumerate(
                    range(0, max(1, len(row["text"]) - overlap), stride)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks, block.schema)

    is_long = col("n_bytes") > stride + overlap
    chunks = map_blocks(
        texts.filter(is_long), split_long_texts, f"{_CHUNK_FIELDS}, text string"
    )
    return texts.filter(~is_long).union(
        chunks.hint("rebalance", "document", "chunk_no")
    )


def _encode_chunks(
    codec: BytePairCodec, stride: int, overlap: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's token count and the word boundaries in its head and tail overlaps.

    Boundary offsets are relative to the start of the overlap.
    """
    margin = max(map(len, codec.vocabulary.special_ids), default=0) + _LOOKAHEAD_CHARS
    for block in blocks:
        _, word_offsets, char_offsets, token_offsets = codec.encode(block["text"])
        word_starts = word_offsets[:-1]
        word_ends = word_offsets[1:]
        char_starts = char_offsets[word_starts]
        char_ends = char_offsets[word_ends]
        has_head = pc.greater(block["chunk_no"], 0).to_numpy(zero_copy_only=False)
        head_words, head_rows, head_offsets = _find_indices_in_ranges(
            char_offsets, char_starts, char_starts + overlap * has_head
        )
        tail_words, tail_rows, tail_offsets = _find_indices_in_ranges(
            char_offsets, char_starts + stride, char_ends - margin
        )
        yield pa.record_batch(
            {
                **{name: block[name] for name in ("document", "n_bytes", "chunk_no")},
                "n_tokens": token_offsets[word_ends] - token_offsets[word_starts],
                "head_boundaries": build_list_array(
                    char_offsets[head_words] - char_starts[head_rows], head_offsets
                ),
                "tokens_before": build_list_array(
                    token_offsets[head_words] - token_offsets[word_starts[head_rows]],
                    head_offsets,
                ),
                "tail_boundaries": build_list_array(
                    char_offsets[tail_words] - char_starts[tail_rows] - stride,
                    tail_offsets,
                ),
                "tokens_after": build_list_array(
                    token_offsets[word_ends[tail_rows]] - token_offsets[tail_words],
                    tail_offsets,
                ),
            }
        )


def _find_indices_in_ranges(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the sorted ``values`` that fall in each half-open range ``[low, high)``.

    Returns their indices, the range index of each match, and list offsets grouping them by range.
    """
    starts = np.searchsorted(values, lows)
    counts = (np.searchsorted(values, highs) - starts).clip(0)
    offsets = lengths_to_offsets(counts)
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids)) - offsets[range_ids] + starts[range_ids],
        range_ids,
        offsets,
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, subtracting the excess tokens in each overlap."""
    # Duplicate rows produce duplicate chunks. Count them before the shuffle and merge them once.
    chunks = encoded.groupBy(encoded.columns).count()
    chunk_window = Window.partitionBy("document").orderBy("chunk_no")
    head = struct("head_boundaries", "tokens_before")
    chunk_pairs = chunks.withColumn("next", lead(head).over(chunk_window))

    boundary = array_min(array_intersect("tail_boundaries", "next.head_boundaries"))
    overlap_tokens = when(col("next").isNull(), 0).otherwise(
        map_from_arrays("tail_boundaries", "tokens_after")[boundary]
        + map_from_arrays("next.head_boundaries", "next.tokens_before")[boundary]
    )
    return chunk_pairs.groupBy("document", "n_bytes").agg(
        F.sum(col("n_tokens") - overlap_tokens).alias("n_tokens"),
        every(overlap_tokens.isNotNull()).alias("aligned"),
        count("*").alias("n_chunks"),
        F.min("count").alias("n_rows"),
    )
