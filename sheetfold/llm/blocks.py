"""Process text on executors in Arrow blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sheetfold.shipping import ship_package

# Per-task memory usage scales with this size, or with the longest text if that is larger.
BLOCK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices within the size limit. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_end_offset = end_offsets[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_end_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def make_block_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function mapping a block of texts or arrays to one result each."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block_slice in batch_by_size(_get_lengths(values), BLOCK_BYTES):
                yield func(values[block_slice])

    ship_package(spark)
    return arrow_udf(apply, return_type)


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``mapInArrow`` to blocks with at most ``block_bytes`` in the ``text`` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[block_slice]
            for batch in batches
            for block_slice in batch_by_size(_get_lengths(batch["text"]), block_bytes)
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, schema)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def concat_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer, along with their offsets into it."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`concat_to_buffer`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting the flat values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> pa.ListArray:
    """Tokenise each text on the ASCII separators, lowercasing only A-Z."""
    data, offsets = concat_to_buffer(pc.ascii_lower(texts))
    is_word_byte = np.isin(np.arange(256), list(separators), invert=True)[data]
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = data[is_word_byte]
    words = build_string_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return build_list_array(
        words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def _get_lengths(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()
