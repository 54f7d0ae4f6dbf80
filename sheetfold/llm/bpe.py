"""Byte-pair encoding (BPE) and decoding, producing the same ids as the ``tokenizers`` library.

Each word is stored as a contiguous row of symbols, with a parallel row holding the merge rank of
each adjacent pair. A merge step finds the lowest-ranked pair, merges it and recomputes the two
neighbouring ranks. Steps are vectorised over a block's distinct words with the same symbol count.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sheetfold.llm.blocks import (
    make_block_udf,
    build_list_array,
    build_string_array,
    concat_to_buffer,
    lengths_to_offsets,
)
from sheetfold.llm.documents import sanitised_text
from sheetfold.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    Vocabulary,
    pair_key,
    read_vocabulary,
    get_tokenizer_path,
)
from sheetfold.llm.word_boundaries import character_classes, find_word_offsets

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 96
_PACKED_ID_DTYPE = np.dtype("<i4")
_NO_TOKEN = -1
_NO_RANK = np.iinfo(np.uint32).max


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, packed: bool = False
) -> DataFrame:
    """Tokenize each document and add ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    The ids are an array or, if ``packed``, binary little-endian 32-bit integers that training data
    loaders can memory-map. No tokens are added and there is no truncation or padding; special token
    strings map to their ids. Null or empty text yields no tokens. All rows are kept, including
    duplicates and null ids, and empty input gives empty output. Existing columns with either name
    are overwritten and all others pass through.
    """
    codec = BytePairCodec.from_file(tokenizer_path)
    spark = docs.sparkSession
    if packed:
        encode_udf = make_block_udf(
            spark, lambda texts: _pack_token_ids(codec.token_ids(texts)), "binary"
        )
        n_tokens = F.length("token_ids") / _PACKED_ID_DTYPE.itemsize
    else:
        encode_udf = make_block_udf(spark, codec.token_ids, "array<int>")
        n_tokens = F.size("token_ids")
    encoded = docs.withColumn("token_ids", encode_udf(sanitised_text()))
    return encoded.withColumn("n_tokens", n_tokens.cast("long"))


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a ``decoded`` column, replacing any existing one.

    Special tokens are kept. Null and unknown ids are skipped, a null value decodes to an empty
    string, and invalid UTF-8 becomes U+FFFD. Rows and other columns pass through as in
    :func:`encode`.
    """
    codec = BytePairCodec.from_file(tokenizer_path)

    def decode_block(token_ids: pa.Array) -> pa.Array:
        return codec.decode(
            token_ids
            if pa.types.is_list(token_ids.type)
            else _unpack_token_ids(token_ids)
        )

    decode_udf = make_block_udf(encoded.sparkSession, decode_block, "string")
    return encoded.withColumn("decoded", decode_udf(col("token_ids")))


class EncodedBlock(NamedTuple):
    """Flattened token ids for a block of texts. Each offset array ends with the total count."""

    ids: pa.Array
    text_words: np.ndarray
    """Start offset of each text, in words."""
    word_chars: np.ndarray
    """Start offset of each word, in code points."""
    word_tokens: np.ndarray
    """Start offset of each word, in tokens."""


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for the Arrow blocks of a Spark task."""

    vocabulary: Vocabulary
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairCodec:
        """Load a codec from a tokenizer file, by default the 50k one in ``TOKENIZER_DIR``."""
        return cls(
            read_vocabulary(path or get_tokenizer_path(DEFAULT_TOKENIZER)),
            character_classes(),
        )

    def encode(self, texts: pa.Array) -> EncodedBlock:
        """Tokenize the texts and return their token ids and word offsets."""
        data, text_bytes = concat_to_buffer(texts)
        char_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        text_chars = np.searchsorted(char_bytes, text_bytes)
        special_ids = self.vocabulary.special_ids
        word_chars = find_word_offsets(
            str(data, "utf-8"), text_chars, special_ids, self.classes
        )
        words = build_string_array(data, char_bytes[word_chars]).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        text_words = np.searchsorted(word_chars, text_chars)
        return EncodedBlock(ids.flatten(), text_words, word_chars, _list_offsets(ids))

    def token_ids(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        block = self.encode(texts)
        return build_list_array(block.ids, block.word_tokens[block.text_words])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        token_bytes = self.vocabulary.token_bytes
        ids = token_ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        data, token_offsets = concat_to_buffer(token_bytes.take(valid_ids))
        bounds = token_offsets[_list_offsets(token_ids)]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds[:-1], bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word into a buffer with one slot per byte, then drop the unused slots."""
        data, offsets = concat_to_buffer(words)
        byte_ids = self.vocabulary.byte_ids[data]
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = np.full(len(data), _NO_TOKEN, np.int32)
        for special_token, token_id in self.vocabulary.special_ids.items():
            if (word := pc.index(words, special_token).as_py()) >= 0:
                tokens[starts[word]], lengths[word] = token_id, 0

        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short_words(byte_ids, starts[is_short], lengths[is_short], tokens)
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            word = slice(start, start + length)
            tokens[word] = self._merge_long_word(byte_ids[word].tolist())
        is_token = tokens != _NO_TOKEN
        return build_list_array(tokens[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_short_words(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Apply vectorised merges, longest words first, writing the results into ``tokens``.

        A word enters the batch once the active words have shrunk to its length. Each row of
        ``symbols`` is padded at both ends, and ``ranks[:, i]`` is the merge rank of the pair
        ``symbols[:, i]``, ``symbols[:, i + 1]``.
        """
        max_length = lengths.max(initial=0)
        active_starts = np.empty(0, np.int64)
        symbols = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_symbols = np.full((len(new_starts), width + 2), _NO_TOKEN, np.int32)
            new_symbols[:, 1:-1] = byte_ids[new_starts[:, None] + np.arange(width)]
            active_starts = np.concatenate([active_starts, new_starts])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ranks)), merge_pos]
            can_merge = min_rank != _NO_RANK
            tokens[active_starts[~can_merge, None] + np.arange(width)] = symbols[
                ~can_merge, 1:-1
            ]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 2) != merge_pos[:, None]
            )
            symbols = symbols[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            active_starts = active_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            row = np.arange(len(symbols))
            symbols[row, merge_pos] = merged = self.vocabulary.merged_ids[
                min_rank[can_merge]
            ]
            ranks[row, merge_pos - 1] = self._ranks(symbols[row, merge_pos - 1], merged)
            ranks[row, merge_pos] = self._ranks(merged, symbols[row, merge_pos + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. A pair with no rule gives -1, wrapping to ``_NO_RANK``."""
        ranks = self.vocabulary.pairs.get_indexer(pair_key(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Apply all merges to one word using a heap, leaving ``_NO_TOKEN`` in the vacated slots."""
        size, rules = len(symbols), self._rules
        symbols.append(_NO_TOKEN)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        pairs = enumerate(zip(symbols, symbols[1:]))
        heap = [(rules[pair], left) for left, pair in pairs if pair in rules]
        heapq.heapify(heap)
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_pos[left]
            if rules.get((symbols[left], symbols[right])) != rule:
                continue
            symbols[left], symbols[right] = rule[1], _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if pos >= 0 and (
                    rule := rules.get((symbols[pos], symbols[next_pos[pos]]))
                ):
                    heapq.heappush(heap, (rule, pos))
        return symbols[:size]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each pair of token ids to its merge rank and merged id."""
        pairs = (divmod(key, 1 << 32) for key in self.vocabulary.pairs)
        return dict(zip(pairs, enumerate(self.vocabulary.merged_ids.tolist())))


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    data = token_ids.flatten().to_numpy().astype(_PACKED_ID_DTYPE).view(np.uint8)
    return build_string_array(
        data, _PACKED_ID_DTYPE.itemsize * _list_offsets(token_ids)
    ).view(pa.binary())


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = concat_to_buffer(packed)
    return build_list_array(
        data.view(_PACKED_ID_DTYPE).copy(), offsets // _PACKED_ID_DTYPE.itemsize
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0))
