"""A word-level unigram language model with additive smoothing, used as a baseline.

Each text is split into words, with A-Z lowercased, followed by one end token. Given N training
tokens of which V are distinct, a token seen c times has probability (c + 1/2) / (N + (V + 1) / 2).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, zeroifnull

from sheetfold.llm.blocks import (
    build_list_array,
    build_string_array,
    concat_to_buffer,
    split_words,
)
from sheetfold.llm.token_tables import (
    BROADCAST_BYTES,
    Tokenisation,
    count_occurrences,
    sum_token_values,
)
from sheetfold.scratch import stage

_PSEUDO_COUNT = 0.5


def _tokenise_with_end_token(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an end token.

    The end token is the empty string, so it cannot collide with a word.
    """
    words = split_words(texts)
    buffer, word_offsets = concat_to_buffer(words.values)
    text_offsets = words.offsets.to_numpy()
    token_offsets = np.insert(
        word_offsets, text_offsets[1:], word_offsets[text_offsets[1:]]
    )
    return build_list_array(
        build_string_array(buffer, token_offsets),
        text_offsets + np.arange(len(text_offsets)),
    )


_WORD_TOKENISATION = Tokenisation(_tokenise_with_end_token, "string")


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each training ``token``, the total token count N and vocabulary size V."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in all rows. Null or empty text contributes only an end token."""
        counts = stage(count_occurrences(docs, _WORD_TOKENISATION))
        return cls(counts, *counts.agg(zeroifnull(F.sum("count")), count("*")).first())

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and a log10 probability ``score`` per ``document`` key.

        ``n_known`` counts the tokens seen in training. Rows with the same id and text, including
        null ids, are deduplicated and counted in ``n_rows``. Other columns are ignored, and empty
        input returns no rows. An untrained model scores every document 0.
        """
        denominator = self.n_tokens + _PSEUDO_COUNT * (self.n_distinct + 1)
        log_probs = self.counts.withColumn(
            "value", log10((col("count") + _PSEUDO_COUNT) / denominator)
        )
        oov_log_prob = (col("n_tokens") - col("n_found")) * math.log10(
            _PSEUDO_COUNT / denominator
        )
        return sum_token_values(
            docs, _WORD_TOKENISATION, log_probs, broadcast_bytes
        ).select(
            "document",
            "n_rows",
            "n_tokens",
            col("n_found").alias("n_known"),
            (col("total") + oov_log_prob).alias("score"),
        )
