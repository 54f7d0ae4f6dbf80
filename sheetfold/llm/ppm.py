"""Document scoring with prediction by partial matching: PPMC with exclusion (Moffat, 1990).

Each byte is predicted from the longest context of preceding bytes seen in training. A context with
T occurrences of D distinct symbols assigns probability c / (T + D) to a symbol seen c times, and
escapes to the next shorter context with probability D / (T + D). Symbols ruled out by the escape
are excluded from the shorter context's T. Escaping from the empty context falls back to a uniform
distribution over the remaining symbols.

The model is pretrained, and its trie is stored as two tables of unbounded size. A context contains
every symbol of its extensions, so the excluded set depends only on the context being escaped from.
Exclusion thus reduces to one factor per context, and computing a code length takes two joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    sequence,
    shiftright,
    when,
)

from sheetfold import filesystem
from sheetfold.llm.blocks import build_list_array, concat_to_buffer
from sheetfold.llm.token_tables import (
    BROADCAST_BYTES,
    Tokenisation,
    count_occurrences,
    sum_token_values,
)
from sheetfold.operators.joins import join_lookup
from sheetfold.scratch import stage

DEFAULT_ORDER = 4
# An n-gram packs a context and its symbol into a long, with the symbol in the lowest byte.
MAX_ORDER = 6
_N_SYMBOLS = 256
# Pads the context at the start of a text and serves as the end symbol. Never occurs in UTF-8.
_BOUNDARY_SYMBOL = 0xFF


@dataclass(frozen=True)
class PpmModel:
    """A trie of all contexts of up to ``order`` bytes in the ASCII-lowercased training texts."""

    order: int
    symbols: DataFrame
    """One row per ``order`` and ``gram``, with its ``count`` and conditional ``log_p``."""
    contexts: DataFrame
    """One row per ``order`` and ``context``, with its exclusion-adjusted ``log_escape``."""

    @classmethod
    def train(cls, docs: DataFrame, order: int = DEFAULT_ORDER) -> PpmModel:
        """Train on every byte of every row. Null or empty text contributes only an end symbol."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        counts = (
            count_occurrences(docs, _make_ngram_tokenisation(order))
            .withColumn("order", explode(sequence(lit(0), lit(order))))
            .groupBy("order", _truncate_context("token", col("order")).alias("gram"))
            .agg(F.sum("count").alias("count"))
            .withColumn("context", shiftright("gram", 8))
        )
        # A context has at most 256 symbols, so frequent contexts cannot skew this window.
        mass = F.sum(col("count") + 1).over(Window.partitionBy("order", "context"))
        symbols = counts.withColumn("mass", mass)
        symbols = stage(symbols.withColumn("log_p", log10(col("count") / col("mass"))))
        return cls(order, symbols, stage(_compute_escape_weights(symbols)))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> PpmModel:
        """Load a model written by :meth:`save`, for example to score another corpus."""
        order, symbols, contexts = (
            spark.read.parquet(filesystem.literal(f"{location}/{table}"))
            for table in ("order", "symbols", "contexts")
        )
        return cls(order.first()[0], symbols, contexts)

    def save(self, location: str) -> None:
        """Save to a new directory. The order is written last so a partial save cannot be loaded."""
        self.symbols.write.parquet(f"{location}/symbols")
        self.contexts.write.parquet(f"{location}/contexts")
        one_row = self.symbols.sparkSession.range(1, numPartitions=1)
        one_row.select(lit(self.order).alias("order")).write.parquet(
            f"{location}/order"
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return each ``document``'s ``score``: the log10 probability of its text and end symbol.

        ``n_symbols`` is the byte count plus the end symbol, and ``bits_per_symbol`` is the mean
        code length, which is comparable across text lengths. Null or empty text has only the end
        symbol. Rows with the same id (null included) and text are deduplicated and counted in
        ``n_rows``. Other columns are ignored, and empty input returns no rows. A model trained on
        no rows assigns 8 bits to every symbol.
        """
        # Most n-grams match at the full order. Only rare and unseen ones need the backoff lookup.
        full_order_symbols = self.symbols.filter(col("order") == self.order)
        lookup = full_order_symbols.withColumnsRenamed(
            {"gram": "token", "log_p": "value"}
        )
        tokenisation = _make_ngram_tokenisation(self.order)
        return sum_token_values(
            docs, tokenisation, lookup, broadcast_bytes, self._log_probabilities
        ).select(
            "document",
            "n_rows",
            col("n_tokens").alias("n_symbols"),
            col("total").alias("score"),
            (-col("total") * math.log2(10) / col("n_tokens")).alias("bits_per_symbol"),
        )

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log10 probability (``value``) of each distinct full-order n-gram ``token``."""
        order = col("order")
        suffixes = ngrams.withColumn(
            "order", explode(sequence(lit(0), lit(self.order)))
        )
        suffixes = suffixes.withColumn("gram", _truncate_context("token", order))
        symbol_log_probs = self.symbols.select("order", "gram", "log_p")
        matched_order = when(col("log_p").isNotNull(), order).otherwise(-1)
        uniform_log_p = lit(-math.log10(_N_SYMBOLS))
        longest_matches = stage(
            join_lookup(suffixes, symbol_log_probs, ["order", "gram"], "left")
            .groupBy("token")
            .agg(
                F.max(matched_order).alias("found_at"),
                coalesce(max_by("log_p", matched_order), uniform_log_p).alias("value"),
            )
        )
        escaped_contexts = (
            longest_matches.filter(col("found_at") < self.order)
            .withColumn(
                "order", explode(sequence(col("found_at") + 1, lit(self.order)))
            )
            .withColumn("context", shiftright(_truncate_context("token", order), 8))
        )
        escape_weights = join_lookup(
            escaped_contexts, self.contexts, ["order", "context"]
        )
        return (
            longest_matches.select("token", "value")
            .union(escape_weights.select("token", "log_escape"))
            .groupBy("token")
            .agg(F.sum("value").alias("value"))
        )


def _compute_escape_weights(symbols: DataFrame) -> DataFrame:
    """Compute each context's log10 escape probability, renormalised for exclusion."""
    # Join each symbol to its entry one order lower. Below order 0, every symbol has a count of 1.
    lower_order = symbols.select(col("order") + 1, "gram", "count", "mass").toDF(
        "order", "suffix", "excluded", "shorter_mass"
    )
    with_suffix = symbols.withColumn(
        "suffix", _truncate_context("gram", col("order") - 1)
    )
    joined = join_lookup(with_suffix, lower_order, ["order", "suffix"], "left")
    escape_prob = count("*") / F.max("mass")
    remaining_prob = 1 - F.sum("excluded") / F.max("shorter_mass")
    return (
        joined.fillna({"excluded": 1, "shorter_mass": _N_SYMBOLS})
        .groupBy("order", "context")
        .agg(log10(escape_prob / remaining_prob).alias("log_escape"))
    )


def _truncate_context(ngram_col: str, order: Column) -> Column:
    """Truncate the n-gram's context to its last ``order`` bytes."""
    return col(ngram_col) % call_function(
        "shiftleft", lit(1).cast("long"), 8 * (order + 1)
    )


def _make_ngram_tokenisation(order: int) -> Tokenisation:
    return Tokenisation(partial(_extract_ngrams, order=order), "long")


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte and end symbol into an n-gram with its ``order`` preceding bytes."""
    data, offsets = concat_to_buffer(pc.ascii_lower(texts))
    symbols = np.insert(data, offsets[1:], _BOUNDARY_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    # Read the 8-byte window ending at each symbol, then mask earlier texts with boundary symbols.
    padded = np.concatenate([np.zeros(7, np.uint8), symbols])
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=1).astype(np.int64)
    for prefix_len in range(1, order + 1):
        prefix_ends = (offsets[:-1] + prefix_len - 1)[np.diff(offsets) >= prefix_len]
        ngrams[prefix_ends] |= -1 << 8 * prefix_len
    ngrams &= (1 << 8 * (order + 1)) - 1
    return build_list_array(ngrams, offsets)
