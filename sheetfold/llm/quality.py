"""Train a quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from sheetfold.llm import byte_cnn
from sheetfold.llm.blocks import make_block_udf
from sheetfold.llm.documents import sanitised_text
from sheetfold.scratch import stage

QUALITY_THRESHOLD = 0.7
# Minimum and maximum consecutive repeats of each word in a synthetic repetitive chunk.
_REPETITION_RANGE = (8, 64)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    max_chunks: int = 12,
    stutter_share: float = 0.06,
    n_steps: int = 500,
    seed: int = 0,
) -> byte_cnn.ByteCnn:
    """Train the classifier on documents that have a ``quality`` of 0 or 1 in ``labels``.

    Training runs on the driver with a bounded sample: at most ``max_examples`` labelled documents,
    selected by id hash, and at most ``max_chunks`` chunks per document, evenly spaced from first to
    last. The text bytes are the only features, and the result is independent of row order.

    Max-pooling does not penalise a good word repeated many times, and a small label set is not
    enough to correct that. The sample is therefore augmented with repetitive versions of a
    ``stutter_share`` fraction of its documents, labelled 0.

    Labels with a null id, any other quality value or no matching document are ignored. Duplicate
    rows count once, and an id with conflicting labels is treated as 0. With no training examples,
    the model accepts every text.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunked_texts = map(byte_cnn.cover, texts.cast(pa.binary()).to_pylist())
        sampled = (
            c[np.linspace(0, len(c) - 1, min(len(c), max_chunks), dtype=int)]
            for c in chunked_texts
        )
        return pa.array([chunks.tobytes() for chunks in sampled], pa.binary())

    # Safe to broadcast: at most max_examples rows of two numbers, regardless of corpus size.
    sampled_labels = broadcast(_sample_labels(docs, labels, max_examples))
    chunks = make_block_udf(docs.sparkSession, sample_chunks, "binary")(
        sanitised_text()
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", chunks.alias("chunks"), "quality")
        .distinct()
        .orderBy("doc_id", "chunks")
        .take(max_examples)
    )
    doc_chunks = [
        np.frombuffer(e.chunks, np.uint8).reshape(-1, byte_cnn.CHUNK_BYTES)
        for e in examples
    ]
    synthetic_negatives = list(
        _generate_repetitive_chunks(
            doc_chunks, int(stutter_share * len(doc_chunks)), seed
        )
    )
    targets = [e.quality for e in examples] + [0] * len(synthetic_negatives)
    return byte_cnn.train(
        doc_chunks + synthetic_negatives, np.array(targets), n_steps, seed
    )


def score_quality(
    docs: DataFrame, model: byte_cnn.ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``predicted`` (0/1).

    A score at or above the threshold predicts 1. Null text is scored as empty text, which is one
    chunk of padding. All rows are kept, including duplicates and null ids, and empty input returns
    no rows. Existing ``score`` and ``predicted`` columns are overwritten and all others pass
    through. No shuffle is required.
    """
    score_udf = make_block_udf(docs.sparkSession, model.probabilities, "double")
    scored = docs.withColumn("score", score_udf(sanitised_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: byte_cnn.ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1, with all columns unchanged."""
    scored = score_quality(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter(col("predicted") == 1).select("row.*")


def _generate_repetitive_chunks(
    doc_chunks: Sequence[np.ndarray], n_samples: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield one chunk of heavily repeated words per sampled document, skipping blank ones."""
    rng = np.random.default_rng(seed)
    for doc_idx in rng.choice(len(doc_chunks), n_samples):
        if words := doc_chunks[doc_idx][0].tobytes().rstrip(byte_cnn.PADDING).split():
            n_repeats = rng.integers(*_REPETITION_RANGE, endpoint=True)
            repeated_words = (
                (word + b" ") * n_repeats for word in words[rng.integers(len(words)) :]
            )
            yield np.resize(
                np.frombuffer(b"".join(repeated_words), np.uint8),
                (1, byte_cnn.CHUNK_BYTES),
            )


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = stage(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample to about twice the sample size so the final sort stays small for any label count.
    sampling_modulus = max(1, valid_labels.count() // (2 * max_examples))
    id_hash = xxhash64("doc_id")
    return stage(
        valid_labels.filter(id_hash % sampling_modulus == 0)
        .orderBy(id_hash)
        .limit(max_examples)
    )
