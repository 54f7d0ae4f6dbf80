import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sheetfold.llm import byte_cnn, queries
from sheetfold.llm.documents import read_corpus_table
from sheetfold.llm.quality import drop_low_quality, score_quality, train_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passes_through,
    row_multiset,
    make_corpus,
    prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, n_words).replace(" ", "$$$ ")


EXAMPLES = [(i, (prose if i % 2 else junk)(i, 10 + 9 * i)) for i in range(60)]


@pytest.fixture(scope="module")
def network(spark):
    labels_df = spark.createDataFrame([(i, i % 2) for i, _ in EXAMPLES], LABEL_SCHEMA)
    return train_classifier(make_corpus(spark, EXAMPLES), labels_df, n_steps=60)


def test_classifies_held_out_sample_documents(spark, larger_folder, sample_texts):
    labels_df = read_corpus_table(spark, larger_folder, "labels")
    rows = (
        queries.quality_scores(spark, larger_folder)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        held_out_rows = [row for row in rows if row.held_out and row.quality == quality]
        assert (
            np.mean([row.predicted == quality for row in held_out_rows]) >= min_recall
        )


def test_gradient_matches_finite_differences():
    texts = [prose(1, 80), junk(2, 30), ""]
    labels = np.array([1, 0, 1])
    chunked_texts = [byte_cnn.cover(text.encode()) for text in texts]
    trained_model = byte_cnn.train(chunked_texts, labels, n_steps=2, seed=0)
    model = byte_cnn.ByteCnn(*(weights.astype(float) for weights in trained_model))

    def loss(perturbed_model):
        scores = perturbed_model.probabilities(pa.array(texts)).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, weights, grad in zip(
        model._fields, model, model.gradient(chunked_texts, labels)
    ):
        step = 1e-7 * np.random.default_rng(0).normal(size=weights.shape)
        loss_plus, loss_minus = (
            loss(model._replace(**{name: weights + s})) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("n_bytes", [0, 3, 191, 192, 193, 368, 369, 5000])
def test_chunks_cover_every_sliding_window(n_bytes):
    text = np.random.default_rng(0).bytes(n_bytes)
    chunks = [chunk.tobytes() for chunk in byte_cnn.cover(text)]
    windows = (text[i : i + byte_cnn.FILTER_WIDTH] for i in range(n_bytes + 1))
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_long_texts_are_scored_without_truncation(spark, network):
    rows = [(1, prose(1, 20_000)), (2, f"{prose(1, 3000)} {junk(2, 17_000)}")]
    assert set(row_multiset(drop_low_quality(make_corpus(spark, rows), network))) == {
        rows[0]
    }


@pytest.mark.parametrize("stutter_share, n_loops_kept", [(0, 5), (0.5, 0)])
def test_repetition_augmentation_enables_filtering_repetitive_text(
    spark, stutter_share, n_loops_kept
):
    labels_df = spark.createDataFrame([(i, i % 2) for i, _ in EXAMPLES], LABEL_SCHEMA)
    model = train_classifier(
        make_corpus(spark, EXAMPLES), labels_df, stutter_share=stutter_share
    )
    # Deliberately corrupted synthetic texts, each repeating a single word.
    repetitive_rows = [(i, f"{prose(100 + i, 1)} " * 200) for i in range(5)]
    clean_rows = [(i, prose(100 + i, 200)) for i in range(5, 25)]
    retained_rows = set(
        row_multiset(
            drop_low_quality(make_corpus(spark, repetitive_rows + clean_rows), model)
        )
    )
    assert (
        retained_rows >= set(clean_rows)
        and len(retained_rows & set(repetitive_rows)) == n_loops_kept
    )


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark):
    def train_model(rows, labels):
        docs = make_corpus(spark, rows)
        labels = spark.createDataFrame(labels, LABEL_SCHEMA)
        return train_classifier(docs, labels, max_examples=12, n_steps=3)

    labels = [(i, i % 2) for i, _ in EXAMPLES]
    invalid_labels = [(None, 1), (1, None), (3, 7), (999, 0), (0, 1)]
    expected = train_model(EXAMPLES, labels)
    actual = train_model(
        EXAMPLES[::-1] * 2 + [(None, None)], labels * 2 + invalid_labels
    )
    assert all(np.array_equal(a, b) for a, b in zip(expected, actual))


def test_keeps_all_documents_when_trained_without_labels(spark, odd_docs):
    untrained_model = train_classifier(
        odd_docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert row_multiset(drop_low_quality(odd_docs, untrained_model)) == row_multiset(
        odd_docs
    )


def test_scores_all_edge_case_rows(odd_docs, no_docs, network):
    scored_df = score_quality(odd_docs, network)
    assert row_multiset(scored_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    scores = dict(scored_df.select("text", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert_passes_through(scored_df, odd_docs, ["score", "predicted"])
    assert score_quality(no_docs, network).count() == 0
