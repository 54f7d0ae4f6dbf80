import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sheetfold.llm import queries
from sheetfold.llm.documents import explode_duplicates
from sheetfold.llm.ppm import PpmModel
from sheetfold.llm.unigram import UnigramModel
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, make_corpus, prose


def count_ngrams(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def reference_ppm(train_texts, order):
    """Build a textbook PPMC scorer that backs off to lower orders with symbol exclusion."""
    trie = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), count in count_ngrams(text, order).items():
            for start in range(order + 1):
                trie[context[start:]][symbol] += count

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, (trie.get(context[n:]) for n in range(order + 1))):
            denominator = sum(
                n for candidate, n in counts.items() if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    assert sum(probability(b"\xff" * order, s) for s in range(256)) == pytest.approx(1)
    return lambda text: sum(
        n * math.log10(probability(*ngram))
        for ngram, n in count_ngrams(text, order).items()
    )


def reference_unigrams(train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        frequencies = [counts[token] for token in tokenize(text)]
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((c + 0.5) / denominator) for c in frequencies),
        )

    return score, counts.total()


def assert_close(scored_df, columns, expected):
    def sort_rows(rows):
        return sorted((row[0] or 0, *row[1:]) for row in rows)

    actual = scored_df.select("document.doc_id", *columns).collect()
    assert sort_rows(actual) == [pytest.approx(row) for row in sort_rows(expected)]


def test_ppm_escape_with_exclusion_matches_hand_computed_score(spark):
    model = PpmModel.train(make_corpus(spark, [(1, "aab")]), order=1)
    # P(escape from the start context) = 1/2, P("b" with "a" excluded) = 1/(2 + 3), P(end) = 1/2.
    scored_df = model.score(make_corpus(spark, [(1, "B")]))
    assert_close(
        scored_df, ["n_symbols", "score"], [(1, 2, math.log10(1 / 2 * 1 / 5 * 1 / 2))]
    )


def test_sample_document_scores_match_reference(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    score_ppm, (score_unigrams, n_train_tokens) = reference_ppm(
        train_texts, 4
    ), reference_unigrams(train_texts)

    rows = queries.language_model_scores(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            n_train_tokens,
        )
        expected = (*score_unigrams(texts[row.doc_id]), score_ppm(texts[row.doc_id]))
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )


@pytest.mark.parametrize("order, broadcast_bytes", [(0, 10**6), (3, 0), (6, 3000)])
def test_edge_case_scores_match_reference_at_any_broadcast_limit(
    spark, odd_docs, order, broadcast_bytes
):
    train_rows = [*EDGE_CASE_ROWS[:7], (20, prose(20, 500))]
    texts = [text for _, text in train_rows]
    train_df = make_corpus(spark, train_rows)
    score_ppm, (score_unigrams, _) = reference_ppm(texts, order), reference_unigrams(
        texts
    )
    scored_df = PpmModel.train(train_df, order).score(odd_docs, broadcast_bytes)
    assert_close(
        scored_df, ["score"], [(i, score_ppm(text)) for i, text in set(EDGE_CASE_ROWS)]
    )
    scored_df = UnigramModel.train(train_df).score(odd_docs, broadcast_bytes)
    expected = [(i, *score_unigrams(text)) for i, text in set(EDGE_CASE_ROWS)]
    assert_close(scored_df, ["n_tokens", "n_known", "score"], expected)


def test_scores_every_edge_case_row_including_duplicates(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    scored_df = queries.language_model_scores(spark, str(tmp_path))
    expected = Counter(
        (i, len((text or "").encode().split()) + 1) for i, text in EDGE_CASE_ROWS
    )
    assert row_multiset(scored_df, "doc_id", "n_tokens") == expected


def test_explode_duplicates_restores_row_counts_across_chunk_boundaries(spark):
    counts = dict(enumerate([1, 2, 65_535, 65_536, 65_537, 200_000]))
    docs_df = spark.createDataFrame(list(counts.items()), "doc_id long, n_rows long")
    assert (
        dict(explode_duplicates(docs_df).groupBy("doc_id").count().collect()) == counts
    )


@pytest.mark.parametrize(
    "training", [[], [prose(1, 300)]], ids=["untrained", "trained"]
)
def test_saved_model_scores_new_corpus(spark, tmp_path, training):
    PpmModel.train(make_corpus(spark, list(enumerate(training))), order=2).save(
        str(tmp_path)
    )
    loaded_model = PpmModel.open(spark, str(tmp_path))
    text = f"{prose(2, 50)} unseen"
    assert loaded_model.order == 2
    expected = [(7, reference_ppm(training, 2)(text))]
    assert_close(
        loaded_model.score(make_corpus(spark, [(7, text)])), ["score"], expected
    )


def test_handles_empty_tables(spark, no_docs):
    ppm_model = PpmModel.train(no_docs)
    unigram_model = UnigramModel.train(no_docs)
    docs_df = make_corpus(spark, [(1, "a b")])
    assert_close(ppm_model.score(docs_df), ["bits_per_symbol"], [(1, 8)])
    assert_close(
        unigram_model.score(docs_df), ["n_tokens", "n_known", "score"], [(1, 3, 0, 0)]
    )
    assert ppm_model.score(no_docs).count() == unigram_model.score(no_docs).count() == 0
