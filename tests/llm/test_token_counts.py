import random
from collections import Counter

import pytest

from sheetfold.llm import queries
from sheetfold.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, make_corpus, prose
from tests.llm.test_bpe import PIECES, SHORT_PIECES, reference_token_ids


def expected_counts(tokenizer, rows):
    return Counter(
        (i, len((t or "").encode()), len(reference_token_ids(tokenizer, t)))
        for i, t in rows
    )


def test_sample_document_counts_match_reference_tokenizer(
    spark, larger_folder, sample_texts, tokenizer
):
    result = queries.document_token_counts(spark, larger_folder)
    expected = expected_counts(tokenizer, sample_texts.items())
    assert row_multiset(result.drop("n_chunks")) == Counter(
        (*row, row[2] > 512) for row in expected
    )
    assert result.filter("n_chunks > 1").count() > 0


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(24, 24), (61, 30), (5, 1)])
def test_chunk_boundaries_in_words_whitespace_and_special_tokens_preserve_counts(
    spark, tokenizer, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    pieces = [SHORT_PIECES, SHORT_PIECES, PIECES]
    rows = [(i, "".join(rng.choices(pieces[i % 3], k=i % 150))) for i in range(900)]
    result = count_tokens(make_corpus(spark, rows), None, chunk_chars, overlap_chars)
    assert row_multiset(result.drop("n_chunks")) == expected_counts(tokenizer, rows)
    assert result.filter("n_chunks > 2").count() > 20


def test_overlap_is_widened_only_for_misaligned_documents(spark, tokenizer):
    rows = [
        (1, "word " * 2000),
        (2, f"{prose(1, 800)} {'ab' * 200} {prose(2, 2000)}"[:10_000]),
    ]
    result = count_tokens(make_corpus(spark, rows), chunk_chars=100, overlap_chars=40)
    assert row_multiset(result.drop("n_chunks")) == expected_counts(tokenizer, rows)
    assert set(row_multiset(result, "doc_id", "n_chunks")) == {(1, 100), (2, 15)}


def test_counts_tokens_for_every_edge_case_row(odd_docs, no_docs, tokenizer):
    assert row_multiset(count_tokens(odd_docs).drop("n_chunks")) == expected_counts(
        tokenizer, EDGE_CASE_ROWS
    )
    assert count_tokens(no_docs).count() == 0
