import struct
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetfold.llm import bpe, queries
from sheetfold.llm.vocabulary import read_vocabulary, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, assert_passes_through, row_multiset, sha256

SHORT_PIECES = [
    *"'s t\n\t1!é中😀\0\x1c\x85\xa0",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]
PIECES = [*SHORT_PIECES, "ab" * 60, "=" * 97]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=9).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, texts):
    codec = bpe.BytePairCodec.from_file()
    ids = codec.token_ids(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(tokenizer, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_character_classes_match_reference_across_unicode_planes(tokenizer):
    code_points = [p for p in range(0, sys.maxunicode, 23) if not 0xD800 <= p < 0xE000]
    text = "".join(f"a{chr(p)}'s 1{chr(p)}  {chr(p)}" for p in code_points)
    ids = bpe.BytePairCodec.from_file().token_ids(pa.array([text]))
    assert ids[0].as_py() == reference_token_ids(tokenizer, text)


def test_sample_document_digests_match_reference(
    spark, larger_folder, sample_texts, tokenizer
):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded),
        ] += 1
    assert row_multiset(queries.bpe_digests(spark, larger_folder)) == expected


def test_edge_case_rows_round_trip(odd_docs, no_docs, tokenizer):
    result_df = bpe.decode(bpe.encode(odd_docs))
    expected = Counter(
        (i, tuple(reference_token_ids(tokenizer, t)), t or "")
        for i, t in EDGE_CASE_ROWS
    )
    assert row_multiset(result_df, "doc_id", "token_ids", "decoded") == expected
    assert_passes_through(result_df, odd_docs, ["token_ids", "n_tokens", "decoded"])
    assert row_multiset(
        bpe.decode(bpe.encode(odd_docs, packed=True)), "decoded"
    ) == row_multiset(result_df, "decoded")
    assert bpe.decode(bpe.encode(no_docs)).count() == 0


def test_decoding_invalid_token_ids_matches_reference(spark, tokenizer):
    partial_emoji_ids = reference_token_ids(tokenizer, "😀")[:1]
    rows = [([*partial_emoji_ids, 64, 99_999, 50256],), (None,), ([None, -5, 64],)]
    decoded = bpe.decode(spark.createDataFrame(rows, "token_ids array<int>")).collect()
    expected = tokenizer.decode(rows[0][0], skip_special_tokens=False)
    assert [row.decoded for row in decoded] == [expected, "", "a"]


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert bpe.decode(bpe.encode(docs_df)).select("decoded").first()[0] == "a�b"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
