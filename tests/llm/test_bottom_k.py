import pytest
from pyspark.sql.functions import col

from sheetfold.llm import bottom_k
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passes_through,
    row_multiset,
    make_corpus,
    prose,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4) if words else 0)
    }


def compute_estimates(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(bottom_k.build_sketch(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return sketches_df.select(
        bottom_k.estimate_jaccard(a, b, k),
        bottom_k.estimate_containment(a, b, k),
        bottom_k.estimate_distinct_count(a, k),
    ).collect()


def exact(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def generate_overlapping_pairs(n_words):
    for tenths in range(11):
        words = prose(tenths, 2 * n_words).split()
        yield " ".join(words[:n_words]), " ".join(words[tenths * n_words // 10 :])


def test_estimates_are_exact_when_sketch_holds_all_shingles(spark):
    pairs = [
        *generate_overlapping_pairs(60),
        ("a b", "A  B"),
        ("a b", "b a"),
        ("a " * 500, "a " * 9),
    ]
    assert compute_estimates(spark, pairs, 128) == [exact(*pair) for pair in pairs]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    pairs = list(generate_overlapping_pairs(6000))
    for (jaccard, containment, count), pair in zip(
        compute_estimates(spark, pairs, 512), pairs
    ):
        *expected_ratios, n_shingles = exact(*pair)
        assert [jaccard, containment] == pytest.approx(expected_ratios, abs=0.09)
        assert count == pytest.approx(n_shingles, rel=0.14)


def test_empty_sketches_have_defined_estimates(spark):
    pairs = [("", " "), ("", "a"), ("a", None), ("a", prose(0, 20_000))]
    assert compute_estimates(spark, pairs, 8) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = prose(0, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    full_text_df = make_corpus(spark, [(1, " ".join(words)), (None, "")])
    expected = row_multiset(bottom_k.add_sketches(full_text_df), "doc_id", "sketch")
    chunk_sketches_df = bottom_k.add_sketches(
        make_corpus(spark, [*chunks, *chunks, (None, None)])
    )
    assert (
        row_multiset(bottom_k.merge_sketches_by_key(chunk_sketches_df, ["doc_id"]))
        == expected
    )
    assert (
        row_multiset(
            full_text_df, "doc_id", bottom_k.build_sketch(col("text"), part_shingles=7)
        )
        == expected
    )


def test_sketches_edge_case_rows_without_python_udfs(odd_docs, no_docs, capsys):
    sketches_df = bottom_k.add_sketches(odd_docs)
    rows = sketches_df.select(
        "text", "sketch", bottom_k.to_fingerprint(col("sketch"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len({row[2] for row in rows}) == len(
        {frozenset(shingles(t)) for _, t in EDGE_CASE_ROWS}
    )
    for text, sketch, fingerprint in rows:
        assert len(sketch) == min(128, len(shingles(text)))
        assert fingerprint == "".join(f"{value % 2**64:016x}" for value in sketch)
    assert_passes_through(sketches_df, odd_docs, ["sketch", "n_shingles"])
    assert bottom_k.add_sketches(no_docs).count() == 0
    sketches_df.explain()
    assert "Python" not in capsys.readouterr().out
