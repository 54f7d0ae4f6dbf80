import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from sheetfold.llm import queries
from sheetfold.llm.decontamination import (
    build_benchmark_windows,
    build_contamination_report,
    drop_contaminated,
)
from sheetfold.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passes_through,
    row_multiset,
    make_corpus,
    prose,
    sha256,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_report(rows, items, width=10, slop=2):
    """Yield the expected report rows by testing every benchmark window at every word position."""
    windows_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            windows_by_first_word[words[start]].add(
                (item_id, words[start : start + width])
            )
    for doc_id, text in rows:
        words = split_words(text)
        exact_positions = set()
        near_positions = set()
        item_ids = set()
        for start, word in enumerate(words):
            lookahead = set(words[start : start + width + slop])
            for item_id, window in windows_by_first_word.get(word, ()):
                if not lookahead.issuperset(window):
                    continue
                remaining = iter(words[start : start + len(window) + slop])
                if all(term in remaining for term in window):
                    end = min(len(words), start + len(window) + slop) - len(
                        list(remaining)
                    )
                    near_positions.update(range(start, end))
                if words[start : start + len(window)] == window:
                    exact_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(exact_positions), len(near_positions), tuple(
            sorted(item_ids - {None})
        ), bool(exact_positions)


def test_report_matches_hand_computed_example(spark):
    items = [(10, "a b c d e f g h i j k"), (9, "Short, item!"), (11, "?!"), (12, None)]
    rows = [
        (1, "x A b-c d e f g h i j k x short ITEM"),
        (2, "a b c d e f g h i"),
        (3, "j k"),
        (4, "a b c d e oops oops f g h i j"),
    ]
    index = PositionalIndex.build(make_corpus(spark, rows).coalesce(1))
    assert set(
        row_multiset(
            build_contamination_report(index, make_corpus(spark, items, "item_id"))
        )
    ) == {
        (1, 15, 13, 13, (9, 10), True),
        (2, 9, 0, 0, (), False),
        (3, 2, 0, 0, (), False),
        (4, 12, 0, 12, (), False),
    }


def test_repetitive_texts_match_reference_across_segments_and_blocks(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("aaabBcÉé", k=i % 50))) for i in range(300)]
    items = [(i % 11, " ".join(rng.choices("aabcé", k=2 + i % 7))) for i in range(14)]
    benchmark_df = make_corpus(spark, items, "item_id")
    location = str(tmp_path / "index")
    PositionalIndex.build(make_corpus(spark, rows), location, segment_bytes=500)
    index = PositionalIndex.open(spark, location)
    assert row_multiset(build_contamination_report(index, benchmark_df, 5)) == Counter(
        reference_report(rows, items, 5)
    )

    def collect_matched_positions(block_bytes):
        matches = index.search(
            build_benchmark_windows(benchmark_df, 5), 1, block_bytes
        ).collect()
        return {
            (m.document, m.item_id, m.exact, i)
            for m in matches
            for i in range(m.start, m.end)
        }

    assert collect_matched_positions(400) == collect_matched_positions(10**6)


def test_sample_documents_match_reference(spark, larger_folder, sample_texts):
    items = zip(
        *pq.read_table(f"{larger_folder}/benchmark.parquet").to_pydict().values()
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_exact,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            is_contaminated,
            n_near,
        )
        for doc_id, n_words, n_exact, n_near, ids, is_contaminated in reference_report(
            sample_texts.items(), items
        )
    )
    assert row_multiset(queries.benchmark_overlap(spark, larger_folder)) == expected
    assert any(row[5] for row in expected)


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    items = [(1, prose(1, 12)), (1, prose(1, 12)), (None, prose(2, 12))]
    items += [(2, prose(5, 3)), (3, None), (4, prose(6, 40_000)[-200:])]
    benchmark_df = make_corpus(spark, items, "item_id")
    expected = list(reference_report(EDGE_CASE_ROWS, items))
    report_df = build_contamination_report(
        PositionalIndex.build(odd_docs), benchmark_df
    )
    assert row_multiset(report_df) == Counter(expected)
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    expected_clean = Counter(
        row for row, report_row in zip(EDGE_CASE_ROWS, expected) if not report_row[-1]
    )
    assert (
        row_multiset(clean_df, "doc_id", "text") == expected_clean
        and expected_clean.total() == len(EDGE_CASE_ROWS) - 6
    )
    assert_passes_through(clean_df, odd_docs)


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(
        odd_docs, make_corpus(spark, [], "item_id")
    ).count() == len(EDGE_CASE_ROWS)
    benchmark_df = make_corpus(spark, [(1, "a b")], "item_id")
    assert (
        build_contamination_report(PositionalIndex.build(no_docs), benchmark_df).count()
        == 0
    )
