import random
import zlib
from collections import Counter, defaultdict

import pytest

from sheetfold.llm import queries
from sheetfold.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passes_through,
    row_multiset,
    make_corpus,
)


def assert_balanced_and_contiguous(rows, n_shards):
    mean_size = sum(row.size for row in rows) / n_shards
    max_deviation = max(TOLERANCE * mean_size, *(row.size for row in rows))
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max_deviation


def test_sample_documents_are_balanced_across_sixteen_shards(
    spark, larger_folder, sample_texts
):
    rows = queries.shard_assignment(spark, larger_folder).collect()
    assert_balanced_and_contiguous(rows, 16)
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (i, len(data) + 1, zlib.crc32(data), "bytes") for i, data in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_only_oversized_groups_are_split_across_shards(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "x" * int(rng.paretovariate(3) * 20) for i in range(5000)]
    rows = list(
        enumerate(texts * 4 + ["the same text in a third of all rows"] * 10_000)
    )
    sharded_rows = assign_shards(make_corpus(spark, rows).repartition(5), 7).collect()
    assert_balanced_and_contiguous(sharded_rows, 7)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        rows[-1][1]
    ]

    rng.shuffle(rows)
    assert set(
        assign_shards(make_corpus(spark, rows).repartition(3), 7).collect()
    ) == set(sharded_rows)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(50)]
    output_path = tmp_path / "shards"
    write_shards(make_corpus(spark, rows), str(output_path), 3)
    assert {path.name for path in output_path.glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert row_multiset(
        spark.read.parquet(str(output_path)), "doc_id", "text"
    ) == Counter(rows)


def test_assigns_a_shard_to_every_edge_case_row(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 16)
    assert_balanced_and_contiguous(sharded_df.collect(), 16)
    expected = Counter(
        (i, text, len((text or "").encode()) + 1) for i, text in EDGE_CASE_ROWS
    )
    assert row_multiset(sharded_df, "doc_id", "text", "size") == expected
    assert_passes_through(sharded_df, odd_docs, ["size", "shard", "slot"])
    assert row_multiset(assign_shards(odd_docs.limit(1), 1), "shard", "slot") == {
        (0, 0): 1
    }
    assert assign_shards(no_docs, 16).count() == 0


@pytest.mark.parametrize("repeated", [(7, "one row again and again"), (None, None)])
def test_heavily_duplicated_row_is_spread_across_shards(spark, repeated):
    rows = [*((i, f"{i % 10}") for i in range(1000, 4000)), *[repeated] * 3000]
    sharded_df = assign_shards(make_corpus(spark, rows), 8, tolerance=0.1)
    assert sharded_df.columns == ["doc_id", "text", "size", "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    mean_size = sum(row.size for row in sharded_rows) / 8
    for shard in range(8):
        shard_rows = [row for row in sharded_rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(mean_size, rel=0.1)
    reordered_df = make_corpus(spark, rows[::-1]).repartition(3)
    assert row_multiset(assign_shards(reordered_df, 8, tolerance=0.1)) == Counter(
        map(tuple, sharded_rows)
    )
