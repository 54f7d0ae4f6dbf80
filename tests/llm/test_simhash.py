import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sheetfold.llm import hamming_join, queries
from sheetfold.llm.hamming_join import find_spanning_edges
from sheetfold.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passes_through,
    row_multiset,
    make_corpus,
    prose,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - 3)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a > b and hamming_distance(a, b) <= max_distance
    ]


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(distinct, find_near_pairs(distinct, 4))
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(p for p in doc_fingerprints if p[0] is not None):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, f, min_doc_ids.get(components[f])) for doc_id, f in doc_fingerprints
    ]


def flip_random_bits(rng, fingerprint, n_bits):
    bits = fingerprint % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return bits - 2**64 * (bits >> 63)


def collect_spanning_links(spark, fingerprints, *settings):
    df = spark.createDataFrame([(f,) for f in fingerprints], "fingerprint long")
    return find_spanning_edges(df, *settings).collect()


def test_sample_document_groups_match_brute_force(spark, larger_folder, sample_texts):
    expected = Counter(
        (i, f"{f:016x}", c) for i, f, c in reference_groups(sample_texts.items())
    )
    assert row_multiset(queries.simhash_groups(spark, larger_folder)) == expected


@pytest.mark.parametrize(
    "max_distance, crowd_size, tile_size",
    [(4, 10**6, 512), (4, 1, 3), (1, 3, 4), (7, 4, 8)],
)
def test_spanning_edges_preserve_connected_components(
    spark, max_distance, crowd_size, tile_size
):
    rng = random.Random(max_distance)
    fingerprints = [0, -1, *(flip_random_bits(rng, 0, 32) for _ in range(8))]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                rng, rng.choice(fingerprints), rng.randint(1, max_distance + 1)
            )
        )
    fingerprints = set(fingerprints)
    edges = collect_spanning_links(
        spark, fingerprints, max_distance, crowd_size, tile_size
    )
    pairs = find_near_pairs(fingerprints, max_distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    if crowd_size > len(fingerprints):
        assert sorted(edges) == sorted(pairs)


def test_dense_component_is_not_expanded_into_all_pairs(spark):
    fingerprints = {(1 << a) | (1 << b) for a in range(63) for b in range(63)}
    edges = collect_spanning_links(spark, fingerprints, 4)
    assert set(reference_components(fingerprints, edges).values()) == {
        frozenset(fingerprints)
    }
    assert len(edges) < 20 * len(fingerprints)


@pytest.mark.parametrize(
    "max_distance, tile_size", [(0, 10**4), (4, 10**4), (4, 700), (5, 10**4)]
)
def test_finds_near_pairs_in_hot_bucket_caused_by_segment_collisions(
    spark, max_distance, tile_size
):
    rng = random.Random(tile_size)
    unrelated_fingerprints = [rng.getrandbits(41) << 22 for _ in range(1200)]

    def make_neighbour(fingerprint):
        # Flip at least two bits in each other segment so the pair shares only the hot signatures.
        bits = [
            *rng.sample(range(22, 43), 2),
            *rng.sample(range(43, 63), rng.randint(2, 4)),
        ]
        return fingerprint ^ sum(1 << bit for bit in bits)

    fingerprints = {
        *unrelated_fingerprints,
        *map(make_neighbour, unrelated_fingerprints[:600]),
    }
    edges = collect_spanning_links(spark, fingerprints, max_distance, 16, tile_size)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, max_distance)
    )


def test_hot_bucket_of_unrelated_fingerprints_needs_few_comparisons():
    fingerprints = np.random.default_rng(0).integers(
        1 << 43, size=30_000, dtype=np.uint64
    )
    comparisons_per_fingerprint = sum(
        window_size
        for _, window_size in hamming_join._plan_sorted_scans(fingerprints, 4)
    )
    assert comparisons_per_fingerprint < 0.05 * len(fingerprints) / 2


def test_keeps_one_document_per_group(spark):
    text = prose(1, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (8, text.replace("ka", "KA")),
        (4, prose(2, 3000)),
    ]
    assert set(row_multiset(drop_near_duplicates(make_corpus(spark, rows)))) == {
        rows[1],
        rows[3],
    }


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    groups = find_near_duplicate_groups(odd_docs).collect()
    assert Counter((i, f % 2**64, c) for i, f, c in groups) == Counter(
        reference_groups(EDGE_CASE_ROWS)
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    duplicates = {EDGE_CASE_ROWS[2], (4, ""), EDGE_CASE_ROWS[5], (None, None)}
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - duplicates
    )
    assert_passes_through(deduplicated_df, odd_docs)


def test_empty_table_has_no_groups(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )
