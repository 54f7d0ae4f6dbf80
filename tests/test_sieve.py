"""Tests that Bloom filters prune non-matching rows before joins without dropping any match."""

from unittest.mock import patch

import pytest

from sheetfold.operators import dictionary, merge, sieve
from tests.support import row_multiset, rows, table


@pytest.mark.parametrize("max_words, most_passing", [(1 << 21, 21_000), (2, 60_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    candidates = (
        spark.range(60_000)
        .filter(sieve.bloom_might_contain(spark.range(20_000), "id"))
        .collect()
    )
    assert {row.id for row in candidates} >= set(range(20_000)) and len(
        candidates
    ) <= most_passing


@pytest.mark.parametrize(
    "look_up, n_known",
    [
        (dictionary.unmapped_rows, 950),
        (dictionary.mapped_rows, 950),
        (dictionary.mapped_rows, 50),
    ],
)
def test_large_dictionary_joins_only_minority_of_rows(
    spark, monkeypatch, look_up, n_known
):
    monkeypatch.setattr(dictionary, "_FEW_ENTRIES", 0)
    data = [("s", f"I{n}", "1") for n in range(1000)]
    sheet = table(spark, "sheet_rows", [*data, *data, ("s", None), ("s", "Flop_hand")])
    entries = table(spark, "id_dictionary", [(f"i{n}",) for n in range(n_known)])
    with patch.object(
        dictionary, "join_salted", wraps=dictionary.join_salted
    ) as join_spy:
        actual = look_up(sheet, dictionary.build_name_lookup(entries))
    expected = data[:n_known] if look_up is dictionary.mapped_rows else data[n_known:]
    assert rows(actual) == row_multiset(*expected, *expected)
    assert join_spy.call_args.args[0].count() < 200


def test_target_is_prefiltered_by_staged_ids(spark):
    target = table(spark, "sheet_rows", [("s", f"i{n}", "1") for n in range(1000)])
    matching_rows = [(n, "s", f"I{n}", str(n)) for n in range(20)]
    staged = table(
        spark, "staged_rows", [*matching_rows, (20, "other", "i1"), (21, "s", None)]
    )
    with patch.object(merge, "join_salted", wraps=merge.join_salted) as join_spy:
        actual = merge.existing_ids(target, staged)
    assert rows(actual) == row_multiset(*((n, "s", f"I{n}", n != 1) for n in range(20)))
    assert join_spy.call_args.args[0].count() < 100
