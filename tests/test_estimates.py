"""Test sketches against exact results, and trained models against held-out rows."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from sheetfold.analysis.copies import find_identical_sheets, find_similar_sheets
from sheetfold.analysis.slot_gaps import impute_missing_slots
from sheetfold.analysis.suggestions import suggest_categories
from sheetfold.queries import dictionary, reports
from sheetfold.queries.definitions import expand_fragments
from tests.support import (
    row_multiset,
    flatten,
    lookups,
    rows,
    run_sql,
    table,
    arrow_to_tuples,
)

ON_BOTH_FOLDERS = pytest.mark.parametrize(
    "folder", ["larger_folder", "awkward_folder"], indirect=True
)
PERCENTAGES_SQL = (
    "mapped_values JOIN places USING (name) WHERE slot IS NOT NULL AND value <= 100"
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, statement):
    """Return the rows of a SQL statement that may reference the inbox job's CTEs."""
    return arrow_to_tuples(
        run_sql(folder, expand_fragments(f"WITH $inbox_job FROM ({statement})"))
    )


@ON_BOTH_FOLDERS
def test_distinct_counts_are_within_five_percent(spark, folder):
    expected = exact(
        folder,
        """SELECT coalesce(sheet_id, ''), count(*), count(DISTINCT id_key),
                  count(DISTINCT lower(name))
           FROM data_rows LEFT JOIN names USING (id_key) GROUP BY ROLLUP (sheet_id)""",
    )
    actual = {
        row.sheet_id: row
        for row in reports.approx_distinct_counts(spark, folder).collect()
    }
    assert len(actual) == len(expected) and actual[""].scope == "all"
    for sheet_id, n_rows, *counts in expected:
        assert actual[sheet_id].n_rows == n_rows
        assert list(actual[sheet_id][3:]) == pytest.approx(counts, rel=0.05)


@ON_BOTH_FOLDERS
def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    expected = exact(
        folder,
        """SELECT measure, coalesce(slot, -1), list(value ORDER BY value)
           FROM mapped_values JOIN places USING (name) WHERE value IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in reports.approx_measure_quantiles(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for measure, slot, values in expected:
        row, tolerance = actual[measure, slot], 0.01 * len(values) + 1
        assert row.n_values == len(values)
        for quantile, value in zip([0.1, 0.5, 0.9, 0.99], row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def assert_similar_pairs(actual_pairs, data_rows):
    rows_by_sheet = defaultdict(set)
    for sheet_id, id_, *cells in data_rows:
        rows_by_sheet[sheet_id].add((id_.lower(), *cells))
    exact_jaccard = {
        (a, b): len(rows_by_sheet[a] & rows_by_sheet[b])
        / len(rows_by_sheet[a] | rows_by_sheet[b])
        for a, b in combinations(sorted(rows_by_sheet), 2)
    }
    reported = {(a, b): similarity for a, b, similarity in actual_pairs}
    assert len(reported) == len(actual_pairs)
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.8
    } <= set(reported)
    for pair, similarity in reported.items():
        assert (
            exact_jaccard[pair] >= 0.6 and abs(similarity - exact_jaccard[pair]) <= 0.05
        )


@ON_BOTH_FOLDERS
def test_similar_sheets_match_brute_force(spark, folder):
    data_rows = exact(folder, "SELECT sheet_id, id, $spread_cells FROM data_rows")
    assert_similar_pairs(reports.similar_sheets(spark, folder).collect(), data_rows)


def test_finds_all_pairs_for_large_sheets_and_large_duplicate_groups(spark):
    small = [(f"id{number}", "1") for number in range(30)]
    large = [(f"id{number}", "2") for number in range(12_000)]
    sheets = {f"copy{number}": small for number in range(300)}
    sheets |= {
        f"near{number}": [*small, (f"own{number}", "1")] for number in range(300)
    }
    sheets |= {"large": large, "trimmed": large[:10_500], "halved": large[:5_000]}
    pairs_df = find_similar_sheets(table(spark, "sheet_rows", flatten(sheets)))
    assert_similar_pairs(arrow_to_tuples(pairs_df.toArrow()), flatten(sheets))


def test_identical_sheets_distinguish_nulls_cell_boundaries_and_duplicate_counts(spark):
    x, y = ("x", "1", None), ("y", "ab", "c")
    sheets = {
        "a": [x, x, y],
        "b": [y, x, x],
        "other repeats": [x, y, y],
        "null moved": [x, ("x", None, "1"), y],
        "empty for null": [x, ("x", "1", ""), y],
        "boundary moved": [x, x, ("y", "a", "bc")],
    }
    identical_df = find_identical_sheets(table(spark, "sheet_rows", flatten(sheets)))
    assert rows(identical_df) == row_multiset(("a", "a", 2, 3), ("b", "a", 2, 3))


@ON_BOTH_FOLDERS
def test_stems_are_assigned_to_nearest_centroid(spark, folder):
    expected = exact(
        folder,
        f"""FROM (SELECT stem, avg(value) FILTER (measure = 'RAISE'),
                         avg(value) FILTER (measure = 'CALL'), avg(value) FILTER (measure = 'BET')
                  FROM {PERCENTAGES_SQL} GROUP BY stem)
            WHERE COLUMNS(*) IS NOT NULL""",
    )
    actual = dictionary.cluster_stems(spark, folder).collect()
    assert row_multiset(*(row[:4] for row in actual)) == row_multiset(*expected)

    points = np.array([row[1:4] for row in actual])
    clusters = np.array([row[4] for row in actual])
    assert set(clusters) <= set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.diagonal() <= distances.min(axis=1)).mean() >= 0.95
    assert distances.trace() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


@ON_BOTH_FOLDERS
def test_suggests_a_known_slot_for_every_id(spark, folder, larger_folder):
    expected = exact(
        folder,
        """SELECT DISTINCT id_key, slot FROM data_rows SEMI JOIN measures USING (sheet_id)
           LEFT JOIN names USING (id_key) LEFT JOIN places USING (name)""",
    )
    actual = dictionary.suggest_categories(spark, folder).collect()
    assert row_multiset(*(row[:2] for row in actual)) == row_multiset(*expected)

    known, suggested = np.array(
        [row[1:] for row in actual if row.known_slot is not None]
    ).T
    assert {row.suggested_slot for row in actual} <= set(known)
    if folder == larger_folder:
        assert (known == suggested).mean() >= np.bincount(known).max() / len(
            known
        ) + 0.15


def collect_suggestions(spark, sheet, entries):
    lookup_tables = lookups(spark, entries)
    df = table(spark, "sheet_rows", flatten({"s": [("Flop_hand", "BET"), *sheet]}))
    suggestions = suggest_categories(
        df, lookup_tables.names, lookup_tables.categories
    ).collect()
    return {row.id: row.suggested_slot for row in suggestions}


def test_wrong_label_does_not_leak_into_its_own_suggestion(spark):
    sheet = [
        (f"{prefix}{n}", cell)
        for prefix, cell in (("a", "2"), ("b", "90"))
        for n in range(5)
    ]
    entries = [(id_, f"k_{id_[0].upper()}") for id_, _ in sheet]
    suggestions = collect_suggestions(
        spark, [*sheet, ("odd", "95"), ("new", "1")], [*entries, ("odd", "k_C")]
    )
    assert (suggestions["odd"], suggestions["new"], suggestions["a0"]) == (1, 0, 0)


def test_sole_labelled_id_gets_no_suggestion(spark):
    assert collect_suggestions(spark, [("a", "1"), ("b",)], [("a", "k_B")]) == {
        "a": None,
        "b": 1,
    }


@ON_BOTH_FOLDERS
def test_imputation_fills_grid_and_beats_mean_baseline(spark, folder, larger_folder):
    expected = exact(
        folder,
        f"""WITH filled AS (
                SELECT sheet_id, measure, stem, slot, avg(value) FROM {PERCENTAGES_SQL} GROUP BY ALL)
            FROM (SELECT DISTINCT sheet_id, measure, stem FROM filled)
            JOIN (SELECT DISTINCT sheet_id, measure, slot FROM filled) USING (sheet_id, measure)
            LEFT JOIN filled USING (sheet_id, measure, stem, slot)""",
    )
    actual = reports.estimate_slot_gaps(spark, folder).toArrow()
    assert row_multiset(
        *arrow_to_tuples(actual.drop_columns("estimate"))
    ) == row_multiset(*expected)

    grid_pdf = actual.to_pandas()
    assert grid_pdf.estimate.between(0, 100).all()
    if folder == larger_folder:
        observed_pdf = grid_pdf.dropna()
        baseline = observed_pdf.groupby(["sheet_id", "measure"])["observed"].transform(
            "mean"
        )
        errors = [
            np.linalg.norm(observed_pdf.observed - prediction)
            for prediction in (observed_pdf.estimate, baseline)
        ]
        assert errors[0] <= 0.6 * errors[1]


def test_cell_value_does_not_leak_into_its_own_estimate(spark):
    rng = random.Random(3)
    ids = [f"{stem}_{category}" for stem in "xyz" for category in "ABC"]
    other_rows = [("s", id_, str(rng.randrange(100))) for id_ in ids[1:]]
    lookup_tables = lookups(spark, [(id_, id_) for id_ in ids])

    def estimate(cell_value):
        sheet = [("s", "Flop_hand", "BET"), ("s", "x_A", cell_value), *other_rows]
        df = table(spark, "sheet_rows", sheet)
        grid_df = impute_missing_slots(
            df, lookup_tables.names, lookup_tables.categories
        )
        return grid_df.where("stem = 'x' AND slot = 0").first().estimate

    assert estimate("100") == pytest.approx(estimate(None))
