"""Tests for the main transformation, using a synthetic example with one change or fault per case."""

from itertools import permutations

import pytest
from pyspark.sql.functions import col

from sheetfold import Family, Lookups, Settings, SheetSet, judge, regroup
from sheetfold.errors import CategoryListError
from tests.support import row_multiset, lookups, rows, make_sheet_set, table

CATEGORIES = tuple("ABCDEFGHIJKLMNOPQRSTU")
HEADER = ("Flop_hand", "RAISE 50", "CALL", "RAISE 100", "FOLD", None, "BET 33")
BODY = [
    ("h1", "10", "20", "5", "60", "99", "5"),
    ("h2", "12", "25", "6", "51", None, "6"),
    ("h3", "0", "0", "0", "100", None, "0"),
    ("h4", "1.5", "2.5", "2", "0.5", None, "7"),
    ("h5", "4", "8", "4", "80", None, "4"),
    ("h6", "3", "9", "3", None, None, "85"),
    ("h7", "-1", "abc", None, "7", "8", "9"),
]
DICTIONARY = [
    ("h1", "AK_s_A"),
    ("h2", "AK_s_A"),
    ("h2", "ZZ_B"),
    ("h3", "AK_s_C"),
    ("h4", "QQ"),
    ("h5", "JT_Z"),
    ("h6", "AK_s_U"),
    ("h9", "XX_A"),
    ("bare_stem", "AK_s"),
    ("like_h7", "h7"),
    ("empty_stem", "_A"),
    ("nameless", None),
]


def sheet_with_cell(id_, column_index, value):
    """Return the example sheet with one cell replaced."""
    return [
        (*row[:column_index], value, *row[column_index + 1 :]) if row[0] == id_ else row
        for row in (HEADER, *BODY)
    ]


def format_slots(**metrics):
    return "_".join(str(metrics.get(category, "")) for category in CATEGORIES)


EXPECTED = [
    ("header", "Flop_hand", "RAISE", "CALL", "FOLD", "BET"),
    (
        "packed",
        "AK_s",
        format_slots(A=16, C=0, U=6),
        format_slots(A=22, C=0, U=9),
        format_slots(A=56, C=100),
        format_slots(A=6, C=0),
    ),
    ("packed", "JT_Z", "8", "8", "80", "4"),
    ("packed", "QQ", "4", "2", "0", "7"),
    ("copied", "h7", "-1", "abc", None, "7", "8", "9"),
]
ACCEPTED_CASES = {
    "example": [HEADER, *BODY],
    "reversed": [*BODY[::-1], HEADER],
    "rainbow": sheet_with_cell("Flop_hand", 3, "RAINBOW"),
    "lower-case label": sheet_with_cell("Flop_hand", 3, "raise"),
    "largest figure": sheet_with_cell("h5", 2, "32767.4"),
    "just above a tie": sheet_with_cell("h5", 2, "2.500000000001"),
    "just below a tie": sheet_with_cell("h5", 2, "3.499999999999"),
    "one bit above a tie": sheet_with_cell("h5", 2, "2.5000000000000004"),
    "one bit below overflow": sheet_with_cell("h5", 2, "32767.499999999996"),
    "null in family": sheet_with_cell("h2", 1, None),
    "huge unmapped": sheet_with_cell("h7", 4, "1e9"),
    "stem like unmapped id": sheet_with_cell("h4", 0, "like_h7"),
    "empty stem": sheet_with_cell("h4", 0, "empty_stem"),
    "null name": sheet_with_cell("h4", 0, "nameless"),
    "first measure null": sheet_with_cell("h4", 1, None),
    "header alone": [HEADER],
}
REJECTED_CASES = {
    "no rows": ([], "unreadable"),
    "null id": ([HEADER, *BODY, (None,), BODY[0]], "null_key"),
    "repeated row": ([HEADER, *BODY, BODY[0]], "duplicate_key"),
    "id in other case": ([HEADER, *BODY, ("H1",)], "duplicate_key"),
    "same header twice": ([HEADER, HEADER], "duplicate_key"),
    "second header": (
        [*sheet_with_cell("h1", 1, "x"), ("Flop_Turn_hand", "CALL")],
        "multiple_headers",
    ),
    "negative": (sheet_with_cell("h1", 1, "-3"), "bad_value"),
    "empty cell": (sheet_with_cell("h1", 1, ""), "bad_value"),
    "junk without label": (sheet_with_cell("h1", 5, "abc"), "bad_value"),
    "junk without header": (sheet_with_cell("h1", 1, "NaN")[1:], "bad_value"),
    "no header": (BODY, "missing_header"),
    "no labels": ([("Flop_hand",), *BODY], "empty_header"),
    "label twice": (sheet_with_cell("Flop_hand", 2, "FOLD"), "duplicate_label"),
    "too large": (sheet_with_cell("h5", 2, "32767.5"), "overflow"),
    "too large and hidden": (sheet_with_cell("h6", 6, "1e308"), "overflow"),
    "name equals stem": (sheet_with_cell("h4", 0, "bare_stem"), "key_collision"),
}


@pytest.fixture(scope="module")
def job(spark):
    sheets = ACCEPTED_CASES | {
        name: sheet for name, (sheet, _) in REJECTED_CASES.items()
    }
    shared_lookups = lookups(spark, DICTIONARY, CATEGORIES, copy_old_header=False)
    return make_sheet_set(spark, sheets), shared_lookups


@pytest.fixture(scope="module")
def regrouped(job):
    return regroup(*job)


@pytest.fixture(scope="module")
def outcomes(regrouped):
    return {outcome.sheet_id: outcome for outcome in regrouped.outcomes.collect()}


@pytest.fixture(scope="module")
def results(regrouped):
    result_rows = regrouped.results.collect()
    sheet_ids = {row.sheet_id for row in result_rows}
    return {
        sheet_id: row_multiset(
            *(row[1:] for row in result_rows if row.sheet_id == sheet_id)
        )
        for sheet_id in sheet_ids
    }


@pytest.mark.parametrize("name", ["example", "reversed", "rainbow"])
def test_example_sheet_matches_expected_output(results, outcomes, name):
    assert results[name] == row_multiset(*EXPECTED)
    assert outcomes[name][1:] == ("accepted", None, 8, 5, True)


@pytest.mark.parametrize("name", REJECTED_CASES)
def test_first_failing_check_sets_rejection_reason(outcomes, name):
    sheet, reason = REJECTED_CASES[name]
    assert outcomes[name][1:] == ("rejected", reason, len(sheet), None, None)


def test_only_accepted_sheets_have_results(results):
    assert set(results) == set(ACCEPTED_CASES)


def test_standalone_validation_matches_regroup_outcomes(job, outcomes):
    assert rows(judge(*job)) == row_multiset(
        *(outcome[:4] for outcome in outcomes.values())
    )


@pytest.mark.parametrize(
    ("name", "row"),
    [
        (
            "lower-case label",
            ("header", "Flop_hand", "RAISE", "CALL", "raise", "FOLD", "BET"),
        ),
        ("largest figure", ("packed", "JT_Z", "8", "32767", "80", "4")),
        ("just above a tie", ("packed", "JT_Z", "8", "3", "80", "4")),
        ("just below a tie", ("packed", "JT_Z", "8", "3", "80", "4")),
        ("one bit above a tie", ("packed", "JT_Z", "8", "3", "80", "4")),
        ("one bit below overflow", ("packed", "JT_Z", "8", "32767", "80", "4")),
        (
            "null in family",
            ("packed", "AK_s", format_slots(A=15, C=0, U=6), *EXPECTED[1][3:]),
        ),
        ("huge unmapped", ("copied", "h7", "-1", "abc", None, "1e9", "8", "9")),
        (
            "empty stem",
            (
                "packed",
                "",
                format_slots(A=4),
                format_slots(A=2),
                format_slots(A=0),
                format_slots(A=7),
            ),
        ),
        ("null name", ("packed", "", "4", "2", "0", "7")),
        ("first measure null", ("packed", "QQ", "", "", "", "")),
        ("header alone", EXPECTED[0]),
    ],
)
def test_modified_sheet_produces_expected_row(results, name, row):
    assert row in results[name]


def test_result_with_duplicate_keys_is_flagged_but_kept(results, outcomes):
    name = "stem like unmapped id"
    assert sorted(row[0] for row in results[name] if row[1] == "h7") == [
        "copied",
        "packed",
    ]
    assert outcomes[name].result_key_unique is False


def test_original_header_is_copied_unless_mapped_in_dictionary(spark):
    sheets = make_sheet_set(
        spark, {"a": [("Flop_hand", "BET 1")], "b": [("Flop_Turn_hand", "BET 1")]}
    )
    assert rows(
        regroup(sheets, lookups(spark, [("FLOP_TURN_HAND", "x_A")])).results
    ) == row_multiset(
        ("a", "header", "Flop_hand", "BET"),
        ("a", "copied", "Flop_hand", "BET 1"),
        ("b", "header", "Flop_Turn_hand", "BET"),
    )


def test_group_name_casing_is_resolved_per_sheet(spark):
    header = ("Flop_hand", "FOLD")
    sheets = make_sheet_set(
        spark, {"a": [header, ("i", "1"), ("j", "3")], "b": [header, ("i", "1")]}
    )
    shared_lookups = lookups(spark, [("i", "k_a"), ("j", "k_A"), ("Flop_hand", "")])
    packed_df = regroup(sheets, shared_lookups).results.filter(
        col("row_kind") == "packed"
    )
    assert rows(packed_df) == row_multiset(
        ("a", "packed", "k", "2__"), ("b", "packed", "k_a", "1")
    )


def test_exact_tie_rounds_to_even_for_any_row_order(spark):
    body = [
        ("a", "0.1", "0"),
        ("b", "0.1", "0.1"),
        ("c", "4.6", "0.3"),
        ("d", "4.7", "0.1"),
    ]
    permuted_sheets = {
        str(n): [("Flop_hand", "BET", "BET"), *b]
        for n, b in enumerate(permutations(body))
    }
    shared_lookups = lookups(spark, [(id_, "k") for id_ in "abcd"])
    packed_df = regroup(
        make_sheet_set(spark, permuted_sheets), shared_lookups
    ).results.filter("row_kind = 'packed'")
    assert rows(packed_df.select("valeur1")) == row_multiset(*[("2",)] * 24)


def test_rows_outside_sheet_set_are_ignored(spark):
    sheets = make_sheet_set(
        spark, {"in": [("Flop_hand", "BET")], "out": [("Flop_hand", "BET"), ("x",)]}
    )
    selected_sheets = SheetSet(sheets.sheet_ids.filter("sheet_id = 'in'"), sheets.table)
    regrouped = regroup(selected_sheets, lookups(spark, [("Flop_hand", "")]))
    assert rows(regrouped.results) == row_multiset(("in", "header", "Flop_hand", "BET"))
    assert rows(regrouped.outcomes) == row_multiset(
        ("in", "accepted", None, 1, 1, True)
    )


def test_regroup_supports_custom_schema_and_labels(spark):
    settings = Settings(
        value_columns=("x", "y", "z"),
        header_ids=("unit",),
        families=(Family("SALES", ("web", "shop")),),
        name_separator="/",
        slot_separator=";",
        copy_old_header=False,
    )
    sheet = [("s", "unit", "web", "cost", "shop"), ("s", "p", "1", "2", "3")]
    df = spark.createDataFrame(sheet, settings.row_columns)
    shared_lookups = Lookups.of(
        table(spark, "id_dictionary", [("p", "north/Q2")]), ["Q1", "Q2"], settings
    )
    results_df = regroup(
        SheetSet(df.select("sheet_id").distinct(), df), shared_lookups
    ).results
    assert rows(results_df) == row_multiset(
        ("s", "header", "unit", "SALES", "cost"), ("s", "packed", "north", ";4", ";2")
    )


def test_empty_category_list_is_rejected(spark):
    with pytest.raises(CategoryListError):
        lookups(spark, DICTIONARY, categories=())
