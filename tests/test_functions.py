"""Tests for column expressions, exhaustive where the inputs can be enumerated.

The malformed numbers and lines are synthetic test data.
"""

import math
import re
from itertools import permutations, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, transform

from sheetfold import Family, Settings
from sheetfold.functions import cells, csv_fields, figures, names

SETTINGS = Settings()
NUMBER_PATTERN = re.compile(r" *\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)? *")


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"index": range(len(values)), "x": values}))
    results = df.select("index", expression(col("x")).alias("y")).toArrow()
    return results.sort_by("index")["y"].to_pylist()


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def test_to_number_follows_decimal_grammar(spark):
    texts = generate_all_strings("1.+-eE d\n", 5) + [
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
        "1_0",
        "５",
        "1\0",
    ]

    def parse_expected(text):
        return (
            float(text)
            if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )

    assert evaluate(spark, cells.to_number, texts) == [
        parse_expected(text) for text in texts
    ]


def test_null_cell_is_not_flagged_as_invalid(spark):
    texts = [None, " 7", "", "-0", "1e-3"]
    assert evaluate(spark, cells.is_bad, texts) == [False, False, True, True, True]
    assert evaluate(spark, cells.has_minus, texts) == [None, False, False, True, True]


def test_labels_match_families_by_exact_prefix(spark):
    labels = ["RAINBOW", "raise", " BET", "CAL", "CA", "", None]
    measures = evaluate(
        spark, lambda label: cells.label_to_measure(label, SETTINGS), labels
    )
    assert measures == ["RAISE", "raise", " BET", "CALL", "CA", "", None]


@pytest.mark.parametrize("separator", ["_", "::", "."])
def test_names_split_at_last_separator(spark, separator):
    settings = Settings(name_separator=separator)

    def split_name(name):
        slot = names.get_category_slot(name, ["A", "", "A", "b "], settings)
        stem = names.extract_stem(name, slot, settings)
        return array(stem, names.extract_suffix(name, settings), slot.cast("string"))

    cases = {
        "x_y_A": ["x_y", "A", "0"],
        "_A": ["", "A", "0"],
        "🂡\n_": ["🂡\n", "", "1"],
        "x_b ": ["x", "b ", "3"],
        "x_b": ["x_b", "b", "-1"],
        "x_a": ["x_a", "a", "-1"],
        "A": ["A", None, "-1"],
        "": ["", None, "-1"],
    }
    actual = evaluate(
        spark, split_name, [name.replace("_", separator) for name in cases]
    )
    assert actual == [
        [stem.replace("_", separator), *rest] for stem, *rest in cases.values()
    ]


def test_metrics_round_half_to_even_and_overflow_to_null(spark):
    means = [0.5, 1.5, 2.5, 2.500001, 32767.49, 32767.5, 1e300, math.inf, None]
    actual = evaluate(
        spark, lambda mean: figures.to_rounded_metric(mean, SETTINGS), means
    )
    assert actual == [0, 2, 2, 3, 32767, None, None, None, None]


def test_tie_rounding_is_independent_of_summation_order(spark):
    def compute_rounded_mean(numbers):
        millionths, remainders = zip(
            *(figures.exact_parts(numbers[index]) for index in range(4))
        )
        return figures.round_half_even(
            figures.exact_mean(sum(millionths), sum(remainders), lit(4))
        )

    orderings = [list(ordering) for ordering in permutations([0.1, 0.2, 4.9, 4.8])]
    assert len({a + b + c + d for a, b, c, d in orderings}) > 1
    assert set(evaluate(spark, compute_rounded_mean, orderings)) == {2}


def test_pack_and_unpack_preserve_empty_slots(spark):
    settings = Settings(slot_separator="|")
    vectors = [[1, None, 0], [None, None], [None], [32767]]
    packed = evaluate(
        spark, lambda vector: figures.pack_metrics(vector, settings), vectors
    )
    assert packed == ["1||0", "|", "", "32767"]
    unpacked = evaluate(
        spark, lambda cell: figures.unpack_metrics(cell, settings), packed
    )
    assert unpacked == [["1", "", "0"], ["", ""], [""], ["32767"]]


def reference_parse_fields(line):
    """Parse a CSV line character by character and return its fields, or None if malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return (
        None
        if state == "quoted" or len(fields) > 3
        else [field or None for field in fields]
    )


def test_csv_fields_match_reference_parser(spark):
    huge_field = '"' + 'a""' * 50_000
    lines = generate_all_strings('a",\\\n', 6) + [huge_field, huge_field + '",b']

    def parse_fields(line):
        return transform(csv_fields.split_fields(line, 3), csv_fields.field_text)

    assert evaluate(spark, parse_fields, lines) == [
        reference_parse_fields(line) for line in lines
    ]


def test_settings_are_parsed_from_json():
    json_text = '{"families": {"UP": ["RAI", "BET"]}, "header_ids": ["top"], "case_sensitive": true}'
    assert Settings.from_json(json_text) == Settings(
        families=(Family("UP", ("RAI", "BET")),),
        header_ids=("top",),
        case_sensitive=True,
    )


@pytest.mark.parametrize(
    "attributes",
    [
        {"value_columns": ()},
        {"slot_separator": ""},
        {"slot_separator": "0"},
        {"max_average": 2**60},
    ],
)
def test_invalid_settings_raise_value_error(attributes):
    with pytest.raises(ValueError):
        Settings(**attributes)
