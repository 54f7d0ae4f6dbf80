"""Tests for dictionary repair and for reading and writing the category file."""

import pytest

from sheetfold.errors import CategoryListError
from sheetfold.operators.dictionary import has_primary_key, repair_dictionary
from sheetfold.sources.categories import read_category_file, write_category_file
from tests.support import row_multiset, rows, table

LONG_NAME = "🂡" * 300


def test_repair_does_not_truncate_names_when_ids_are_unique(spark):
    dictionary_df = table(
        spark, "id_dictionary", [("a", LONG_NAME), (None, "x"), (None, "y")]
    )
    assert rows(repair_dictionary(dictionary_df)) == row_multiset(("a", LONG_NAME, 1))


def test_repair_truncates_all_names_on_any_duplicate_id_and_is_idempotent(spark):
    entries = [("a", LONG_NAME), ("b", "y"), ("B", None), ("b", "x"), ("b ", None)]
    dictionary_df = table(spark, "id_dictionary", entries)
    repaired_df = repair_dictionary(dictionary_df)
    assert rows(repaired_df) == row_multiset(
        ("a", LONG_NAME[:255], 1), ("B", "x", 3), ("b ", None, 1)
    )
    assert has_primary_key(repaired_df) and not has_primary_key(dictionary_df)
    assert rows(repair_dictionary(repaired_df).drop("n_entries")) == rows(
        repaired_df.drop("n_entries")
    )


@pytest.mark.parametrize(
    ("text", "categories"),
    [
        ("A\nB", ("A", "B")),
        ("A\r\nB\r\n", ("A", "B")),
        ("A\n\n é \nA\n\n", ("A", "", " é ", "A", "")),
        ("\ufeffA\n", ("A",)),
        ("\n", ("",)),
        ("", ()),
    ],
)
def test_category_file_yields_one_category_per_line(spark, tmp_path, text, categories):
    path = tmp_path / "_categories [1].txt"
    path.write_bytes(text.encode())
    assert read_category_file(spark, str(path)) == categories


def test_large_category_list_round_trips(spark, tmp_path):
    categories = ("", "b ", "é" * 100, "") * 10_000
    write_category_file(spark, categories, str(tmp_path / "list"))
    assert read_category_file(spark, str(tmp_path / "list")) == categories


@pytest.mark.parametrize("name", ["folder", "latin"])
def test_empty_directory_or_non_utf8_category_file_is_rejected(spark, tmp_path, name):
    (tmp_path / "folder").mkdir()
    (tmp_path / "latin").write_text("carré\n", encoding="latin-1")
    with pytest.raises(CategoryListError):
        read_category_file(spark, str(tmp_path / name))
