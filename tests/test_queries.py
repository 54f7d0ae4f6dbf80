"""Tests that every exact (non-approximate) query matches its SQL definition."""

import inspect
from importlib.resources import files

import pytest

from sheetfold.queries import dictionary, merging, regrouping, reports, steps
from sheetfold.queries.definitions import load_query_sql
from tests.support import assert_matches_sql, started_together

QUERIES = {
    name: function
    for module in (steps, regrouping, merging, dictionary, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in files("sheetfold.queries").joinpath("sql").iterdir()
    if file.is_file()
)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    def compare(name, folder):
        assert_matches_sql(QUERIES[name](spark, folder), folder, load_query_sql(name))

    with started_together(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder", "empty_folder"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_QUERY_NAMES)))
def test_approximate_queries_handle_empty_tables(spark, empty_folder, name):
    has_total_row = name == "approx_distinct_counts"
    assert len(QUERIES[name](spark, empty_folder).collect()) == int(has_total_row)
