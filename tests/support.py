"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetfold import Lookups, Settings, SheetSet, filesystem

VALUE_FIELDS = [(f"valeur{number}", pa.string()) for number in range(1, 7)]
SHEET_ID = ("sheet_id", pa.string())
ID = ("id", pa.string())
NAME = ("name", pa.string())
TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
COLUMNS = {
    "sheet_rows": [SHEET_ID, ID, *VALUE_FIELDS],
    "inbox_files": [SHEET_ID, ("is_file", pa.bool_()), ("arrived_at", TIMESTAMP_TYPE)],
    "id_dictionary": [ID, NAME],
    "category_lines": [("line_no", pa.int64()), ("category", pa.string())],
    "dictionary_additions": [("entry_no", pa.int64()), ID, NAME],
    "resent_rows": [SHEET_ID, ("delivery", pa.int32()), ID, *VALUE_FIELDS],
    "staged_rows": [
        ("pk", pa.int64()),
        SHEET_ID,
        ID,
        *VALUE_FIELDS,
        ("staged_at", TIMESTAMP_TYPE),
    ],
    "load_lines": [
        ("line_id", pa.int64()),
        ("load_file", pa.string()),
        ("line_no", pa.int64()),
        SHEET_ID,
        ("line_text", pa.string()),
    ],
}


def make_arrow_table(name, rows):
    """Build the named input table from tuples, padding short tuples with nulls."""
    schema = pa.schema(COLUMNS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def flatten(sheets):
    """Flatten a mapping of sheet names to rows, prefixing each row with its sheet name."""
    return [(name, *row) for name, rows in sheets.items() for row in rows]


def make_sheet_set(spark, sheets):
    sheet_ids_df = table(spark, "inbox_files", [(name,) for name in sheets]).select(
        "sheet_id"
    )
    return SheetSet(sheet_ids_df, table(spark, "sheet_rows", flatten(sheets)))


def lookups(spark, entries, categories=("A", "B", "C"), **settings):
    return Lookups.of(
        table(spark, "id_dictionary", entries), categories, Settings(**settings)
    )


def write_data_folder(folder, **tables):
    """Write every input table as Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df):
    """Collect a DataFrame into a multiset of tuples with trailing nulls removed."""
    return row_multiset(*df.collect())


def row_multiset(*tuples):
    def strip_trailing_nulls(row):
        return strip_trailing_nulls(row[:-1]) if row and row[-1] is None else row

    return Counter(
        strip_trailing_nulls(tuple(map(_to_hashable, row))) for row in tuples
    )


def run_sql(folder, statement):
    """Run a DuckDB statement against a data folder's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(df, folder, statement):
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.column_names
    assert row_multiset(*arrow_to_tuples(actual)) == row_multiset(
        *arrow_to_tuples(expected)
    )


@contextmanager
def started_together(request, check):
    """Run ``check`` concurrently for every selected test case that uses the calling fixture.

    Yields futures keyed by the ``(name, folder)`` test parameters. Small queries spend most of
    their time in Spark planning and scheduling, so they parallelize well.
    """
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            (name, folder): pool.submit(check, name, request.getfixturevalue(folder))
            for name, folder in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def snapshot_files(folder):
    """Map each file path to its modification time, for asserting that no file changed."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def stopped_before_commit():
    """Simulate a crash just before a batch is committed and assert that the block raises."""
    create_file = filesystem.create_file

    def fail_on_commit_marker(spark, location, *content):
        if "/_commits/" in location:
            raise InterruptedError
        create_file(spark, location, *content)

    with patch.object(filesystem, "create_file", fail_on_commit_marker), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def session_options(spark, options):
    original_options = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
