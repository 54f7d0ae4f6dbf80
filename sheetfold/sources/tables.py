"""Readers for the Parquet input tables."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sheetfold import filesystem
from sheetfold.errors import MissingDictionaryError, MissingTableError
from sheetfold.operators.sheets import SheetSet
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources import schemas
from sheetfold.sources.categories import categories_from_lines


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema, failing if the table or a column is missing."""
    if not filesystem.exists(spark, location):
        raise MissingTableError(f"no table at {location}")
    return schemas.conform_to_schema(
        spark.read.parquet(filesystem.literal(location)), schema, location
    )


def read_dictionary(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw id dictionary, without normalising or deduplicating it."""
    try:
        return read_table(spark, location, schemas.DICTIONARY)
    except MissingTableError as error:
        raise MissingDictionaryError(f"no dictionary at {location}") from error


def filter_sheet_entries(
    listing: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter an inbox listing to the files that have a sheet extension."""
    suffix_matches = (
        col("sheet_id").endswith(suffix) for suffix in settings.sheet_endings
    )
    return listing.filter(col("is_file") & reduce(operator.or_, suffix_matches))


@dataclass(frozen=True)
class Tables:
    """Lazily loaded input tables, each stored in the data folder as ``<table>.parquet``."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULT_SETTINGS

    def location(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """All rows from the first delivery of each sheet."""
        return self._read("sheet_rows", schemas.sheet_rows(self.settings))

    @cached_property
    def inbox_files(self) -> DataFrame:
        """The full inbox listing, including folders and non-sheet files."""
        return self._read("inbox_files", schemas.INBOX_FILES)

    @cached_property
    def inbox(self) -> SheetSet:
        """The sheets in the inbox listing, with their rows."""
        sheet_ids = filter_sheet_entries(self.inbox_files, self.settings).select(
            "sheet_id"
        )
        return SheetSet(sheet_ids, self.sheet_rows)

    @cached_property
    def dictionary(self) -> DataFrame:
        """The raw id dictionary."""
        return read_dictionary(self.spark, self.location("id_dictionary"))

    @cached_property
    def dictionary_additions(self) -> DataFrame:
        """Entries appended to the dictionary later."""
        return self._read("dictionary_additions", schemas.DICTIONARY_ADDITIONS)

    @cached_property
    def categories(self) -> tuple[str, ...]:
        """The category list, in slot order."""
        return categories_from_lines(
            self._read("category_lines", schemas.CATEGORY_LINES)
        )

    @cached_property
    def resent_rows(self) -> DataFrame:
        """Rows of sheets that were redelivered in full under the same name."""
        return self._read("resent_rows", schemas.resent_rows(self.settings))

    @cached_property
    def staged_rows(self) -> DataFrame:
        """Rows waiting to be merged into sheets."""
        return self._read("staged_rows", schemas.staged_rows(self.settings))

    @cached_property
    def load_lines(self) -> DataFrame:
        """The raw lines of CSV files to be loaded into sheets."""
        return self._read("load_lines", schemas.LOAD_LINES)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.location(table), schema)
