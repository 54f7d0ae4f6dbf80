"""The input tables of a data folder, plus derived data shared by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from sheetfold.concurrency import run_concurrently
from sheetfold.operators.dictionary import build_name_lookup
from sheetfold.plans.regroup import Lookups
from sheetfold.scratch import new_location
from sheetfold.sources.categories import write_category_file
from sheetfold.sources.result_store import ResultStore
from sheetfold.sources.sheet_store import SheetStore
from sheetfold.sources.tables import Tables


class Inputs(Tables):
    """Query inputs loaded from a data folder. The folder itself is never written to."""

    @cached_property
    def names(self) -> DataFrame:
        """The repaired dictionary as an id-to-name lookup table."""
        return build_name_lookup(self.dictionary, self.settings)

    @cached_property
    def lookups(self) -> Lookups:
        """The name lookup, categories and settings for a run."""
        names, categories = run_concurrently(
            self.spark, lambda: self.names, lambda: self.categories
        )
        return Lookups(names, categories, self.settings)

    @cached_property
    def category_file(self) -> str:
        """The path of the category list, written in the text format that jobs expect."""
        location = new_location(self.spark, "categories")
        write_category_file(self.spark, self.categories, location)
        return location

    def new_result_store(self) -> ResultStore:
        """Create an empty result store."""
        return ResultStore(
            self.spark, new_location(self.spark, "results"), self.settings
        )

    def new_sheet_store(self) -> SheetStore:
        """Create an appendable sheet store initialised with a copy of the sheets."""
        store = SheetStore(
            self.spark, new_location(self.spark, "sheets"), self.settings
        )
        store.start_from(self.sheet_rows)
        return store
