"""Queries that check, repair and improve the dictionary and the category list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.analysis import dictionary as reports
from sheetfold.analysis import stem_classes, suggestions
from sheetfold.plans import dictionary as jobs
from sheetfold.queries.inputs import Inputs
from sheetfold.scratch import new_location
from sheetfold.sources.batch_store import BatchStore
from sheetfold.sources.categories import read_category_file


def lookup_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Check before a run whether the dictionary needs repair and the category list is usable."""
    inputs = Inputs(spark, folder)
    return jobs.run_preflight_checks(
        spark, inputs.location("id_dictionary"), inputs.category_file
    )


def repair_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store the dictionary, checking its primary key before and after."""
    store = BatchStore(spark, new_location(spark, "dictionary"))
    return jobs.repair_and_store(store, Inputs(spark, folder).dictionary)


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List ids with multiple names, showing which name a repair keeps and which it discards."""
    return reports.find_name_conflicts(Inputs(spark, folder).dictionary)


def conflicting_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster names linked by conflicting entries, so related conflicts can be fixed together."""
    return reports.cluster_conflicting_names(Inputs(spark, folder).dictionary)


def resolve_name_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Transitively resolve names that are themselves ids, detecting cycles."""
    return reports.name_chains(Inputs(spark, folder).names)


def name_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Split every dictionary name into its stem and category slot."""
    inputs = Inputs(spark, folder)
    return reports.name_slots(inputs.names, inputs.categories)


def category_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the category file into slots, and report dictionary usage per slot."""
    inputs = Inputs(spark, folder)
    return reports.category_usage(
        inputs.names, read_category_file(spark, inputs.category_file)
    )


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sheet's dictionary coverage and the row reduction expected from regrouping."""
    inputs = Inputs(spark, folder)
    return reports.compute_mapping_coverage(
        inputs.sheet_rows, inputs.names, inputs.categories
    )


def dictionary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List missing ids ranked by usage, and unused dictionary entries, for editors to review."""
    inputs = Inputs(spark, folder)
    return reports.find_dictionary_gaps(inputs.sheet_rows, inputs.dictionary)


def padded_id_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmapped ids that would match a dictionary entry after trimming whitespace."""
    inputs = Inputs(spark, folder)
    return reports.padded_id_matches(inputs.sheet_rows, inputs.names)


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a slot for each id from its play statistics, to map new ids and review old ones."""
    inputs = Inputs(spark, folder)
    return suggestions.suggest_categories(
        inputs.sheet_rows, inputs.names, inputs.categories
    )


def cluster_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Group stems into five clusters with similar raise, call and bet levels."""
    inputs = Inputs(spark, folder)
    return stem_classes.cluster_stems(
        inputs.sheet_rows, inputs.names, inputs.categories
    )
