"""Reports on the dictionary's mappings, conflicting entries and coverage of the sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    min_by,
    nullif,
    size,
    sort_array,
    trim,
    try_divide,
    when,
)

from sheetfold.functions.ids import normalise_case, id_key, is_header, name_key
from sheetfold.functions.names import (
    NO_SLOT,
    category_array,
    truncate_name,
    extract_suffix,
)
from sheetfold.operators.dictionary import unmapped_rows, with_names
from sheetfold.operators.graphs import connected_components, resolve_terminal_nodes
from sheetfold.operators.groups import group_by_name, with_slots
from sheetfold.operators.joins import join_lookup, join_salted
from sheetfold.operators.ordering import with_row_number
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def name_slots(
    names: DataFrame, categories: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each id's name into stem and suffix, and assign its slot (null if uncategorised)."""
    return with_slots(names, categories, settings).select(
        col("id_key").alias("id"),
        "name",
        "stem",
        extract_suffix(col("name"), settings).alias("suffix"),
        nullif("slot", lit(NO_SLOT)).alias("slot"),
    )


def category_usage(
    names: DataFrame, categories: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count ids and stems per slot. A category that duplicates an earlier one gets zero counts."""
    category_values = category_array(categories)
    slots_df = names.sparkSession.tvf.posexplode(category_values).toDF(
        "slot", "category"
    )
    usage_df = (
        with_slots(names, categories, settings)
        .groupBy("slot")
        .agg(count("*").alias("n_ids"), count_distinct("stem").alias("n_stems"))
    )
    is_shadowed = array_position(category_values, col("category")) <= col("slot")
    return (
        slots_df.withColumn("shadowed", is_shadowed)
        .join(usage_df, "slot", "left")
        .fillna(0)
    )


def find_name_conflicts(
    dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find ids mapped to multiple names, with the names that a repair would keep and drop.

    Entries are deduplicated first, so each id collects only the names that appear in its output.
    """
    entry_counts_df = (
        _filter_non_null_entries(dictionary)
        .groupBy(
            normalise_case("id", settings).alias("id"),
            truncate_name(col("name"), settings).alias("name"),
        )
        .count()
    )
    per_id_df = entry_counts_df.groupBy("id").agg(
        sort_array(collect_list("name")).alias("names"),
        F.sum("count").alias("n_entries"),
    )
    return per_id_df.filter(size("names") > 1).select(
        "id",
        get("names", 0).alias("kept_name"),
        F.slice("names", 2, size("names")).alias("dropped_names"),
        "n_entries",
    )


def cluster_conflicting_names(
    dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group names linked by conflicting entries into connected components.

    Linking each of an id's names to its smallest name connects them all with one edge per entry.
    """
    normalised_name = normalise_case("name", settings).alias("high")
    entries_df = _filter_non_null_entries(dictionary).select(
        id_key(settings), normalised_name
    )
    conflicts_df = (
        entries_df.groupBy("id_key")
        .agg(F.min("high").alias("low"), F.max("high").alias("highest"))
        .filter(col("low") < col("highest"))
    )
    edges_df = join_salted(entries_df, conflicts_df, ["id_key"]).filter(
        col("high") > col("low")
    )

    components_df = connected_components(edges_df.select("high", "low")).toDF(
        "name", "cluster_name"
    )
    sizes_df = components_df.groupBy("cluster_name").agg(count("*").alias("n_names"))
    return join_lookup(components_df, sizes_df, ["cluster_name"]).select(
        "name", "cluster_name", "n_names"
    )


def name_chains(names: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Find ids whose name is also an id, and resolve each chain to its final name unless cyclic."""
    targets_df = names.select("id_key", "name").toDF("target", "final_name")
    references_df = names.select("id_key", "name", name_key(settings)).toDF(
        "node", "name", "target"
    )
    edges_df = stage(join_lookup(references_df, targets_df, ["target"], "left_semi"))

    resolved_df = join_lookup(resolve_terminal_nodes(edges_df), targets_df, ["target"])
    return edges_df.join(resolved_df, "node", "left").select(
        col("node").alias("id"),
        "name",
        "final_name",
        "hops",
        col("hops").isNull().alias("endless"),
    )


def compute_mapping_coverage(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count each sheet's mapped and unmapped data rows, and the resulting groups and stems."""
    is_data = ~is_header(settings)
    named_df = with_names(rows, names, settings).withColumn(
        "name", when(is_data, col("name"))
    )
    groups_df = group_by_name(named_df, [count_if(is_data).alias("n_data")], settings)

    n_data = F.sum("n_data")
    n_mapped = F.sum(when(col("name").isNull(), 0).otherwise(col("n_data")))
    return (
        with_slots(groups_df, categories, settings)
        .groupBy("sheet_id")
        .agg(
            n_mapped.alias("n_mapped"),
            (n_data - n_mapped).alias("n_unmapped"),
            try_divide(n_mapped, n_data).alias("mapped_share"),
            count("name").alias("n_groups"),
            count_distinct("stem").alias("n_stems"),
        )
    )


def find_dictionary_gaps(
    rows: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find ids missing from the dictionary, ranked by usage, and entries that no sheet uses."""
    join_key = normalise_case("id", settings).alias("id")
    usage_df = _count_id_usage(filter_data_rows(rows, settings), settings)
    known_ids_df = (
        filter_data_rows(dictionary, settings)
        .select(join_key)
        .distinct()
        .withColumn("known", lit(True))
    )
    gap_type = when(col("known").isNull(), "missing").when(
        col("n_rows").isNull(), "unused"
    )
    unmatched_df = (
        usage_df.join(known_ids_df, "id", "full")
        .filter(gap_type.isNotNull())
        .select("id", gap_type.alias("gap"), "n_sheets", "n_rows")
        .fillna(0)
    )
    ranked_df = with_row_number(
        unmatched_df, "priority", desc("n_sheets"), desc("n_rows"), "id"
    )
    return ranked_df.withColumn(
        "priority", when(col("gap") == "missing", col("priority"))
    )


def padded_id_matches(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each unmapped id to the smallest dictionary id that equals it once both are trimmed."""
    whitespace = lit(" \t\r\n")
    unmapped_df = _count_id_usage(unmapped_rows(rows, names, settings), settings)
    lookup_df = names.groupBy(trim("id_key", whitespace).alias("core")).agg(
        F.min("id_key").alias("dictionary_id"), min_by("name", "id_key").alias("name")
    )
    matches_df = join_lookup(
        unmapped_df.withColumn("core", trim("id", whitespace)), lookup_df, ["core"]
    )
    return matches_df.select("id", "dictionary_id", "name", "n_sheets", "n_rows")


def _count_id_usage(rows: DataFrame, settings: Settings) -> DataFrame:
    return rows.groupBy(normalise_case("id", settings).alias("id")).agg(
        count_distinct("sheet_id").alias("n_sheets"), count("*").alias("n_rows")
    )


def _filter_non_null_entries(dictionary: DataFrame) -> DataFrame:
    return dictionary.filter(col("id").isNotNull() & col("name").isNotNull())
