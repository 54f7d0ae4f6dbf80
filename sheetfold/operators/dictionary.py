"""Deduplicate the id dictionary and use it to map ids to names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
)

from sheetfold.functions.ids import normalise_case, id_key
from sheetfold.functions.names import truncate_name
from sheetfold.operators.joins import (
    HASHED_ROWS,
    join_on_computed_key,
    join_lookup,
    join_salted,
)
from sheetfold.operators.packing import pack_cells, unpack_cells
from sheetfold.operators.sheets import filter_data_rows, filter_header_rows
from sheetfold.operators.sieve import bloom_might_contain
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# Spark broadcasts lookups up to this size, so there is no shuffle to optimise away.
_FEW_ENTRIES = 100_000


def has_primary_key(
    dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> bool:
    """Return whether ``id`` is a valid primary key of the dictionary: non-null and unique."""
    id_counts = dictionary.groupBy(id_key(settings)).count()
    return id_counts.filter(col("id_key").isNull() | (col("count") > 1)).isEmpty()


def repair_dictionary(
    dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop null ids and deduplicate by id key, keeping the minimum ``id`` and minimum ``name``.

    ``n_entries`` counts the source rows per id. If any id is duplicated, all names are truncated to
    ``max_name_length``; otherwise they are unchanged. The result is staged, so a job repairs the
    dictionary only once, however many joins use it.
    """
    repaired = stage(
        dictionary.filter(col("id").isNotNull())
        .groupBy(id_key(settings))
        .agg(
            F.min("id").alias("id"),
            F.min("name").alias("name"),
            count("*").alias("n_entries"),
        )
        .drop("id_key")
    )
    if repaired.filter(col("n_entries") > 1).isEmpty():
        return repaired
    # Truncation preserves sort order, so applying it after min() gives the same result as before.
    return repaired.withColumn("name", truncate_name(col("name"), settings))


def build_name_lookup(
    dictionary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair the dictionary and convert it to a lookup table with :func:`to_lookup`."""
    return to_lookup(repair_dictionary(dictionary, settings), settings)


def to_lookup(repaired: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Convert a repaired dictionary to a lookup table of ``id_key`` and ``name``.

    Null names become empty strings, so a null name after a join always means the id is unmapped.
    """
    name = coalesce("name", lit("")).alias("name")
    return repaired.select(id_key(settings), name)


def filter_lookup_by_keys(names: DataFrame, keyed: DataFrame) -> DataFrame:
    """Filter the lookup to the ``id_key`` values in ``keyed``.

    This avoids shuffling the whole lookup for a small batch.
    """
    return stage(names.join(keyed.select("id_key").distinct(), "id_key", "left_semi"))


def with_names(
    rows: DataFrame,
    names: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add each row's ``name`` from a :func:`build_name_lookup` table, or null if it is unmapped.

    Set ``distinct`` to skip hot key detection when the rows are known to be distinct.
    """
    join = join_lookup if distinct else join_salted
    return join(rows.select("*", id_key(settings)), names, ["id_key"], "left").drop(
        "id_key"
    )


def map_ids_to_names(
    rows: DataFrame,
    names: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Return the mapped data rows, each with its ``name``. Names are not resolved recursively.

    If ``rows`` is the output of a join, pass that join's input as ``counted_on`` to detect hot keys
    on it instead.
    """
    data_rows = filter_data_rows(rows, settings)
    join_key = normalise_case("id", settings)
    n_entries = names.count()

    def join_names(df: DataFrame) -> DataFrame:
        return join_on_computed_key(
            df, join_key, names, "id_key", n_entries, counted_on=counted_on
        )

    if n_entries <= HASHED_ROWS:
        # A small dictionary is usually broadcast, and packing only helps when rows are shuffled.
        return join_names(data_rows)
    named_rows = unpack_cells(join_names(pack_cells(data_rows, settings)), settings)
    return named_rows.select(*rows.columns, *names.drop("id_key").columns)


def split_by_mapping(
    rows: DataFrame,
    names: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    counted_on: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the data rows into mapped and unmapped rows, for query plans that need both.

    The results match :func:`map_ids_to_names` (with cells still packed) and :func:`unmapped_rows`.

    Both joins get identical inputs. Cells are packed so that column pruning cannot affect only one
    join, and the null filters Spark would infer for only one are applied to both. If the dictionary
    is too large to broadcast, the joins then reuse one shuffle of each input. Subsets of a table
    also reuse the dictionary's shuffle if the full table is passed as ``counted_on`` for hot key
    detection.
    """
    columns = settings.row_columns
    has_keys = col("sheet_id").isNotNull() & col("id").isNotNull()
    packed = pack_cells(
        filter_data_rows(rows, settings).select(*columns).filter(has_keys), settings
    )
    # Put the variable-length id last so that the cells have the same offset in every row.
    packed = packed.select(*packed.drop("id").columns, "id")
    join_key = normalise_case("id", settings)
    n_entries = names.count()
    counted_on = filter_data_rows(rows if counted_on is None else counted_on, settings)
    named_rows, left_joined = (
        join_on_computed_key(
            packed, join_key, names, "id_key", n_entries, how, counted_on
        )
        for how in ("inner", "left")
    )
    return named_rows, unpack_cells(
        left_joined.filter(col("name").isNull()), settings
    ).select(*columns)


def find_unmapped_headers(
    headers: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the header rows whose id is not in the dictionary.

    Headers have very few distinct ids, so a join would be heavily skewed.
    """
    header_entries = filter_header_rows(
        names.withColumnRenamed("id_key", "id"), settings
    )
    mapped_ids = header_entries.agg(collect_list("id")).scalar()
    return headers.filter(~array_contains(mapped_ids, normalise_case("id", settings)))


def mapped_rows(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data rows whose id is in the dictionary, unchanged."""
    return _filter_by_mapping(
        filter_data_rows(rows, settings), names, settings, mapped=True
    )


def unmapped_rows(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data rows whose id is not in the dictionary, unchanged."""
    return _filter_by_mapping(
        filter_data_rows(rows, settings), names, settings, mapped=False
    )


def find_changed_entries(old_names: DataFrame, new_names: DataFrame) -> DataFrame:
    """Return the entries of the new lookup whose id is new or whose name differs in any way."""
    return new_names.join(old_names, ["id_key", "name"], "left_anti")


def _filter_by_mapping(
    rows: DataFrame, names: DataFrame, settings: Settings, *, mapped: bool
) -> DataFrame:
    """Return the mapped rows if ``mapped`` is true, otherwise the unmapped rows.

    A large dictionary is joined only to the distinct ids, classifying each as mapped or unmapped.
    A Bloom filter on the minority class then selects the candidate rows to join. All other rows are
    kept or dropped without a shuffle.
    """
    keyed = rows.select("*", id_key(settings))
    if names.count() <= _FEW_ENTRIES:
        how = "left_semi" if mapped else "left_anti"
        return join_salted(keyed, names, ["id_key"], how).drop("id_key")

    entries = names.select("id_key", lit(mapped).alias("wanted"))
    classified_ids = stage(
        keyed.select("id_key")
        .distinct()
        .join(entries, "id_key", "left")
        .fillna(not mapped)
    )
    (keep_minority,) = classified_ids.agg(2 * count_if("wanted") <= count("*")).first()
    minority_ids = stage(
        classified_ids.filter(col("wanted") == keep_minority).select("id_key")
    )
    is_candidate = bloom_might_contain(minority_ids, "id_key")
    how = "left_semi" if keep_minority else "left_anti"
    filtered = join_salted(
        stage(keyed.filter(is_candidate)), minority_ids, ["id_key"], how
    )
    return (
        filtered if keep_minority else filtered.unionByName(keyed.filter(~is_candidate))
    ).drop("id_key")
