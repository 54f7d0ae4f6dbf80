"""Pivoting the averages of a stem's groups into category slots, and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    concat_ws,
    exists,
    get,
    lit,
    map_contains_key,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from sheetfold.concurrency import run_concurrently
from sheetfold.functions.figures import (
    hide_after_null,
    pack_metrics,
    to_rounded_metric,
    unpack_metrics,
)
from sheetfold.functions.names import NO_SLOT, category_array
from sheetfold.operators.dictionary import map_ids_to_names
from sheetfold.operators.groups import compute_group_means, with_slots
from sheetfold.operators.headers import array_to_cells, get_labelled_layouts
from sheetfold.operators.joins import join_lookup
from sheetfold.operators.measures import explode_measures
from sheetfold.operators.sizes import SHEET_CODE
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# The kinds of rows in a result.
HEADER = "header"
PACKED = "packed"
COPIED = "copied"


def published_metrics(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The array of a group's rounded means, as far as they reach the result."""
    figures = [
        to_rounded_metric(col(name), settings) for name in settings.measure_columns
    ]
    return array(*(hide_after_null(figures) if settings.hide_after_null else figures))


def collect_slots(figures: Column) -> Column:
    """An aggregate that maps the ``slot`` of each of a stem's groups to its array of figures.

    A stem and a slot together spell a name, so there is at most one entry per category and one
    for ``NO_SLOT``, however many rows lie behind the stem.
    """
    return map_from_entries(collect_list(struct("slot", figures)))


def slot_vector(by_slot: Column, measure_index: Column | int, n_slots: int) -> Column:
    """One measure's figures in slot order, with null gaps; just one for an uncategorised stem."""
    slots = when(map_contains_key(by_slot, NO_SLOT), array(lit(NO_SLOT))).otherwise(
        sequence(lit(0), lit(n_slots - 1))
    )
    return transform(
        slots, lambda slot: get(try_element_at(by_slot, slot), measure_index)
    )


def pivot_and_pack_stems(
    groups: DataFrame, categories: Sequence[str], settings: Settings, *flags: str
) -> DataFrame:
    """The packed rows of groups that have a ``name``, ``n_measures`` and an array of ``figures``.

    Each also says whether its stem is ``uncategorised``, whether it ``has_collision`` of such a
    name with categorised ones, and whether any of its groups has each of the ``flags``.
    """

    def packed_cell(measure_index: Column) -> Column:
        figures = slot_vector(col("by_slot"), measure_index, len(categories))
        return when(measure_index < col("n_measures"), pack_metrics(figures, settings))

    uncategorised = F.min("slot") == NO_SLOT
    findings = {
        "uncategorised": uncategorised,
        "has_collision": uncategorised & (F.max("slot") != NO_SLOT),
        **{flag: bool_or(flag) for flag in flags},
    }
    measure_indexes = sequence(lit(0), lit(len(settings.value_columns) - 1))
    # Groups that were gathered under their sheet's code stay in place only if it is among the keys.
    sheet = [name for name in (SHEET_CODE, "sheet_id") if name in groups.columns]
    return (
        with_slots(groups, categories, settings)
        .groupBy("stem", *sheet, "n_measures")
        .agg(
            collect_slots(col("figures")).alias("by_slot"),
            *(finding.alias(name) for name, finding in findings.items()),
        )
        .withColumn("cells", transform(measure_indexes, packed_cell))
        .select(
            "sheet_id",
            lit(PACKED).alias("row_kind"),
            col("stem").alias("id"),
            *array_to_cells("cells", settings),
            *findings,
        )
    )


def unpack_groups(
    results: DataFrame, categories: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Undo :func:`pack_stems` for the groups that have at least one figure."""
    cells = array_compact(array(*settings.value_columns))
    rows = results.filter(col("row_kind") == PACKED).select(
        "sheet_id",
        "id",
        transform(cells, lambda cell: unpack_metrics(cell, settings)).alias("cells"),
    )
    entries = col("cells")[0]
    position = col("position")
    category = when(
        size(entries) == len(categories), category_array(categories)[position]
    )
    figures = transform("cells", lambda cell: get(cell, position).try_cast("long"))
    return (
        rows.select("*", posexplode(entries).alias("position", "entry"))
        .filter(exists("cells", lambda cell: get(cell, position) != ""))
        .select(
            "sheet_id",
            concat_ws(settings.name_separator, "id", category).alias("name"),
            size("cells").alias("n_measures"),
            figures.alias("figures"),
        )
    )


def category_pivot(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The slot vector of each labelled sheet, stem and measure, as an array of integers."""
    named, layouts = run_concurrently(
        rows.sparkSession,
        lambda: map_ids_to_names(rows, names, settings),
        lambda: get_labelled_layouts(rows, settings),
    )
    groups = compute_group_means(
        named, layouts, "measures", categories=categories, settings=settings
    )
    stems = (
        with_slots(groups, categories, settings)
        .withColumn("figures", published_metrics(settings))
        .groupBy(
            "stem",
            "sheet_id",
            "measures",
            (col("slot") != NO_SLOT).alias("categorised"),
        )
        .agg(collect_slots(col("figures")).alias("by_slot"))
    )
    slots = slot_vector(col("by_slot"), col("measure_index"), len(categories))
    return explode_measures(stems).select(
        "sheet_id",
        "stem",
        "categorised",
        "measure",
        slots.cast(f"array<{settings.figure_type}>").alias("slots"),
    )


def unpack_results(
    results: DataFrame, categories: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Turn the packed rows of results into one row per stem, measure and filled slot."""
    cells = array(*settings.value_columns)
    row_kind = col("row_kind")
    # Unstaged, the headers would be taken to be as large as the results, and never be broadcast.
    headers = stage(
        results.filter(row_kind == HEADER).select("sheet_id", cells.alias("measures"))
    )
    packed = join_lookup(results.filter(row_kind == PACKED), headers, ["sheet_id"])
    per_cell = packed.select("*", posexplode(cells).alias("column", "cell")).select(
        "sheet_id",
        col("id").alias("stem"),
        get("measures", col("column")).alias("measure"),
        unpack_metrics(col("cell"), settings).alias("entries"),
    )
    per_entry = per_cell.select("*", posexplode("entries").alias("position", "entry"))
    slot = when(size("entries") == len(categories), col("position")).otherwise(NO_SLOT)
    return per_entry.filter(col("entry") != "").select(
        "sheet_id",
        "stem",
        "measure",
        slot.alias("slot"),
        get(category_array(categories), slot).alias("category"),
        col("entry").cast(settings.figure_type).alias("average"),
    )
