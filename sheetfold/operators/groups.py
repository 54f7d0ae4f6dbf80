"""Group each sheet's mapped rows by name and compute the group averages."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    get,
    shiftleft,
    xxhash64,
)

from sheetfold.functions.figures import exact_mean, exact_parts, to_rounded_metric
from sheetfold.functions.ids import normalise_case, name_key
from sheetfold.functions.names import get_category_slot, extract_stem
from sheetfold.operators.dictionary import map_ids_to_names
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.measures import (
    map_measures,
    sum_by_measure,
    unpivot_measures,
    with_layout,
    cast_cells_to_numbers,
    with_measure_values,
)
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# The totals that a mean is computed from. Unlike means, they are additive across groups.
TOTAL_COLUMNS = ("millionths", "rest", "n_values")
_FLAGS_PER_LONG = 63


def group_by_name(
    named_rows: DataFrame,
    aggregates: Sequence[Column] = (),
    settings: Settings = DEFAULT_SETTINGS,
    group_columns: Sequence[str] = ("sheet_id",),
) -> DataFrame:
    """Group by name key and ``group_columns``, returning the minimum ``name`` and ``n_rows``.

    Rows are partially aggregated before the shuffle, so a hot name emits one row per task.
    """
    grouped = named_rows.groupBy(name_key(settings), *group_columns)
    return grouped.agg(
        F.min("name").alias("name"), count("*").alias("n_rows"), *aggregates
    )


def compute_group_means(
    named_rows: DataFrame,
    layouts: DataFrame,
    *extra_columns: str,
    categories: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
    gathered: bool = False,
) -> DataFrame:
    """Return one row per group for the sheets in ``layouts``, with means in ``v1``, ``v2``, ...

    The result also has ``has_bad_cell``, ``n_measures``, the layout's ``extra_columns``, and the
    ``TOTAL_COLUMNS`` as arrays. The input rows are never joined to the layouts or sorted. They are
    hash-aggregated into column sums per exact name and null pattern. Within a null pattern, a
    measure has a value in either every row or none, so the layout can be applied to the sums.

    With ``categories``, groups that share a stem land in the same partition, so they can be
    partially aggregated before the next shuffle. Set ``gathered`` if the rows are already
    partitioned by sheet, in which case they are not shuffled at all.
    """
    invalid_flag = bool_or("has_bad_cell").alias("has_bad_cell")
    partial_sums = _compute_partial_sums(
        cast_cells_to_numbers(named_rows, settings), (), [invalid_flag], settings
    )
    labelled = with_layout(
        partial_sums, layouts, *extra_columns, distinct=True, gathered=gathered
    )
    return _merge_partial_sums(
        labelled,
        ("n_measures", *extra_columns),
        [invalid_flag],
        settings,
        categories,
        gathered,
    )


def with_slots(
    named_rows: DataFrame,
    categories: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the category ``slot`` and the ``stem`` derived from each row's ``name``."""
    name = col("name")
    with_slot = named_rows.withColumn(
        "slot", get_category_slot(name, categories, settings)
    )
    return with_slot.withColumn("stem", extract_stem(name, col("slot"), settings))


def build_named_values(
    rows: DataFrame,
    layouts: DataFrame,
    names: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *extra_columns: str,
) -> DataFrame:
    """Return the mapped data rows of the sheets in ``layouts``.

    Each row has its measure values, its name and the layout's ``extra_columns``.
    """
    labelled = with_layout(rows, layouts, *extra_columns)
    return map_ids_to_names(
        with_measure_values(labelled, settings), names, settings, counted_on=rows
    )


def group_averages(
    rows: DataFrame, names: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean, rounded metric, minimum and maximum per labelled sheet, group and measure.

    The minimum and maximum need row-level values, so here the layouts are joined to the rows. As in
    :func:`compute_group_means`, rows are hash-aggregated and never sorted. Labels are added last.
    """
    layouts = get_labelled_layouts(rows, settings)
    labelled = with_layout(rows, layouts)
    named_rows = cast_cells_to_numbers(
        map_ids_to_names(labelled, names, settings, counted_on=rows), settings
    )
    measure_values = sum_by_measure(
        named_rows, v=[col(name) for name in settings.value_columns]
    )

    range_funcs = {"lowest": F.min, "highest": F.max}
    ranges = [
        map_measures(func, settings).alias(bound) for bound, func in range_funcs.items()
    ]
    partial_sums = _compute_partial_sums(
        measure_values, ("targets", "n_measures"), ranges, settings
    )
    indexes = range(len(settings.measure_columns))
    aggregates = [
        F.sum("n_summed").alias("n_rows"),
        *(
            array(*(range_funcs[bound](get(bound, i)) for i in indexes)).alias(bound)
            for bound in range_funcs
        ),
    ]
    groups = _merge_partial_sums(partial_sums, (), aggregates, settings)
    groups = groups.withColumn("mean", array(*settings.measure_columns))
    statistics = ("n_values", "mean", *range_funcs)
    rounded = (
        to_rounded_metric(col("mean"), settings)
        .cast(settings.figure_type)
        .alias("rounded")
    )
    return unpivot_measures(groups, layouts, *statistics).select(
        "sheet_id", "name", "measure", "n_rows", *statistics, rounded
    )


def _compute_partial_sums(
    numeric_rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    settings: Settings,
) -> DataFrame:
    """Compute the row count ``n_summed`` and column sums per sheet, exact name and null pattern."""
    values = [col(name) for name in settings.value_columns]
    parts = zip(TOTAL_COLUMNS, zip(*map(exact_parts, values)))
    null_flags = batched(
        (value.isNull().cast("long") for value in values), _FLAGS_PER_LONG
    )
    null_masks = [
        sum(shiftleft(flag, bit) for bit, flag in enumerate(flags))
        for flags in null_flags
    ]
    return numeric_rows.groupBy("sheet_id", "name", *keys, *null_masks).agg(
        count("*").alias("n_summed"),
        *(array(*map(F.sum, columns)).alias(part) for part, columns in parts),
        *aggregates,
    )


def _merge_partial_sums(
    partial_sums: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    settings: Settings,
    categories: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Merge the output of :func:`_compute_partial_sums` into ``TOTAL_COLUMNS`` and means per group.

    The partial sums must already have their layout. A group has only one row per exact name and
    null pattern, and those rows are in different partitions, so partial aggregation before the
    shuffle would add a sort without reducing the data.
    """
    indexes = range(len(settings.value_columns))
    column_sums = {
        part: [expr(f"get({part}, {i})") for i in indexes] for part in TOTAL_COLUMNS[:2]
    }
    partial_sums = sum_by_measure(partial_sums, **column_sums)
    group_keys = ["name_key", "sheet_id", *keys]
    if not gathered:
        partition_key = xxhash64("sheet_id", _normalised_stem(categories, settings))
        partial_sums = partial_sums.repartition(partition_key).withColumn(
            "place", partition_key
        )
        group_keys = ["place", *group_keys]
    return (
        partial_sums.withColumn("name_key", name_key(settings))
        .groupBy(group_keys)
        .agg(F.min("name").alias("name"), *aggregates, *_totals(settings))
        .drop("place")
        .withColumns(_build_mean_columns(settings))
    )


def _normalised_stem(categories: Sequence[str], settings: Settings) -> Column:
    """Return the case-normalised stem, which is the same for all names with the same name key."""
    name = normalise_case("name", settings)
    if not categories:
        return name
    normalised_categories = (
        categories
        if settings.case_sensitive
        else [category.lower() for category in categories]
    )
    return extract_stem(
        name, get_category_slot(name, normalised_categories, settings), settings
    )


def _totals(settings: Settings) -> list[Column]:
    """Build the aggregate expressions for ``TOTAL_COLUMNS``, each an array indexed by measure."""
    templates = ("millionths{n}", "rest{n}", "if(millionths{n} IS NULL, 0, n_summed)")
    measure_numbers = range(1, len(settings.measure_columns) + 1)
    sum_exprs = (
        ", ".join(f"sum({template.format(n=n)})" for n in measure_numbers)
        for template in templates
    )
    return [
        expr(f"array({elements}) AS {name}")
        for name, elements in zip(TOTAL_COLUMNS, sum_exprs)
    ]


def _build_mean_columns(settings: Settings) -> dict[str, Column]:
    """Build the mean columns ``v1``, ``v2``, ... from a group's ``TOTAL_COLUMNS``."""
    return {
        name: exact_mean(*(expr(f"get({total}, {i})") for total in TOTAL_COLUMNS))
        for i, name in enumerate(settings.measure_columns)
    }
