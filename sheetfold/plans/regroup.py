"""The core transformation: validate any number of sheets and regroup each independently.

Rows are read in two phases. The first checks keys and resolves headers. The second joins the rows
to the dictionary and aggregates them, first by name and then by stem. A small sheet is processed
in a single task; a large one is partially aggregated and shuffled at each step. Invalid cells,
overflows and stem collisions are only detected during aggregation, so they are carried as flag
columns, and draft results are staged before being filtered by validation status.
Invalid sheet contents never fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    lit,
    max_by,
    min_by,
    when,
)

from sheetfold.concurrency import run_concurrently
from sheetfold.errors import CategoryListError
from sheetfold.functions.figures import overflows
from sheetfold.functions.ids import id_key
from sheetfold.functions.names import suffix_warning
from sheetfold.operators import pivot
from sheetfold.operators.dictionary import (
    build_name_lookup,
    split_by_mapping,
    find_unmapped_headers,
)
from sheetfold.operators.groups import TOTAL_COLUMNS, compute_group_means
from sheetfold.operators.headers import build_result_headers, build_source_headers
from sheetfold.operators.joins import join_salted
from sheetfold.operators.measures import explode_measures
from sheetfold.operators.packing import unpack_cells
from sheetfold.operators.sheets import (
    SheetSet,
    get_sheet_key_columns,
    decode_version_from_sheet_id,
    union_versions,
)
from sheetfold.operators.sizes import (
    SHEET_CODE,
    SizeClass,
    split_by_size,
    sheet_code,
    union_all,
)
from sheetfold.operators.validation import (
    ACCEPTED,
    filter_accepted_rows,
    inspect_sheets,
    with_verdict,
)
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings

# Flags for validation errors that are only detected during regrouping.
_FLAGS = ("has_bad_cell", "has_overflow", "has_collision")
_VERDICT = ("status", "reason", "n_input")
_RESULT_CHECK = ("n_result", "result_key_unique")
# Holds a small sheet's name while ``sheet_id`` holds its code.
_SHEET_NAME = "sheet_name"


@dataclass(frozen=True)
class Lookups:
    """Reference data shared by a run's sheets: id-to-name lookup, category list and settings."""

    names: DataFrame
    categories: Sequence[str]
    settings: Settings = DEFAULT_SETTINGS

    def __post_init__(self) -> None:
        if not self.categories:
            raise CategoryListError("the category list is empty")

    @classmethod
    def of(
        cls,
        dictionary: DataFrame,
        categories: Sequence[str],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Lookups:
        """Build the lookups from a dictionary of ``id`` and ``name`` that may need repair."""
        return cls(build_name_lookup(dictionary, settings), categories, settings)


@dataclass(frozen=True)
class Regrouped:
    """The output of :func:`regroup`.

    Attributes:
        outcomes: ``status``, ``reason`` and ``n_input`` per sheet, plus ``n_result`` and
            ``result_key_unique`` for accepted sheets.
        results: The header, packed and copied rows of the accepted sheets.
        warnings: Each ``name`` in an accepted sheet that was not pivoted, with its ``warning``.
    """

    outcomes: DataFrame
    results: DataFrame
    warnings: DataFrame


def judge(sheets: SheetSet, lookups: Lookups) -> DataFrame:
    """Validate each sheet, returning ``status``, ``reason`` (first failed check), ``n_input``."""
    checks, groups, _ = _inspect_and_group(sheets, lookups)
    return _compute_verdicts(checks, groups, lookups)


def compare_verdicts(before: SheetSet, after: SheetSet, lookups: Lookups) -> DataFrame:
    """Validate both versions of each sheet in one pass, as ``reason_before`` and ``reason_after``.

    A sheet missing from ``after`` is treated as unchanged.
    """
    versions = SheetSet(
        union_versions(
            before.sheet_ids.select("sheet_id"), after.sheet_ids.select("sheet_id")
        ),
        union_versions(before.table, after.table),
    )
    verdicts = decode_version_from_sheet_id(judge(versions, lookups), "state")
    return verdicts.groupBy("sheet_id").agg(
        min_by("reason", "state").alias("reason_before"),
        max_by("reason", "state").alias("reason_after"),
    )


def regroup(sheets: SheetSet, lookups: Lookups) -> Regrouped:
    """Validate and regroup the sheets, using each sheet's own header."""
    settings = lookups.settings
    checks, groups, copied = _inspect_and_group(sheets, lookups)
    with_header = checks.filter(col("header_id").isNotNull())
    if settings.copy_old_header:
        source_headers = build_source_headers(with_header, settings)
        copied = copied.union(
            find_unmapped_headers(source_headers, lookups.names, settings)
        )
    draft = union_all(_build_packed_rows(df, lookups) for df in groups)
    for kind, rows in (
        (pivot.COPIED, copied),
        (pivot.HEADER, build_result_headers(with_header, settings)),
    ):
        rows = rows.withColumn("row_kind", lit(kind))
        draft = draft.unionByName(rows, allowMissingColumns=True)
    draft = stage(draft)

    outcomes = stage(_compute_outcomes(checks, draft, settings))
    # Few sheets are excluded, so Spark can broadcast them even when the accepted set is too large.
    excluded_sheets = stage(
        outcomes.filter(col("n_result").isNull()).select("sheet_id")
    )
    accepted_rows = join_salted(draft, excluded_sheets, ["sheet_id"], "left_anti")
    name = col("id")
    return Regrouped(
        outcomes.filter("wanted").drop("wanted"),
        accepted_rows.select(*settings.result_columns),
        accepted_rows.filter("uncategorised").select(
            "sheet_id",
            name.alias("name"),
            suffix_warning(name, settings).alias("warning"),
        ),
    )


def compute_accepted_totals(sheets: SheetSet, lookups: Lookups) -> DataFrame:
    """Return the ``TOTAL_COLUMNS`` for each group and measure of the accepted sheets.

    The totals are computed in the same pass over the rows that validates the sheets.
    """
    checks, groups_by_size, _ = _inspect_and_group(sheets, lookups, "measures")
    groups = stage(union_all(df.drop(SHEET_CODE) for df in groups_by_size))
    accepted = filter_accepted_rows(
        groups, stage(_compute_verdicts(checks, [groups], lookups))
    )
    return explode_measures(accepted, *TOTAL_COLUMNS).select(
        "sheet_id", "name_key", "name", "measure", *TOTAL_COLUMNS
    )


def check_results(results: DataFrame, settings: Settings, *flags: str) -> DataFrame:
    """Return ``n_result``, ``result_key_unique`` and the logical OR of each flag, per sheet."""
    return union_all(
        _aggregate_result_checks(size_class.gather(), settings, *flags)
        for size_class in split_by_size(results)
    )


def _aggregate_result_checks(
    results: DataFrame, settings: Settings, *flags: str
) -> DataFrame:
    counts_by_id = results.groupBy(id_key(settings), "sheet_id").agg(
        count("*").alias("n_copies"), *_aggregate_flags(*flags)
    )
    return counts_by_id.groupBy("sheet_id").agg(
        F.sum("n_copies").alias("n_result"),
        (F.max("n_copies") == 1).alias("result_key_unique"),
        *_aggregate_flags(*flags),
    )


def _inspect_and_group(
    sheets: SheetSet, lookups: Lookups, *extra_columns: str
) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Return the staged sheet checks, the groups of each size class, and the unmapped rows."""
    table, settings = sheets.table, lookups.settings
    size_classes = split_by_size(table)
    encoded = [
        (
            size_class.rows.withColumn("sheet_id", sheet_code())
            if size_class.is_small
            else size_class.rows
        )
        for size_class in size_classes
    ]
    checks, splits = run_concurrently(
        table.sparkSession,
        lambda: stage(inspect_sheets(sheets, settings, size_classes)),
        lambda: [
            split_by_mapping(rows, lookups.names, settings, table) for rows in encoded
        ],
    )
    valid_sheets = checks.filter(col("key_ok") & (col("n_headers") <= 1))
    mapped, unmapped = zip(*splits)
    groups = [
        _aggregate_groups(size_class, rows, valid_sheets, lookups, *extra_columns)
        for size_class, rows in zip(size_classes, mapped)
    ]
    copied = union_all(
        _build_copied_rows(size_class, rows, valid_sheets)
        for size_class, rows in zip(size_classes, unmapped)
    )
    return checks, groups, copied


def _aggregate_groups(
    size_class: SizeClass,
    packed: DataFrame,
    valid_sheets: DataFrame,
    lookups: Lookups,
    *extra_columns: str,
) -> DataFrame:
    """Aggregate the groups of ``valid_sheets``. The layout join also restores small sheets' ids."""
    categories = lookups.categories
    settings = lookups.settings
    mapped = unpack_cells(size_class.gather(packed.drop("id")), settings)
    if size_class.is_small:
        valid_sheets = _encode_sheet_ids(valid_sheets)
        extra_columns = (*extra_columns, _SHEET_NAME)
    groups = compute_group_means(
        mapped,
        valid_sheets,
        *extra_columns,
        categories=categories,
        settings=settings,
        gathered=size_class.is_small,
    )
    return _decode_sheet_ids(groups) if size_class.is_small else groups


def _build_copied_rows(
    size_class: SizeClass, unmapped: DataFrame, valid_sheets: DataFrame
) -> DataFrame:
    """Return unmapped rows with their original sheet ids, dropping invalid small sheets."""
    if not size_class.is_small:
        return unmapped
    sheet_names = _encode_sheet_ids(valid_sheets.select("sheet_id")).distinct()
    return _decode_sheet_ids(unmapped.join(sheet_names, "sheet_id")).select(
        *unmapped.columns
    )


def _encode_sheet_ids(sheets: DataFrame) -> DataFrame:
    return sheets.withColumns({_SHEET_NAME: col("sheet_id"), "sheet_id": sheet_code()})


def _decode_sheet_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("sheet_id", SHEET_CODE).withColumnRenamed(
        _SHEET_NAME, "sheet_id"
    )


def _build_packed_rows(groups: DataFrame, lookups: Lookups) -> DataFrame:
    settings = lookups.settings
    max_mean = array_max(array(*settings.measure_columns))
    rounded = groups.withColumns(
        {
            "figures": pivot.published_metrics(settings),
            "has_overflow": overflows(max_mean, settings),
        }
    )
    return pivot.pivot_and_pack_stems(
        rounded, lookups.categories, settings, "has_bad_cell", "has_overflow"
    )


def _compute_verdicts(
    checks: DataFrame, groups: Sequence[DataFrame], lookups: Lookups
) -> DataFrame:
    packed = union_all(_build_packed_rows(df, lookups) for df in groups)
    flags = packed.groupBy("sheet_id").agg(*_aggregate_flags(*_FLAGS))
    verdicts = with_verdict(checks.join(flags, "sheet_id", "left"))
    return verdicts.select(*get_sheet_key_columns(checks), *_VERDICT)


def _compute_outcomes(
    checks: DataFrame, draft: DataFrame, settings: Settings
) -> DataFrame:
    """Return outcomes for the requested (``wanted``) sheets, plus a row per other draft sheet."""
    requested = checks.withColumn("wanted", lit(True))
    all_checks = requested.join(
        check_results(draft, settings, *_FLAGS), "sheet_id", "full"
    )
    is_accepted = col("status") == ACCEPTED
    return with_verdict(all_checks).select(
        *get_sheet_key_columns(checks),
        *_VERDICT,
        *(when(is_accepted, col(name)).alias(name) for name in _RESULT_CHECK),
        "wanted",
    )


def _aggregate_flags(*flags: str) -> list[Column]:
    return [bool_or(flag).alias(flag) for flag in flags]
