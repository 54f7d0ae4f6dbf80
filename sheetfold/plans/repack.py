"""Migration of stored results to an updated category list, without reading the source sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.functions import col, when

from sheetfold.errors import CategoryListError, StoreError
from sheetfold.operators.pivot import PACKED, pivot_and_pack_stems, unpack_groups
from sheetfold.operators.sizes import split_by_size, union_all
from sheetfold.operators.validation import (
    ACCEPTED,
    KEY_COLLISION,
    REJECTED,
    filter_accepted_rows,
)
from sheetfold.plans.regroup import check_results
from sheetfold.scratch import stage, working_area
from sheetfold.sources.result_store import ResultStore


def repack(source: ResultStore, target: ResultStore, categories: Sequence[str]) -> None:
    """Repack the source results for a new category list, and write both to an empty target store.

    Each metric keeps its name, but the name's stem and slot are recomputed, so it may become
    categorised or uncategorised. If an uncategorised and a categorised name now share a stem, the
    sheet is recorded as rejected and gets no result. The source store is not modified.
    """
    old_categories = source.categories()
    settings = source.settings
    if not categories:
        raise CategoryListError("the new category list is empty")
    if target.history():
        raise StoreError(f"{target.location} is in use already")
    if old_categories is None:
        if source.results().isEmpty():
            return
        raise CategoryListError(
            f"{source.location} does not hold the list of its results"
        )

    with working_area(target.spark):
        results = source.results()
        size_classes = split_by_size(results.filter(col("row_kind") == PACKED))
        groups = (
            unpack_groups(size_class.gather(), old_categories, settings)
            for size_class in size_classes
        )
        packed = union_all(
            pivot_and_pack_stems(df, categories, settings) for df in groups
        )
        unchanged = results.filter(col("row_kind") != PACKED)
        draft = stage(packed.unionByName(unchanged, allowMissingColumns=True))

        no_collision = ~col("has_collision").eqNullSafe(True)
        outcomes = stage(
            check_results(draft, settings, "has_collision").select(
                "sheet_id",
                when(no_collision, ACCEPTED).otherwise(REJECTED).alias("status"),
                when(~no_collision, KEY_COLLISION).alias("reason"),
                when(no_collision, col("n_result")).alias("n_result"),
                when(no_collision, col("result_key_unique")).alias("result_key_unique"),
            )
        )
        target.save(
            outcomes,
            categories=categories,
            results=filter_accepted_rows(draft, outcomes),
        )
