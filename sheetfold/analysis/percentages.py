"""Percentage aggregates used as input for stem clustering and slot imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheetfold.functions.names import NO_SLOT
from sheetfold.operators.groups import build_named_values, with_slots
from sheetfold.operators.headers import get_labelled_layouts
from sheetfold.operators.measures import mask_values, measure_totals, unpivot_measures
from sheetfold.settings import Settings

# Values are percentages. Anything larger is a data entry error that would dominate any model.
MAX_PERCENTAGE = 100.0


def compute_percentage_totals(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    group_cols: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Aggregate categorised rows' percentages to ``total`` and ``n_values``, omitting empty groups.

    Returns one row per labelled sheet, measure and ``group_cols`` (any of ``stem`` and ``slot``).
    """
    layouts_df = get_labelled_layouts(rows, settings)
    categorised_df = with_slots(names, categories, settings).filter(
        col("slot") != NO_SLOT
    )
    values_df = build_named_values(rows, layouts_df, categorised_df, settings)
    totals_df = (
        mask_values(values_df, lambda value: value <= MAX_PERCENTAGE, settings)
        .groupBy("sheet_id", *group_cols)
        .agg(*measure_totals(settings))
    )
    if {"stem", "slot"} <= set(group_cols):
        # Co-locate each stem's slots before unpivoting, while there are fewer rows to shuffle.
        totals_df = totals_df.repartition("sheet_id", "stem")
    unpivoted_df = unpivot_measures(totals_df, layouts_df, "total", "n_values")
    non_empty_df = unpivoted_df.filter(col("n_values") > 0)
    return non_empty_df.select("sheet_id", "measure", *group_cols, "total", "n_values")
