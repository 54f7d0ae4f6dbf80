"""Data profiling for the raw input sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lag,
    length,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from sheetfold.functions.cells import has_minus, to_number
from sheetfold.functions.ids import normalise_case, is_header
from sheetfold.operators.headers import array_to_cells, build_layouts
from sheetfold.operators.joins import join_salted
from sheetfold.operators.sheets import (
    FIRST_DELIVERY,
    SheetSet,
    filter_data_rows,
    count_rows_per_sheet,
)
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def build_sheet_inventory(
    sheets: SheetSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each sheet's rows, non-null cells and characters, and flag whether it has any rows."""
    columns = ("id", *settings.value_columns)
    sizes_df = sheets.table.groupBy("sheet_id").agg(
        lit(True).alias("readable"),
        count("*").alias("n_rows"),
        sum(count(name) for name in columns).alias("n_cells"),
        sum(F.sum(zeroifnull(length(name))) for name in columns).alias("n_chars"),
    )
    sheet_ids_df = sheets.sheet_ids.select("sheet_id")
    return sheet_ids_df.join(sizes_df, "sheet_id", "left").fillna(0).fillna(False)


def column_profile(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the label, data cell counts by type and numeric range for each sheet and column."""
    is_data = col("is_data")
    numeric_cols = {
        f"{name}_number": to_number(col(name)) for name in settings.value_columns
    }
    parsed_df = (
        rows.withColumn("is_data", ~is_header(settings))
        .withColumns(
            {name: when(is_data, col(name)) for name in settings.value_columns}
        )
        .withColumns(numeric_cols)
    )

    def build_profile(raw_col: str, numeric_col: str) -> Column:
        n_minus = count_if(has_minus(col(raw_col)))
        return struct(
            (count_if(is_data) - count(raw_col)).alias("n_null"),
            count(numeric_col).alias("n_numbers"),
            n_minus.alias("n_minus"),
            (count(raw_col) - count(numeric_col) - n_minus).alias("n_junk"),
            F.min(numeric_col).alias("lowest"),
            F.max(numeric_col).alias("highest"),
        )

    profiles = array(*map(build_profile, settings.value_columns, numeric_cols))
    per_sheet_df = parsed_df.groupBy("sheet_id").agg(profiles.alias("profiles"))
    per_column_df = per_sheet_df.join(
        build_layouts(rows, settings), "sheet_id", "left"
    ).select("sheet_id", "labels", posexplode("profiles").alias("index", "profile"))
    index = col("index")
    label = get("labels", index).alias("label")
    return per_column_df.select(
        "sheet_id", (index + 1).alias("column_no"), label, "profile.*"
    )


def header_layouts(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the distinct output headers, with sheet, source layout and row counts for each."""
    labelled_df = build_layouts(rows, settings).filter(size("measures") > 0)
    counts_df = (
        labelled_df.join(
            count_rows_per_sheet(filter_data_rows(rows, settings)), "sheet_id", "left"
        )
        .groupBy(normalise_case("header_id", settings).alias("header_id"), "measures")
        .agg(
            count("*").alias("n_sheets"),
            count_distinct("labels").alias("n_source_layouts"),
            F.sum(zeroifnull("n_rows")).alias("n_rows"),
        )
    )
    return counts_df.select(
        "header_id",
        *array_to_cells("measures", settings),
        "n_sheets",
        "n_source_layouts",
        "n_rows",
    )


def diff_deliveries(
    initial_df: DataFrame, resent_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ids added, removed or changed by each redelivery of a sheet.

    Each delivery is compared with the previous one on each id's set of distinct rows. The sets are
    compared by aggregation, so the rows of a heavily skewed id are never collected into an array.
    """
    redeliveries_df = resent_df.filter(col("delivery") > FIRST_DELIVERY)
    # The window runs over one row per delivery, not over all of the sheet's rows.
    delivery_window = Window.partitionBy("sheet_id").orderBy("delivery")
    delivery_pairs_df = stage(
        redeliveries_df.select("sheet_id", "delivery")
        .distinct()
        .withColumn(
            "previous", lag("delivery", default=FIRST_DELIVERY).over(delivery_window)
        )
    )
    history_df = initial_df.withColumn("previous", lit(FIRST_DELIVERY)).unionByName(
        redeliveries_df.withColumnRenamed("delivery", "previous")
    )
    previous_df = join_salted(history_df, delivery_pairs_df, ["sheet_id", "previous"])

    is_new = col("previous").isNull()
    key_cols = ["sheet_id", "delivery", "id"]
    versions_df = (
        previous_df.unionByName(redeliveries_df, allowMissingColumns=True)
        .filter(col("id").isNotNull())
        .withColumn("id", normalise_case("id", settings))
        .groupBy(*key_cols, *settings.value_columns)
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
    )
    change_type = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_old") != col("in_new")), "changed")
    )
    return (
        versions_df.groupBy(*key_cols)
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
