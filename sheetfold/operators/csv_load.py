"""Parse raw CSV lines into sheet rows and report why a load skips lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, when

from sheetfold.functions.csv_fields import field_text, split_fields
from sheetfold.functions.ids import id_key
from sheetfold.operators.joins import join_salted
from sheetfold.operators.merge import ROW_KEY
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def parse_records(lines: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Parse each line after the CSV header into an id and cells, padding missing cells with null.

    A line with an invalid field or more fields than columns is flagged as ``malformed``, and all
    its parsed values are null.
    """
    columns = ("id", *settings.value_columns)
    parsed = lines.filter(col("line_no") > 1).withColumn(
        "fields", split_fields(col("line_text"), len(columns))
    )
    return parsed.select(
        "line_id",
        "load_file",
        "line_no",
        "sheet_id",
        col("fields").isNull().alias("malformed"),
        array_size("fields").alias("n_fields"),
        *(
            field_text(get("fields", index)).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def find_skipped_lines(
    records: DataFrame, classified: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the records that the load skips, each with a ``reason``.

    ``classified`` holds the first ``line_id`` of each key and whether the key is ``in_target``.
    Malformed lines and lines with a null id bypass the join, since they would all share one join
    key per sheet.
    """
    key_status = classified.select(
        *ROW_KEY, "in_target", col("line_id").alias("first_line_id")
    )
    keyed = records.filter(col("id").isNotNull()).select("*", id_key(settings))
    lines = join_salted(keyed, key_status, ROW_KEY).unionByName(
        records.filter(col("id").isNull()), allowMissingColumns=True
    )
    reason = (
        when(col("malformed"), "malformed")
        .when(col("id").isNull(), "null_id")
        .when(col("in_target"), "in_target")
        .when(col("first_line_id") < col("line_id"), "earlier_in_load")
    )
    return lines.filter(reason.isNotNull()).select(
        "line_id",
        "load_file",
        "line_no",
        "sheet_id",
        "id",
        reason.alias("reason"),
        when(reason == "earlier_in_load", col("first_line_id")).alias("kept_line_id"),
    )
