"""Export sheets as CSV files for downstream tools, with one directory per sheet.

Each completed export adds a manifest, ``<location>/manifests/<number>.json``, whose ``folder``
field is the export's path relative to the location. The manifest that sorts last is current.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, make_valid_utf8

from sheetfold import filesystem
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.shipping import ship_package
from sheetfold.sources import task_files
from sheetfold.sources.batch_store import BatchStore, Kind
from sheetfold.sources.schemas import string_schema

# Comma-separated UTF-8 with a header row. Embedded quotes are doubled; whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport(BatchStore):
    """A CSV sink in which each completed export atomically replaces the previous one."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, location)
        self._columns = settings.row_columns
        self._titles = ("sheet_id", "ID", *map(str.capitalize, settings.value_columns))

    def replace(self, df: DataFrame) -> str:
        """Export the rows with every field quoted and return the output directory.

        A small sheet produces one file. A large one is split into several, each with a header row.
        Tasks write directly to the final paths, and the batch commits all files atomically. This
        avoids the commit phase of Spark's built-in writer, which moves sheet directories serially.
        """
        fields = concat_ws(",", *map(_quote_field, self._columns[1:]))
        lines_df = (
            df.select(*(col(name).cast("string") for name in self._columns))
            .hint("rebalance", "sheet_id")
            .sortWithinPartitions("sheet_id")
            .select(
                "sheet_id", make_valid_utf8(concat(fields, lit("\n"))).alias("line")
            )
        )
        header = ",".join(
            '"' + name.replace('"', '""') + '"' for name in self._titles[1:]
        )
        ship_package(self.spark)
        with self.new_batch(Kind.SNAPSHOT) as batch:
            output_dir = filesystem.create_folder(self.spark, batch.folder("csv"))
            write_partition = partial(
                task_files.write_csv_parts, output_dir, f"{header}\n".encode()
            )
            lines_df.mapInArrow(write_partition, "folder string").count()
        manifest = {"folder": batch.folder("csv").removeprefix(f"{self.location}/")}
        manifest_path = f"{self.location}/manifests/{batch.number:010}.json"
        filesystem.create_file(self.spark, manifest_path, json.dumps(manifest))
        return batch.folder("csv")

    def current_folder(self) -> str:
        """Return the directory of the latest committed export."""
        return self.last_batch().folder("csv")

    def rows(self) -> DataFrame:
        """Read the export back. Empty and missing fields become null; other text is unchanged."""
        reader = self.spark.read.schema(string_schema(self._titles)).options(**_DIALECT)
        csv_df = reader.csv(filesystem.literal(self.current_folder()), multiLine=True)
        return csv_df.select(*self._titles).toDF(*self._columns)


def _quote_field(column: str) -> Column:
    quote = lit('"')
    return concat_ws("", quote, F.replace(col(column), quote, lit('""')), quote)
