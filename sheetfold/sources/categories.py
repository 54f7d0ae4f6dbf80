"""Read and write the ordered category list, where each line defines one slot of a packed cell.

The list is configuration and does not grow with the data, so it is inlined in the query plan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sheetfold import filesystem
from sheetfold.errors import CategoryListError

_LINE_END = re.compile(r"\r\n|\r|\n")


def read_category_file(spark: SparkSession, location: str) -> tuple[str, ...]:
    """Read untrimmed lines, keeping blanks and duplicates but ignoring a trailing newline."""
    if not filesystem.is_file(spark, location):
        raise CategoryListError(f"no category file at {location}")
    try:
        lines = _LINE_END.split(
            filesystem.read_bytes(spark, location).decode("utf-8-sig")
        )
    except UnicodeDecodeError as error:
        raise CategoryListError(f"{location} is not UTF-8 text") from error
    return tuple(lines if lines[-1] else lines[:-1])


def write_category_file(
    spark: SparkSession, categories: Sequence[str], location: str
) -> None:
    """Write the categories to a new text file, one per line."""
    if any(_LINE_END.search(category) for category in categories):
        raise CategoryListError("a category cannot hold a line end")
    filesystem.create_file(
        spark, location, "".join(f"{category}\n" for category in categories)
    )


def categories_from_lines(lines_df: DataFrame) -> tuple[str, ...]:
    """Collect the ``category`` values to the driver, ordered by ``line_no``."""
    return tuple(
        category
        for _, category in sorted(lines_df.select("line_no", "category").collect())
    )
