"""Split sheets into small ones that fit in one task and large ones that span many.

Almost all processing is per sheet. Once a small sheet is in a single partition, any number of
aggregations and joins whose keys include ``sheet_id`` can run without another shuffle.

The more partitions a small sheet's rows are spread across, the worse its ``sheet_id`` compresses in
each. Such rows can be shuffled with a numeric key instead, their :func:`sheet_code`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

# Sheets with more rows than this are never assigned to a single task.
_SMALL_SHEET_ROWS = 100_000
# Target rows per task for small sheets. Tasks shrink toward the minimum if cores would be idle.
_MOST_TASK_ROWS = 400_000
_FEWEST_TASK_ROWS = 10_000
# Large sheets are tracked by hash bucket, so the collected list is bounded however many there are.
_N_BUCKETS = 1 << 16
# Column that holds the sheet code in rows partitioned by it.
SHEET_CODE = "sheet_code"


@dataclass(frozen=True)
class SizeClass:
    """The ``rows`` of either the small or the large sheets; ``n_tasks`` is set only for small ones."""

    rows: DataFrame
    n_tasks: int | None = None

    @property
    def is_small(self) -> bool:
        """Whether :meth:`gather` puts each sheet in a single partition."""
        return self.n_tasks is not None

    def gather(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Repartition the rows, or ``derived_df`` if given, by sheet. No-op for large sheets."""
        rows = self.rows if derived_df is None else derived_df
        return rows.repartition(self.n_tasks, "sheet_id") if self.is_small else rows


def sheet_code() -> Column:
    """Return a hash of ``sheet_id``, unique for any sheet :func:`split_by_size` classes as small."""
    return xxhash64("sheet_id")


def split_by_size(rows: DataFrame) -> list[SizeClass]:
    """Split a stored table into its small sheets and, if there are any, its large sheets.

    Each sheet belongs to exactly one class. A small sheet is treated as large if it shares a hash
    bucket with a large sheet or if its code collides with that of any other sheet.
    """
    bucket_sql = f"pmod(xxhash64(sheet_id), {_N_BUCKETS})"
    row_count = col("count")
    has_unique_code = count("*").over(Window.partitionBy(sheet_code())) == 1
    sizes_df = rows.groupBy("sheet_id").count()
    sizes_df = sizes_df.withColumn(
        "small", has_unique_code & (row_count <= _SMALL_SHEET_ROWS)
    )
    n_small_rows, large_buckets = sizes_df.agg(
        zeroifnull(F.sum(when(col("small"), row_count))),
        sort_array(collect_set(when(~col("small"), expr(bucket_sql)))),
    ).first()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Spark does not treat a single partition as partitioned by sheet and would shuffle it for a join.
    n_tasks = max(
        2,
        n_small_rows // _MOST_TASK_ROWS + 1,
        min(n_cores, n_small_rows // _FEWEST_TASK_ROWS),
    )
    if not large_buckets:
        return [SizeClass(rows, n_tasks)]
    is_large = expr(f"{bucket_sql} IN ({', '.join(map(str, large_buckets))})")
    return [
        SizeClass(rows.filter(~is_large), n_tasks),
        SizeClass(rows.filter(is_large)),
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, such as the results for each size class."""
    return reduce(DataFrame.unionByName, dfs)
