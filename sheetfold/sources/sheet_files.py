"""Read and write folders that hold one file per sheet, named by sheet id.

Sheet files are JSON Lines, with keys matched to columns case-insensitively. The format
distinguishes null from the empty string and lets multiple tasks read one large sheet. A file yields
no rows if any of its lines is malformed or if it cannot be read completely.

The folder listing is a DataFrame, and only the files a job selects from it are opened. A file's
``version`` (modification time and size) distinguishes a corrected file from the one it replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    pmod,
    sequence,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheetfold import filesystem
from sheetfold.errors import InputError, StoreError
from sheetfold.operators.joins import join_salted
from sheetfold.operators.sheets import (
    UNREAD_VERSION,
    SheetSet,
    count_rows_per_sheet,
    filter_rows_by_sheets,
)
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.shipping import ship_package
from sheetfold.sources import plain_blocks, task_files
from sheetfold.sources.tables import filter_sheet_entries

# Matches names that allow path traversal or are not valid file names.
_UNSAFE_NAME = r"/|\x00|\A\.{0,2}\z"
_BLOCK_BYTES = 8 << 20
_TASK_BYTES = 64 << 20
# Sheets are encoded in chunks of roughly this many rows; each task sorts a few chunks.
_PIECE_ROWS = 50_000
_PARTITIONS_PER_TASK = 8


def read_sheet_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> SheetSet:
    """Read all sheet files in the folder. Unreadable files are listed but have no rows."""
    return read_listed_files(
        list_sheet_files(spark, folder, settings), folder, settings
    )


def list_sheet_files(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    name: str | None = None,
) -> DataFrame:
    """List the ``sheet_id``, ``n_bytes`` and ``version`` of each file with a sheet extension.

    The listing is not recursive. If ``name`` is given, only that entry is checked.
    """
    if not filesystem.exists(spark, folder):
        raise InputError(f"no inbox at {folder}")
    return stage(
        filter_sheet_entries(_list_entries(spark, folder, name), settings).drop(
            "is_file"
        )
    )


def read_listed_files(
    files: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> SheetSet:
    """Read the sheets for the given rows of the folder listing."""
    return assemble_sheets(stage(parse_files(files, folder, settings)), settings)


def parse_files(
    files: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_bytes: int = 0,
) -> DataFrame:
    """Parse each line of the listed files into the declared columns, for :func:`assemble_sheets`.

    ``files`` may be a streaming DataFrame. Every file yields at least one row, possibly blank. Pass
    the total size as ``n_bytes`` so that more input produces more tasks rather than larger ones.
    """
    spark = files.sparkSession
    column_names = settings.row_columns[1:]
    start_offsets = sequence(lit(0), col("n_bytes"), lit(_BLOCK_BYTES))
    # Byte-range rows are tiny, so Spark would otherwise assign them all to a single task.
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    byte_ranges = files.withColumn("start", explode(start_offsets)).repartition(
        n_tasks, "sheet_id", "start"
    )
    ship_package(spark)
    blocks = byte_ranges.withColumn("end", col("start") + _BLOCK_BYTES).mapInArrow(
        partial(
            plain_blocks.read_decoded,
            filesystem.qualify_path(spark, folder),
            column_names,
        ),
        from_arrow_schema(plain_blocks.build_decoded_schema(len(column_names))),
    )
    line = explode_outer(split(col("block").cast("string"), "\n")).alias("line")
    parsed_lines = (
        blocks.select("sheet_id", "version", "row", line)
        .withColumn("fields", from_json("line", "map<string, string>"))
        .withColumn("keys", transform(map_keys("fields"), lower))
    )
    key_indexes = (
        (array_position("keys", name.lower()) - 1).cast("int") for name in column_names
    )
    columns = [
        coalesce(col("row")[str(column_index)], get(map_values("fields"), key_index))
        for column_index, key_index in enumerate(key_indexes)
    ]
    is_decoded = col("row").isNotNull()
    is_unread = ~is_decoded & col("line").isNull()
    is_blank = ~is_decoded & col("line").rlike(r"\A\s*\z")
    is_valid_row = is_decoded | (
        array_size(array_distinct("keys")) == array_size("keys")
    )
    return parsed_lines.select(
        "sheet_id",
        *columns,
        "version",
        is_unread,
        is_blank,
        is_valid_row.eqNullSafe(True),
    ).toDF(*settings.row_columns, "version", "is_unread", "is_blank", "is_row")


def assemble_sheets(
    parsed_lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> SheetSet:
    """Build a ``SheetSet`` from parsed lines, keeping rows only for fully valid files.

    Unreadable files get ``UNREAD_VERSION`` so that no store treats them as processed.
    ``parsed_lines`` should be materialised. Its rows are copied only if some must be dropped.
    """
    file_statuses = stage(
        parsed_lines.groupBy("sheet_id", "version").agg(
            bool_or("is_unread").alias("is_unread"),
            bool_and(col("is_row") | col("is_blank")).alias("is_sound"),
            bool_or("is_row").alias("has_rows"),
        )
    )
    version = when(col("is_unread"), UNREAD_VERSION).otherwise(col("version"))
    rows = parsed_lines.where("is_row").select(*settings.row_columns)
    is_valid_file = col("is_sound") & ~col("is_unread")
    if not file_statuses.where(col("has_rows") & ~is_valid_file).isEmpty():
        rows = stage(filter_rows_by_sheets(rows, file_statuses.where(is_valid_file)))
    return SheetSet(file_statuses.select("sheet_id", version.alias("version")), rows)


def write_sheet_files(
    sheets: SheetSet,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    column_aliases: Sequence[str] | None = None,
) -> None:
    """Write one file per sheet to the folder. A sheet with no rows produces an empty file.

    ``column_aliases`` overrides the output names of the id and value columns. Large sheets are
    encoded in parallel, then shuffled to each file's single writer as compressed blocks rather than
    rows. Raises ``StoreError`` if a file name already exists or is unsafe.
    """
    spark = sheets.sheet_ids.sparkSession
    folder = filesystem.create_folder(spark, folder)
    sheet_ids = sheets.sheet_ids.select("sheet_id")
    is_invalid_name = col("is_file").isNotNull() | col("sheet_id").rlike(_UNSAFE_NAME)
    if (
        invalid := sheet_ids.join(_list_entries(spark, folder), "sheet_id", "left")
        .where(is_invalid_name)
        .first()
    ):
        raise StoreError(f"cannot add a file named {invalid.sheet_id!r} to {folder}")

    columns = settings.row_columns[1:]
    row = struct(
        *(
            col(name).alias(alias)
            for name, alias in zip(columns, column_aliases or columns)
        )
    )
    line = when(col("is_row"), concat(to_json(row), lit("\n"))).otherwise("")
    lines = _partition_for_write(sheets, settings).select(
        "sheet_id", "n_pieces", line.alias("line")
    )
    blocks = lines.mapInArrow(
        partial(task_files.write_files, folder),
        from_arrow_schema(task_files.COMPRESSED_SCHEMA),
    )
    sorted_blocks = blocks.repartition("sheet_id").sortWithinPartitions("sheet_id")
    sorted_blocks.mapInArrow(
        partial(task_files.write_blocks, folder), "sheet_id string"
    ).count()


def _partition_for_write(sheets: SheetSet, settings: Settings) -> DataFrame:
    """Split the rows, plus one placeholder per sheet, into bounded partitions sorted by sheet."""
    sheet_ids = sheets.sheet_ids.select("sheet_id").distinct()
    row_counts = stage(
        sheet_ids.join(count_rows_per_sheet(sheets.table), "sheet_id", "left").fillna(
            {"n_rows": 1}
        )
    )
    (n_rows,) = row_counts.agg(zeroifnull(F.sum("n_rows"))).first()
    n_cores = row_counts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, n_rows // (_PIECE_ROWS * _PARTITIONS_PER_TASK))

    chunk_counts = row_counts.select(
        "sheet_id", ceil(col("n_rows") / _PIECE_ROWS).alias("n_pieces")
    )
    rows = join_salted(
        sheets.table.select(*settings.row_columns), chunk_counts, ["sheet_id"]
    )
    chunk_id = pmod(F.hash(spark_partition_id(), *settings.row_columns[1:]), "n_pieces")
    return (
        rows.withColumn("is_row", lit(True))
        .unionByName(chunk_counts, allowMissingColumns=True)
        .withColumn("piece", chunk_id)
        .repartition(n_tasks, "sheet_id", "piece")
        .sortWithinPartitions(xxhash64("sheet_id"), "sheet_id")
    )


def _list_entries(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    ship_package(spark)
    list_fn = partial(
        task_files.list_entries, filesystem.qualify_path(spark, folder), name
    )
    return spark.range(1, numPartitions=1).mapInArrow(
        list_fn, from_arrow_schema(task_files.ENTRY_SCHEMA)
    )
