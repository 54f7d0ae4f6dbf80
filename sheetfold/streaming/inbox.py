"""Monitor an inbox folder and process each sheet delivery exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from sheetfold import filesystem
from sheetfold.plans.cycle import awaiting_cycle, handle_sheets
from sheetfold.plans.regroup import Lookups
from sheetfold.scratch import stage, working_area
from sheetfold.sources import sheet_files
from sheetfold.sources.batch_store import Kind
from sheetfold.sources.result_store import ResultStore
from sheetfold.streaming.arrivals import land_stream, read_parquet_stream


def regroup_arrivals(
    inbox: str, store: ResultStore, lookups: Lookups | Callable[[], Lookups]
) -> int:
    """Run the full inbox cycle on new and redelivered sheet files.

    Files must be added to the folder atomically. Each file version is recorded once, as the sheet's
    next delivery. An accepted delivery replaces the sheet's result and a rejected one replaces its
    quarantined rows; neither affects the other. Unreadable files are retried on the next call.

    ``lookups`` may be a callable, which is invoked only if there are files to process. Returns the
    number of sheets processed, which may be 0.
    """
    with working_area(store.spark):
        files, n_bytes = _stream_arriving_files(inbox, store)
        # The sink sorts each task's rows, so bound the task size to avoid spills on a large inbox.
        lines = sheet_files.parse_files(files, inbox, store.settings, n_bytes)
        landed_lines = land_stream(lines, store, staged=False)
        if landed_lines.isEmpty():
            return 0
        sheets = sheet_files.assemble_sheets(landed_lines, store.settings)
        lookups = lookups() if callable(lookups) else lookups
        handle_sheets(store, sheets, lookups, Kind.ARRIVALS, keep_other_route=True)
        return sheets.sheet_ids.count()


def _stream_arriving_files(inbox: str, store: ResultStore) -> tuple[DataFrame, int]:
    """Return a stream of listing entries for all deliveries, and the pending files' total bytes.

    A file stream on the inbox itself would ignore paths it has already seen. Instead, each version
    missing from the ledger is appended to a manifest table, at most one per sheet and ``turn``.
    """
    spark = store.spark
    manifest_path = f"{store.location}/noticed"
    partition_path = filesystem.create_folder(
        spark, f"{manifest_path}/turn={store.next_turn()}"
    )
    files = sheet_files.list_sheet_files(spark, inbox, store.settings)
    queued_files = spark.read.schema(files.schema).parquet(
        filesystem.literal(partition_path)
    )
    new_files = stage(
        awaiting_cycle(store, files).join(queued_files, "sheet_id", "left_anti")
    )
    if not new_files.isEmpty():
        new_files.write.mode("append").parquet(partition_path)
    (n_bytes,) = (
        queued_files.unionByName(new_files).agg(zeroifnull(F.sum("n_bytes"))).first()
    )
    return (
        read_parquet_stream(
            spark, manifest_path, files.schema, recursiveFileLookup="true"
        ),
        n_bytes,
    )
