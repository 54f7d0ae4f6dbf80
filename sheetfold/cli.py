"""The command line: ``python -m sheetfold COMMAND ...``."""

from __future__ import annotations

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from sheetfold.errors import InputError, StoreError
from sheetfold.operators.pivot import COPIED
from sheetfold.operators.sheets import SheetSet
from sheetfold.operators.validation import ACCEPTED
from sheetfold.plans import dictionary, inbox, merging
from sheetfold.plans.cycle import run_cycle
from sheetfold.plans.regroup import Lookups
from sheetfold.plans.repack import repack as repack_results
from sheetfold.session import build_session
from sheetfold.settings import DEFAULT_SETTINGS, Settings
from sheetfold.sources import schemas
from sheetfold.sources.batch_store import BatchStore
from sheetfold.sources.categories import read_category_file
from sheetfold.sources.csv_export import CsvExport
from sheetfold.sources.csv_lines import read_csv_lines
from sheetfold.sources.result_store import ResultStore
from sheetfold.sources.sheet_files import write_sheet_files
from sheetfold.sources.sheet_store import SheetStore
from sheetfold.sources.tables import read_dictionary, read_table
from sheetfold.streaming.inbox import regroup_arrivals

log = logging.getLogger(__name__)

EXIT_UNUSABLE, EXIT_REJECTED = 2, 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_ARGUMENTS = {
    "inbox": "a folder of sheet files, or of the tables inbox_files and sheet_rows",
    "dictionary": "the Parquet table of id and name",
    "categories": "the text file with one category per line",
    "results": "the store of results and outcomes",
    "sheets": "the store of sheets that rows are added to",
    "staged": "the Parquet table of staged rows",
    "csv": "a CSV file, or a folder of them",
    "sheet": "the name of the sheet",
    "output": "where to write",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(build_session(), args) or 0
    except (InputError, StoreError) as error:
        log.error("%s", error)
        return EXIT_UNUSABLE


def preflight(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the dictionary and the category list."""
    report = dictionary.run_preflight_checks(
        spark, args.dictionary, args.categories, args.settings
    ).first()
    print(json.dumps(report.asDict()))
    return 0 if report.can_run else EXIT_UNUSABLE


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the dictionary with one name per id, and print where."""
    store = BatchStore(spark, args.output)
    dictionary.repair_and_store(
        store, read_dictionary(spark, args.dictionary), args.settings
    )
    print(dictionary.get_dictionary_location(store))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, regroup and route an inbox's new and corrected sheets, and store diagnostics."""
    locations = (args.inbox, args.dictionary, args.categories, args.results)
    _log_outcome_counts(run_cycle(spark, *locations, args.settings))


def regroup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and regroup the sheets of an inbox."""
    locations = (args.inbox, args.dictionary, args.categories, args.results)
    options = {"resume": args.resume, "max_sheets": args.max_sheets}
    _log_outcome_counts(inbox.run_inbox(spark, *locations, args.settings, **options))


def regroup_sheet(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate and regroup one sheet of an inbox."""
    lookups = _lookups(spark, args)
    sheet = inbox.read_sheet(spark, args.inbox, args.sheet, args.settings)
    reason = inbox.regroup_sheet(_open_result_store(spark, args), sheet, lookups)
    return EXIT_REJECTED if reason else 0


def route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each sheet of an inbox as processed or in quarantine."""
    lookups = _lookups(spark, args)
    sheets = inbox.read_inbox(spark, args.inbox, args.settings)
    inbox.route_sheets(_open_result_store(spark, args), sheets, lookups)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Handle the sheet files that have arrived or been corrected since the last time."""
    store = _open_result_store(spark, args)
    lookups = partial(_lookups, spark, args)
    while True:
        log.info("%d new deliveries", regroup_arrivals(args.inbox, store, lookups))
        if args.every is None:
            return
        time.sleep(args.every)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the latest outcome of every sheet, in name order."""
    inbox.write_run_report(
        _open_non_empty_result_store(spark, args).latest_outcomes(), args.output
    )


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one sheet's verdict, offending rows and warnings, as JSON lines."""
    store = _open_non_empty_result_store(spark, args)
    for table in (store.latest_outcomes(), store.offending(), store.warnings()):
        for row in table.filter(col("sheet_id") == args.sheet).toLocalIterator():
            print(json.dumps(row.asDict()))


def repack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry all results over to another category list, in a new store."""
    categories = read_category_file(spark, args.categories)
    repacked = ResultStore(spark, args.output, args.settings)
    repack_results(_open_non_empty_result_store(spark, args), repacked, categories)
    _log_outcome_counts(repacked)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a store of results as one batch, and print the folders that it no longer needs."""
    store = _open_non_empty_result_store(spark, args)
    store.compact()
    print(*store.obsolete_folders(), sep="\n")


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the header and packed rows of all results as CSV, and print where."""
    rows = (
        _open_non_empty_result_store(spark, args)
        .results()
        .filter(col("row_kind") != COPIED)
    )
    print(CsvExport(spark, args.output, args.settings).replace(rows))


def export_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each result as a sheet file with the name of its sheet."""
    rows = _open_non_empty_result_store(spark, args).results()
    sheets = SheetSet(rows.select("sheet_id").distinct(), rows)
    write_sheet_files(sheets, args.output, args.settings)


def import_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store of sheets from those of an inbox."""
    _open_sheet_store(spark, args).start_from(
        inbox.read_inbox(spark, args.inbox, args.settings).rows()
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge staged rows into a store of sheets."""
    staged = read_table(spark, args.staged, schemas.staged_rows(args.settings))
    merging.merge_staged(
        _open_sheet_store(spark, args), staged
    ).counts.groupBy().sum().show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into one sheet of a store of sheets."""
    lines = read_csv_lines(spark, args.csv, args.sheet)
    merging.bulk_load(_open_sheet_store(spark, args), lines).groupBy(
        "reason"
    ).count().show()


def compact_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a store of sheets as one batch, and print the folders that it no longer needs."""
    store = _open_sheet_store(spark, args)
    if not store.history():
        raise InputError(f"nothing is stored at {args.sheets}")
    store.compact()
    print(*store.obsolete_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sheetfold", description="Validate and regroup sheets."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        for name in required:
            sub.add_argument(f"--{name}", required=True, help=_ARGUMENTS[name])
        sub.add_argument(
            "--settings", type=_read_settings, help="a JSON file of settings"
        )
        sub.set_defaults(command=command, settings=DEFAULT_SETTINGS)
        return sub

    job = ("inbox", "dictionary", "categories", "results")
    add(preflight, "dictionary", "categories")
    add(repair, "dictionary", "output")
    add(run, *job)
    sub = add(regroup, *job)
    sub.add_argument(
        "--resume", action="store_true", help="skip the sheets that are finished"
    )
    sub.add_argument(
        "--max-sheets", type=int, help="take only so many sheets, in name order"
    )
    add(regroup_sheet, *job, "sheet")
    add(route, *job)
    add(watch, *job).add_argument(
        "--every", type=float, help="look again after so many seconds"
    )
    add(report, "results", "output")
    add(explain, "results", "sheet")
    add(repack, "results", "categories", "output")
    add(compact, "results")
    add(export_csv, "results", "output")
    add(export_files, "results", "output")
    add(import_sheets, "inbox", "sheets")
    add(merge, "staged", "sheets")
    add(load, "csv", "sheet", "sheets")
    add(compact_sheets, "sheets")
    return parser


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _log_outcome_counts(store: ResultStore) -> None:
    for reason, n_sheets in store.latest_outcomes().groupBy("reason").count().collect():
        log.info("%s: %d sheets in the store", reason or ACCEPTED, n_sheets)


def _lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    return inbox.load_lookups(spark, args.dictionary, args.categories, args.settings)


def _open_result_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    return ResultStore(spark, args.results, args.settings)


def _open_non_empty_result_store(
    spark: SparkSession, args: argparse.Namespace
) -> ResultStore:
    store = _open_result_store(spark, args)
    if not store.history():
        raise InputError(f"nothing is stored at {args.results}")
    return store


def _open_sheet_store(spark: SparkSession, args: argparse.Namespace) -> SheetStore:
    return SheetStore(spark, args.sheets, args.settings)
