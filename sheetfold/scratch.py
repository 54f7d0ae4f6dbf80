"""Intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss, truncates the lineage and gives Spark accurate size
statistics, so it is broadcast only when it really is small. Everything is written under one
uniquely named directory per application, which is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sheetfold import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access until the application exits."""
    return _unique_subpath(_get_application_folder(spark), prefix)


def staging_location(spark: SparkSession) -> str:
    """Return a path like :func:`new_location`, scoped to the active :func:`working_area` if any."""
    return _unique_subpath(
        _working_folder.get() or _get_application_folder(spark), "table"
    )


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialise the DataFrame as Parquet in the shared directory and read it back."""
    spark = df.sparkSession
    location = staging_location(spark)
    # Skip the _SUCCESS marker, since no other reader knows this path.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        location
    )
    return spark.read.schema(df.schema).parquet(filesystem.literal(location))


@contextmanager
def working_area(spark: SparkSession) -> Iterator[str]:
    """Stage tables in a temporary directory that is deleted if the ``with`` block succeeds.

    Intended for jobs that write their output before returning and may run many times per
    application.
    """
    work_dir = new_location(spark, "work")
    token = _working_folder.set(work_dir)
    try:
        yield work_dir
    finally:
        _working_folder.reset(token)
    fs, path = filesystem.resolve_path(spark, work_dir)
    recursive = True
    fs.delete(path, recursive)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        app_dir = _unique_subpath(shared_dir, "sheetfold")
        fs, path = filesystem.resolve_path(spark, app_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]


def _unique_subpath(parent_dir: str, prefix: str) -> str:
    return f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
