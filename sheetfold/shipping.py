"""Distribute this package to the executors so their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from sheetfold import filesystem
from sheetfold.scratch import new_location

_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to all current and future executors, once per application."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_applications:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{new_location(spark, 'sources')}.zip"
    filesystem.create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
    _shipped_applications.add(app_id)
