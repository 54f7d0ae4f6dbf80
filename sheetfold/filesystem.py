"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# U+FFFF is a reserved Unicode noncharacter, so it does not occur in paths.
_PATH_DELIMITER = "\uffff"


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = resolve_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, fetched from the JVM in a single transfer."""
    filesystem, path = resolve_path(spark, pattern)
    if not (statuses := filesystem.globStatus(path)):
        return []
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    paths = spark.sparkContext._gateway.new_array(java.lang.Object, len(statuses))
    java.lang.System.arraycopy(
        hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, len(paths)
    )
    joined_paths = hadoop.util.StringUtils.join(
        _PATH_DELIMITER, java.util.Arrays.asList(paths)
    )
    return joined_paths.split(_PATH_DELIMITER)


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it does not exist and return its fully qualified path."""
    filesystem, path = resolve_path(spark, folder)
    filesystem.mkdirs(path)
    return qualify_path(spark, folder)


def create_file(spark: SparkSession, location: str, content: str | bytes = "") -> None:
    """Create a small file, encoding text as UTF-8. Fail without overwriting if it already exists."""
    filesystem, path = resolve_path(spark, location)
    overwrite = False
    with closing(filesystem.create(path, overwrite)) as stream:
        stream.write(content.encode("utf-8") if isinstance(content, str) else content)


def literal(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
