"""Executor-side functions for listing, reading and writing sheet files.

Spark's built-in file source descends into subfolders, skips names that start with ``_`` or ``.``,
hides empty files and never rereads a path; its writer cannot set file names. These ``mapInArrow``
functions work around those limits. They only handle byte blocks and leave parsing to Spark.
"""

from __future__ import annotations

import io
import logging
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext

log = logging.getLogger(__name__)

ENTRY_SCHEMA = pa.schema(
    {
        "sheet_id": pa.string(),
        "is_file": pa.bool_(),
        "n_bytes": pa.int64(),
        "version": pa.string(),
    }
)
BLOCK_SCHEMA = pa.schema(
    {"sheet_id": pa.string(), "version": pa.string(), "block": pa.binary()}
)
COMPRESSED_SCHEMA = pa.schema(
    {"sheet_id": pa.string(), "n_bytes": pa.int64(), "block": pa.binary()}
)
_CODEC = "zstd"
_ENTRIES_PER_BATCH = 10_000
# Characters that Spark and Hive escape in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop location."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def list_entries(folder: str, name: str | None, _: Batches) -> Batches:
    """Yield the folder's top-level entries, or only the entry ``name`` if given."""
    fs, root = resolve_filesystem(folder)
    selector = FileSelector(root) if name is None else [f"{root}/{name}"]
    for infos in batched(fs.get_file_info(selector), _ENTRIES_PER_BATCH):
        entries = (
            (info.base_name, info.is_file, info.size, _file_version(info))
            for info in infos
        )
        yield pa.record_batch(list(zip(*entries)), ENTRY_SCHEMA)


def read_blocks(folder: str, batches: Batches) -> Batches:
    """For each byte range of a file, yield the complete lines that start in it as one ``block``.

    The block is null if the read fails or the file's version has changed since it was listed.
    """
    fs, root = resolve_filesystem(folder)
    for split in (row for batch in batches for row in batch.to_pylist()):
        path = f"{root}/{split['sheet_id']}"
        try:
            with fs.open_input_file(path) as file:
                block = _read_complete_lines(
                    io.BufferedReader(file), split["start"], split["end"]
                )
            if _file_version(fs.get_file_info(path)) != split["version"]:
                raise OSError("it was replaced")
        except OSError as error:
            log.warning("could not read %s: %s", path, error)
            block = None
        yield pa.RecordBatch.from_pylist([split | {"block": block}], BLOCK_SCHEMA)


def write_files(folder: str, batches: Batches) -> Batches:
    """Write each ``line`` to its sheet's file if ``n_pieces`` is 1. Input must be sorted by sheet.

    Lines of all other sheets are yielded as compressed blocks for :func:`write_blocks`.
    """
    fs, root = resolve_filesystem(folder)
    for (sheet_id, n_pieces), chunks in groupby(
        _iter_sheet_chunks(batches, "n_pieces"), itemgetter(0)
    ):
        buffers = map(itemgetter(1), chunks)
        if n_pieces == 1:
            _write_atomically(fs, root, sheet_id, buffers)
            continue
        for buffer in buffers:
            block = pa.compress(buffer, _CODEC, asbytes=True)
            yield pa.record_batch(
                [[sheet_id], [buffer.size], [block]], COMPRESSED_SCHEMA
            )


def write_blocks(folder: str, batches: Batches) -> Batches:
    """Decompress each ``block`` into its sheet's file. Input must be sorted by sheet."""
    fs, root = resolve_filesystem(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    for sheet_id, block_rows in groupby(rows, itemgetter("sheet_id")):
        buffers = (
            pa.decompress(row["block"], row["n_bytes"], _CODEC) for row in block_rows
        )
        _write_atomically(fs, root, sheet_id, buffers)
        yield pa.record_batch({"sheet_id": [sheet_id]})


def write_csv_parts(folder: str, header: bytes, batches: Batches) -> Batches:
    """Write each ``line`` to this task's part file in its sheet's partition directory.

    Input must be sorted by sheet. Every file starts with ``header``. Task retries are idempotent.
    """
    fs, root = resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():05}.csv"
    for (sheet_id,), chunks in groupby(_iter_sheet_chunks(batches), itemgetter(0)):
        escaped_id = _PARTITION_ESCAPE_PATTERN.sub(
            lambda m: f"%{ord(m[0]):02X}", sheet_id or _HIVE_DEFAULT_PARTITION
        )
        partition_dir = f"{root}/sheet_id={escaped_id}"
        fs.create_dir(partition_dir)
        _write_atomically(
            fs, partition_dir, name, chain([header], map(itemgetter(1), chunks))
        )
        yield pa.record_batch({"folder": [partition_dir]})


def _write_atomically(
    fs: FileSystem, root: str, name: str, buffers: Iterable[pa.Buffer]
) -> None:
    """Write to a temporary file, then move it into place so a partial file is never visible."""
    temp_path = f"{root}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(temp_path) as stream:
        for buffer in buffers:
            stream.write(buffer)
    fs.move(temp_path, f"{root}/{name}")


def _file_version(info: FileInfo) -> str:
    return f"{info.mtime_ns}-{info.size}"


def _read_complete_lines(file: io.BufferedReader, start: int, end: int) -> bytes:
    if start:
        # Skip any partial first line, which belongs to the previous block.
        file.seek(start - 1)
        start += len(file.readline()) - 1
    block = file.read(end - start - 1) + file.readline() if start < end else b""
    return block.removeprefix(BOM_UTF8)


def _iter_sheet_chunks(
    batches: Batches, *extra_columns: str
) -> Iterator[tuple[tuple, pa.Buffer]]:
    """Concatenate each sheet's consecutive lines within a batch and yield ``(key, buffer)`` pairs.

    The key holds the ``sheet_id`` followed by the values of ``extra_columns``.
    """
    for batch in batches:
        runs = pc.run_end_encode(batch["sheet_id"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        key_columns = (
            batch.select(["sheet_id", *extra_columns])
            .take(lines.offsets[:-1])
            .to_pydict()
        )
        for key, content in zip(zip(*key_columns.values()), pc.binary_join(lines, "")):
            yield key, content.as_buffer()
