"""Vectorised Arrow fast path for decoding sheet file blocks that contain only plain lines.

A plain line is a flat JSON object with only declared columns as keys and only string or null
values. JSON parsers handle such lines consistently. Any other block falls back to Spark, which
parses and validates it line by line.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyarrow.json import ParseOptions, ReadOptions, read_json

from sheetfold.sources.task_files import BLOCK_SCHEMA, Batches, read_blocks

_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_FIELD = rf'"\w++": ?+(?:"{_UNESCAPED}(?:\\["\\/bfnrt]{_UNESCAPED})*+"|null)'
_PLAIN_LINES = re.compile(
    rf"(?:\{{(?:{_FIELD}(?:, ?+{_FIELD})*+)?\}}(?:\r?\n|\Z))++", re.ASCII
)


def build_decoded_schema(n_columns: int) -> pa.Schema:
    """Extend ``BLOCK_SCHEMA`` with a ``row`` struct whose fields are named by position.

    Each record holds either a raw block or one decoded row.
    """
    row_type = pa.struct(
        [(str(position), pa.string()) for position in range(n_columns)]
    )
    return BLOCK_SCHEMA.append(pa.field("row", row_type))


def read_decoded(folder: str, columns: Sequence[str], batches: Batches) -> Batches:
    """Read blocks with :func:`read_blocks`, replacing each plain block with its decoded rows."""
    schema = build_decoded_schema(len(columns))
    for batch in read_blocks(folder, batches):
        sheet_id, version, block = (column[0] for column in batch.columns)
        table = parse_plain_block(block.as_py() or b"", columns)
        if table is None:
            yield pa.record_batch([*batch.columns, [None]], schema)
            continue
        for row_batch in table.rename_columns(
            list(map(str, range(len(columns))))
        ).to_batches():
            metadata_arrays = (
                pa.repeat(value, len(row_batch)) for value in (sheet_id, version)
            )
            null_blocks = pa.nulls(len(row_batch), block.type)
            yield pa.record_batch(
                [*metadata_arrays, null_blocks, row_batch.to_struct_array()], schema
            )


def parse_plain_block(block: bytes, columns: Sequence[str]) -> pa.Table | None:
    """Parse a block into a table with the given column order. Return None unless it is plain."""
    try:
        if not _PLAIN_LINES.fullmatch(block.decode()):
            return None
        source_keys = {
            key.lower(): key for key in json.loads(block.partition(b"\n")[0])
        }
        schema = pa.schema(
            [(source_keys.get(name.lower(), name), pa.string()) for name in columns]
        )
        return read_json(
            pa.BufferReader(block),
            ReadOptions(use_threads=False, block_size=len(block) + 1),
            ParseOptions(explicit_schema=schema, unexpected_field_behavior="error"),
        )
    except (UnicodeDecodeError, pa.ArrowInvalid):
        # Arrow rejects keys that are unknown, inconsistently cased or duplicated within a line.
        return None
