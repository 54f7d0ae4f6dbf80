"""Reference DuckDB SQL for each query, written against views named after the input tables.

The statements favour clarity over speed and share no code with the Spark jobs, which are tested
against them. ``$name`` in a statement is a placeholder for the fragment ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FRAGMENT = re.compile(r"\$([a-z_]+)")


def load_query_sql(query_name: str) -> str:
    """Return the fully expanded SQL statement for the named query."""
    return expand_fragments(_read(f"{query_name}.sql"))


def expand_fragments(statement: str) -> str:
    """Recursively replace the placeholders in a statement with their shared SQL fragments."""
    return _FRAGMENT.sub(
        lambda match: expand_fragments(_read(f"shared/{match[1]}.sql")), statement
    )


def _read(name: str) -> str:
    return files(__package__).joinpath("sql", name).read_text(encoding="utf-8").strip()
