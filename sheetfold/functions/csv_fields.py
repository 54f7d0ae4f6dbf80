"""Strict parsing of a single CSV line.

Spark's CSV parser silently repairs stray and unclosed quotes, but a load must report such lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_fields(line: Column, max_fields: int) -> Column:
    """Split a line into fields, keeping quotes; return null if malformed or over ``max_fields``."""
    terminated_line = concat(line, lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),){{1,{max_fields}}}+\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field; return null if the result is empty."""
    inner_text = substring(field, lit(2), length(field) - 2)
    unescaped = replace(inner_text, lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
