"""Parse dictionary names of the form ``<stem>_<category>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    left,
    length,
    lit,
    substring,
    substring_index,
    when,
)

from sheetfold.settings import Settings

# Sentinel slot for a name whose suffix is missing or is not a known category.
NO_SLOT = -1


def category_array(categories: Sequence[str]) -> Column:
    """Return the categories as an array literal, where each category's index is its slot."""
    return lit(list(categories)).cast("array<string>")


def truncate_name(name: Column, settings: Settings) -> Column:
    """Truncate the name to ``max_name_length``, as a dictionary repair does."""
    return substring(name, 1, settings.max_name_length)


def extract_suffix(name: Column, settings: Settings) -> Column:
    """Return the possibly empty text after the last separator, or null if there is no separator."""
    separator = settings.name_separator
    return when(name.contains(separator), substring_index(name, separator, -1))


def suffix_warning(name: Column, settings: Settings) -> Column:
    """Return the warning code that explains why an uncategorised name has no slot."""
    return when(name.contains(settings.name_separator), "unknown_suffix").otherwise(
        "no_suffix"
    )


def get_category_slot(
    name: Column, categories: Sequence[str], settings: Settings
) -> Column:
    """Return the zero-based index of the first category equal to the suffix, or ``NO_SLOT``."""
    position = array_position(
        category_array(categories), extract_suffix(name, settings)
    )
    return coalesce(position.cast("int") - 1, lit(NO_SLOT))


def extract_stem(name: Column, slot: Column, settings: Settings) -> Column:
    """Strip the separator and category suffix. A name without a slot is returned unchanged."""
    suffix_length = length(extract_suffix(name, settings)) + len(
        settings.name_separator
    )
    return when(slot == NO_SLOT, name).otherwise(
        left(name, length(name) - suffix_length)
    )
