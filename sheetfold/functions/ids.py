"""Normalised join keys for ids and names, and header row detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

from sheetfold.settings import Settings


def normalise_case(column: str, settings: Settings) -> Column:
    """Lowercase an id or name column for comparison, unless ``case_sensitive`` is set."""
    return col(column) if settings.case_sensitive else lower(column)


def id_key(settings: Settings) -> Column:
    """Return the normalised id as the join and grouping key ``id_key``."""
    return normalise_case("id", settings).alias("id_key")


def name_key(settings: Settings) -> Column:
    """Return the normalised name as the join and grouping key ``name_key``."""
    return normalise_case("name", settings).alias("name_key")


def is_header(settings: Settings) -> Column:
    """Return whether the row is a header. Null for a null id, which is neither header nor data."""
    header_ids = settings.header_ids
    if not settings.case_sensitive:
        header_ids = tuple(header_id.lower() for header_id in header_ids)
    return normalise_case("id", settings).isin(*header_ids)
