"""Parse a sheet's string cells as numbers and labels."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, ltrim, nullif, replace, when

from sheetfold.settings import Settings

# Characters allowed in a decimal number with no minus sign. A cast alone would also accept "-3",
# "NaN", "1d" and line breaks. Trimming these characters is much cheaper than a regex match.
_NUMBER_CHARACTERS = ".0123456789+eE "


def to_number(cell: Column) -> Column:
    """Parse the cell as a finite, non-negative double; return null if it is null or invalid."""
    number = when(ltrim(cell, lit(_NUMBER_CHARACTERS)) == "", cell).try_cast("double")
    return nullif(number, lit(math.inf))


def is_bad(cell: Column, number: Column | None = None) -> Column:
    """Return whether the cell is non-null but unparseable. Pass ``number`` if already parsed."""
    return cell.isNotNull() & (to_number(cell) if number is None else number).isNull()


def has_invalid_cell(settings: Settings) -> Column:
    """Return whether any value cell in the row is invalid, including in unlabelled columns."""
    return reduce(operator.or_, (is_bad(col(name)) for name in settings.value_columns))


def has_minus(cell: Column) -> Column:
    """Return whether the cell contains ``-`` anywhere, e.g. ``-3``, ``-0`` or ``1e-3``."""
    return cell.contains("-")


def normalise_decimal_separator(cell: Column) -> Column:
    """Replace every comma in the cell with a decimal point."""
    return replace(cell, lit(","), lit("."))


def is_decimal_comma_number(cell: Column) -> Column:
    """Return whether the cell is a number with a decimal comma, e.g. ``12,5``. Never null."""
    return cell.contains(",") & to_number(normalise_decimal_separator(cell)).isNotNull()


def label_to_measure(label: Column, settings: Settings) -> Column:
    """Map a header label to its measure family by prefix, falling back to the label itself."""
    matches = [
        when(label.startswith(prefix), family.name)
        for family in settings.families
        for prefix in family.prefixes
    ]
    return coalesce(*matches, label)


def is_measure_family(measure: Column, settings: Settings) -> Column:
    """Return whether the measure is a family, which may span several columns."""
    return measure.isin([family.name for family in settings.families])
