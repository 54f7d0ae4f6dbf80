"""Compute means, round them to integer metrics, and pack and unpack delimited cells."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, rint, split, try_divide, when

from sheetfold.settings import Settings

_MILLION = 1e6
# Larger values go entirely into the remainder, since scaling them could overflow to infinity.
_LARGE_VALUE_THRESHOLD = 1e15


def exact_parts(number: Column) -> tuple[Column, Column]:
    """Split a number into whole millionths and a remainder, which is 0 for up to six decimals.

    Floating-point sums depend on summation order, so an exact tie, such as the mean of 0.1, 0.2 and
    1.2, could round either way. Whole millionths sum exactly up to a total of nine billion, are as
    fast as doubles and, unlike decimals, cannot fail a job on overflow.
    """
    millionths = when(number > _LARGE_VALUE_THRESHOLD, 0.0).otherwise(
        rint(number * _MILLION)
    )
    return millionths, number - millionths / _MILLION


def exact_mean(millionths: Column, remainder: Column, count: Column) -> Column:
    """Compute the mean from the sums of :func:`exact_parts`; return null if the count is 0."""
    return try_divide(millionths, count * _MILLION) + try_divide(remainder, count)


def round_half_even(mean: Column) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding)."""
    return rint(mean)


def overflows(mean: Column, settings: Settings) -> Column:
    """Return whether the rounded mean exceeds ``max_average``."""
    return round_half_even(mean) > settings.max_average


def to_rounded_metric(mean: Column, settings: Settings) -> Column:
    """Round the mean to a long; return null if it is null or overflows."""
    rounded = round_half_even(mean)
    return when(rounded <= settings.max_average, rounded).cast("long")


def hide_after_null(metrics: Sequence[Column]) -> list[Column]:
    """Set every metric after the first null to null. Zero is not treated as null."""
    masked, no_prior_nulls = [], lit(True)
    for metric in metrics:
        masked.append(when(no_prior_nulls, metric))
        no_prior_nulls = no_prior_nulls & metric.isNotNull()
    return masked


def pack_metrics(metrics: Column, settings: Settings) -> Column:
    """Join an array of metrics into a delimited string, with an empty entry for each null."""
    return array_join(metrics.cast("array<string>"), settings.slot_separator, "")


def unpack_metrics(cell: Column, settings: Settings) -> Column:
    """Split a packed cell into an array of strings, keeping empty entries."""
    return split(cell, re.escape(settings.slot_separator))
