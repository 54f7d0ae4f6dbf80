"""Column expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression captured by a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def large_literal(value: object, data_type: str) -> Column:
    """Build a large literal from JSON, avoiding one call to Spark per element."""
    return from_json(lit(json.dumps(value)), data_type)


def find_range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` less than or equal to ``key``, using binary search."""
    boundary_array = large_literal(list(boundaries), "array<long>")
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(boundary_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return aggregate(large_literal(steps, "array<int>"), lit(0), advance)
