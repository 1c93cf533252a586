"""Column expressions over arrays and maps that Spark SQL lacks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_map(entries: Mapping) -> Column:
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum. ``combine`` must be associative.

    Each step doubles the range that an element covers. Appending to an array in a fold would copy it each
    time and take quadratic time.
    """

    def step_indices(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        )

    def scan_step(array: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            array,
            lambda value, i: F.when(
                i >= stride, combine(array[i - stride], value)
            ).otherwise(value),
        )

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))
