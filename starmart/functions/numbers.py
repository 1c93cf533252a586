"""Numeric parsing of dirty strings, and range checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept Java literals, parsing '3d' as 3 and '0x1p3' as 8.
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_NOTATIONS = (
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:[+-]?inf(?:inity)?|nan)"
)

# Fast path: nearly all amounts are just digits and a decimal point, so try that much cheaper pattern first.
_DECIMAL_PATTERN = rf"^(?:[0123456789.]++|\s*+(?:{_NOTATIONS})\s*+)\z"


def parse_long(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, returning null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse integer, decimal or scientific notation, NaN or infinity. Values like '12,5' and '3 g' become null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def null_if_out_of_range(col_name: str, upper_bound: float = 100.0) -> Column:
    """Return the value if it is between 0 and ``upper_bound``, otherwise null. NaN is always out of range."""
    value = F.col(col_name)
    return F.when(value.between(0.0, upper_bound), value)


def all_in_range(col_names: Iterable[str], upper_bound: float = 100.0) -> Column:
    """Return whether all columns are between 0 and ``upper_bound``."""
    return reduce(
        operator.and_, (F.col(name).between(0.0, upper_bound) for name in col_names)
    )


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(operator.add, terms)


def euclidean_norm(vector: Iterable[Column]) -> Column:
    """Return the L2 norm of a vector given as component columns."""
    return F.sqrt(sum_of(F.pow(component, 2.0) for component in vector))
