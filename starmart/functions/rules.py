"""Nutrition validation rules and the completeness score."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numbers import any_of, sum_of

SALT_PER_SODIUM = 2.5
RATIO_COLUMN = "salt_sodium_ratio"

# A product has nutrition data if any of these is non-null.
KEY_NUTRIENTS = ("energy_100g", "sugars_100g", "salt_100g")

# Nutrition grades, ordered from best to worst.
GRADE_LETTERS = ("a", "b", "c", "d", "e")


@dataclass(frozen=True)
class RangeRule:
    """An inclusive range check on a measure. Null is never a violation; NaN compares greater than any number."""

    name: str
    measure: str
    low: float
    high: float

    def observed(self) -> Column:
        return (
            salt_sodium_ratio() if self.measure == RATIO_COLUMN else F.col(self.measure)
        )

    def fires(self) -> Column:
        return ~self.observed().between(self.low, self.high)


SUGARS_RULE = RangeRule("sugars_out_of_bounds", "sugars_100g", 0.0, 100.0)
SALT_RULE = RangeRule("salt_out_of_bounds", "salt_100g", 0.0, 25.0)
RATIO_RULE = RangeRule("salt_sodium_inconsistent", RATIO_COLUMN, 0.8, 1.2)
RULES = (SUGARS_RULE, SALT_RULE, RATIO_RULE)


@cache
def salt_sodium_ratio() -> Column:
    """Return the ratio of reported salt to salt derived from sodium, or null unless sodium is positive."""
    sodium = F.col("sodium_100g")
    return F.try_divide("salt_100g", F.when(sodium > 0, sodium * SALT_PER_SODIUM))


@cache
def is_anomalous() -> Column:
    """Return whether any rule is violated. The result is never null."""
    return any_of(rule.fires() for rule in RULES)


def issues_json() -> Column:
    """Serialize the anomaly flag to the JSON string stored in the mart."""
    return F.concat(F.lit('{"anomaly":'), is_anomalous().cast("string"), F.lit("}"))


def presence_flag(*col_names: str) -> Column:
    """Return 1 if any of the columns is non-null, otherwise 0."""
    return F.isnotnull(F.coalesce(*col_names)).cast("int")


def completeness(flags: Collection[Column]) -> Column:
    """Return the fraction of presence flags that are set."""
    return sum_of(flags) / float(len(flags))


def grade_number(grade: Column | str) -> Column:
    """Map grades 'a'-'e' to 1-5, ignoring case. Any other value becomes null."""
    return F.nullifzero(
        F.array_position(F.lit(list(GRADE_LETTERS)), F.lower(grade))
    ).cast("int")


def grade_letter(number: Column) -> Column:
    """Map a grade number to its letter, preserving nulls."""
    return F.get(F.lit(list(GRADE_LETTERS)), number - 1)
