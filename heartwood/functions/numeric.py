"""Numeric helpers that treat NaN and infinities as missing values and never fail on division by zero."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nanvl, rint, try_divide, when

from heartwood.functions.columns import quoted


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite, preserving nulls. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinities with null.

    Modulo infinity preserves finite values and turns the others into NaN. Unlike a conditional, it references the
    value only once, so an expensive expression isn't evaluated twice.
    """
    return nanvl(value.cast("double") % math.inf, lit(None))


def all_finite(names: Sequence[str]) -> Column:
    """Return true if every named column contains a finite number; false or null otherwise."""
    return expr(
        " AND ".join(f"abs(double({quoted(name)})) < double('inf')" for name in names)
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy and pandas rounding."""
    factor = 10.0**decimals
    return rint(value * factor) / factor


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(counts: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def bucket_index(
    value: Column, edges: Sequence[float], strictly: bool = False
) -> Column:
    """Count the ascending edges that are <= a non-null value, or < it if ``strictly`` is set.

    Uses a binary search over the edges. Dividing by a bin width instead would put values that lie exactly on an edge
    into the wrong bin.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_upper_half = value > edges[mid] if strictly else value >= edges[mid]
        return when(in_upper_half, binary_search(mid + 1, high)).otherwise(
            binary_search(low, mid)
        )

    return binary_search(0, len(edges))


def bucket_label(
    value: Column, upper_bounds: dict[str, float], overflow_label: str
) -> Column:
    """Return the first label whose upper bound exceeds the value, else ``overflow_label``. Nulls are preserved."""
    result = when(value.isNull(), None)
    for label, upper_bound in upper_bounds.items():
        result = result.when(value < upper_bound, label)
    return result.otherwise(overflow_label)
