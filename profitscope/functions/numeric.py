"""Numeric column expressions with explicit rules for zero divisors and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)


def ratio_or_zero(numerator: Column, denominator: Column, positive_only: bool = True) -> Column:
    """numerator / denominator when the denominator is positive (or non-zero), else 0."""
    guard = denominator > 0 if positive_only else denominator != 0
    return F.when(guard, numerator / denominator).otherwise(F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-NULL value into [low, high]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_half_even(value: Column, places: int = 2) -> Column:
    """Nearest multiple of 10**-places, exact halves of the scaled value going to even.

    The value is scaled as a double first, so 1.015 (stored as 101.49999...) rounds
    down, exactly as NumPy's rounding of the same double does.
    """
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def to_decimal(value: Column, precision: int, scale: int, label: str) -> Column:
    """Cast to DECIMAL(precision, scale), failing the job when the value does not fit."""
    target = f"decimal({precision},{scale})"
    cast = value.try_cast(target)
    return F.when(value.isNotNull() & cast.isNull(),
                  F.raise_error(F.lit(f"{label} does not fit {target}"))).otherwise(cast)
