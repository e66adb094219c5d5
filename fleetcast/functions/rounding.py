"""Rounding rules used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, decimals: int) -> Column:
    """Round the scaled value to the nearest integer with ties to even.

    This matches rounding a float mean with NumPy: ``x * 10^d`` is rounded
    as a double, not as its decimal expansion, so 0.5015 gives 0.501.
    """
    factor = float(10 ** decimals)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def round_half_up(x: Column, decimals: int) -> Column:
    """Round half away from zero, for display values."""
    return F.round(x, decimals)


def mean_rounded_half_even(x: Column, decimals: int) -> Column:
    """Double mean of the non-null, non-NaN values, rounded like ``round_half_even``."""
    return round_half_even(F.avg(F.nanvl(x, F.lit(None).cast("double"))), decimals)


def ratio_rounded_half_even(total: Column, count: Column, decimals: int) -> Column:
    """``total / count`` of a double sum, rounded like ``round_half_even``."""
    return round_half_even(F.when(count > 0, total / count.cast("double")), decimals)
