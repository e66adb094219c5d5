"""Column expressions for missing values, min-max scaling and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcast.schema import CHANNELS



def is_missing(x: Column) -> Column:
    """True for null and NaN."""
    return x.isNull() | F.isnan(x)


def present(x: Column) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    return F.nanvl(x, F.lit(None).cast("double"))


def divisor(lo: Column, hi: Column) -> Column:
    """Scale of a channel; a constant channel divides by 1."""
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def minmax(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; null bounds give null."""
    return (x - lo) / divisor(lo, hi)


def unscale(y: Column, lo: Column, hi: Column) -> Column:
    """Inverse of ``minmax``: back to amperes, g and degrees."""
    return lo + y * divisor(lo, hi)


def clip_unit(x: Column) -> Column:
    """Clip to [0, 1]; null and NaN pass through unchanged."""
    return (F.when(is_missing(x), x)
            .when(x < 0, F.lit(0.0))
            .when(x > 1, F.lit(1.0))
            .otherwise(x))


def scaler_entry(scaler: Column, channel: str) -> Column:
    """The ``struct<channel, lo, hi>`` of one channel, or null if absent."""
    return F.get(F.filter(scaler, lambda s: s["channel"] == F.lit(channel)), 0)


def scaler_columns(scaler: str = "scaler", channels=CHANNELS) -> list[Column]:
    """``lo_<c>`` and ``hi_<c>`` columns taken from a scaler array."""
    cols = []
    for c in channels:
        entry = scaler_entry(F.col(scaler), c)
        cols.append(entry["lo"].alias(f"lo_{c}"))
        cols.append(entry["hi"].alias(f"hi_{c}"))
    return cols


def scaler_complete(scaler: Column, channels=CHANNELS) -> Column:
    """True when the scaler carries every channel."""
    cond = F.lit(True)
    for c in channels:
        cond = cond & scaler_entry(scaler, c).isNotNull()
    return cond
