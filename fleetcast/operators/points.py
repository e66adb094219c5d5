"""Point form of readings and channel statistics over time buckets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.rounding import mean_rounded_half_even
from fleetcast.operators.series import series
from fleetcast.schema import CHANNELS, DEFAULT_AS_OF, KEY, SEQ, TIME, TRAIN_LOOKBACK
from fleetcast.sources.tables import scan_lookback

MEASUREMENT = "sensor_data"
HOUR_US = 3_600_000_000


def readings_to_points(readings: DataFrame) -> DataFrame:
    """One tagged point per reading and non-null channel value (NaN and 0.0 kept)."""
    distinct = readings.dropDuplicates([SEQ])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CHANNELS])
    points = distinct.select(KEY, "sensor_type", TIME, SEQ, F.inline(fields))
    return points.where(F.col("value").isNotNull()).select(
        F.lit(MEASUREMENT).alias("measurement"), KEY, "sensor_type", TIME, SEQ, "field", "value")


def pivot_points(points: DataFrame) -> DataFrame:
    """One wide row per reading from its points; a channel without a point is null.

    All channels are picked in one aggregate with one group per reading. A ``pivot`` would first
    group by the channel too, which takes several times the memory.
    """
    value = lambda c: F.first(F.when(F.col("field") == c, F.col("value")), ignorenulls=True).cast("double").alias(c)
    return points.groupBy(KEY, "sensor_type", TIME, SEQ).agg(*[value(c) for c in CHANNELS])


def count_points(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 lookback: timedelta = timedelta(minutes=60)) -> DataFrame:
    """Stored values per series (id, sensor type) and field in the range."""
    rows = scan_lookback(readings, as_of, lookback).dropDuplicates([SEQ])
    counts = rows.groupBy(KEY, "sensor_type").agg(*[F.count(c).alias(c) for c in CHANNELS])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("points")) for c in CHANNELS])
    return counts.select(KEY, "sensor_type", F.inline(fields)).where(F.col("points") > 0)


def hour_start(ts) -> F.Column:
    """Start of the UTC clock hour of a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_US)))


def channel_means(df: DataFrame, keys: list) -> DataFrame:
    """Mean of non-missing values per key, rounded to 3 decimals (ties to even), and row count."""
    aggs = [mean_rounded_half_even(F.col(c), 3).alias(f"{c}_mean") for c in CHANNELS]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("num_points_used"))


def hourly_means(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Channel means per machine and UTC hour."""
    s = series(readings, as_of, lookback).withColumn("hour", hour_start(F.col(TIME)))
    return channel_means(s, [KEY, "hour"])


def recent_channel_means(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         lookback: timedelta = timedelta(minutes=60)) -> DataFrame:
    """Channel means per machine over the recent readings."""
    return channel_means(series(readings, as_of, lookback), [KEY])
