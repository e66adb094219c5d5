"""Daily statistics per machine and channel, kept up to date as readings arrive.

Least, greatest and mean value and their number combine over days, so the bounds and means
of any period follow from this table without reading the readings again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.scaling import present
from fleetcast.operators.series import DEDUP_KEYS, valid_key
from fleetcast.schema import CHANNELS, KEY, SEQ, TIME
from fleetcast.sources.store import with_date
from fleetcast.streaming.state import path_exists

STATS_DDL = f"{KEY} string, date date, channel string, values bigint, lo double, hi double, mean double"


def day_statistics(readings: DataFrame) -> DataFrame:
    """Statistics of every machine, UTC day and channel with a value; copies of a reading count once."""
    rows = readings.where(valid_key()).dropDuplicates(DEDUP_KEYS)
    cells = rows.select(KEY, "date", F.inline(F.array(*[
        F.struct(F.lit(c).alias("channel"), present(F.col(c)).alias("x")) for c in CHANNELS]))).where("x IS NOT NULL")
    return cells.groupBy(KEY, "date", "channel").agg(
        F.count("x").alias("values"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean"))


def add_readings(readings: DataFrame, path: str) -> DataFrame:
    """Store a batch of readings at ``path`` and renew the statistics of the days it falls on.

    Only these days are read again, with what earlier batches stored for them: a batch may
    repeat readings of any earlier one. Returns all statistics.
    """
    spark = readings.sparkSession
    batch = with_date(readings.select(KEY, TIME, SEQ, *CHANNELS))
    batch.hint("rebalance", F.col("date")).write.mode("append").partitionBy("date").parquet(f"{path}/readings")
    days = [r[0] for r in batch.select("date").distinct().collect()]
    if days:
        stored = spark.read.schema(batch.schema).parquet(f"{path}/readings").where(F.col("date").isin(days))
        day_statistics(stored).withColumn("run", F.lit(time.time_ns())).write.mode("append").parquet(f"{path}/statistics")
    return daily_statistics(spark, path)


def daily_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The stored statistics: of each day, what its last run found."""
    if not path_exists(spark, f"{path}/statistics"):
        return spark.createDataFrame([], STATS_DDL)
    stored = spark.read.schema(f"{STATS_DDL}, run bigint").parquet(f"{path}/statistics")
    last = stored.groupBy("date").agg(F.max("run").alias("run"))
    return stored.join(last, ["date", "run"], "left_semi").select(*[c.split()[0] for c in STATS_DDL.split(", ")])


def period_statistics(daily: DataFrame) -> DataFrame:
    """Bounds and mean per machine and channel over the days in ``daily``."""
    return daily.groupBy(KEY, "channel").agg(
        F.sum("values").alias("values"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        (F.sum(F.col("mean") * F.col("values")) / F.sum("values")).alias("mean"))
