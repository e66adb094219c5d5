"""Stored results that are written more than once, such as a batch of readings or a serving cycle.

Every write of a named part goes to a folder of its own, and readers take the newest
complete one. Writing the same part again therefore replaces what readers see, also when
the new result is smaller or empty; no stored file is changed or deleted, and a write that
broke off is never read. Replaced versions stay until the folder's owner deletes them.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.schema import CHANNELS, KEY, SEQ, TIME

PART_PATTERN = "^[A-Za-z0-9_.-]+$"


def write_part(df: DataFrame, path: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the newest version of part ``name`` of the table at ``path``."""
    if not re.match(PART_PATTERN, name):
        raise ValueError("a part needs a plain name")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{name}/{version}")


def newest_version(spark: SparkSession, part: str) -> list[str]:
    """Path of the newest complete version in a part's folder; empty if there is none."""
    from fleetcast.streaming.state import subfolders

    return sorted(v for v in subfolders(spark, part) if subfolders(spark, v, "_SUCCESS"))[-1:]


def append_part(df: DataFrame, path: str, name: str) -> None:
    """Add rows to the newest version of part ``name``, or write its first."""
    found = newest_version(df.sparkSession, f"{path}/{name}")
    if found:
        df.write.mode("append").parquet(*found)
    else:
        write_part(df, path, name)


def read_part(spark: SparkSession, path: str, name: str, schema) -> DataFrame:
    """The newest complete version of a part; no rows if it was never written."""
    found = newest_version(spark, f"{path}/{name}")
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version of every part of the table at ``path``."""
    from fleetcast.streaming.state import subfolders

    found = [v for part in subfolders(spark, path) for v in newest_version(spark, part)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``date``, the UTC calendar day of ``ts``."""
    micros = F.unix_micros(F.col(TIME))
    return readings.withColumn("date", F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")))


def write_readings(readings: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Store one batch of readings by UTC day and return it as read back from the table.

    Scans of the batch prune whole days through ``date``. Rows are spread within a day
    first, so a day is a few files and not one per task.
    """
    dated = with_date(readings)
    write_part(dated.hint("rebalance", F.col("date")), path, batch_id, ("date",))
    return read_part(readings.sparkSession, path, batch_id, dated.schema)


def compact(readings: DataFrame) -> DataFrame:
    """One row per machine, sensor type and time, as if later writes had updated earlier ones.

    Each channel keeps its newest value that is not null (by ``seq``), so a partial write
    erases nothing. Null ids and types are keys of their own. Compacting twice changes nothing.
    Few readings share a key, so grouping them before the shuffle would only take memory.
    """
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(c) for c in CHANNELS]
    series = [KEY, "sensor_type", TIME]
    return readings.repartition(*series).groupBy(*series).agg(F.max(SEQ).alias(SEQ), *newest)
