"""Readings sent under a misspelt machine id, moved to the registered machine they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.schema import KEY, SEQ


def plain_id(column: str) -> Column:
    """An id without outer white space and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", "")), F.lit(""))


def misspelt_ids(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Unregistered ids of ``readings`` that are alike to registered ones.

    ``registered_id`` is null where several registered ids are alike, as nothing tells which one is meant.
    """
    registered = models.select(KEY).distinct()
    alike = registered.groupBy(plain_id(KEY).alias("plain")).agg(F.count(F.lit(1)).alias("candidates"), F.min(KEY).alias("registered_id"))
    sent = readings.select(KEY).distinct().join(registered, KEY, "left_anti").withColumn("plain", plain_id(KEY))
    return sent.join(alike, "plain").select(KEY, F.when(F.col("candidates") == 1, F.col("registered_id")).alias("registered_id"), "candidates")


def repair_ids(readings: DataFrame, misspelt: DataFrame) -> DataFrame:
    """``readings`` with clear misspellings replaced; all other values, rows and columns stay."""
    clear = misspelt.where("registered_id IS NOT NULL").select(F.col(KEY).alias("_sent"), F.col("registered_id").alias("_registered"))
    return (readings.join(clear, F.col(KEY) == F.col("_sent"), "left")
            .withColumn(KEY, F.coalesce("_registered", KEY)).drop("_sent", "_registered"))


def count_misspelt(readings: DataFrame, misspelt: DataFrame) -> DataFrame:
    """``misspelt`` with the number of different readings sent under each id."""
    counts = readings.select(KEY, SEQ).join(misspelt.select(KEY), KEY).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("readings"))
    return misspelt.join(counts, KEY)
