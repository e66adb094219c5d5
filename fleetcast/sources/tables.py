"""Parquet tables of the telemetry store and trailing-range scans."""

from __future__ import annotations

from datetime import datetime, timedelta
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.schema import DEFAULT_AS_OF, KEY, TIME, TRAIN_LOOKBACK


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a store folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def time_range(as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = TRAIN_LOOKBACK,
               column: str = TIME) -> Column:
    """``as_of - lookback <= ts < as_of`` as a pushable predicate."""
    return (F.col(column) >= F.lit(as_of - lookback)) & (F.col(column) < F.lit(as_of))


def scan_lookback(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Readings of the trailing range ``[as_of - lookback, as_of)``, rows unchanged.

    When the table is stored partitioned by ``date`` the matching date
    predicate is added too, so whole days outside the range are never listed.
    """
    cond = time_range(as_of, lookback)
    if "date" in readings.columns:
        first_day = (as_of - lookback).date()
        last_day = as_of.date()
        cond = cond & (F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(last_day))
    return readings.where(cond)


def filter_series(readings: DataFrame, workspace_ids: Iterable[str]) -> DataFrame:
    """Rows whose machine id equals one of ``workspace_ids`` exactly."""
    ids = [i for i in workspace_ids if i is not None]
    return readings.where(F.col(KEY).isin(ids))
