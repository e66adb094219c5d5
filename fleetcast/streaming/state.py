"""Helpers for streaming sources and for state that survives restarts.

State per machine lives in Spark's state store, where a trigger reads and writes only the
machines it has rows for. Totals over all machines are kept as versioned Parquet tables.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from fleetcast.schema import KEY

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str, name: str | None = None) -> list[str]:
    """Paths of the entries of a folder, or only of the one called ``name``; none if it does not exist."""
    p, fs = _fs_path(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return [f.getPath().toString() for f in found if name is None or f.getPath().getName() == name]


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A streaming read of table ``name`` of a store folder.

    A table stored as a folder is streamed directly; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def keyed_stream(rows: DataFrame, processor: StatefulProcessor, ddl: str, expiry: timedelta | None) -> DataFrame:
    """Run ``processor`` per machine over streamed ``rows``, its state in Spark's state store.

    With ``expiry`` Spark also runs triggers without new rows, to clear old state. Leave it out
    for runs that end when the input does: they would never end.
    """
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=ddl, outputMode="Update",
        timeMode="ProcessingTime" if expiry else "None")


def read_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The entries of one state variable after the last finished trigger."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    """Rows as plain values that the state store takes; missing ones become null."""
    return [tuple(None if pd.isna(v) else v for v in row) for row in frame.astype(object).itertuples(index=False)]


class VersionedState:
    """Two-slot Parquet state for merges that must be applied exactly once.

    Batch ``n`` reads the slot written by batch ``n - 1`` and writes the
    other slot with a ``_batch`` column; readers take the slot with the
    greatest ``_batch``. A replayed batch re-reads the same predecessor.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _slot(self, batch_id: int) -> str:
        return f"{self.root}/slot={batch_id % 2}"

    def _read(self, path: str) -> DataFrame | None:
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        return None

    def previous(self, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        prev = self._read(self._slot(batch_id - 1))
        if prev is None:
            return None
        return prev.where(F.col("_batch") == F.lit(batch_id - 1)).drop("_batch")

    def write(self, state: DataFrame, batch_id: int) -> DataFrame:
        state.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(self._slot(batch_id))
        return self.spark.read.parquet(self._slot(batch_id)).drop("_batch")

    def latest(self) -> DataFrame | None:
        parts = [df for df in (self._read(f"{self.root}/slot=0"), self._read(f"{self.root}/slot=1"))
                 if df is not None]
        if not parts:
            return None
        both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        top = both.agg(F.max("_batch")).first()[0]
        return both.where(F.col("_batch") == F.lit(top)).drop("_batch")
