"""Keyed upsert of each machine's newest forecast while the forecast log streams in.

Spark's state store holds one entry per machine: the rows of its newest issue. A trigger
touches only the machines that it brings rows for, and replays, copies and issues arriving
out of order never replace a newer issue with an older one. The state itself is the table:
``read_latest`` reads it from the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetcast.operators.anomaly import detect_range_anomaly
from fleetcast.schema import FORECAST_LOG_DDL, KEY
from fleetcast.streaming.state import keyed_stream, path_exists, read_state, rows_of

ISSUE_DDL = FORECAST_LOG_DDL.removeprefix(f"{KEY} string, ")
ISSUE_COLUMNS = [c.split()[0] for c in ISSUE_DDL.split(", ")]


def newest_issue(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows["issued_at"] == rows["issued_at"].max()].drop_duplicates()


class NewestIssue(StatefulProcessor):
    """Keeps a machine's newest issue; machines without a new one for ``expiry`` are forgotten."""

    def __init__(self, expiry: timedelta | None):
        self.expiry = expiry

    def init(self, handle: StatefulProcessorHandle) -> None:
        ttl = int(self.expiry.total_seconds() * 1000) if self.expiry else None
        self.issue = handle.getListState("issue", ISSUE_DDL, ttl)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest = None
        for part in rows:  # A large backlog arrives in parts, of which only the newest issue is held.
            part = newest_issue(part[ISSUE_COLUMNS])
            newest = part if newest is None else newest_issue(pd.concat([newest, part]))
        stored = pd.DataFrame(list(self.issue.get()), columns=ISSUE_COLUMNS)
        if stored.empty or newest["issued_at"].iloc[0] >= stored["issued_at"].iloc[0]:
            both = newest if stored.empty else newest_issue(pd.concat([stored, newest]))
            self.issue.put(rows_of(both))
        yield pd.DataFrame({KEY: [key[0]]})

    def close(self) -> None:
        pass


def start_latest_forecast(log_stream: DataFrame, checkpoint: str, expiry: timedelta | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest issue of every machine in the state of the stream at ``checkpoint``."""
    touched = keyed_stream(log_stream.select(KEY, *ISSUE_COLUMNS), NewestIssue(expiry), f"{KEY} string", expiry)
    writer = touched.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each machine's newest issue as of the last finished trigger; no rows before the first."""
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return spark.createDataFrame([], FORECAST_LOG_DDL)
    return read_state(spark, checkpoint, "issue").select(f"key.{KEY}", "list_element.*")


def range_anomalies(spark: SparkSession, checkpoint: str, threshold: float = 0.3) -> DataFrame:
    """Out-of-range flags of each machine's newest streamed issue."""
    return detect_range_anomaly(read_latest(spark, checkpoint), threshold)
