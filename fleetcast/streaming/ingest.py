"""Streaming ingest: decode, validate and store every message, resumable.

Accepted readings and rejected messages go to two Parquet file sinks. The
file sink records committed files in its own log, so after a stop the
query resumes from its checkpoint with no lost and no doubled rows; readers
of the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcast.sources.messages import parsed, progress, readings_from
from fleetcast.sources.store import with_date
from fleetcast.streaming.state import path_exists

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def start_ingest(messages: DataFrame, readings_path: str, quarantine_path: str, checkpoint_root: str,
                 time_mode: str = "event", trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the ingest queries over a streaming ``messages`` DataFrame."""
    decoded = parsed(messages)
    accepted = with_date(readings_from(decoded, time_mode))
    rejected = (decoded.where(F.col("reject_reason").isNotNull())
                .select("seq", "ingest_ts", "value", F.col("reject_reason").alias("reason")))
    q1 = _trigger(accepted.writeStream.format("parquet").partitionBy("date")
                  .option("path", readings_path)
                  .option("checkpointLocation", f"{checkpoint_root}/readings"), trigger).start()
    q2 = _trigger(rejected.writeStream.format("parquet").option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint_root}/quarantine"), trigger).start()
    return [q1, q2]


def start_progress(messages: DataFrame, progress_path: str, checkpoint_root: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running count of stored messages and the newest one, written on each trigger.

    The default trigger reports at most once every 10 seconds.
    """
    decoded = parsed(messages)
    rows = _accepted_rows(decoded)
    agg = progress(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(progress_path)

    return _trigger(agg.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", f"{checkpoint_root}/progress"), trigger).start()


def _accepted_rows(decoded: DataFrame) -> DataFrame:
    """Accepted messages with arrival time, seq, machine and current."""
    readings = readings_from(decoded, "arrival")
    return readings.select("seq", F.col("ts").alias("ingest_ts"), "workspace_id", "current")


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """The last reported progress row, or zero stored messages when none was reported."""
    if path_exists(spark, f"{progress_path}/_SUCCESS"):
        return spark.read.parquet(progress_path)
    return spark.createDataFrame([(0, None, None)],
                                 "stored bigint, newest_workspace string, newest_current double")


def run_until_done(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
