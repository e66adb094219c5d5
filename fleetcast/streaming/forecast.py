"""The streaming forecaster: forecast every machine that receives new readings.

Spark's state store holds each machine's readings within the serving lookback of its newest
one, so a model registered later may use a longer context. Each trigger:

1. drops, within each input partition, rows that are older than the lookback behind a newer
   one of their machine: no forecast will use them, and a backlog of a busy machine shrinks;
2. merges the rest into the state of the machines they belong to (copies of a ``seq`` count
   once, late rows take their place by time);
3. re-reads the model registry, so versions registered after the stream started are used;
4. forecasts these machines, where they have a usable model and at least ``C`` rows within
   the lookback. A machine that no longer has them loses its earlier forecast;
5. overwrites its own ``batch_id`` partition of the forecast table, so a replayed trigger
   writes the same rows once.

The last forecasts are therefore the same however the readings were dealt to triggers.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetcast.operators.forecast import (context_rows, explode_forecast, forecast_matrix, gather_context,
                                          max_model_length)
from fleetcast.operators.registry import serving_models
from fleetcast.operators.series import valid_key
from fleetcast.schema import CHANNELS, FORECASTS_DDL, KEY, SEQ, SERVE_LOOKBACK, TIME
from fleetcast.streaming.state import keyed_stream, path_exists

STATE_COLUMNS = [KEY, TIME, SEQ, *CHANNELS]
STATE_DDL = f"{KEY} string, {TIME} timestamp, {SEQ} bigint, {', '.join(f'{c} double' for c in CHANNELS)}"

#: New rows to gather at least before old ones are dropped.
TRIM_ROWS = 50_000


def within_lookback(rows: pd.DataFrame, lookback: timedelta) -> pd.DataFrame:
    """Distinct rows less than ``lookback`` behind the newest of their machine."""
    newest = rows.groupby(KEY)[TIME].transform("max")
    return rows[rows[TIME] > newest - lookback].drop_duplicates([KEY, TIME, SEQ])


def trim(lookback: timedelta):
    """Rows of a partition that forecasts may need; rows kept so far are only searched again once as many new ones came."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, kept, added = [], 0, 0
        for batch in batches:
            parts.append(batch)
            added += len(batch)
            if added > max(kept, TRIM_ROWS):
                parts = [within_lookback(pd.concat(parts), lookback)]
                kept, added = len(parts[0]), 0
        if parts:
            yield within_lookback(pd.concat(parts), lookback)
    return run


class RecentReadings(StatefulProcessor):
    """Keeps a machine's readings within the lookback of its newest one, and returns them when new ones arrive."""

    def __init__(self, lookback: timedelta, expiry: timedelta | None):
        self.lookback, self.expiry = lookback, expiry

    def init(self, handle: StatefulProcessorHandle) -> None:
        ttl = int(self.expiry.total_seconds() * 1000) if self.expiry else None
        self.rows = handle.getValueState("rows", "packed binary", ttl)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept = None
        if self.rows.exists():
            with pa.ipc.open_stream(bytes(self.rows.get()[0])) as stored:
                kept = stored.read_pandas()
        for part in rows:
            part = part[STATE_COLUMNS]
            kept = within_lookback(part if kept is None else pd.concat([kept, part]), self.lookback)
        table = pa.Table.from_pandas(kept, preserve_index=False)
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, table.schema) as out:
            out.write_table(table)
        self.rows.update((packed.getvalue().to_pybytes(),))
        yield kept

    def close(self) -> None:
        pass


def forecasts_from_state(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts of all machines in ``rows``; each context ends at the machine's newest reading."""
    ctx = gather_context(context_rows(rows, serving_models(models), max_model_length(models)))
    return explode_forecast(forecast_matrix(ctx, models), F.current_timestamp(),
                            F.col("version").alias("model_version"), F.col("backend"))


def start_forecast_stream(readings_stream: DataFrame, models_path: str, output_path: str, recent_path: str,
                          checkpoint: str, lookback: timedelta = SERVE_LOOKBACK, expiry: timedelta | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the forecaster over a streaming readings DataFrame.

    ``recent_path`` takes the readings that a trigger forecasts from; two triggers' worth are
    kept. ``expiry`` forgets machines that sent nothing for so long.
    """
    spark = readings_stream.sparkSession
    incoming = readings_stream.where(valid_key()).select(*STATE_COLUMNS).mapInPandas(trim(lookback), STATE_DDL)
    recent = keyed_stream(incoming, RecentReadings(lookback, expiry), STATE_DDL, expiry)

    def run(batch: DataFrame, batch_id: int) -> None:
        slot = f"{recent_path}/{batch_id % 2}"
        batch.write.mode("overwrite").parquet(slot)  # Else every use of the batch would update the state again.
        rows = spark.read.schema(STATE_DDL).parquet(slot)
        out = forecasts_from_state(rows, spark.read.parquet(models_path))
        # A row without a step says that the machine can't be forecast any more.
        seen = rows.select(KEY).distinct().join(out.select(KEY).distinct(), KEY, "left_anti")
        (out.unionByName(seen, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_path))

    writer = recent.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def last_forecasts(spark: SparkSession, output_path: str) -> DataFrame:
    """Each machine's forecast from the last trigger that brought it readings."""
    ddl = f"{FORECASTS_DDL}, model_version timestamp, backend string, batch_id int"
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], ddl)
    out = spark.read.schema(ddl).parquet(output_path)
    last = out.groupBy(KEY).agg(F.max("batch_id").alias("batch_id"))
    return out.join(last, [KEY, "batch_id"], "left_semi").where("step IS NOT NULL")
