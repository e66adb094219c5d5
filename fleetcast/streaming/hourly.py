"""Hourly channel means maintained while readings stream in, with late rows dropped.

A row is late when its time is more than ``delay`` before the greatest time
of all rows that arrived before it (smaller ``seq``). Each micro-batch:

1. drops copies of a ``seq`` already seen in an open hour;
2. computes, per row, the greatest earlier time: the maximum carried from
   earlier batches combined with an exclusive running maximum over the
   batch in ``seq`` order (range-partitioned, so no single task sees the
   whole batch);
3. adds the kept rows to per-(machine, hour) sums and counts;
4. moves hours that end before the watermark (greatest time minus
   ``delay``) to the output and keeps only open hours as state, so state
   stays bounded by the watermark.

State is a ``VersionedState``: replaying a batch re-reads its predecessor.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.rounding import ratio_rounded_half_even
from fleetcast.functions.scaling import present
from fleetcast.operators.points import HOUR_US, hour_start
from fleetcast.operators.series import valid_key
from fleetcast.schema import CHANNELS, KEY, SEQ, TIME
from fleetcast.session import work_dir
from fleetcast.streaming.state import VersionedState, path_exists

PARTIAL_COLUMNS = [KEY, "hour", "n", *[f"s_{c}" for c in CHANNELS], *[f"k_{c}" for c in CHANNELS]]


def prior_max_micros(rows: DataFrame, carried: int | None, partitions: int | None = None) -> DataFrame:
    """Add ``_prior``: the greatest ``ts`` (µs) over earlier rows by ``seq``, including ``carried``."""
    spark = rows.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.withColumn("_us", F.unix_micros(F.col(TIME)))
              .repartitionByRange(n, SEQ).sortWithinPartitions(SEQ)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    # One value per partition: bounded by the partition count, not by the data.
    maxima = {r[0]: r[1] for r in ranged.groupBy("_pid").agg(F.max("_us")).collect()}
    before, running = {}, carried
    for pid in range(n):
        before[pid] = running
        m = maxima.get(pid)
        if m is not None:
            running = m if running is None else max(running, m)
    schema = T.StructType([*ranged.schema.fields, T.StructField("_prior", T.LongType())])

    def scan(batches):
        from pyspark import TaskContext

        current = before.get(TaskContext.get().partitionId())
        for pdf in batches:
            us = pdf["_us"].astype("int64")
            shifted = us.cummax().shift(1)
            if current is not None:
                shifted = shifted.fillna(current).clip(lower=current)
            pdf = pdf.assign(_prior=shifted.astype("Int64"))
            top = int(us.max()) if len(us) else None
            if top is not None:
                current = top if current is None else max(current, top)
            yield pdf

    return ranged.mapInPandas(scan, schema).drop("_pid")


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Sums and counts of non-missing values per machine and hour."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(present(F.col(c))).alias(f"s_{c}") for c in CHANNELS]
    aggs += [F.count(present(F.col(c))).alias(f"k_{c}") for c in CHANNELS]
    return rows.where(valid_key()).groupBy(KEY, hour_start(F.col(TIME)).alias("hour")).agg(*aggs)


def finalize(partials: DataFrame) -> DataFrame:
    """Means rounded to 3 decimals (ties to even) from sums and counts."""
    means = [ratio_rounded_half_even(F.col(f"s_{c}"), F.col(f"k_{c}"), 3).alias(f"{c}_mean") for c in CHANNELS]
    return partials.select(KEY, "hour", *means, F.col("n").alias("num_points_used"))


def _merge_partials(df: DataFrame) -> DataFrame:
    return df.groupBy(KEY, "hour").agg(F.sum("n").alias("n"),
                                       *[F.sum(f"s_{c}").alias(f"s_{c}") for c in CHANNELS],
                                       *[F.sum(f"k_{c}").alias(f"k_{c}") for c in CHANNELS])


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, delay: timedelta,
                  root: str) -> None:
    """Apply one micro-batch to the hourly state under ``root``."""
    open_hours = VersionedState(spark, f"{root}/open")
    seen = VersionedState(spark, f"{root}/seen")
    clock = VersionedState(spark, f"{root}/clock")
    prev_clock = clock.previous(batch_id)
    carried = prev_clock.first()[0] if prev_clock is not None else None
    delay_us = int(delay.total_seconds() * 1_000_000)

    rows = batch.dropDuplicates([SEQ])
    prev_seen = seen.previous(batch_id)
    if prev_seen is not None:
        rows = rows.join(prev_seen.select(SEQ), SEQ, "left_anti")
    scored = prior_max_micros(rows, carried)
    kept = scored.where(F.col("_prior").isNull() | (F.col("_us") >= F.col("_prior") - F.lit(delay_us)))

    top = scored.agg(F.max("_us")).first()[0]
    newest = max(v for v in (carried, top) if v is not None) if (carried is not None or top is not None) else None
    watermark = None if newest is None else newest - delay_us

    partials = hourly_partials(kept)
    prev_open = open_hours.previous(batch_id)
    merged = partials if prev_open is None else prev_open.select(*PARTIAL_COLUMNS).unionByName(
        partials.select(*PARTIAL_COLUMNS))
    merged = _merge_partials(merged)
    hour_end = F.unix_micros(F.col("hour")) + F.lit(HOUR_US)
    closed = merged.where(hour_end <= F.lit(watermark)) if watermark is not None else merged.limit(0)
    still_open = merged.where(hour_end > F.lit(watermark)) if watermark is not None else merged

    (finalize(closed).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/closed"))
    open_hours.write(still_open, batch_id)
    new_seen = kept.select(SEQ, F.col("_us"))
    if prev_seen is not None:
        new_seen = prev_seen.select(SEQ, "_us").unionByName(new_seen)
    if watermark is not None:
        new_seen = new_seen.where(F.col("_us") >= F.lit(watermark))
    seen.write(new_seen, batch_id)
    clock.write(spark.createDataFrame([(newest,)], "newest long"), batch_id)


def start_hourly_means(readings_stream: DataFrame, root: str, checkpoint: str,
                       delay: timedelta = timedelta(minutes=60), trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining hourly means under ``root`` from a streaming readings DataFrame."""
    spark = readings_stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, delay, root)

    writer = readings_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def hourly_result(spark: SparkSession, root: str, flush: bool = True) -> DataFrame:
    """Closed hours, plus the still-open hours when ``flush`` is set (end of input)."""
    parts = []
    ddl = ", ".join([f"{KEY} string", "hour timestamp", *[f"{c}_mean double" for c in CHANNELS], "num_points_used bigint"])
    if path_exists(spark, f"{root}/closed"):
        parts.append(spark.read.schema(ddl).parquet(f"{root}/closed").drop("batch_id"))
    if flush:
        open_now = VersionedState(spark, f"{root}/open").latest()
        if open_now is not None:
            parts.append(finalize(open_now))
    if not parts:
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def start_hourly_means_watermarked(readings_stream: DataFrame, output_path: str, checkpoint: str,
                                   delay: timedelta = timedelta(minutes=60),
                                   trigger: dict | None = None) -> StreamingQuery:
    """The same means with Spark's own event-time watermark and windowed aggregation.

    Spark advances the watermark once per micro-batch, so rows late relative
    to rows of the same batch are kept; the per-row rule above is exact.
    Hours are appended to ``output_path`` once the watermark passes their end.
    """
    minutes = int(delay.total_seconds() // 60)
    rows = (readings_stream.where(valid_key())
            .withWatermark(TIME, f"{minutes} minutes")
            .dropDuplicatesWithinWatermark([SEQ]))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(present(F.col(c))).alias(f"s_{c}") for c in CHANNELS]
    aggs += [F.count(present(F.col(c))).alias(f"k_{c}") for c in CHANNELS]
    hourly = rows.groupBy(KEY, F.window(TIME, "1 hour").alias("w")).agg(*aggs)
    out = finalize(hourly.withColumn("hour", F.col("w.start")).drop("w"))
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
