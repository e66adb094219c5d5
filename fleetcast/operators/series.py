"""Per-machine series: selection, de-duplication, ordering and numbering.

A machine's *series* is its readings in a trailing time range, with a
non-empty id compared as exact text, copies of a reading (same ``seq``)
counted once and all sensor types merged, ordered by ``(ts, seq)``.

One machine may hold a large share of all rows, so nothing here places a
whole machine in one task:

* counts and statistics are hash aggregates with map-side combining;
* "newest N rows" is a ranked window with a literal limit, which Spark
  evaluates as a partial top-N before the shuffle (``WindowGroupLimit``);
* positions ``1..n`` come from range partitioning on ``(id, ts, seq)``,
  which splits a busy machine across many tasks, plus per-partition
  offsets computed on a small table;
* positional windows (sliding sequences, gaps) run on bounded chunks of
  positions with a small halo of neighbouring rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.schema import DEFAULT_AS_OF, KEY, SEQ, TIME, TRAIN_LOOKBACK
from fleetcast.session import new_work_path
from fleetcast.sources.tables import scan_lookback

DEDUP_KEYS = [KEY, TIME, SEQ]
DEFAULT_CHUNK_ROWS = 4096
# Largest run table broadcast by ``number_rows`` (about 50 bytes per row).
BROADCAST_RUN_ROWS = 500_000


def valid_key(column: str = KEY) -> Column:
    """Non-null, non-empty machine id."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def recent_rows(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Readings of valid machines in the range, copies not yet removed."""
    return scan_lookback(readings, as_of, lookback).where(valid_key())


def series(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
           lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """The de-duplicated readings of every machine in ``[as_of - lookback, as_of)``.

    Rows sharing a ``seq`` are copies of one reading, so they share the id
    and time as well; de-duplicating on ``(id, ts, seq)`` keeps the shuffle
    spread over all readings instead of over machines. Nearly all keys are
    unique, so looking for copies before the shuffle would only take memory.
    """
    return recent_rows(readings, as_of, lookback).repartition(*DEDUP_KEYS).dropDuplicates(DEDUP_KEYS)


def series_counts(series_df: DataFrame, name: str = "rows") -> DataFrame:
    """Series length per machine."""
    return series_df.groupBy(KEY).agg(F.count(F.lit(1)).alias(name))


def newest_rows(rows: DataFrame, n: int, rank_col: str = "rn") -> DataFrame:
    """The newest ``n`` distinct readings of every machine; ``rank_col`` is 1 for the newest.

    Works on rows that may still contain copies: copies share ``(ts, seq)``
    and so share a dense rank, and are dropped after the limit. ``n`` is a
    literal, so the limit runs partially before the exchange; a busy
    machine ships at most ``n`` readings (and their copies) per input
    partition, and no full-table de-duplication is needed.
    """
    w = Window.partitionBy(KEY).orderBy(F.col(TIME).desc(), F.col(SEQ).desc())
    top = rows.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= F.lit(n))
    return top.dropDuplicates(DEDUP_KEYS)


def number_rows(series_df: DataFrame, partitions: int | None = None,
                pos_col: str = "pos", copies: bool = False) -> DataFrame:
    """Add the 1-based position of each row within its machine's series.

    With ``copies``, rows sharing ``(id, ts, seq)`` are first reduced to one. They lie in the
    same range partition, so this takes no shuffle of its own.

    Rows are range-partitioned on ``(id, ts, seq)``: Spark samples split
    points, so a machine with many rows spans many partitions. Within a
    partition the rows are sorted and ``monotonically_increasing_id`` counts
    them; a small table of ``(partition, id)`` runs turns those local
    numbers into series positions.

    Split points are sampled from data whose order may differ between runs,
    so the tagged rows are stored in the work folder before they are used
    twice; this also cuts the lineage for recovery from lost executors. All
    columns are stored, so leave out those that aren't needed. Sorted rows in
    Parquet take a fraction of the space of a checkpoint.
    """
    spark = series_df.sparkSession
    split = (partitions, *DEDUP_KEYS) if partitions else DEDUP_KEYS
    ranged = series_df.repartitionByRange(*split)
    tagged = ((ranged.dropDuplicates(DEDUP_KEYS) if copies else ranged)
              .sortWithinPartitions(*DEDUP_KEYS)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id()))
    path = new_work_path(spark, "numbered")
    tagged.write.parquet(path)
    ranged = spark.read.schema(tagged.schema).parquet(path)
    runs = ranged.groupBy("_pid", KEY).agg(F.min("_rid").alias("_first"),
                                           F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(KEY).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .select("_pid", KEY, "_first", "_offset").checkpoint(eager=True))
    # One row per (partition, machine) run: at most partitions + machines rows.
    # Broadcast it when its counted size allows, so the series keeps its
    # range partitioning; otherwise a shuffle join on (partition, machine),
    # whose groups are bounded by one partition each.
    if runs.count() <= BROADCAST_RUN_ROWS:
        runs = F.broadcast(runs)
    out = ranged.join(runs, ["_pid", KEY])
    out = out.withColumn(pos_col, F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(1))
    return out.drop("_pid", "_rid", "_first", "_offset")


def with_chunks(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                ahead: int = 0, behind: int = 0, pos_col: str = "pos") -> DataFrame:
    """Assign rows to bounded chunks of positions, with halo copies.

    ``chunk`` is the group a row is processed in and ``own`` tells whether
    the row belongs to that chunk or is a neighbour copied in. A row is also
    copied into the previous chunk when it is among the first ``ahead`` rows
    of its chunk (windows that look forward), and into the next chunk when it
    is among the last ``behind`` rows (windows that look back).
    """
    if ahead >= chunk_rows or behind >= chunk_rows:
        raise ValueError("halo must be smaller than the chunk")
    idx = F.col(pos_col) - F.lit(1)
    home = F.floor(idx / F.lit(chunk_rows)).cast("long")
    offset = idx - home * F.lit(chunk_rows)
    targets = F.array(F.struct(home.alias("chunk"), F.lit(True).alias("own")))
    if ahead:
        targets = F.when((offset < F.lit(ahead)) & (home > 0),
                         F.concat(targets, F.array(F.struct((home - 1).alias("chunk"),
                                                                 F.lit(False).alias("own"))))
                         ).otherwise(targets)
    if behind:
        targets = F.when(offset >= F.lit(chunk_rows - behind),
                         F.concat(targets, F.array(F.struct((home + 1).alias("chunk"),
                                                                 F.lit(False).alias("own"))))
                         ).otherwise(targets)
    return (numbered.withColumn("_t", F.explode(targets))
            .withColumn("chunk", F.col("_t.chunk"))
            .withColumn("own", F.col("_t.own"))
            .drop("_t"))


def chunked(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
            ahead: int = 0, behind: int = 0, pos_col: str = "pos") -> DataFrame:
    """Rows ``with_chunks``, each chunk in one partition.

    Rows may come in by machine; by chunk, a busy machine's windows run in many tasks.
    """
    return with_chunks(numbered, chunk_rows, ahead, behind, pos_col).repartition(KEY, "chunk")


def prefix_offsets(per_chunk: DataFrame, value: str, out: str = "offset") -> DataFrame:
    """Running total of ``value`` over earlier chunks of the same machine.

    ``per_chunk`` has one row per ``(id, chunk)``, so the window is small
    even for a busy machine.
    """
    before = Window.partitionBy(KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.withColumn(out, F.coalesce(F.sum(value).over(before), F.lit(0)))


def order_series(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Each series row with its 1-based position ``pos`` in (ts, seq) order."""
    numbered = number_rows(recent_rows(readings, as_of, lookback).select(KEY, SEQ, TIME, "sensor_type"), copies=True)
    return numbered.select(KEY, SEQ, TIME, "sensor_type", "pos")


def discover_workspaces(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                        lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Distinct machine ids with readings in the range, sorted, with row counts.

    ``"unknown"`` is an ordinary id; null and empty ids are left out.
    """
    rows = scan_lookback(readings, as_of, lookback).where(valid_key())
    counted = rows.groupBy(KEY).agg(F.count_distinct(SEQ).alias("rows"))
    return counted.orderBy(KEY)


def min_history_gate(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     lookback: timedelta = TRAIN_LOOKBACK,
                     recent: timedelta = timedelta(minutes=60),
                     min_train: int = 60, min_forecast: int = 50,
                     full_context: int = 1800) -> DataFrame:
    """Per machine: is the history long enough to train, validate or forecast?"""
    s = series(readings, as_of, max(lookback, recent))
    in_main = F.col(TIME) >= F.lit(as_of - lookback)
    in_recent = F.col(TIME) >= F.lit(as_of - recent)
    agg = s.groupBy(KEY).agg(F.count_if(in_main).alias("rows"),
                             F.count_if(in_recent).alias("recent_rows"))
    agg = agg.where(F.col("rows") > 0)
    return agg.select(
        KEY, "rows",
        (F.col("rows") >= min_train).alias("can_train"),
        (F.col("rows") >= min_forecast).alias("can_forecast"),
        (F.col("rows") >= full_context).alias("full_context"),
        "recent_rows",
        (F.col("recent_rows") >= min_forecast).alias("can_serve"),
    )
