"""Preparing series for models: imputation, scaling, sequences and blocks.

Statistics are plain aggregates per machine. Sequences and blocks need
neighbouring rows; they run on bounded chunks of positions (see
``fleetcast.operators.series.chunked``), so a machine with a huge history
is processed by many tasks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.scaling import clip_unit, minmax, present
from fleetcast.operators.registry import newest_models
from fleetcast.operators.series import (DEFAULT_CHUNK_ROWS, chunked, number_rows, prefix_offsets,
                                        recent_rows, series)
from fleetcast.functions.scaling import scaler_columns
from fleetcast.schema import (CHANNELS, CONTEXT_LENGTH, DEFAULT_AS_OF, KEY, PREDICTION_LENGTH, SEQ,
                              TIME, TRAIN_LOOKBACK)


def channel_stats(series_df: DataFrame) -> DataFrame:
    """Per machine: row count and each channel's mean, minimum and maximum.

    Null and NaN are skipped. Because a filled-in value is the channel mean,
    which lies between the observed minimum and maximum, these bounds are
    also the bounds of the imputed series.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CHANNELS:
        v = present(F.col(c))
        aggs += [F.avg(v).alias(f"mean_{c}"), F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    return series_df.groupBy(KEY).agg(*aggs)


def impute(df: DataFrame) -> DataFrame:
    """Replace null or NaN channel values by the joined ``mean_<c>`` columns."""
    return df.select(*[F.coalesce(present(F.col(c)), F.col(f"mean_{c}")).alias(c) if c in CHANNELS
                       else F.col(c) for c in df.columns])


def scale_with_bounds(df: DataFrame, clip: bool = False) -> DataFrame:
    """Scale every channel with the joined ``lo_<c>`` / ``hi_<c>`` columns."""
    out = []
    for c in df.columns:
        if c in CHANNELS:
            x = minmax(F.col(c), F.col(f"lo_{c}"), F.col(f"hi_{c}"))
            out.append((clip_unit(x) if clip else x).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_mean(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Series rows with missing channel values filled by the machine's mean.

    There is one row of means per machine, so the readings stay where they are and a busy
    machine's are not gathered.
    """
    s = series(readings, as_of, lookback)
    stats = channel_stats(s).select(KEY, *[f"mean_{c}" for c in CHANNELS])
    return impute(s.join(F.broadcast(stats), KEY)).select(KEY, TIME, SEQ, *CHANNELS)


def fit_minmax(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
               lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """One scaler row per machine and channel: ``lo`` and ``hi`` of the imputed series.

    Copies of a reading change no minimum or maximum, so readings need not be shuffled to find them.
    """
    stats = channel_stats(recent_rows(readings, as_of, lookback))
    entries = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"lo_{c}").alias("lo"),
                                 F.col(f"hi_{c}").alias("hi")) for c in CHANNELS])
    return stats.select(KEY, F.inline(entries))


def scale_readings(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Series rows scaled and clipped with the scaler of the machine's newest model.

    No imputation; null and NaN stay, a channel missing from the scaler is null.
    """
    bounds = newest_models(models, ("scaler",)).select(KEY, *scaler_columns("scaler"))
    s = series(readings, as_of, lookback).join(bounds, KEY)
    return scale_with_bounds(s, clip=True).select(KEY, TIME, SEQ, *CHANNELS)


def scaled_series(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta = TRAIN_LOOKBACK, min_rows: int = 1) -> DataFrame:
    """Numbered, imputed series scaled by its own bounds, for machines with ``min_rows``.

    Columns: id, ts, seq, pos, rows and the six scaled channels.
    """
    numbered = number_rows(recent_rows(readings, as_of, lookback).select(KEY, TIME, SEQ, *CHANNELS), copies=True)
    # From the stored rows, so copies are removed once; one row per machine, so the readings stay where they are.
    stats = channel_stats(numbered).where(F.col("rows") >= F.lit(min_rows))
    joined = numbered.join(F.broadcast(stats), KEY)
    scaled = scale_with_bounds(impute(joined))
    return scaled.select(KEY, TIME, SEQ, "pos", "rows", *CHANNELS)


def windows_over(chunks: DataFrame, length: int) -> DataFrame:
    """For each row, the ``length`` rows starting at it, as arrays of channel rows."""
    w = (Window.partitionBy(KEY, "chunk").orderBy("pos").rowsBetween(0, length - 1))
    return chunks.withColumn("_win", F.collect_list(F.array(*CHANNELS)).over(w))


def sliding_sequences(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      lookback: timedelta = TRAIN_LOOKBACK,
                      context_length: int = CONTEXT_LENGTH,
                      prediction_length: int = PREDICTION_LENGTH,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every stride-1 run of ``C + H`` rows: ``C`` context rows and ``H`` target rows.

    A machine with ``n >= C + H`` rows gives ``n - C - H + 1`` sequences;
    ``seq_no`` is the 0-based start position. Time gaps are ignored.
    """
    span = context_length + prediction_length
    rows = scaled_series(readings, as_of, lookback, min_rows=span)
    parts = chunked(rows, chunk_rows, ahead=span - 1)
    wins = windows_over(parts, span).where(F.col("own") & (F.size("_win") == F.lit(span)))
    return wins.select(KEY, (F.col("pos") - 1).alias("seq_no"),
                       F.slice("_win", 1, context_length).alias("context"),
                       F.slice("_win", context_length + 1, prediction_length).alias("target"))


def chronological_split(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                        lookback: timedelta = TRAIN_LOOKBACK,
                        context_length: int = CONTEXT_LENGTH,
                        prediction_length: int = PREDICTION_LENGTH,
                        train_fraction_num: int = 4, train_fraction_den: int = 5) -> DataFrame:
    """Role of every training sequence: the first 80 percent train, the rest validate."""
    span = context_length + prediction_length
    s = series(readings, as_of, lookback).select(KEY, TIME, SEQ)
    counts = s.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= span)
    numbered = number_rows(s.join(counts, KEY))
    m = F.col("rows") - F.lit(span - 1)
    n_train = F.floor(m * F.lit(train_fraction_num) / F.lit(train_fraction_den))
    seqs = numbered.where(F.col("pos") <= m)
    return seqs.select(KEY, (F.col("pos") - 1).alias("seq_no"),
                       F.when(F.col("pos") - 1 < n_train, F.lit("train"))
                       .otherwise(F.lit("validation")).alias("role"))


def chunked_blocks(numbered: DataFrame, max_gap: timedelta, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   ahead: int = 0) -> DataFrame:
    """Chunks of the series with ``block_no``: a row more than ``max_gap`` after its predecessor starts a block.

    Blocks are first counted per chunk from the times alone, so whole rows are shuffled once. Each
    chunk also holds the row before it and the ``ahead`` rows after it, marked by ``own``.
    """
    gap_us = int(max_gap.total_seconds() * 1_000_000)
    in_chunk = Window.partitionBy(KEY, "chunk").orderBy("pos")
    since = F.unix_micros(TIME) - F.lag(F.unix_micros(TIME)).over(in_chunk)
    start = F.coalesce((F.col("pos") == 1) | (since > gap_us), F.lit(False)).cast("int")
    times = chunked(numbered.select(KEY, TIME, "pos"), chunk_rows, behind=1).withColumn("_start", start)
    per_chunk = times.where("own").groupBy(KEY, "chunk").agg(F.sum("_start").alias("_starts"))
    offsets = prefix_offsets(per_chunk, "_starts", "_offset").select(KEY, "chunk", "_offset")
    run = F.sum("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    parts = chunked(numbered, chunk_rows, ahead=ahead, behind=1).withColumn("_start", start).withColumn("_run", run)
    return (parts.join(offsets, [KEY, "chunk"])
            .withColumn("block_no", (F.col("_offset") + F.col("_run") - 1).cast("long")).drop("_start", "_run", "_offset"))


def block_numbers(numbered: DataFrame, max_gap: timedelta,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``block_no``: a row more than ``max_gap`` after its predecessor starts a block."""
    return chunked_blocks(numbered, max_gap, chunk_rows).where("own").drop("chunk", "own")


def continuous_blocks(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      lookback: timedelta = TRAIN_LOOKBACK,
                      max_gap: timedelta = timedelta(seconds=60),
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of readings without downtime: start, end and size of each block."""
    numbered = number_rows(recent_rows(readings, as_of, lookback).select(KEY, TIME, SEQ), copies=True)
    blocks = block_numbers(numbered, max_gap, chunk_rows)
    return blocks.groupBy(KEY, "block_no").agg(F.min(TIME).alias("start_ts"),
                                               F.max(TIME).alias("end_ts"),
                                               F.count(F.lit(1)).alias("rows"))


def gap_aware_sequences(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                        lookback: timedelta = TRAIN_LOOKBACK,
                        max_gap: timedelta = timedelta(seconds=60),
                        context_length: int = CONTEXT_LENGTH,
                        prediction_length: int = PREDICTION_LENGTH,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sliding sequences that never span downtime: all rows in one block."""
    span = context_length + prediction_length
    rows = scaled_series(readings, as_of, lookback, min_rows=span)
    parts = chunked_blocks(rows, max_gap, chunk_rows, ahead=span - 1)
    frame = Window.partitionBy(KEY, "chunk").orderBy("pos").rowsBetween(0, span - 1)
    wins = (parts.withColumn("_win", F.collect_list(F.array(*CHANNELS)).over(frame))
            .withColumn("_last_block", F.max("block_no").over(frame)))
    keep = F.col("own") & (F.size("_win") == F.lit(span)) & (F.col("_last_block") == F.col("block_no"))
    return wins.where(keep).select(
        KEY, "block_no", (F.col("pos") - 1).alias("seq_no"),
        F.slice("_win", 1, context_length).alias("context"),
        F.slice("_win", context_length + 1, prediction_length).alias("target"))
