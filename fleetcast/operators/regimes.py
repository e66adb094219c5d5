"""When each machine's operating level changed, and the level before and after.

A stretch of values is cut where two means fit it best, and both parts are searched again,
as long as a cut explains enough. Stretches of up to ``TASK_VALUES`` values are searched
whole, each in one task, as are all channels of a machine with no more readings than that. Longer
ones are cut by Spark first: with running sums stored beside the values, every possible cut is
scored by itself, wherever its row lies.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.scaling import present
from fleetcast.operators.condition import mark_faults
from fleetcast.operators.series import chunked, number_rows, series
from fleetcast.schema import CHANNELS, DEFAULT_AS_OF, KEY, SEQ, TIME, TRAIN_LOOKBACK
from fleetcast.session import new_work_path

#: Least values of a regime.
MIN_VALUES = 50
#: A cut must bring the squared deviations down to this share.
SHARE_LEFT = 0.7
#: Cuts this close, as a share of the stretch's deviations, are equal; the earliest wins.
TIE = 1e-9
#: Longest stretch that one task searches.
TASK_VALUES = 500_000

STRETCH = [KEY, "channel", "first", "last"]
RESULT = f"{KEY} string, channel string, first long, start_ts timestamp, end_ts timestamp, values long, mean double"


def usable_values(readings: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Series rows with ``base_<c> + d_<c>`` as the value of channel ``c``; ``d_<c>`` is null if it is missing or faulty."""
    base = {c: (F.col(f"q_{c}")[0] + F.col(f"q_{c}")[1]) / 2 for c in CHANNELS}
    return mark_faults(series(readings, as_of, lookback).select(KEY, TIME, SEQ, *CHANNELS)).select(
        KEY, TIME, SEQ, *[base[c].alias(f"base_{c}") for c in CHANNELS],
        *[F.when(~F.col(f"fault_{c}"), present(F.col(c)) - base[c]).alias(f"d_{c}") for c in CHANNELS])


def running_values(rows: DataFrame) -> DataFrame:
    """``id, channel, k, ts, base, d, upto``: the k-th usable value of a channel is ``base + d``.

    ``upto`` is the sum of ``d`` so far. Sums run within chunks of the series and then over the
    chunks, so a busy machine uses many tasks.
    """
    inside = Window.partitionBy(KEY, "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    dealt = chunked(number_rows(rows))
    sums = {f"{kind}_{c}": f(f"d_{c}") for c in CHANNELS for kind, f in (("n", F.count), ("s", F.sum))}
    before = (dealt.groupBy(KEY, "chunk").agg(*[f.alias(name) for name, f in sums.items()])
              .select(KEY, "chunk", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in sums]))
    run = dealt.withColumns({name: f.over(inside) for name, f in sums.items()}).join(before, [KEY, "chunk"])
    return run.select(KEY, TIME, F.inline(F.array(*[F.struct(
        F.lit(c).alias("channel"), (F.col(f"before_n_{c}") + F.col(f"n_{c}")).alias("k"), F.col(f"base_{c}").alias("base"),
        F.col(f"d_{c}").alias("d"), (F.col(f"before_s_{c}") + F.col(f"s_{c}")).alias("upto")) for c in CHANNELS]))).where("d IS NOT NULL")


def values_of(stretches: DataFrame, values: DataFrame, task_values: int) -> DataFrame:
    """Each stretch beside its values. They meet in blocks of ``task_values``, so no long stretch is one group."""
    block = lambda k: F.floor(F.col(k) / task_values)
    spread = stretches.withColumn("_block", F.explode(F.sequence(block("first"), block("last"))))
    return (values.withColumn("_block", block("k")).join(spread, [KEY, "channel", "_block"])
            .where("k BETWEEN first AND last").drop("_block"))


def best_cuts(stretches: DataFrame, values: DataFrame, task_values: int) -> DataFrame:
    """``stretches`` with ``cut``, the number of the last value before the best cut, or null if none is good enough.

    A long stretch holds many values, so there are few, and they go to the values: those never move.
    """
    n, left = F.col("last") - F.col("first") + 1, F.col("k") - F.col("first") + 1
    sums = values_of(F.broadcast(stretches), values, task_values).groupBy(*STRETCH).agg(
        F.sum("d").alias("total"), (F.sum(F.col("d") ** 2) - F.sum("d") ** 2 / F.max(n)).alias("cost"),
        F.min_by(F.col("upto") - F.col("d"), "k").alias("start"), (F.min("d") < F.max("d")).alias("varies")).checkpoint()
    gain = (F.col("upto") - F.col("start") - F.col("total") * left / n) ** 2 * n / (left * (n - left))
    scored = lambda of: (values_of(F.broadcast(of), values, task_values).where((left >= MIN_VALUES) & (n - left >= MIN_VALUES))
                         .withColumn("gain", gain))
    best = (scored(sums.where("varies")).groupBy(*STRETCH, "total", "cost", "start").agg(F.max("gain").alias("best"))
            .where(F.col("cost") - F.col("best") <= SHARE_LEFT * F.col("cost")).checkpoint())
    cuts = scored(best).where(F.col("gain") >= F.col("best") - TIE * F.col("cost")).groupBy(*STRETCH).agg(F.min("k").alias("cut"))
    return stretches.join(cuts, STRETCH, "left").checkpoint()


def regime_starts(x: np.ndarray) -> list[int]:
    """Where the regimes of a whole stretch begin."""
    starts, open_ = [], [(0, len(x))]
    while open_:
        a, b = open_.pop()
        n, part = b - a, x[a:b]
        if n >= 2 * MIN_VALUES and part.min() < part.max():
            d = part - part.mean()
            cost, left = d @ d, np.arange(MIN_VALUES, n - MIN_VALUES + 1)
            gain = np.cumsum(d)[left - 1] ** 2 * n / (left * (n - left))
            if cost - gain.max() <= SHARE_LEFT * cost:
                cut = a + int(left[np.argmax(gain >= gain.max() - TIE * cost)])
                open_ += [(a, cut), (cut, b)]
                continue
        starts.append(a)
    return sorted(starts)


def split_stretch(rows: pd.DataFrame) -> pd.DataFrame:
    """All regimes of one short stretch."""
    rows = rows.sort_values("k", ignore_index=True)
    starts = np.array(regime_starts(rows["d"].to_numpy()))
    ends = np.append(starts[1:], len(rows))
    return pd.DataFrame({
        KEY: rows[KEY][0], "channel": rows["channel"][0], "first": rows["k"].to_numpy()[starts],
        "start_ts": rows[TIME][starts].array, "end_ts": rows[TIME][ends - 1].array, "values": ends - starts,
        "mean": np.add.reduceat(rows["d"].to_numpy(), starts) / (ends - starts) + rows["base"][0]})


def machine_regimes(rows: pd.DataFrame) -> pd.DataFrame:
    """All regimes of all channels of one machine."""
    rows = rows.sort_values([TIME, SEQ])
    found = []
    for c in CHANNELS:
        x = rows[rows[f"d_{c}"].notna()]
        if len(x):
            found.append(split_stretch(pd.DataFrame({KEY: x[KEY], "channel": c, "k": range(1, len(x) + 1), TIME: x[TIME],
                                                     "base": x[f"base_{c}"], "d": x[f"d_{c}"]})))
    return pd.concat(found) if found else pd.DataFrame(columns=[f.split()[0] for f in RESULT.split(", ")])


def long_series_regimes(rows: DataFrame, task_values: int) -> DataFrame:
    """Regimes of machines with too many readings for one task."""
    spark = rows.sparkSession
    path = new_work_path(spark, "running-values")
    running_values(rows).write.parquet(path)
    values = spark.read.parquet(path)
    stretches = values.groupBy(KEY, "channel").agg(F.lit(1).cast("long").alias("first"), F.max("k").alias("last")).checkpoint()
    is_long = F.col("last") - F.col("first") >= task_values
    short, whole, long_ = stretches.where(~is_long), stretches.limit(0), stretches.where(is_long)
    while not long_.isEmpty():
        found = best_cuts(long_, values, task_values)
        whole = whole.union(found.where("cut IS NULL").select(*STRETCH))
        parts = found.where("cut IS NOT NULL").select(KEY, "channel", F.inline(F.array(
            F.struct("first", F.col("cut").alias("last")), F.struct((F.col("cut") + 1).alias("first"), "last"))))
        short, long_ = short.union(parts.where(~is_long)), parts.where(is_long)
    split = (values_of(short, values, task_values).select(*STRETCH[:3], "k", TIME, "base", "d")
             .groupBy(*STRETCH[:3]).applyInPandas(split_stretch, RESULT))
    uncut = values_of(F.broadcast(whole), values, task_values).groupBy(*STRETCH[:3]).agg(
        F.min(TIME).alias("start_ts"), F.max(TIME).alias("end_ts"), F.count("d").alias("values"), (F.avg("d") + F.max("base")).alias("mean"))
    return split.union(uncut)


def regime_changes(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = TRAIN_LOOKBACK,
                   task_values: int = TASK_VALUES) -> DataFrame:
    """One row per regime of each machine and channel, numbered in time order.

    Each has at least ``MIN_VALUES`` values, unless the channel has fewer in all.
    """
    spark = readings.sparkSession
    path = new_work_path(spark, "usable-values")
    usable_values(readings, as_of, lookback).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    is_long = F.col("n") > task_values
    found = (rows.join(sizes.where(~is_long), KEY, "left_semi").groupBy(KEY).applyInPandas(machine_regimes, RESULT))
    long_ = sizes.where(is_long)
    if not long_.isEmpty():
        found = found.union(long_series_regimes(rows.join(F.broadcast(long_), KEY, "left_semi"), task_values))
    number = F.row_number().over(Window.partitionBy(KEY, "channel").orderBy("first"))
    return found.select(KEY, "channel", number.alias("regime"), "start_ts", "end_ts", "values", "mean")
