"""Forecasts beside what came true: readings nearest in time, and error margins that follow from them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.scaling import present
from fleetcast.operators.series import valid_key
from fleetcast.schema import CHANNELS, KEY, SEQ, TIME

#: Time between the steps of a forecast, and how far a reading may be from a step.
STEP = timedelta(seconds=2)
TOLERANCE = timedelta(seconds=1)


def nearest_readings(instants: DataFrame, readings: DataFrame, tolerance: timedelta = TOLERANCE) -> DataFrame:
    """For each machine and instant ``at``, the channels of its reading nearest in time.

    Readings more than ``tolerance`` away don't count, and an instant without any has no row. Of
    equally near readings the earlier one wins, then the smaller ``seq``. Both sides meet in time
    slots as long as the tolerance, so a busy machine is spread over as many tasks as it has slots.
    """
    width = int(tolerance / timedelta(microseconds=1))
    slot = lambda c: F.floor(F.unix_micros(c) / width)
    wanted = instants.select(KEY, "at").distinct().withColumn(
        "_slot", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: slot("at") + d)))
    rows = readings.where(valid_key()).select(KEY, TIME, SEQ, *CHANNELS, slot(TIME).alias("_slot"))
    away = F.abs(F.unix_micros(TIME) - F.unix_micros("at"))
    near = wanted.join(rows, [KEY, "_slot"]).withColumn("_away", away).where(F.col("_away") <= width)
    best = near.groupBy(KEY, "at").agg(F.min_by(F.struct(*CHANNELS), F.struct("_away", TIME, SEQ)).alias("_best"))
    return best.select(KEY, "at", "_best.*")


def forecast_intervals(history: DataFrame, readings: DataFrame, share: float = 0.9) -> DataFrame:
    """Each machine's latest forecast with the margin that ``share`` of its earlier errors kept.

    Errors are those of the same step and channel, of all earlier issues whose outcome was known
    when the latest was issued. With ``n`` of them the margin is the ``share * (n + 1)``-th
    smallest, rounded up, which also holds for the next error; it is null if there are too few.
    """
    span = F.when(F.col("hi") == F.col("lo"), 1.0).otherwise(F.col("hi") - F.col("lo"))
    due = F.timestamp_micros(F.unix_micros("issued_at") + F.col("step") * int(STEP / timedelta(microseconds=1)))
    cells = history.select(KEY, "issued_at", "step", "channel", due.alias("at"), (F.col("lo") + F.col("yhat_scaled") * span).alias("yhat"))
    # One row per machine. Most readings may belong to machines or times without forecasts; they are left out before the shuffle.
    times = F.broadcast(cells.groupBy(KEY).agg(F.max("issued_at").alias("_latest"), F.min("at").alias("_first")))
    cells = cells.join(times, KEY)
    near = readings.join(times, KEY).where(F.col(TIME).between(F.col("_first") - TOLERANCE, F.col("_latest")))
    known = F.unix_micros("_latest") - F.unix_micros("at") >= int(TOLERANCE / timedelta(microseconds=1))
    earlier = cells.where((F.col("issued_at") < F.col("_latest")) & known)

    # Repeated rows are dropped where they meet the readings, so they take no shuffle of their own.
    repeated = [KEY, "at", "issued_at", "step", "channel"]
    once = earlier.select(*repeated, "yhat").repartition(KEY, "at").dropDuplicates(repeated)
    # Channels are picked after the join, so a matched reading is moved once and not once per channel.
    actual = F.coalesce(*[F.when(F.col("channel") == c, present(F.col(c))) for c in CHANNELS])
    matched = once.join(nearest_readings(earlier, near), [KEY, "at"])
    errors = matched.withColumn("error", F.abs(actual - present(F.col("yhat")))).where("error IS NOT NULL")

    series = [KEY, "step", "channel"]
    # Ranked and counted in one pass: each further use of the errors would match all readings again.
    by_series = Window.partitionBy(*series)
    ranked = (errors.select(*series, "error", F.row_number().over(by_series.orderBy("error")).alias("_rank"))
              .withColumn("_errors", F.count(F.lit(1)).over(by_series)))
    # Without the small deduction, 0.9 * 10 would round up to 10.
    place = F.ceil(F.lit(share) * (F.col("_errors") + 1) - 1e-9)
    margins = ranked.groupBy(*series).agg(F.first("_errors").alias("errors"),
                                          F.min(F.when(F.col("_rank") == place, F.col("error"))).alias("margin"))
    latest = cells.where(F.col("issued_at") == F.col("_latest")).dropDuplicates([KEY, "issued_at", "step", "channel"])
    return (latest.join(margins, series, "left")
            .select(KEY, "issued_at", "step", "channel", "yhat", F.coalesce("errors", F.lit(0)).alias("errors"), "margin",
                    (F.col("yhat") - F.col("margin")).alias("lower"), (F.col("yhat") + F.col("margin")).alias("upper")))
