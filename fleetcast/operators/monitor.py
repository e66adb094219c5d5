"""One monitoring cycle: forecasts with anomaly scores and alerts, in the shape of the forecast log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.scaling import present
from fleetcast.operators.anomaly import severity_level
from fleetcast.operators.forecast import channel_mean, forecast_matrix, latest_context
from fleetcast.schema import CHANNELS, DEFAULT_AS_OF, KEY, SERVE_LOOKBACK


def monitor_cycle(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta = SERVE_LOOKBACK, threshold: float = 0.3) -> DataFrame:
    """Forecast every served machine and score each step by its distance from the context's means.

    A machine is alerted when ``threshold`` of some channel's steps leave the fitted range.
    The alert names the severity of its highest score.
    """
    channels = range(len(CHANNELS))
    pred = forecast_matrix(latest_context(readings, models, as_of, lookback, usable_only=True), models)
    pred = pred.withColumn("_means", F.array(*[channel_mean(F.col("context"), j) for j in channels]))

    def score(row):
        gaps = [F.abs(present(row[j]) - F.col("_means")[j]) for j in channels]
        return F.array_max(F.array(*[F.when(g > 1, F.lit(1.0)).otherwise(g) for g in gaps]))

    def leaves_range(j):
        outside = F.filter("pred", lambda row: (row[j] < 0) | ((row[j] > 1) & ~F.isnan(row[j])))
        return F.size(outside) >= F.lit(threshold) * F.size("pred")

    flagged = leaves_range(0)
    for j in channels[1:]:
        flagged = flagged | leaves_range(j)
    scored = pred.select(KEY, "version", "pred", F.transform("pred", score).alias("_scores"), flagged.alias("_flagged"))
    alert = F.concat_ws(" ", F.lit("Forecast leaves the fitted range:"), severity_level(F.array_max("_scores")))
    steps = scored.select(KEY, "version", F.when(F.col("_flagged"), alert).alias("alert"),
                          F.posexplode(F.arrays_zip("pred", "_scores")).alias("_s", "_step"))
    cells = F.array(*[F.struct(F.lit(c).alias("channel"), F.col("_step.pred")[j].alias("yhat_scaled"))
                      for j, c in enumerate(CHANNELS)])
    return steps.select("*", F.inline(cells)).select(
        KEY, F.lit(as_of).cast("timestamp").alias("issued_at"), F.col("version").alias("model_version"),
        (F.col("_s") + 1).cast("int").alias("step"), "channel", "yhat_scaled",
        F.col("_step._scores").alias("anomaly_score"), "alert")
