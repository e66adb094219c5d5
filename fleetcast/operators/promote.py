"""Retraining as a contest: a new model goes into service only if it beats the one in use.

Each machine's newest readings are held out. A candidate is trained on the rest, then it and
the model in use forecast the held-out readings from the same rows before them.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.scaling import present
from fleetcast.operators import patch_linear
from fleetcast.operators.forecast import context_rows, explode_forecast, forecast_matrix, gather_context, max_model_length
from fleetcast.operators.registry import newest_models, serving_models, usable_reason
from fleetcast.operators.series import newest_rows, recent_rows
from fleetcast.operators.train import fit_all, model_rows
from fleetcast.schema import CHANNELS, DEFAULT_AS_OF, KEY, SEQ, TIME, TRAIN_LOOKBACK

PROMOTION_DDL = (f"{KEY} string, status string, incumbent_version timestamp, candidate_error double, "
                 "incumbent_error double")


def next_forecasts(rows: DataFrame, models: DataFrame, name: str) -> DataFrame:
    """What each machine's newest usable model expects after its last row, in units, per step and channel."""
    ctx = gather_context(context_rows(rows, serving_models(models), max_model_length(models)))
    cells = explode_forecast(forecast_matrix(ctx, models), F.lit(None).cast("timestamp"), F.col("prediction_length").alias(f"{name}_steps"))
    return cells.select(KEY, "step", "channel", F.col("yhat").alias(name), f"{name}_steps")


def contest(held: DataFrame, before: DataFrame, candidates: DataFrame, models: DataFrame) -> DataFrame:
    """``candidate_error`` and ``incumbent_error`` per machine with a candidate.

    Both are mean squared errors over the steps that both models predict, in parts of the
    candidate's range, so that channels of different units count alike. Missing readings are left out.
    """
    steps = held.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    actual = held.join(steps, KEY).select(KEY, (F.col("n") + 1 - F.col("rn")).cast("int").alias("step"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("channel"), present(F.col(c)).alias("x")) for c in CHANNELS])))
    spans = candidates.select(KEY, F.inline("scaler")).select(
        KEY, "channel", F.when(F.col("hi") == F.col("lo"), 1.0).otherwise(F.col("hi") - F.col("lo")).alias("span"))
    cell = [KEY, "step", "channel"]
    pairs = (actual.join(next_forecasts(before, candidates, "candidate"), cell)
             .join(next_forecasts(before, models, "incumbent"), cell, "left").join(spans, [KEY, "channel"]))
    # Without the model in use at a step, the step counts only if that model predicts none.
    shared = F.col("incumbent_steps").isNotNull() | F.col("rival").isNull()
    rival = pairs.groupBy(KEY).agg(F.max("incumbent_steps").alias("rival"))
    error = lambda c: F.avg(F.pow((present(F.col(c)) - F.col("x")) / F.col("span"), 2)).alias(f"{c}_error")
    return pairs.join(rival, KEY).where(shared).groupBy(KEY).agg(error("candidate"), error("incumbent"))


def promote_models(readings: DataFrame, models: DataFrame, models_path: str, work_path: str,
                   as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = TRAIN_LOOKBACK,
                   config: patch_linear.Config | None = None) -> DataFrame:
    """Train a candidate per machine and append the better ones to the registry at ``models_path``.

    One row per machine: ``promoted`` if there was no usable model or the candidate's error is
    lower, else ``kept``; ``skipped`` if the readings don't suffice for training; ``failed`` if
    fitting failed. A promoted model is newer than every version its machine had.
    """
    cfg = config or patch_linear.Config()
    spark = readings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_path}/{name}")

    recent = recent_rows(readings, as_of, lookback)
    held = stored(newest_rows(recent, cfg.prediction_length), "held")
    first = held.groupBy(KEY).agg(F.min(F.struct(TIME, SEQ)).alias("_first"))
    before = recent.join(first, KEY).where(F.struct(TIME, SEQ) < F.col("_first")).drop("_first")
    outcomes, fits, _ = fit_all(before, as_of, lookback, cfg, work_path=f"{work_path}/fit")

    newest = models.groupBy(KEY).agg(F.max("version").alias("_newest"))
    now = F.timestamp_seconds(F.lit(int(time.time())))
    rows = model_rows(fits, cfg, now).join(newest, KEY, "left").withColumn(
        "version", F.greatest("version", F.col("_newest") + F.expr("INTERVAL 1 SECOND")))
    candidates = stored(rows.select(*[c for c in models.columns if c in rows.columns]), "candidates")
    errors = contest(held, before, candidates, models)

    incumbent = newest_models(models).where(usable_reason().isNull()).select(KEY, F.col("version").alias("incumbent_version"))
    skipped = F.coalesce(F.col("skip_reason").isNotNull(), F.lit(True)) | F.col("rows").isNull()
    status = (F.when(skipped, "skipped").when(F.col("candidate_version").isNull(), "failed")
              .when(F.col("incumbent_version").isNull() | (F.col("candidate_error") < F.col("incumbent_error")), "promoted")
              .otherwise("kept"))
    result = stored(
        first.select(KEY).join(outcomes.select(KEY, "rows", "skip_reason"), KEY, "left")
        .join(candidates.select(KEY, F.col("version").alias("candidate_version")), KEY, "left")
        .join(incumbent, KEY, "left").join(errors, KEY, "left")
        .select(KEY, status.alias("status"), "incumbent_version", "candidate_error", "incumbent_error"), "result")
    promoted = result.where("status = 'promoted'").select(KEY)
    candidates.join(promoted, KEY, "left_semi").select(*candidates.columns).write.mode("append").parquet(models_path)
    return result
