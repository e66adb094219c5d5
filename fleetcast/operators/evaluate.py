"""Backtests: hold out each machine's newest readings and score forecasts.

All machines are validated in one plan. Only the newest ``C + H`` rows of
each machine leave the map side (a partial top-N), so a busy machine costs
no more shuffle than a quiet one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.scaling import present
from fleetcast.operators.forecast import forecast_matrix, max_model_length, scaled_row
from fleetcast.operators.prepare import channel_stats, impute, scale_with_bounds
from fleetcast.operators.registry import SERVING_COLUMNS, serving_models
from fleetcast.operators.series import newest_rows, recent_rows, series
from fleetcast.schema import (CHANNELS, CONTEXT_LENGTH, DEFAULT_AS_OF, KEY, MAPE_EPSILON,
                              PREDICTION_LENGTH, SEQ, TIME, TRAIN_LOOKBACK, VALIDATION_MIN_ROWS,
                              VALIDATION_WINDOWS_MINUTES)


def holdout_split(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta = TRAIN_LOOKBACK, context_length: int = CONTEXT_LENGTH,
                  prediction_length: int = PREDICTION_LENGTH) -> DataFrame:
    """The newest ``H`` rows are actuals (step 1 oldest) and the ``C`` before them context."""
    span = context_length + prediction_length
    counts = series(readings, as_of, lookback).groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.where(F.col("_rows") >= span)
    top = newest_rows(recent_rows(readings, as_of, lookback), span).join(counts, KEY, "left_semi")
    actual = F.col("rn") <= prediction_length
    return top.select(
        KEY, SEQ, TIME,
        F.when(actual, F.lit("actual")).otherwise(F.lit("context")).alias("role"),
        F.when(actual, F.lit(prediction_length + 1) - F.col("rn"))
        .otherwise(F.lit(span + 1) - F.col("rn")).cast("int").alias("pos"))


def _long_cells(rows: DataFrame, prediction_length: int) -> DataFrame:
    """Scaled holdout rows as (id, rn, role, step, channel, x)."""
    cells = rows.select(KEY, "rn", F.inline(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("x")) for c in CHANNELS])))
    return cells.withColumn("is_actual", F.col("rn") <= prediction_length).withColumn(
        "step", (F.lit(prediction_length + 1) - F.col("rn")).cast("int"))


def backtest_pairs(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   lookback: timedelta = TRAIN_LOOKBACK, context_length: int = CONTEXT_LENGTH,
                   prediction_length: int = PREDICTION_LENGTH) -> DataFrame:
    """Context-mean backtest on the series-fitted scaler: predicted and actual per step and channel.

    Missing values are filled with the machine's channel mean, scaled by the
    series minimum and maximum; every step predicts the mean of the
    channel's ``C`` scaled context values.
    """
    span = context_length + prediction_length
    stats = channel_stats(series(readings, as_of, lookback)).where(F.col("rows") >= span)
    top = newest_rows(recent_rows(readings, as_of, lookback), span).join(stats, KEY)
    scaled = scale_with_bounds(impute(top))
    cells = _long_cells(scaled, prediction_length)
    per = Window.partitionBy(KEY, "channel")
    cells = cells.withColumn("predicted", F.avg(F.when(~F.col("is_actual"), F.col("x"))).over(per))
    return cells.where("is_actual").select(KEY, "step", "channel", "predicted",
                                           F.col("x").alias("actual"))


def error_columns() -> list[Column]:
    """Aggregates ``mae``, ``rmse`` and ``mape`` over the non-missing (predicted, actual) pairs."""
    p, a = present(F.col("predicted")), present(F.col("actual"))
    ok = p.isNotNull() & a.isNotNull()
    err = F.when(ok, p - a)
    ape = F.when(ok, F.abs((a - p) / (a + F.lit(MAPE_EPSILON))))
    return [F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
            (F.avg(ape) * F.lit(100.0)).alias("mape")]


def error_metrics(pairs: DataFrame, keys=(KEY, "channel")) -> DataFrame:
    """MAE, RMSE and MAPE per key."""
    return pairs.groupBy(*keys).agg(*error_columns())


def backtest_context_mean(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                          lookback: timedelta = TRAIN_LOOKBACK,
                          context_length: int = CONTEXT_LENGTH,
                          prediction_length: int = PREDICTION_LENGTH) -> DataFrame:
    """Per machine and channel: how well the context mean predicts the newest ``H`` rows."""
    return error_metrics(backtest_pairs(readings, as_of, lookback, context_length, prediction_length))


def accuracy_grade(accuracy: Column) -> Column:
    """Excellent at 95 or more, Good at 90 or more, else Fair, on the value rounded to 2 decimals."""
    r = F.round(accuracy, 2)
    return F.when(r >= 95, F.lit("Excellent")).when(r >= 90, F.lit("Good")).otherwise(F.lit("Fair"))


def mape_grade(mape: Column) -> Column:
    """Excellent below 5, Good below 10, else Fair, on the unrounded MAPE."""
    return F.when(mape < 5, F.lit("Excellent")).when(mape < 10, F.lit("Good")).otherwise(F.lit("Fair"))


def validation_summary(metrics: DataFrame, extra_keys=()) -> DataFrame:
    """Roll per-channel metrics up to unweighted means, accuracy and grade per machine."""
    has = F.col("mae").isNotNull() | F.col("rmse").isNotNull() | F.col("mape").isNotNull()
    agg = metrics.groupBy(KEY, *extra_keys).agg(
        F.avg("mae").alias("_mae"), F.avg("rmse").alias("_rmse"), F.avg("mape").alias("_mape"),
        F.count_if(has).alias("_n"))
    agg = agg.where(F.col("_n") > 0)
    accuracy = F.greatest(F.lit(0.0), F.lit(100.0) - F.col("_mape"))
    return agg.select(
        KEY, *extra_keys,
        F.round("_mae", 4).alias("mean_mae"), F.round("_rmse", 4).alias("mean_rmse"),
        F.round("_mape", 2).alias("mean_mape"), accuracy.alias("accuracy"),
        accuracy_grade(accuracy).alias("grade"))


def mape_grades(metrics: DataFrame) -> DataFrame:
    """Per machine and channel with a MAPE: upper-cased label and grade."""
    return metrics.where(F.col("mape").isNotNull()).select(
        KEY, "channel", F.upper("channel").alias("label"), "mape", mape_grade(F.col("mape")).alias("grade"))


def adaptive_lookback(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      windows_minutes=VALIDATION_WINDOWS_MINUTES,
                      min_rows: int = VALIDATION_MIN_ROWS) -> DataFrame:
    """Shortest recent window holding ``min_rows`` rows, from one scan of the widest window."""
    widest = max(windows_minutes)
    s = series(readings, as_of, timedelta(minutes=widest))
    counts = s.groupBy(KEY).agg(*[
        F.count_if(F.col(TIME) >= F.lit(as_of - timedelta(minutes=m))).alias(f"_n{m}")
        for m in windows_minutes])
    choice = None
    for m in windows_minutes:
        cond = F.col(f"_n{m}") >= min_rows
        choice = (F.when(cond, F.struct(F.lit(m).alias("m"), F.col(f"_n{m}").alias("n")))
                  if choice is None else choice.when(cond, F.struct(F.lit(m).alias("m"),
                                                                    F.col(f"_n{m}").alias("n"))))
    choice = choice.otherwise(F.struct(F.lit(None).cast("int").alias("m"),
                                       F.col(f"_n{widest}").alias("n")))
    return counts.select(KEY, choice.alias("_c")).select(
        KEY, F.col("_c.m").cast("int").alias("lookback_minutes"), F.col("_c.n").alias("rows"))


def validation_contexts(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                        windows_minutes=VALIDATION_WINDOWS_MINUTES,
                        min_rows: int = VALIDATION_MIN_ROWS) -> DataFrame:
    """Per validated machine: model columns, ``context`` (C rows) and ``actual`` (H rows), scaled and clipped."""
    widest = max(windows_minutes)
    chosen = adaptive_lookback(readings, as_of, windows_minutes, min_rows).where(
        F.col("lookback_minutes").isNotNull())
    model_rows = serving_models(models).join(chosen.withColumnRenamed("rows", "_rows"), KEY)
    length = F.col("context_length") + F.col("prediction_length")
    model_rows = model_rows.where(F.col("_rows") >= length)
    # The chosen window holds C + H rows, so the newest C + H of the widest window are all in it.
    limit = max_model_length(models, "context_length", "prediction_length")
    top = newest_rows(recent_rows(readings, as_of, timedelta(minutes=widest)), max(limit, 1))
    rows = top.join(model_rows, KEY).where(F.col("rn") <= length)
    item = F.struct(F.col("rn").alias("rn"), scaled_row().alias("x"))
    model_cols = [*SERVING_COLUMNS, "lookback_minutes"]
    grouped = rows.groupBy(KEY, *model_cols).agg(F.sort_array(F.collect_list(item), asc=False).alias("_items"))
    ordered = F.transform("_items", lambda r: r["x"])             # oldest first
    return grouped.select(
        KEY, *model_cols,
        F.slice(ordered, 1, F.col("context_length")).alias("context"),
        F.slice(ordered, F.col("context_length") + 1, F.col("prediction_length")).alias("actual"))


def validate_fleet_pairs(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Predicted and actual per machine, step and channel, from each machine's own backend."""
    ctx = validation_contexts(readings, models, as_of)
    pred = forecast_matrix(ctx, models)
    steps = pred.select(KEY, "version", "backend", "lookback_minutes",
                        F.posexplode(F.arrays_zip(F.col("pred").alias("p"), F.col("actual").alias("a")))
                        .alias("_s", "_pa"))
    cells = steps.select(KEY, "version", "backend", "lookback_minutes",
                         (F.col("_s") + 1).cast("int").alias("step"),
                         F.posexplode(F.arrays_zip(F.array(*[F.lit(c) for c in CHANNELS]).alias("channel"),
                                                   F.col("_pa.p").alias("p"), F.col("_pa.a").alias("a")))
                         .alias("_j", "_c"))
    return cells.select(KEY, "version", "backend", "lookback_minutes", "step",
                        F.col("_c.channel").alias("channel"), F.col("_c.p").alias("predicted"),
                        F.col("_c.a").alias("actual"))


def validate_fleet(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per machine and channel errors of its newest usable model on its newest rows."""
    return error_metrics(validate_fleet_pairs(readings, models, as_of))


def validation_details(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each model's predictions beside the actual values, per machine and channel, with errors.

    ``overall_accuracy`` is the machine's: 100 less the mean of its channels' percentage errors.
    """
    pairs = F.array_sort(F.collect_list(F.struct("step", "predicted", "actual")))
    per = validate_fleet_pairs(readings, models, as_of).groupBy(KEY, "channel", "backend").agg(
        pairs.alias("_pairs"), *error_columns())
    mape = F.avg("mape").over(Window.partitionBy(KEY))
    return per.select(KEY, "channel", "backend", F.col("_pairs.predicted").alias("predictions"),
                      F.col("_pairs.actual").alias("actuals"), "mae", "rmse", "mape",
                      F.when(mape.isNotNull(), F.greatest(F.lit(0.0), 100 - mape)).alias("overall_accuracy"))


def fleet_validation_report(readings: DataFrame, models: DataFrame,
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per machine: backend, version, window, mean errors, accuracy and grade."""
    pairs = validate_fleet_pairs(readings, models, as_of)
    metrics = error_metrics(pairs, (KEY, "backend", "version", "lookback_minutes", "channel"))
    summary = validation_summary(metrics, ("backend", "version", "lookback_minutes"))
    return summary.select(KEY, "backend", "version", F.col("lookback_minutes").cast("int"),
                          "mean_mae", "mean_rmse", "mean_mape", "accuracy", "grade")


__all__ = ["holdout_split", "backtest_pairs", "backtest_context_mean", "error_metrics",
           "validation_summary", "mape_grades", "adaptive_lookback", "validate_fleet",
           "fleet_validation_report"]
