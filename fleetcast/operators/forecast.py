"""Contexts and forecasts for every served machine in one plan.

A machine is served when it has a model and at least ``C`` series rows in
the serving lookback. Its context is the newest ``C`` rows scaled with the
model's scaler and clipped to [0, 1], one ``array<array<double>>`` row per
machine (oldest first). Forecasts are an ``H x 6`` matrix per machine:

* ``context_mean``, ``last_value`` and ``drift`` are array expressions
  evaluated in the JVM;
* ``patch_linear`` runs a vectorised pandas UDF, which gets data of only those machines.

All machines share one plan and one pass; a machine whose model cannot be
used produces no rows and never affects the others.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.scaling import clip_unit, minmax, unscale
from fleetcast.operators import patch_linear
from fleetcast.operators.registry import SERVING_COLUMNS, serving_models, trained_weights
from fleetcast.operators.series import newest_rows, recent_rows
from fleetcast.sources.store import read_part, write_part
from fleetcast.schema import (BASELINE_BACKENDS, CHANNELS, DEFAULT_AS_OF, KEY, SEQ, SERVE_LOOKBACK,
                              TIME, TRAINED_BACKEND)

MATRIX = T.ArrayType(T.ArrayType(T.DoubleType()))


def max_model_length(models: DataFrame, column: str = "context_length", extra: str | None = None) -> int:
    """Largest context (or context + horizon) in the registry, as a literal limit.

    A literal limit lets Spark cut each machine's rows to the top ``n``
    before shuffling. This is one scalar read from the small registry.
    """
    expr = F.col(f"config.{column}")
    if extra:
        expr = expr + F.col(f"config.{extra}")
    value = models.agg(F.max(expr)).first()[0]
    return int(value or 0)


def context_rows(series_df: DataFrame, model_rows: DataFrame, max_len: int,
                 length_col: str = "context_length") -> DataFrame:
    """Newest ``length_col`` rows of each machine joined to its model row.

    ``model_rows`` holds one row per machine with ``lo_*``/``hi_*`` bounds.
    Machines with fewer rows than their context give nothing. Returns the
    rows with ``rn`` (1 = newest) and the model columns.
    """
    top = newest_rows(series_df, max(max_len, 1)).join(model_rows, KEY)
    top = top.where(F.col("rn") <= F.col(length_col))
    full = top.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"), F.first(length_col).alias("_len"))
    full = full.where(F.col("_rows") >= F.col("_len")).select(KEY)
    return top.join(full, KEY, "left_semi")


def scaled_row(clip: bool = True) -> Column:
    """The six channels of a row scaled with its ``lo_*``/``hi_*`` bounds."""
    vals = []
    for c in CHANNELS:
        x = minmax(F.col(c), F.col(f"lo_{c}"), F.col(f"hi_{c}"))
        vals.append(clip_unit(x) if clip else x)
    return F.array(*vals)


def gather_context(rows: DataFrame) -> DataFrame:
    """One row per machine: its model columns, ``context`` (oldest first) and ``end_ts``."""
    item = F.struct(F.col(TIME).alias("t"), F.col(SEQ).alias("s"), scaled_row().alias("x"))
    grouped = rows.groupBy(KEY, *SERVING_COLUMNS).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(KEY, *SERVING_COLUMNS,
                          F.element_at("_items", -1)["t"].alias("end_ts"),
                          F.transform("_items", lambda r: r["x"]).alias("context"))


def latest_context(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   lookback: timedelta = SERVE_LOOKBACK, usable_only: bool = False) -> DataFrame:
    """Each served machine's newest context window with its model columns."""
    rows = context_rows(recent_rows(readings, as_of, lookback), serving_models(models, usable_only),
                        max_model_length(models))
    return gather_context(rows)


def _channel_values(context: Column, j: int) -> Column:
    """Non-missing values of channel ``j`` in a context, oldest first."""
    return F.filter(F.transform(context, lambda r: r[j]), lambda x: x.isNotNull() & ~F.isnan(x))


def channel_mean(context: Column, j: int) -> Column:
    """Mean of channel ``j`` over its non-missing context values; null without any."""
    values = _channel_values(context, j)
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values))


def baseline_matrix(context: Column, backend: Column, horizon: Column, length: Column) -> Column:
    """``H x 6`` forecast of a baseline backend from a context array.

    context_mean predicts the mean of the channel's non-missing values,
    last_value the newest of them, and drift extends the line from the
    oldest to the newest of them: ``last + s * (last - first) / (C - 1)``.
    """
    per_channel = []
    for j in range(len(CHANNELS)):
        vals = _channel_values(context, j)
        mean = channel_mean(context, j)
        first = F.get(vals, 0)
        last = F.get(vals, F.size(vals) - 1)
        slope = F.try_divide(last - first, (length - 1).cast("double"))
        per_channel.append((mean, last, slope))

    def step_values(s):
        cells = []
        for mean, last, slope in per_channel:
            cells.append(F.when(backend == "context_mean", mean)
                         .when(backend == "last_value", last)
                         .when(backend == "drift", last + s.cast("double") * slope))
        return F.array(*cells)

    return F.transform(F.sequence(F.lit(1), horizon), step_values)


@F.pandas_udf(MATRIX)
def patch_linear_matrix(context: pd.Series, weights: pd.Series, horizon: pd.Series) -> pd.Series:
    """``H x 6`` forecasts of ``patch_linear`` models, one Arrow batch at a time; null without a context."""
    out = []
    cache: dict[bytes, object] = {}
    for ctx, blob, h in zip(context, weights, horizon):
        if ctx is None:
            out.append(None)
            continue
        key = bytes(blob) if blob is not None else b""
        if key not in cache:
            cache[key] = patch_linear.decode(key if blob is not None else None)
        rows = np.array([[np.nan if v is None else v for v in r] for r in ctx], dtype=np.float64)
        pred = patch_linear.predict(cache[key], rows, int(h))
        out.append([[None if not np.isfinite(v) else float(v) for v in r] for r in pred])
    return pd.Series(out)


def baseline_forecast(ctx: DataFrame, backend: Column) -> DataFrame:
    """Add ``pred`` (``H x 6``), the forecast of a baseline ``backend``, to each context row."""
    return ctx.withColumn("pred", baseline_matrix(F.col("context"), backend, F.col("prediction_length"),
                                                  F.col("context_length")))


def forecast_matrix(ctx: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``pred`` (``H x 6``) from each machine's own backend to its context row.

    The contexts are built once for all backends. Weights join the finished contexts, one
    copy per trained machine, and the other machines send only nulls to Python.
    """
    trained = F.col("backend") == F.lit(TRAINED_BACKEND)
    known = ctx.where(F.col("backend").isin(*BASELINE_BACKENDS, TRAINED_BACKEND))
    both = (baseline_forecast(known, F.when(~trained, F.col("backend"))).withColumnRenamed("pred", "_baseline")
            .join(trained_weights(models), KEY, "left")
            .withColumn("_trained", patch_linear_matrix(F.when(trained, F.col("context")), F.col("weights"),
                                                        F.col("prediction_length"))))
    return both.withColumn("pred", F.when(trained, F.col("_trained")).otherwise(F.col("_baseline"))).drop(
        "_baseline", "_trained", "weights")


def explode_forecast(pred: DataFrame, issued_at: Column, *extra: Column) -> DataFrame:
    """One row per machine, step and channel with scaled and unscaled values, and ``extra`` columns."""
    steps = pred.select("*", F.posexplode("pred").alias("_s", "_row"))
    cells = steps.select(
        "*", F.posexplode(F.arrays_zip(
            F.array(*[F.lit(c) for c in CHANNELS]).alias("channel"),
            F.col("_row").alias("v"),
            F.array(*[F.col(f"lo_{c}") for c in CHANNELS]).alias("lo"),
            F.array(*[F.col(f"hi_{c}") for c in CHANNELS]).alias("hi"))).alias("_j", "_cell"))
    y = F.col("_cell.v")
    return cells.select(
        KEY, issued_at.alias("issued_at"), (F.col("_s") + 1).cast("int").alias("step"),
        F.col("_cell.channel").alias("channel"), y.alias("yhat_scaled"),
        unscale(y, F.col("_cell.lo"), F.col("_cell.hi")).alias("yhat"), *extra)


def forecast_baselines(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       lookback: timedelta = SERVE_LOOKBACK, backend: str = "context_mean") -> DataFrame:
    """Forecast every served machine with one baseline rule, scaled and unscaled."""
    if backend not in BASELINE_BACKENDS:
        raise ValueError(f"unknown baseline backend {backend!r}")
    ctx = latest_context(readings, models, as_of, lookback)
    pred = baseline_forecast(ctx, F.lit(backend))
    return explode_forecast(pred, F.lit(as_of).cast("timestamp"))


def forecast_fleet(readings: DataFrame, models: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   lookback: timedelta = SERVE_LOOKBACK) -> DataFrame:
    """One serving cycle: each machine's own newest usable model."""
    ctx = latest_context(readings, models, as_of, lookback, usable_only=True)
    pred = forecast_matrix(ctx, models)
    return explode_forecast(pred, F.lit(as_of).cast("timestamp"))


def store_forecasts(forecasts: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Store one serving cycle and return it as read back; running a cycle again replaces its result."""
    cycle = as_of.strftime("%Y%m%dT%H%M%S.%f")
    write_part(forecasts, path, cycle)
    return read_part(forecasts.sparkSession, path, cycle, forecasts.schema)
