"""Model registry: newest versions, usability, inventory and coverage.

The registry is a table with one row per saved model version:
``workspace_id, version, backend, config struct<context_length,
prediction_length>, scaler array<struct<channel, lo, hi>>, weights binary,
trained_rows``. A machine's newest model is the row with the greatest
``version``; ties go to the backend name that sorts first, then to the
smaller ``trained_rows``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.scaling import scaler_columns, scaler_complete
from fleetcast.operators.series import series, series_counts, valid_key
from fleetcast.schema import (CHANNELS, DEFAULT_AS_OF, KEY, SERVE_INTERVAL_SECONDS, SERVE_LOOKBACK,
                              SERVE_LOOKBACK_MINUTES, TRAIN_LOOKBACK, TRAINED_BACKEND)
from fleetcast.sources.tables import scan_lookback

MODEL_FIELDS = ("version", "backend", "config", "scaler", "weights", "trained_rows")


def newest_models(models: DataFrame, fields: tuple[str, ...] = MODEL_FIELDS) -> DataFrame:
    """One row per machine: ``fields`` and shape of its newest model, plus ``versions`` it has.

    Picked with ``min_by`` over an ordering struct, a plain aggregate that
    combines map-side, so no window holds all versions of a machine. Only the
    columns of ``fields`` are read; leave out ``weights`` where they are not used.
    """
    order = F.struct((-F.unix_micros("version")).alias("v"), F.col("backend").alias("b"),
                     F.col("trained_rows").alias("r"))
    row = F.struct(*[F.col(c) for c in dict.fromkeys((*fields, "config"))])
    best = models.groupBy(KEY).agg(F.min_by(row, order).alias("m"),
                                   F.count_distinct("version").alias("versions"))
    return best.select(KEY, *[F.col(f"m.{c}").alias(c) for c in fields], "versions",
                       F.col("m.config.context_length").alias("context_length"),
                       F.col("m.config.prediction_length").alias("prediction_length"))


def model_at_version(models: DataFrame) -> DataFrame:
    """One row per ``(machine, version)``, resolving same-version ties."""
    order = F.struct(F.col("backend").alias("b"), F.col("trained_rows").alias("r"))
    row = F.struct(*[F.col(c) for c in MODEL_FIELDS])
    best = models.groupBy(KEY, "version").agg(F.min_by(row, order).alias("m"))
    return best.select(KEY, *[F.col(f"m.{c}").alias(c) for c in MODEL_FIELDS])


def latest_model(models: DataFrame) -> DataFrame:
    """Newest version, backend and shape of every machine's model."""
    return newest_models(models, ("version", "backend")).select(KEY, "version", "backend", "context_length",
                                        "prediction_length", "versions")


def usable_reason():
    """First reason a model cannot serve, or null when it can."""
    return (F.when(~scaler_complete(F.col("scaler")), F.lit("scaler_incomplete"))
            .when((F.col("backend") == F.lit(TRAINED_BACKEND)) & F.col("weights").isNull(),
                  F.lit("missing_weights")))


def load_models(models: DataFrame) -> DataFrame:
    """Serving status of each machine's newest model; bad models only flag themselves."""
    newest = newest_models(models).withColumn("reason", usable_reason())
    return newest.select(KEY, "version", "backend",
                         F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("error"))
                         .alias("status"),
                         "reason")


#: What a context carries of its machine's model. Weights join each machine's finished context instead.
SERVING_COLUMNS = ("version", "backend", "context_length", "prediction_length",
                   *[f"{b}_{c}" for c in CHANNELS for b in ("lo", "hi")])


def serving_models(models: DataFrame, usable_only: bool = True) -> DataFrame:
    """``SERVING_COLUMNS`` of each machine's newest model, if it can serve or ``usable_only`` is off."""
    if usable_only:
        newest = newest_models(models).where(usable_reason().isNull())
    else:
        newest = newest_models(models, ("version", "backend", "scaler"))
    return newest.select("*", *scaler_columns("scaler")).select(KEY, *SERVING_COLUMNS)


def trained_weights(models: DataFrame) -> DataFrame:
    """Weights of each machine whose newest model is a trained one."""
    newest = newest_models(models, ("backend", "weights"))
    return newest.where(F.col("backend") == F.lit(TRAINED_BACKEND)).select(KEY, "weights")


def model_inventory(models: DataFrame) -> DataFrame:
    """Sorted list and count of machines with a model, plus the serving settings.

    The distinct ids are found by a distributed aggregate; only the final,
    already distinct list is gathered into the single result row.
    """
    ids = models.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    listed = ids.agg(F.sort_array(F.collect_list(KEY)).alias("workspaces"))
    return listed.select(
        "workspaces",
        F.size("workspaces").cast("bigint").alias("total"),
        F.lit(SERVE_INTERVAL_SECONDS).cast("int").alias("interval_seconds"),
        F.lit(SERVE_LOOKBACK_MINUTES).cast("int").alias("lookback_minutes"),
    )


def active_with_model(readings: DataFrame, models: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF,
                      lookback: timedelta = SERVE_LOOKBACK) -> DataFrame:
    """Machines with recent rows and a model, and whether they can forecast."""
    counts = series_counts(series(readings, as_of, lookback), "recent_rows")
    newest = newest_models(models, ()).select(KEY, "context_length")
    joined = counts.join(newest, KEY, "inner")
    return joined.select(KEY, "recent_rows", "context_length",
                         (F.col("recent_rows") >= F.col("context_length")).alias("ready"))


def missing_model(readings: DataFrame, models: DataFrame,
                  as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    """Machines that send readings but have no registered model."""
    rows = scan_lookback(readings, as_of, lookback).where(valid_key())
    counted = rows.groupBy(KEY).agg(F.count_distinct("seq").alias("rows"))
    known = models.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return (counted.join(known, KEY, "left_anti")
            .select(KEY, "rows", F.lit("no_model").alias("error")))
