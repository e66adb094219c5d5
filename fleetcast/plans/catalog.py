"""Named jobs over a store folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``readings.parquet``,
``models.parquet``, ...). Every job reads whole tables; parameters default
to the store's reporting instant and the serving and training lookbacks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import names
from fleetcast.functions.names import display_name as display_name_expr
from fleetcast.operators import (anomaly, condition, daily, drift, evaluate, forecast, intervals, monitor, patch_linear,
                                 points, prepare, promote, regimes, registry, repair, report, train)
from fleetcast.operators import series as series_ops
from fleetcast.sources import artifacts, messages, store
from fleetcast.streaming import forecast as stream_forecast
from fleetcast.streaming import hourly as stream_hourly
from fleetcast.streaming import ingest as stream_ingest
from fleetcast.streaming import latest as stream_latest
from fleetcast.streaming import state as stream_state
from fleetcast.schema import CHANNELS, DEFAULT_AS_OF, FORECAST_LOG_DDL, KEY, SERVE_LOOKBACK, TRAIN_LOOKBACK

READINGS_COLUMNS = [KEY, "sensor_type", "ts", "seq", *CHANNELS]
from fleetcast.session import configure, new_work_path, stable_work_path
from fleetcast.sources.tables import filter_series as filter_series_op
from fleetcast.sources.tables import read_table
from fleetcast.sources.tables import scan_lookback as scan_lookback_op


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, "readings")


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, "models")


# --- scans and series -------------------------------------------------------

def scan_lookback(spark, tables_dir, as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta = TRAIN_LOOKBACK) -> DataFrame:
    return scan_lookback_op(_readings(spark, tables_dir), as_of, lookback)


def filter_series(spark, tables_dir, workspace_ids=("hydro-press-a1",)) -> DataFrame:
    return filter_series_op(_readings(spark, tables_dir), workspace_ids)


def discover_workspaces(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return series_ops.discover_workspaces(_readings(spark, tables_dir), as_of, lookback)


def order_series(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return series_ops.order_series(_readings(spark, tables_dir), as_of, lookback)


def min_history_gate(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return series_ops.min_history_gate(_readings(spark, tables_dir), as_of, lookback)


def display_name(spark, tables_dir):
    r = _readings(spark, tables_dir).select(KEY).where(series_ops.valid_key()).distinct()
    return r.select(KEY, display_name_expr(F.col(KEY)).alias("display_name"))


# --- preparation --------------------------------------------------------------

def impute_mean(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return prepare.impute_mean(_readings(spark, tables_dir), as_of, lookback)


def fit_minmax(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return prepare.fit_minmax(_readings(spark, tables_dir), as_of, lookback)


def scale_readings(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return prepare.scale_readings(_readings(spark, tables_dir), _models(spark, tables_dir), as_of, lookback)


def sliding_sequences(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return prepare.sliding_sequences(_readings(spark, tables_dir), as_of, lookback)


def chronological_split(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return prepare.chronological_split(_readings(spark, tables_dir), as_of, lookback)


def continuous_blocks(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK,
                      max_gap: timedelta = timedelta(seconds=60)):
    return prepare.continuous_blocks(_readings(spark, tables_dir), as_of, lookback, max_gap)


def gap_aware_sequences(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK,
                        max_gap: timedelta = timedelta(seconds=60)):
    return prepare.gap_aware_sequences(_readings(spark, tables_dir), as_of, lookback, max_gap)


# --- registry -------------------------------------------------------------------

def latest_model(spark, tables_dir):
    return registry.latest_model(_models(spark, tables_dir))


def load_models(spark, tables_dir):
    return registry.load_models(_models(spark, tables_dir))


def model_inventory(spark, tables_dir):
    return registry.model_inventory(_models(spark, tables_dir))


def active_with_model(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=SERVE_LOOKBACK):
    return registry.active_with_model(_readings(spark, tables_dir), _models(spark, tables_dir), as_of, lookback)


def missing_model(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return registry.missing_model(_readings(spark, tables_dir), _models(spark, tables_dir), as_of, lookback)


# --- forecasting ----------------------------------------------------------------

def latest_context(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=SERVE_LOOKBACK):
    ctx = forecast.latest_context(_readings(spark, tables_dir), _models(spark, tables_dir), as_of, lookback)
    return ctx.select(KEY, "end_ts", "context")


def forecast_baselines(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=SERVE_LOOKBACK,
                       backend: str = "context_mean"):
    return forecast.forecast_baselines(_readings(spark, tables_dir), _models(spark, tables_dir),
                                       as_of, lookback, backend)


# --- backtests ------------------------------------------------------------------

def holdout_split(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return evaluate.holdout_split(_readings(spark, tables_dir), as_of, lookback)


def backtest_context_mean(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return evaluate.backtest_context_mean(_readings(spark, tables_dir), as_of, lookback)


def align_forecast_actual(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return evaluate.backtest_pairs(_readings(spark, tables_dir), as_of, lookback)


def validation_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return evaluate.validation_summary(backtest_context_mean(spark, tables_dir, as_of, lookback))


def mape_grades(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return evaluate.mape_grades(backtest_context_mean(spark, tables_dir, as_of, lookback))


def adaptive_lookback(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return evaluate.adaptive_lookback(_readings(spark, tables_dir), as_of)


def validate_fleet(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return evaluate.validate_fleet(_readings(spark, tables_dir), _models(spark, tables_dir), as_of)


def fleet_validation_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return evaluate.fleet_validation_report(_readings(spark, tables_dir), _models(spark, tables_dir), as_of)


def validation_details(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return evaluate.validation_details(_readings(spark, tables_dir), _models(spark, tables_dir), as_of)


def forecast_accuracy_drift(spark, tables_dir, window: int = 10, drop: float = 10.0):
    return drift.forecast_accuracy_drift(read_table(configure(spark), tables_dir, "forecast_history"),
                                         _readings(spark, tables_dir), window, drop)


# --- forecast log reports ---------------------------------------------------------

def _log(spark, tables_dir):
    return read_table(configure(spark), tables_dir, "forecast_log")


def latest_forecast(spark, tables_dir):
    return report.latest_forecast(_log(spark, tables_dir))


def forecast_by_channel(spark, tables_dir):
    return report.forecast_by_channel(_log(spark, tables_dir))


def forecast_trend(spark, tables_dir):
    return report.forecast_trend(_log(spark, tables_dir))


def workspace_status(spark, tables_dir):
    return report.workspace_status(_log(spark, tables_dir))


def anomaly_score_summary(spark, tables_dir):
    return report.anomaly_score_summary(_log(spark, tables_dir))


def inverse_scale(spark, tables_dir):
    return report.inverse_scale(_log(spark, tables_dir), _models(spark, tables_dir)).select(
        KEY, "issued_at", "step", "channel", "yhat_scaled", "yhat")


def horizon_end_values(spark, tables_dir):
    return report.horizon_end_values(_log(spark, tables_dir), _models(spark, tables_dir))


def fleet_overview(spark, tables_dir):
    return report.fleet_overview(_models(spark, tables_dir), _log(spark, tables_dir))


# --- anomalies ----------------------------------------------------------------------

def detect_range_anomaly(spark, tables_dir, threshold: float = 0.3):
    return anomaly.detect_range_anomaly(_log(spark, tables_dir), threshold)


def anomaly_severity(spark, tables_dir):
    return anomaly.anomaly_severity(_log(spark, tables_dir), _readings(spark, tables_dir), _models(spark, tables_dir))


def log_anomalies(spark, tables_dir, threshold: float = 0.3, log_path: str | None = None):
    """Record the latest issues' anomalies in the anomaly log, in place of earlier ones, and return them."""
    log = _log(spark, tables_dir)
    records = anomaly.anomaly_records(log, _readings(spark, tables_dir), _models(spark, tables_dir), threshold)
    path = log_path or stable_work_path(spark, "anomaly-log", tables_dir)
    return anomaly.record_anomalies(records, report.latest_issue(log).select(KEY, "issued_at"), path)


def anomaly_retention(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 90, log_path: str | None = None):
    """Keep an anomaly log to its retention window and return the kept rows.

    Prunes the log that the monitoring jobs keep at ``log_path``. Without a path, the
    ``anomaly_log`` table is the input and its retained rows start a new stored log.
    """
    configure(spark)
    if log_path:
        return anomaly.prune_log(anomaly.read_log(spark, log_path), log_path, as_of, days)
    return anomaly.prune_log(read_table(spark, tables_dir, "anomaly_log"), new_work_path(spark, "anomaly-log"), as_of, days)


def anomaly_report(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 90):
    return anomaly.anomaly_report(read_table(configure(spark), tables_dir, "anomaly_log"), as_of, days)


# --- points and statistics ------------------------------------------------------------

def readings_to_points(spark, tables_dir):
    return points.readings_to_points(_readings(spark, tables_dir))


def pivot_points(spark, tables_dir):
    return points.pivot_points(points.readings_to_points(_readings(spark, tables_dir)))


def count_points(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=timedelta(minutes=60)):
    return points.count_points(_readings(spark, tables_dir), as_of, lookback)


def hourly_means(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return points.hourly_means(_readings(spark, tables_dir), as_of, lookback)


def recent_channel_means(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=timedelta(minutes=60)):
    return points.recent_channel_means(_readings(spark, tables_dir), as_of, lookback)


def write_readings(spark, tables_dir, path: str | None = None, batch_id: str = "readings"):
    """Store the readings table partitioned by UTC date and return the stored rows."""
    target = path or stable_work_path(spark, "readings-store", tables_dir)
    return store.write_readings(_readings(spark, tables_dir), target, batch_id)


def compact_readings(spark, tables_dir, path: str | None = None):
    """Store the readings with re-deliveries merged, partitioned by UTC date, and return them."""
    target = path or stable_work_path(spark, "compact-readings", tables_dir)
    return store.write_readings(store.compact(_readings(spark, tables_dir)), target, "compacted").select(*READINGS_COLUMNS)


# --- messages -------------------------------------------------------------------------

def _messages(spark, tables_dir):
    return read_table(configure(spark), tables_dir, "messages")


def quarantine_messages(spark, tables_dir):
    return messages.quarantine(_messages(spark, tables_dir))


def ingest_arrival_time(spark, tables_dir):
    return messages.decode_readings(_messages(spark, tables_dir), time_mode="arrival")


def late_arrivals(spark, tables_dir, delay_s: float = 60.0):
    return messages.late_arrivals(_messages(spark, tables_dir), delay_s)


# --- artifact store ---------------------------------------------------------------------

def _files(spark, tables_dir):
    return read_table(configure(spark), tables_dir, "model_files")


def parse_artifact_name(spark, tables_dir):
    return artifacts.parse_artifact_name(_files(spark, tables_dir))


def scan_model_artifacts(spark, tables_dir):
    return artifacts.scan_model_artifacts(_files(spark, tables_dir))


def pair_model_scaler(spark, tables_dir):
    return artifacts.pair_model_scaler(_files(spark, tables_dir))


def artifact_name(spark, tables_dir):
    m = _models(spark, tables_dir).select(KEY, "version").distinct()
    return m.select(KEY, "version", names.model_name(F.col(KEY), F.col("version")).alias("model_name"),
                    names.scaler_name(F.col(KEY), F.col("version")).alias("scaler_name"))


# --- training -----------------------------------------------------------------------------

def _fit(spark, tables_dir, as_of, lookback, config, work_path, discovered=None):
    cfg = config or patch_linear.Config()
    base = work_path or new_work_path(spark, "training")
    outcomes, fits, history = train.fit_all(_readings(spark, tables_dir), as_of, lookback, cfg,
                                            work_path=base, discovered=discovered)
    return cfg, base, outcomes, fits, history


def train_per_workspace(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK,
                        config=None, models_path: str | None = None, work_path: str | None = None):
    """Fit and save one patch_linear model per eligible machine; one summary row per machine."""
    cfg, base, _, fits, _ = _fit(spark, tables_dir, as_of, lookback, config, work_path)
    target = models_path or f"{base}/models"
    version = train.save_models(fits, cfg, target)
    saved = spark.read.parquet(target).where(F.col("version") == version).select(KEY, "version").distinct()
    return fits.join(saved, KEY, "left").select(
        KEY, "version", F.col("n_train").cast("bigint").alias("train_sequences"),
        (F.col("m") - F.col("n_train")).cast("bigint").alias("val_sequences"),
        F.col("best_val").alias("best_val_loss"))


def training_history(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK, config=None,
                     work_path: str | None = None):
    """Per machine and epoch: train loss, validation loss and best validation loss so far."""
    _, _, _, _, history = _fit(spark, tables_dir, as_of, lookback, config, work_path)
    return history.select(KEY, F.col("epoch").cast("int"), "train_loss", "val_loss", "best_val_loss")


def retrain_all(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK, config=None,
                models_path: str | None = None, work_path: str | None = None):
    """Monthly retraining: outcome per discovered machine, models saved, outcome table written."""
    cfg = config or patch_linear.Config()
    base = work_path or new_work_path(spark, "retrain")
    span = cfg.context_length + cfg.prediction_length
    discovered = train.discover(_readings(spark, tables_dir), as_of, lookback, span, f"{base}/discovered")
    if discovered[1].limit(1).count() == 0:
        return spark.createDataFrame([], train.OUTCOME_DDL)
    cfg, base, outcomes, fits, _ = _fit(spark, tables_dir, as_of, lookback, cfg, f"{base}/fit", discovered)
    train.save_models(fits, cfg, models_path or f"{base}/models")
    result = train.outcomes_report(outcomes, fits)
    result.write.mode("errorifexists").parquet(f"{base}/outcome_table")
    return spark.read.parquet(f"{base}/outcome_table")


def training_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK, config=None):
    """Counts of retraining outcomes by status."""
    return train.summarize(retrain_all(spark, tables_dir, as_of, lookback, config))


def promote_models(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK, config=None,
                   models_path: str | None = None, work_path: str | None = None):
    """Retrain every machine and put the new model into service only where it forecasts better.

    Winners join the registry at ``models_path``. Without one, a new registry is begun under the
    work folder with all models of the store.
    """
    readings, models = _readings(spark, tables_dir), _models(spark, tables_dir)
    base = work_path or new_work_path(spark, "promotion")
    if models_path is None:
        models_path = f"{base}/models"
        models.write.parquet(models_path)
    return promote.promote_models(readings, models, models_path, base, as_of, lookback, config)


# --- condition of machines and daily statistics ------------------------------------------------

def fault_incidents(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK, max_gap: timedelta = timedelta(seconds=60)):
    return condition.fault_incidents(_readings(spark, tables_dir), as_of, lookback, max_gap)


def forecast_intervals(spark, tables_dir, share: float = 0.9):
    return intervals.forecast_intervals(read_table(configure(spark), tables_dir, "forecast_history"), _readings(spark, tables_dir), share)


def sensor_drift(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK, recent: timedelta = timedelta(hours=168)):
    return condition.sensor_drift(_readings(spark, tables_dir), as_of, lookback, recent)


def regime_changes(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=TRAIN_LOOKBACK):
    return regimes.regime_changes(_readings(spark, tables_dir), as_of, lookback)


def repair_machine_ids(spark, tables_dir, path: str | None = None):
    """Store the readings under repaired machine ids, and return the misspelt ids with what became of them."""
    readings, base = _readings(spark, tables_dir), path or new_work_path(spark, "repaired-readings")
    store.write_part(repair.misspelt_ids(readings, _models(spark, tables_dir)), base, "misspelt")
    misspelt = store.read_part(spark, base, "misspelt", f"{KEY} string, registered_id string, candidates long")
    store.write_readings(repair.repair_ids(readings, misspelt), base, "readings")
    return repair.count_misspelt(readings, misspelt)


def daily_channel_stats(spark, tables_dir, path: str | None = None):
    """Add the store's readings to the daily statistics at ``path`` and return them."""
    return daily.add_readings(_readings(spark, tables_dir), path or new_work_path(configure(spark), "daily-statistics"))


# --- serving cycle and streams --------------------------------------------------------------

def forecast_fleet(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=SERVE_LOOKBACK,
                   forecasts_path: str | None = None):
    """One serving cycle: forecast all served machines, store the cycle, return it as stored."""
    out = forecast.forecast_fleet(_readings(spark, tables_dir), _models(spark, tables_dir), as_of, lookback)
    path = forecasts_path or stable_work_path(spark, "forecasts", tables_dir)
    return forecast.store_forecasts(out, path, as_of)


def monitor_fleet(spark, tables_dir, as_of=DEFAULT_AS_OF, lookback=SERVE_LOOKBACK,
                  log_path: str | None = None, anomaly_path: str | None = None):
    """One monitoring cycle: store scored forecasts and flagged channels, and return the forecasts.

    The forecasts join the log at ``log_path``, which ``monitored_log`` reads for the reports;
    running a cycle again replaces its forecasts. Flagged channels join the anomaly log likewise.
    """
    readings, models = _readings(spark, tables_dir), _models(spark, tables_dir)
    log = log_path or stable_work_path(spark, "monitored-forecasts", tables_dir)
    cycle = as_of.strftime("%Y%m%dT%H%M%S.%f")
    store.write_part(monitor.monitor_cycle(readings, models, as_of, lookback), log, cycle)
    stored = store.read_part(spark, log, cycle, FORECAST_LOG_DDL)
    anomalies = anomaly_path or stable_work_path(spark, "monitored-anomalies", tables_dir)
    # Machines of an earlier run of this cycle count too, even if they get no forecast now.
    before = anomaly.read_log(spark, anomalies).where(F.col("detected_at") == F.lit(as_of))
    issues = stored.select(KEY, "issued_at").union(before.select(KEY, "detected_at"))
    anomaly.record_anomalies(anomaly.anomaly_records(stored, readings, models), issues, anomalies)
    return stored


def monitored_log(spark, log_path: str):
    """The forecast log kept by ``monitor_fleet``, as input for every forecast and anomaly report."""
    return store.read_parts(configure(spark), log_path, FORECAST_LOG_DDL)


AVAILABLE_NOW = {"availableNow": True}


def ingest_messages(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW):
    """Stream the message table through validation into a date-partitioned readings table."""
    base = run_path or new_work_path(configure(spark), "ingest")
    stream = stream_state.stream_table(spark, tables_dir, "messages")
    queries = stream_ingest.start_ingest(stream, f"{base}/readings", f"{base}/quarantine", f"{base}/checkpoints",
                                         trigger=trigger)
    stream_ingest.run_until_done(queries)
    return spark.read.parquet(f"{base}/readings").select(*[c for c in READINGS_COLUMNS])


def ingest_progress(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW):
    """Progress of the ingest stream: stored messages and the newest one."""
    base = run_path or new_work_path(configure(spark), "ingest-progress")
    stream = stream_state.stream_table(spark, tables_dir, "messages")
    q = stream_ingest.start_progress(stream, f"{base}/progress", f"{base}/checkpoints", trigger=trigger)
    stream_ingest.run_until_done([q])
    return stream_ingest.read_progress(spark, f"{base}/progress")


def _forecast_stream(spark, tables_dir, run_path, trigger):
    base = run_path or new_work_path(configure(spark), "forecast-stream")
    stream = stream_state.stream_table(spark, tables_dir, "readings")
    q = stream_forecast.start_forecast_stream(stream, f"{tables_dir.rstrip('/')}/models.parquet",
                                              f"{base}/forecasts", f"{base}/recent", f"{base}/checkpoint",
                                              trigger=trigger)
    stream_ingest.run_until_done([q])
    return stream_forecast.last_forecasts(spark, f"{base}/forecasts")


def stream_forecast_job(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW):
    """Streaming forecaster over the readings table; each machine's last forecast."""
    out = _forecast_stream(spark, tables_dir, run_path, trigger)
    return out.select(KEY, "issued_at", "step", "channel", "yhat_scaled", "yhat")


def refresh_models(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW):
    """Model version each machine's last streamed forecast used, beside the registry's newest."""
    out = _forecast_stream(spark, tables_dir, run_path, trigger)
    used = out.select(KEY, "model_version", "backend", "batch_id").distinct()
    newest = registry.latest_model(_models(spark, tables_dir)).select(KEY, F.col("version").alias("newest_version"))
    return used.join(newest, KEY, "left").withColumn(
        "up_to_date", F.col("model_version") == F.col("newest_version"))


def stream_latest_forecast(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW):
    """Each machine's newest forecast, kept while the forecast log streams in."""
    base = run_path or new_work_path(configure(spark), "latest-forecast")
    stream = stream_state.stream_table(spark, tables_dir, "forecast_log")
    q = stream_latest.start_latest_forecast(stream, f"{base}/checkpoint", trigger=trigger)
    stream_ingest.run_until_done([q])
    return stream_latest.read_latest(spark, f"{base}/checkpoint")


def stream_range_anomaly(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW,
                         threshold: float = 0.3):
    """Out-of-range flags kept up to date while the forecast log streams in."""
    base = run_path or new_work_path(configure(spark), "range-anomaly")
    stream = stream_state.stream_table(spark, tables_dir, "forecast_log")
    q = stream_latest.start_latest_forecast(stream, f"{base}/checkpoint", trigger=trigger)
    stream_ingest.run_until_done([q])
    return stream_latest.range_anomalies(spark, f"{base}/checkpoint", threshold)


def stream_hourly_means(spark, tables_dir, run_path: str | None = None, trigger=AVAILABLE_NOW,
                        delay: timedelta = timedelta(minutes=60)):
    """Hourly means maintained over the streamed readings, late rows dropped, open hours flushed."""
    base = run_path or new_work_path(configure(spark), "hourly-stream")
    stream = stream_state.stream_table(spark, tables_dir, "readings")
    q = stream_hourly.start_hourly_means(stream, f"{base}/state", f"{base}/checkpoint", delay, trigger=trigger)
    stream_ingest.run_until_done([q])
    return stream_hourly.hourly_result(spark, f"{base}/state", flush=True)
