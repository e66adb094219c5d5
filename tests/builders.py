"""Small hand-built inputs for unit tests (all values are made up for the tests)."""

from datetime import datetime, timedelta, timezone

from fleetcast.schema import CHANNELS, READINGS_DDL

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
MODELS_DDL = ("workspace_id string, version timestamp, backend string, "
              "config struct<context_length:int, prediction_length:int>, "
              "scaler array<struct<channel:string, lo:double, hi:double>>, weights binary, trained_rows bigint")
LOG_DDL = ("workspace_id string, issued_at timestamp, model_version timestamp, step int, channel string, "
           "yhat_scaled double, anomaly_score double, alert string")


def readings(spark, rows):
    """rows: (workspace_id, ts, seq, value-or-tuple) -> readings DataFrame."""
    out = []
    for ws, ts, seq, v in rows:
        vals = v if isinstance(v, tuple) else (v,) * len(CHANNELS)
        out.append((ws, "unknown", ts, seq, *[None if x is None else float(x) for x in vals]))
    return spark.createDataFrame(out, READINGS_DDL)


def series_rows(ws, n, end=AS_OF - timedelta(seconds=2), step=timedelta(seconds=2), start_seq=0, value=None):
    """n readings of one machine, ``step`` apart, the last at ``end``."""
    rows = []
    for i in range(n):
        ts = end - step * (n - 1 - i)
        v = value(i) if value else float(i)
        rows.append((ws, ts, start_seq + i, v))
    return rows


def scaler(lo=0.0, hi=1.0, channels=CHANNELS):
    return [(c, float(lo), float(hi)) for c in channels]


def model(ws, version, backend="context_mean", C=50, H=10, sc=None, weights=None, trained_rows=100):
    return (ws, version, backend, (C, H), sc if sc is not None else scaler(), weights, trained_rows)
