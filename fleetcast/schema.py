"""Names, types and defaults shared by every fleetcast operator.

A machine ("workspace") reports six channels in a fixed order. Every series
is ordered by ``(ts, seq)``: ``ts`` is the reading time and ``seq`` the
arrival number that breaks ties.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

KEY = "workspace_id"
TIME = "ts"
SEQ = "seq"

# The six sensor channels, in the order every tensor and report uses.
CHANNELS = ("current", "accX", "accY", "accZ", "tempA", "tempB")

# Display precision of the last forecast value per channel (decimals).
DISPLAY_DECIMALS = {"current": 2, "accX": 4, "accY": 4, "accZ": 4, "tempA": 1, "tempB": 1}

# Backends whose forecasts are plain column expressions.
BASELINE_BACKENDS = ("context_mean", "last_value", "drift")
TRAINED_BACKEND = "patch_linear"

DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
TRAIN_LOOKBACK = timedelta(hours=720)
SERVE_LOOKBACK = timedelta(minutes=60)

CONTEXT_LENGTH = 50
PREDICTION_LENGTH = 10
MIN_TRAIN_ROWS = 60
MIN_FORECAST_ROWS = 50
FULL_CONTEXT_ROWS = 1800

# Serving settings reported by the status endpoint.
SERVE_INTERVAL_SECONDS = 10
SERVE_LOOKBACK_MINUTES = 60

# Candidate validation windows, shortest first, and the rows they must hold.
VALIDATION_WINDOWS_MINUTES = (3, 5, 10, 30)
VALIDATION_MIN_ROWS = 60

# MAPE adds this to the actual before dividing.
MAPE_EPSILON = 1e-8

READINGS_DDL = (
    "workspace_id string, sensor_type string, ts timestamp, seq bigint, "
    "current double, accX double, accY double, accZ double, tempA double, tempB double"
)
FORECAST_LOG_DDL = (
    "workspace_id string, issued_at timestamp, model_version timestamp, step int, channel string, "
    "yhat_scaled double, anomaly_score double, alert string"
)
FORECASTS_DDL = (
    "workspace_id string, issued_at timestamp, step int, channel string, "
    "yhat_scaled double, yhat double"
)
