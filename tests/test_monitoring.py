"""Monitoring cycles reach the reports; validation details agree with the fleet's errors."""

import random
from datetime import datetime

import pytest

from builders import readings
from fleetcast.plans import catalog

AS_OF = datetime(2026, 12, 1)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _rows(df, *columns):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*columns).collect()), key=repr)


def test_validation_details_hold_the_pairs_behind_the_errors(spark, tables):
    details = catalog.validation_details(spark, tables, AS_OF)
    errors = ["workspace_id", "channel", "mae", "rmse", "mape"]
    assert _rows(details, *errors) == _rows(catalog.validate_fleet(spark, tables, AS_OF), *errors) != []
    for r in details.collect():
        gaps = [abs(p - a) for p, a in zip(r["predictions"], r["actuals"]) if p is not None and a is not None and a == a]
        assert len(r["predictions"]) == len(r["actuals"])
        assert r["mae"] == pytest.approx(sum(gaps) / len(gaps))


def test_accuracy_drift_equals_a_direct_computation(spark, tables):
    import numpy as np
    import pandas as pd

    history = pd.read_parquet(f"{tables}/forecast_history.parquet")
    history = history.drop_duplicates(["workspace_id", "model_version", "issued_at", "step", "channel"])
    readings = pd.read_parquet(f"{tables}/readings.parquet").drop_duplicates("seq").sort_values(["ts", "seq"])
    series = dict(list(readings.groupby("workspace_id")))
    want = {}
    for (machine, version), issues in history.groupby(["workspace_id", "model_version"]):
        accuracies = []
        for issued, rows in issues.groupby("issued_at"):
            own = series.get(machine, readings[:0])
            later = own[own["ts"] > issued]
            if len(later) < rows["step"].max():
                continue
            x = np.array([later[c].iloc[s - 1] for c, s in zip(rows["channel"], rows["step"])], float)
            span = np.where(rows["hi"] == rows["lo"], 1.0, rows["hi"] - rows["lo"])
            actual = np.clip((x - rows["lo"]) / span, 0, 1)
            mape = (((actual - rows["yhat_scaled"]) / (actual + 1e-8)).abs() * 100).groupby(rows["channel"]).mean().mean()
            if np.isnan(mape):
                continue
            accuracies.append(max(0.0, 100 - mape))
            rolling = [np.mean(accuracies[max(0, i - 9):i + 1]) for i in range(len(accuracies))]
            worn = len(rolling) >= 10 and rolling[-1] < rolling[9] - 10
            want[machine, version.timestamp(), issued.timestamp()] = (accuracies[-1], rolling[-1], worn)
    keys = "workspace_id", "double(model_version)", "double(issued_at)"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in catalog.forecast_accuracy_drift(spark, tables).selectExpr(
        *keys, "accuracy", "rolling_accuracy", "needs_retraining").collect()}
    nearest = lambda found: {(k[0], round(k[1], 3), round(k[2], 3)): v for k, v in found.items()}
    got, want = nearest(got), nearest(want)
    assert got.keys() == want.keys() and len(got) > 100
    for key, (accuracy, rolling, worn) in want.items():
        assert got[key] == (pytest.approx(accuracy), pytest.approx(rolling), worn)
