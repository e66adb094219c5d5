"""Error margins from the readings nearest in time, against a search through each machine's rows."""

import math
from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta

import pytest

from fleetcast.operators.intervals import forecast_intervals
from fleetcast.schema import CHANNELS
from fleetcast.sources.tables import read_table

SECOND = timedelta(seconds=1)


@pytest.mark.parametrize("store", ["odd", "sf0.01"])
def test_margins_equal_a_direct_search(spark, data_root, store):
    history = read_table(spark, f"{data_root}/{store}", "forecast_history")
    readings = read_table(spark, f"{data_root}/{store}", "readings")
    rows = defaultdict(list)
    for r in readings.where("workspace_id != ''").collect():
        rows[r["workspace_id"]].append((r["ts"], r["seq"], r))
    for series in rows.values():
        series.sort(key=lambda x: x[:2])

    def actual(machine, at, channel):
        series = rows.get(machine, [])
        near, i = [], bisect_left(series, at - SECOND, key=lambda x: x[0])
        while i < len(series) and series[i][0] <= at + SECOND:
            near.append((abs(series[i][0] - at), *series[i]))
            i += 1
        return min(near, key=lambda x: x[:3])[3][channel] if near else None

    cells = {(r["workspace_id"], r["issued_at"], r["step"], r["channel"]): r for r in history.collect()}
    latest = {}
    for machine, issued, *_ in cells:
        latest[machine] = max(issued, latest.get(machine, issued))
    value = lambda r: r["lo"] + r["yhat_scaled"] * ((r["hi"] - r["lo"]) or 1.0)
    errors = defaultdict(list)
    for (machine, issued, step, channel), r in cells.items():
        at = issued + 2 * step * SECOND
        if issued < latest[machine] and at <= latest[machine] - SECOND:
            x = actual(machine, at, channel)
            if x is not None and not math.isnan(x - value(r)):
                errors[machine, step, channel].append(abs(x - value(r)))
    found = forecast_intervals(history, readings).collect()
    assert len(found) == sum(issued == latest[m] for m, issued, *_ in cells) > 0
    assert {r["channel"] for r in found} == set(CHANNELS) and any(r["margin"] is not None for r in found)
    for r in found:
        own = sorted(errors[r["workspace_id"], r["step"], r["channel"]])
        place = -(-9 * (len(own) + 1) // 10)
        assert r["errors"] == len(own) and r["issued_at"] == latest[r["workspace_id"]]
        assert r["margin"] == (pytest.approx(own[place - 1]) if place <= len(own) else None)
        if r["margin"] is not None and not math.isnan(r["yhat"]):
            assert (r["lower"], r["upper"]) == pytest.approx((r["yhat"] - r["margin"], r["yhat"] + r["margin"]))
