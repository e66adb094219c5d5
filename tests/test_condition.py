"""Fault incidents, drifting sensors and daily statistics against direct computations."""

import random

import numpy as np
import pytest

from builders import readings
from fleetcast.operators import daily, prepare
from fleetcast.sources.tables import read_table


def test_daily_statistics_do_not_depend_on_the_runs(spark, data_root, scratch):
    table = read_table(spark, f"{data_root}/sf0.001", "readings").where("ts < '2026-12-01'")
    rows = lambda df: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())
    once = daily.add_readings(table, f"{scratch}/once")
    for part in ("seq % 3 = 2", "seq % 3 != 1", "seq % 3 = 1"):  # The second run repeats the first one's readings.
        several = daily.add_readings(table.where(part), f"{scratch}/several")
    assert rows(several) == rows(once) != []
    assert daily.add_readings(table.limit(0), f"{scratch}/none").count() == 0
    bounds = {(r["workspace_id"], r["channel"]): (r["lo"], r["hi"]) for r in daily.period_statistics(once).collect()}
    for r in prepare.fit_minmax(table).collect():
        if r["lo"] is not None:
            assert bounds[r["workspace_id"], r["channel"]] == pytest.approx((r["lo"], r["hi"]))
