"""Regime changes and repaired machine ids against direct computations."""

import random

import numpy as np
import pytest

from builders import AS_OF, MODELS_DDL, model, readings, series_rows
from fleetcast.operators import regimes, repair
from fleetcast.plans import catalog
from fleetcast.schema import CHANNELS


def plain_regimes(x):
    """Every cut scored from its definition."""
    cost = lambda v: float(((v - v.mean()) ** 2).sum())
    if len(x) < 100 or x.min() == x.max():
        return [x]
    totals = [cost(x[:k]) + cost(x[k:]) for k in range(50, len(x) - 49)]
    if min(totals) > 0.7 * cost(x):
        return [x]
    k = 50 + next(i for i, t in enumerate(totals) if t <= min(totals) + 1e-9 * cost(x))
    return plain_regimes(x[:k]) + plain_regimes(x[k:])


@pytest.mark.parametrize("task_values", [500_000, 90])
def test_regimes_equal_a_direct_search_for_any_task_size(spark, task_values):
    rng = random.Random(8)
    levels = {"steps": [0, 0, 6, 6, 6, 2, 9, 9], "flat": [3] * 5, "noise": None, "few": [1]}
    rows, at = [], 0
    for machine, steps in levels.items():
        x = [round(rng.gauss(0, 1), 2) for _ in range(400)] if steps is None else [
            s + (0 if machine == "flat" else round(rng.uniform(-1, 1), 2)) for s in steps for _ in range(70 if machine != "few" else 20)]
        x[5:5] = [None, float("nan")]
        rows += series_rows(machine, len(x), start_seq=at, value=lambda i: (x[i],) * len(CHANNELS))
        at += len(x)
    want = {}
    for machine in levels:
        x = np.array([r[3][0] for r in rows if r[0] == machine and r[3][0] is not None and r[3][0] == r[3][0]])
        q1, q3 = np.percentile(x, [25, 75])
        x = x[(x >= q1 - 1.5 * (q3 - q1) - 1e-9) & (x <= q3 + 1.5 * (q3 - q1) + 1e-9)]
        want[machine] = [(len(p), round(float(p.mean()), 6)) for p in plain_regimes(x)]
    assert len(want["steps"]) > 3 and len(want["flat"]) == 1
    found = regimes.regime_changes(readings(spark, rows), task_values=task_values).orderBy("regime").collect()
    for machine in levels:
        for channel in ("current", "tempB"):
            mine = [r for r in found if (r["workspace_id"], r["channel"]) == (machine, channel)]
            assert [(r["values"], round(r["mean"], 6)) for r in mine] == want[machine]
            assert [r["regime"] for r in mine] == [*range(1, len(mine) + 1)]
            assert all(a["end_ts"] < b["start_ts"] for a, b in zip(mine, mine[1:]))
    assert regimes.regime_changes(readings(spark, rows).limit(0)).count() == 0


def test_ids_are_repaired_once_and_only_where_clear(spark):
    ids = ["press", " Press", "PRESS ", "Saw", "saw ", "SAW", " ", "", None, "pre ss", "lathe"]
    table = readings(spark, [(m, AS_OF, i, 1.0) for i, m in enumerate(ids)] + [(" Press", AS_OF, 1, 1.0)])
    models = spark.createDataFrame([model(m, AS_OF) for m in ("press", "press", "Saw", "SAW", " ")], MODELS_DDL)
    misspelt = repair.misspelt_ids(table, models)
    got = {tuple(r) for r in repair.count_misspelt(table, misspelt).collect()}
    assert got == {(" Press", "press", 1, 1), ("PRESS ", "press", 1, 1), ("saw ", None, 2, 1)}
    repaired = repair.repair_ids(table, misspelt)
    assert repaired.columns == table.columns
    want = ["press" if m in (" Press", "PRESS ") else m for m in ids] + ["press"]
    assert sorted(map(str, (r[0] for r in repaired.collect()))) == sorted(map(str, want))
    assert repair.misspelt_ids(repaired, models).where("registered_id IS NOT NULL").count() == 0


def test_repaired_readings_are_stored(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    found = catalog.repair_machine_ids(spark, tables, scratch)
    stored = spark.read.parquet(f"{scratch}/readings/*")
    assert stored.count() == spark.read.parquet(f"{tables}/readings.parquet").count()
    assert stored.join(found.where("registered_id IS NOT NULL"), "workspace_id").count() == 0


def test_machines_that_fit_a_task_are_never_numbered_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(regimes, "number_rows", None)
    rows = series_rows("press", 200, value=lambda i: (float(i % 7 + 50 * (i >= 80)),) * len(CHANNELS))
    found = regimes.regime_changes(readings(spark, rows)).where("channel = 'accY'").orderBy("regime").collect()
    assert [r["values"] for r in found] == [80, 120]
