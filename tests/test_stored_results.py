"""Stored results follow their input: a second run never hides new data."""

from datetime import datetime, timedelta

import pytest

from fleetcast.operators import forecast, patch_linear
from fleetcast.plans import catalog
from fleetcast.sources import store
from fleetcast.sources.tables import read_table

AS_OF = datetime(2026, 12, 1)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_a_grown_batch_replaces_the_stored_one(spark, tables, scratch):
    readings = read_table(spark, tables, "readings")
    small = readings.where("seq % 3 = 0")
    path = f"{scratch}/store"
    assert store.write_readings(small, path, "day").count() == small.count()
    assert store.write_readings(small, path, "day").count() == small.count()
    assert store.write_readings(readings, path, "day").count() == readings.count()
    assert store.write_readings(readings.limit(0), path, "day").count() == 0


def test_a_cycle_follows_its_lookback_and_may_be_empty(spark, tables, scratch):
    path = f"{scratch}/forecasts"
    fresh = lambda lookback: {r[0] for r in catalog.forecast_fleet(
        spark, tables, AS_OF, lookback, f"{scratch}/{lookback.seconds}").select("workspace_id").distinct().collect()}
    run = lambda lookback: {r[0] for r in catalog.forecast_fleet(
        spark, tables, AS_OF, lookback, path).select("workspace_id").distinct().collect()}
    for lookback in (timedelta(minutes=60), timedelta(minutes=3), timedelta(minutes=60)):
        assert run(lookback) == fresh(lookback)
    assert catalog.forecast_fleet(spark, tables, datetime(2020, 1, 1), forecasts_path=path).count() == 0


def test_training_twice_into_one_registry_returns_one_row_per_machine(spark, tables, scratch):
    cfg = patch_linear.Config(max_epochs=1) if hasattr(patch_linear.Config, "max_epochs") else patch_linear.Config()
    for _ in range(2):
        rows = catalog.train_per_workspace(spark, tables, config=cfg, models_path=f"{scratch}/models")
        ids = [r[0] for r in rows.select("workspace_id").collect()]
        assert ids and len(ids) == len(set(ids))
