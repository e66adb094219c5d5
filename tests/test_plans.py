"""Plan shapes: pushed filters, partial top-N, no Python in baseline paths, one JSON parse."""

from datetime import timedelta

from builders import AS_OF, MODELS_DDL, model, readings, series_rows
from fleetcast.operators import forecast, points, prepare, registry, series
from fleetcast.session import configure
from fleetcast.sources import store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/readings.parquet")
    plan = _plan(series.series(df, AS_OF).select("workspace_id"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan or "GreaterThanOrEqual(ts" in plan


def test_newest_rows_limits_before_the_shuffle(spark):
    df = readings(spark, series_rows("m", 100))
    plan = _plan(series.newest_rows(series.series(df, AS_OF), 60))
    assert "WindowGroupLimit" in plan


def test_baseline_forecasts_stay_in_the_jvm(spark):
    df = readings(spark, series_rows("m", 60, value=lambda i: (i,) * 6))
    models = spark.createDataFrame([model("m", AS_OF)], MODELS_DDL)
    out = forecast.forecast_baselines(df, models, AS_OF)
    plan = _plan(out)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert out.count() == 60


def _scans(df):
    """Columns read by each file scan of the optimized plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_weights_are_read_only_to_forecast(spark, data_root):
    models = spark.read.parquet(f"{data_root}/sf0.01/models.parquet")
    for job in (registry.latest_model(models), registry.serving_models(models, usable_only=False)):
        columns = _scans(job)
        assert columns and not any("weights" in c for c in columns)


def test_fleet_forecast_builds_contexts_once(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/readings.parquet")
    models = spark.read.parquet(f"{data_root}/sf0.01/models.parquet")
    scans = [columns for columns in _scans(forecast.forecast_fleet(rows, models, AS_OF)) if "accX" in columns]
    assert len(scans) == 1


def test_points_are_pivoted_with_one_group_per_reading(spark):
    rows = points.pivot_points(points.readings_to_points(readings(spark, [("m", AS_OF, 1, 2.0)])))
    assert "pivotfirst" not in _plan(rows)
    assert [r["current"] for r in rows.collect()] == [2.0]


def test_sequences_remove_copies_once(spark):
    plan = _plan(prepare.sliding_sequences(readings(spark, series_rows("m", 70)), AS_OF))
    assert str(AS_OF.date()) not in plan  # the range was cut out before, and only stored rows are read


def test_whole_rows_are_dealt_to_chunks_once_for_blocks(spark):
    plan = _plan(prepare.gap_aware_sequences(readings(spark, series_rows("m", 70)), AS_OF))
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(dealt) == 2  # the rows, and the times alone


def test_task_size_does_not_follow_the_size_of_the_tables(spark):
    configure(spark)
    for part, most in (("sql.files.maxPartitionBytes", "16m"), ("sql.adaptive.advisoryPartitionSizeInBytes", "8m")):
        assert spark.conf.get(f"spark.{part}") == most
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 1000


def test_copies_are_looked_for_after_the_shuffle_only(spark):
    # Keys of readings are nearly unique: a hash table of them before the shuffle grows with the files.
    df = readings(spark, series_rows("a", 5))
    for grouped in (series.series(df, AS_OF), store.compact(df)):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]
        assert plan.count("Exchange") == 1


def test_bounds_are_found_without_shuffling_readings(spark):
    rows = series_rows("a", 5) + [("a", AS_OF - timedelta(seconds=1), 90, float("nan"))]
    df = readings(spark, rows + rows[:3])
    bounds = prepare.fit_minmax(df, AS_OF)
    plan = _plan(bounds)
    assert plan.count("Exchange") == 1 and "seq" not in plan.split("Exchange")[0]
    assert {(r["lo"], r["hi"]) for r in bounds.collect()} == {(0.0, 4.0)}


def test_readings_stay_where_they_are_to_get_their_means(spark):
    # Large tables are not broadcast by their estimated size.
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = _plan(prepare.impute_mean(readings(spark, series_rows("a", 5)), AS_OF))
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
