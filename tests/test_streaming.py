"""Streams give the batch answer, including across a restart from the checkpoint."""

import random
from datetime import timedelta

import pytest

from builders import AS_OF, MODELS_DDL, model, readings, series_rows
from fleetcast.streaming import hourly, ingest, latest, state

ONCE = {"availableNow": True}


def _append(df, folder):
    """Add one arrival batch as new Parquet files in the source folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    msgs = [(i, "plant/telemetry", AS_OF - timedelta(minutes=200 - i), f'{{"workspace_id": "m", "current": {i}}}')
            for i in range(100)]
    schema = "seq bigint, topic string, ingest_ts timestamp, value string"
    df = spark.createDataFrame(msgs, schema)
    src = f"{scratch}/messages"
    _append(df.where("seq < 40"), src)
    run = lambda: ingest.start_ingest(spark.readStream.schema(df.schema).parquet(src), f"{scratch}/readings",
                                      f"{scratch}/quarantine", f"{scratch}/ck", trigger=ONCE)
    ingest.run_until_done(run())
    _append(df.where("seq >= 40"), src)
    ingest.run_until_done(run())
    stored = spark.read.parquet(f"{scratch}/readings")
    assert stored.count() == 100 and stored.select("seq").distinct().count() == 100


def test_hourly_stream_applies_the_late_rule(spark, scratch):
    rows = series_rows("m", 30, step=timedelta(minutes=7))
    late_ts = rows[-1][1] - timedelta(minutes=90)
    rows.append(("m", late_ts, 10_000, 99.0))                  # late: more than 60 minutes behind
    rows.append(("m", rows[-2][1] - timedelta(minutes=30), 10_001, 55.0))   # within the delay
    df = readings(spark, rows)
    src = f"{scratch}/readings"
    _append(df.where("seq < 20"), src)
    _append(df.where("seq >= 20"), src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = hourly.start_hourly_means(stream, f"{scratch}/state", f"{scratch}/ck", trigger=ONCE)
    ingest.run_until_done([q])
    got = hourly.hourly_result(spark, f"{scratch}/state").agg({"num_points_used": "sum"}).first()[0]
    assert got == 31
    assert state.path_exists(spark, f"{scratch}/state/closed")


def test_watermarked_hourly_stream_matches_batch_without_late_rows(spark, scratch):
    from fleetcast.operators.points import hourly_means

    rows = series_rows("m", 40, step=timedelta(minutes=5)) + series_rows("n", 20, start_seq=500,
                                                                           step=timedelta(minutes=9))
    df = readings(spark, rows)
    src = f"{scratch}/readings"
    _append(df, src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    q = hourly.start_hourly_means_watermarked(stream, f"{scratch}/out", f"{scratch}/ck", trigger=ONCE)
    ingest.run_until_done([q])
    got = spark.read.parquet(f"{scratch}/out")
    want = hourly_means(df, AS_OF)
    # Append mode withholds the hours the final watermark has not passed yet.
    joined = want.join(got.select("workspace_id", "hour", "num_points_used"), ["workspace_id", "hour", "num_points_used"])
    assert got.count() == joined.count() and 0 < got.count() <= want.count()


def test_a_running_forecaster_uses_a_later_model_with_a_longer_context(spark, scratch):
    from fleetcast.operators.forecast import forecast_fleet
    from fleetcast.streaming.forecast import last_forecasts, start_forecast_stream

    df = readings(spark, series_rows("m", 42, value=lambda i: i / 42))
    registry, src = f"{scratch}/models", f"{scratch}/readings"

    def feed(rows):
        _append(rows, src)
        stream = spark.readStream.schema(df.schema).parquet(src)
        ingest.run_until_done([start_forecast_stream(stream, registry, f"{scratch}/out", f"{scratch}/state",
                                                     f"{scratch}/ck", trigger=ONCE)])
        return last_forecasts(spark, f"{scratch}/out")

    for days, length, part in ((2, 5, "seq < 41"), (1, 20, "seq >= 41")):
        version = AS_OF - timedelta(days=days)
        _append(spark.createDataFrame([model("m", version, C=length, H=3)], MODELS_DDL), registry)
        got = feed(df.where(part))
    want = forecast_fleet(df, spark.read.parquet(registry), AS_OF)
    cells = lambda rows: sorted((r["step"], r["channel"], round(r["yhat"], 9)) for r in rows.collect())
    assert cells(got) == cells(want) and len(cells(got)) == 18


@pytest.mark.parametrize("triggers", [1, 2, 10])
def test_forecasts_do_not_depend_on_the_triggers(spark, scratch, triggers):
    from fleetcast.operators.forecast import forecast_fleet
    from fleetcast.streaming.forecast import last_forecasts, start_forecast_stream

    # "steady" can be forecast; "restarted" could be until three readings came hours later.
    early = series_rows("restarted", 30, end=AS_OF - timedelta(hours=5), start_seq=1000)
    rows = early + series_rows("steady", 30, value=lambda i: i % 7) + series_rows("restarted", 3, start_seq=2000)
    df, src = readings(spark, rows), f"{scratch}/readings"
    for k in range(triggers):
        _append(readings(spark, rows[k * len(rows) // triggers:(k + 1) * len(rows) // triggers]), src)
    models = spark.createDataFrame([model(m, AS_OF - timedelta(days=1), C=20, H=3) for m in ("steady", "restarted")], MODELS_DDL)
    _append(models, f"{scratch}/models")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    ingest.run_until_done([start_forecast_stream(stream, f"{scratch}/models", f"{scratch}/out", f"{scratch}/recent",
                                                 f"{scratch}/ck", trigger=ONCE)])
    cells = lambda rows: sorted((r["workspace_id"], r["step"], r["channel"], round(r["yhat"], 9)) for r in rows.collect())
    got = cells(last_forecasts(spark, f"{scratch}/out"))
    assert got == cells(forecast_fleet(df, models, AS_OF)) and {r[0] for r in got} == {"steady"}


def test_trimming_handles_each_row_a_few_times_however_many_are_kept(monkeypatch):
    import pandas as pd

    from fleetcast.streaming import forecast

    handled, within = [], forecast.within_lookback
    monkeypatch.setattr(forecast, "within_lookback", lambda rows, lookback: handled.append(len(rows)) or within(rows, lookback))
    monkeypatch.setattr(forecast, "TRIM_ROWS", 10)
    start = pd.Timestamp("2026-11-01", tz="UTC")
    # Made up for the test: one machine ends early and loses nothing, the other keeps its last hour.
    rows = pd.DataFrame({"workspace_id": ["a", "b"] * 2000, "seq": range(4000),
                         "ts": [start + pd.Timedelta(seconds=i if i % 2 else i / 100) for i in range(4000)]})
    out = pd.concat(forecast.trim(timedelta(minutes=60))(rows[i:i + 10] for i in range(0, 4000, 10)))
    assert sorted(out["seq"]) == sorted(within(rows, timedelta(minutes=60))["seq"]) and len(out) < 4000
    assert sum(handled) < 6 * len(rows)
    assert not list(forecast.trim(timedelta(minutes=60))(iter([])))
