"""Operators on small built inputs, checked against worked values or brute force."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import AS_OF, LOG_DDL, readings, series_rows
from fleetcast.operators import evaluate, prepare, series
from fleetcast.schema import CHANNELS


@pytest.mark.parametrize("n,expected", [(59, 0), (60, 1), (61, 2), (69, 10)])
def test_sequence_counts(spark, n, expected):
    df = readings(spark, series_rows("m", n))
    assert prepare.sliding_sequences(df, AS_OF).count() == expected


@pytest.mark.parametrize("m,train,val", [(1, 0, 1), (2, 1, 1), (10, 8, 2)])
def test_chronological_split(spark, m, train, val):
    df = readings(spark, series_rows("m", m + 59))
    roles = {r["role"]: r["count"] for r in prepare.chronological_split(df, AS_OF).groupBy("role").count().collect()}
    assert roles.get("train", 0) == train and roles.get("validation", 0) == val


def test_numbering_splits_a_busy_machine(spark):
    rows = series_rows("hot", 3000) + series_rows("cold", 7, start_seq=10_000)
    random.Random(3).shuffle(rows)
    rows = rows + rows[:50]          # exact copies count once
    df = readings(spark, rows)
    got = series.number_rows(series.series(df, AS_OF), partitions=16).select("workspace_id", "seq", "pos").collect()
    expect = {}
    for ws in ("hot", "cold"):
        ordered = sorted({(r[1], r[2]) for r in rows if r[0] == ws})
        expect.update({(ws, seq): i + 1 for i, (_, seq) in enumerate(ordered)})
    assert {(r[0], r[1]): r[2] for r in got} == expect


def test_sequences_cross_chunk_boundaries(spark):
    n = 150
    df = readings(spark, series_rows("m", n, value=lambda i: (i, i * 2, 0.5, i % 7, -i, 3.0)))
    seqs = prepare.sliding_sequences(df, AS_OF, chunk_rows=64).orderBy("seq_no").collect()
    assert [r["seq_no"] for r in seqs] == list(range(n - 59))
    lo, hi = [0, 0, 0.5, 0, -(n - 1), 3.0], [n - 1, 2 * (n - 1), 0.5, 6, 0, 3.0]

    def scaled(i):
        raw = (i, i * 2, 0.5, i % 7, -i, 3.0)
        return [(raw[j] - lo[j]) / ((hi[j] - lo[j]) if hi[j] != lo[j] else 1.0) for j in range(6)]

    for r in seqs[::17]:
        s = r["seq_no"]
        assert np.allclose(np.array(r["context"]), np.array([scaled(i) for i in range(s, s + 50)]))
        assert np.allclose(np.array(r["target"]), np.array([scaled(i) for i in range(s + 50, s + 60)]))


def test_blocks_and_gap_aware_sequences(spark):
    first = series_rows("m", 70, end=AS_OF - timedelta(hours=5))
    second = series_rows("m", 65, start_seq=1000)
    df = readings(spark, first + second)
    blocks = prepare.continuous_blocks(df, AS_OF, chunk_rows=16).orderBy("block_no").collect()
    assert [(b["block_no"], b["rows"]) for b in blocks] == [(0, 70), (1, 65)]
    seqs = prepare.gap_aware_sequences(df, AS_OF, chunk_rows=64).collect()
    assert sorted((r["block_no"], r["seq_no"]) for r in seqs) == \
        [(0, s) for s in range(11)] + [(1, 70 + s) for s in range(6)]


def test_impute_mean(spark):
    df = readings(spark, [("m", AS_OF - timedelta(seconds=10 - i), i, v) for i, v in enumerate([1.0, float("nan"), 3.0])])
    got = [r["current"] for r in prepare.impute_mean(df, AS_OF).orderBy("seq").collect()]
    assert got == [1.0, 2.0, 3.0]


def test_adaptive_lookback(spark):
    rows = series_rows("m", 75, end=AS_OF - timedelta(seconds=6), step=timedelta(seconds=6))
    got = evaluate.adaptive_lookback(readings(spark, rows), AS_OF).collect()
    assert [(r["lookback_minutes"], r["rows"]) for r in got] == [(10, 75)]


def test_error_metrics(spark):
    pairs = spark.createDataFrame([("m", "current", 0.5, 0.4), ("m", "current", 0.5, 0.8)],
                                  "workspace_id string, channel string, predicted double, actual double")
    r = evaluate.error_metrics(pairs).first()
    assert r["mae"] == pytest.approx(0.2) and r["rmse"] == pytest.approx(0.223607, abs=1e-6)
    assert r["mape"] == pytest.approx(31.25)
    zero = spark.createDataFrame([("m", "current", 0.5, 0.0)], pairs.schema)
    metrics = evaluate.error_metrics(zero)
    assert metrics.first()["mape"] == pytest.approx(5e9)
    assert evaluate.validation_summary(metrics).first()["accuracy"] == 0.0


def _log(spark, values, ws="m"):
    rows = [(ws, AS_OF, None, s + 1, "current", v, None, None) for s, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_DDL)


def test_backtest_needs_sixty_rows(spark):
    df = readings(spark, series_rows("short", 59) + series_rows("ok", 60, start_seq=500))
    got = {r["workspace_id"] for r in evaluate.backtest_context_mean(df, AS_OF).collect()}
    assert got == {"ok"}


def test_channels_without_values_give_null_metrics(spark):
    df = readings(spark, series_rows("m", 60, value=lambda i: (float(i), None, 1.0, 2.0, 3.0, 4.0)))
    got = {r["channel"]: r["mae"] for r in evaluate.backtest_context_mean(df, AS_OF).collect()}
    assert got["accX"] is None and got["current"] is not None and set(got) == set(CHANNELS)
    assert not any(isinstance(v, float) and math.isnan(v) for v in got.values())


def test_numbering_keeps_a_busy_machine_spread_over_partitions(spark):
    # Made-up skew: one machine holds a third of the rows.
    rows = series_rows("hot", 1500) + [r for k in range(30) for r in series_rows(f"m{k}", 100, start_seq=10_000 + 200 * k)]
    df = readings(spark, rows)
    numbered = series.number_rows(series.series(df, AS_OF), partitions=12)
    hot = numbered.where(F.col("workspace_id") == "hot")
    assert hot.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r[0] for r in hot.select("pos").collect()) == list(range(1, 1501))


def test_copies_are_dropped_while_numbering(spark):
    df = readings(spark, series_rows("a", 200) + series_rows("b", 30, start_seq=1000))
    got = series.number_rows(df.unionByName(df), partitions=7, copies=True).select("workspace_id", "seq", "pos").collect()
    assert sorted((r.workspace_id, r.pos, r.seq) for r in got) == (
        [("a", i + 1, i) for i in range(200)] + [("b", i + 1, 1000 + i) for i in range(30)])
