"""Properties: results do not depend on input order or partitioning; scaling round-trips."""

import random
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import AS_OF, readings
from fleetcast.functions.scaling import minmax, unscale
from fleetcast.operators import prepare, series

SETTINGS = settings(max_examples=5, deadline=None)


def _rows(counts, seed):
    rng = random.Random(seed)
    rows, seq = [], 0
    for k, n in enumerate(counts):
        t = AS_OF - timedelta(days=2)
        for _ in range(n):
            t += timedelta(seconds=rng.choice([1, 2, 2, 3, 120]))
            value = tuple(None if rng.random() < 0.05 else round(rng.uniform(-5, 5), 3) for _ in range(6))
            rows.append((f"m{k}", t, seq, value))
            seq += 1
    return rows


@SETTINGS
@given(counts=st.lists(st.integers(min_value=0, max_value=160), min_size=1, max_size=4),
       seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_numbering_and_sequences_ignore_order_and_partitioning(spark, counts, seed, parts):
    rows = _rows(counts, seed)
    shuffled = rows[:]
    random.Random(seed + 1).shuffle(shuffled)
    a = readings(spark, rows)
    b = readings(spark, shuffled + shuffled[: len(shuffled) // 5]).repartition(parts)
    pos_a = series.number_rows(series.series(a, AS_OF), partitions=parts).select("seq", "pos").collect()
    pos_b = series.number_rows(series.series(b, AS_OF), partitions=3).select("seq", "pos").collect()
    assert sorted(map(tuple, pos_a)) == sorted(map(tuple, pos_b))
    expected = sum(max(0, n - 59) for n in counts)
    seq_a = prepare.sliding_sequences(a, AS_OF, chunk_rows=64).select("workspace_id", "seq_no")
    seq_b = prepare.sliding_sequences(b, AS_OF, chunk_rows=128).select("workspace_id", "seq_no")
    assert seq_a.count() == expected
    assert sorted(map(tuple, seq_a.collect())) == sorted(map(tuple, seq_b.collect()))


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=30),
       lo=st.floats(-1e3, 1e3), width=st.floats(0.0, 1e3))
def test_scale_round_trip(spark, values, lo, width):
    hi = lo + width
    df = spark.createDataFrame([(v,) for v in values], "v double")
    back = df.select(unscale(minmax(F.col("v"), F.lit(lo), F.lit(hi)), F.lit(lo), F.lit(hi)).alias("b")).collect()
    for v, r in zip(values, back):
        assert abs(r["b"] - v) <= 1e-6 * max(1.0, abs(v), abs(lo), abs(hi))
