"""Scalar rules: scaling, clipping, rounding, names, grades and statuses."""

import math

from pyspark.sql import functions as F
from fleetcast.functions.rounding import round_half_even
from fleetcast.functions.scaling import clip_unit, minmax
from fleetcast.operators.evaluate import accuracy_grade, mape_grade


def one(spark, expr, ddl, rows):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_minmax_and_clip(spark):
    got = one(spark, clip_unit(minmax(F.col("v"), F.lit(10.0), F.lit(20.0))), "v double", [(5.0,), (15.0,), (25.0,)])
    assert got == [0.0, 0.5, 1.0]
    # A constant channel divides by one.
    got = one(spark, minmax(F.col("v"), F.lit(7.0), F.lit(7.0)), "v double", [(7.0,), (7.5,)])
    assert got == [0.0, 0.5]


def test_clip_keeps_missing(spark):
    got = one(spark, clip_unit(F.col("v")), "v double", [(float("nan"),), (None,), (-0.5,), (1.5,)])
    assert math.isnan(got[0]) and got[1] is None and got[2:] == [0.0, 1.0]


def test_round_half_even_matches_float_rounding(spark):
    assert one(spark, round_half_even(F.col("v"), 3), "v double", [(0.5015,)]) == [0.501]


def test_grades(spark):
    acc = one(spark, accuracy_grade(F.col("v")), "v double", [(94.996,), (94.99,), (90.0,), (89.99,)])
    assert acc == ["Excellent", "Good", "Good", "Fair"]
    mape = one(spark, mape_grade(F.col("v")), "v double", [(4.99,), (5.0,), (10.0,)])
    assert mape == ["Excellent", "Good", "Fair"]
