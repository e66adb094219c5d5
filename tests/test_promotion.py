"""New models go into service only where they beat the model in use."""

import math
from datetime import timedelta

from builders import AS_OF, MODELS_DDL, model, readings, scaler, series_rows
from fleetcast.operators import registry
from fleetcast.operators.promote import promote_models


def test_only_better_candidates_are_promoted(spark, scratch):
    wave = lambda i: 5 + 4 * math.sin(i / 5)
    steady = lambda i: 3.0 if i % 2 else 3.2
    rows = [r for k, (m, n, value) in enumerate([("new", 200, wave), ("worse", 200, wave), ("exact", 200, lambda i: 5.0 if i > 150 else wave(i)),
                                                 ("broken", 200, wave), ("short", 70, wave), ("tiny", 4, wave)])
            for r in series_rows(m, n, start_seq=1000 * k, value=value)]
    old = AS_OF - timedelta(days=3)
    models = spark.createDataFrame([
        model("worse", old, "drift", sc=scaler(0, 900)), model("exact", old, "last_value", sc=scaler(0, 10), H=6, C=24),
        model("broken", old, "patch_linear"), model("short", old), model("elsewhere", old)], MODELS_DDL)
    path = f"{scratch}/models"
    models.write.parquet(path)
    found = {r["workspace_id"]: r for r in promote_models(readings(spark, rows), models, path, f"{scratch}/work").collect()}
    assert {m: r["status"] for m, r in found.items()} == {
        "new": "promoted", "worse": "promoted", "exact": "kept", "broken": "promoted", "short": "skipped", "tiny": "skipped"}
    # A constant series is forecast without error by its last value.
    assert found["exact"]["incumbent_error"] == 0 < found["exact"]["candidate_error"]
    assert found["worse"]["candidate_error"] < found["worse"]["incumbent_error"]
    assert found["new"]["incumbent_version"] is None and found["broken"]["incumbent_version"] is None
    assert found["short"]["candidate_error"] is None and found["short"]["incumbent_version"] is not None
    serving = {r["workspace_id"]: r for r in registry.load_models(spark.read.parquet(path)).collect()}
    assert {m for m, r in serving.items() if r["backend"] == "patch_linear"} == {"new", "worse", "broken"}
    assert all(r["status"] == "ok" for r in serving.values()) and spark.read.parquet(path).count() == 8
