"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import math

import duckdb
import pytest

from fleetcast.operators import sql as reference_sql
from fleetcast.plans import catalog

TABLES = ["readings", "messages", "models", "model_files", "forecast_log", "anomaly_log"]
# Rounded means can land on either side of a tie depending on summation order.
LOOSE = reference_sql.APPROXIMATE
# Jobs returning nested arrays are compared inside DuckDB rather than row by row in Python.
NESTED = {"sliding_sequences": ["context", "target"], "gap_aware_sequences": ["context", "target"]}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True


# Reference SQL for part of a job's rows; compared by its own test below.
PARTIAL = {"validate_fleet_baselines"}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_sql.available() if n not in PARTIAL])
def test_job_matches_reference_sql(spark, data_root, name, store, scratch):
    tables_dir = f"{data_root}/{store}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    result = getattr(catalog, name)(spark, tables_dir)
    if name in NESTED:
        _compare_in_duckdb(con, result, reference_sql.load(name), NESTED[name], scratch)
        return
    got = sorted((tuple(_norm(x) for x in r) for r in result.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.sql(reference_sql.load(name)).fetchall()), key=repr)
    if name in LOOSE:
        assert len(got) == len(want)
        assert all(_close(a, b, 0.0011) for a, b in zip(got, want))
    else:
        assert got == want


def _compare_in_duckdb(con, result, sql, nested, scratch):
    """Both-way EXCEPT ALL of the job's rows and the SQL rows, nested doubles rounded."""
    path = f"{scratch}/result"
    result.write.parquet(path)
    con.execute(f"CREATE VIEW got AS SELECT * FROM '{path}/*.parquet'")
    con.execute(f"CREATE VIEW want AS {sql}")
    cols = result.columns
    norm = ", ".join(
        f"list_transform({c}, lambda r: list_transform(r, lambda x: round(x, 9))) AS {c}" if c in nested else c
        for c in cols)
    got_n, want_n = f"SELECT {norm} FROM got", f"SELECT {norm} FROM want"
    assert con.sql(f"SELECT count(*) FROM got").fetchall() == con.sql("SELECT count(*) FROM want").fetchall()
    assert con.sql(f"SELECT count(*) FROM ({got_n} EXCEPT ALL {want_n})").fetchall()[0][0] == 0
    assert con.sql(f"SELECT count(*) FROM ({want_n} EXCEPT ALL {got_n})").fetchall()[0][0] == 0


def test_validate_fleet_baseline_rows(spark, data_root):
    """Machines served by a baseline rule have fixed backtest errors; sf0.1 has such machines."""
    from pyspark.sql import functions as F

    tables_dir = f"{data_root}/sf0.1"
    con = duckdb.connect()
    for t in ("readings", "models"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    baseline = catalog.latest_model(spark, tables_dir).where(F.col("backend") != "patch_linear").select("workspace_id")
    got = catalog.validate_fleet(spark, tables_dir).join(baseline, "workspace_id", "left_semi").collect()
    want = con.sql(reference_sql.load("validate_fleet_baselines")).fetchall()
    assert len(got) > 0
    assert sorted(tuple(_norm(x) for x in r) for r in got) == sorted(tuple(_norm(x) for x in r) for r in want)
