import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["investor_months", "extract_batches", "dashboard_selections", "region_indicators", "state_regions",
          "occupation_rules", "model_terms"]


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[8]").appName("panelspark-tests")
         .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_for(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _close(a, b, rel=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)[:19] if hasattr(v, "isoformat") else str(v)))
    return tuple(out)


def assert_same_rows(spark_df, sql, folder, rel=1e-7):
    """The Spark result equals the DuckDB reference statement, ignoring row order."""
    con = duck_for(folder)
    rel_ = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel_.columns]
    got = sorted((tuple(r) for r in spark_df.collect()), key=_key)
    want = sorted(rel_.fetchall(), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for x, y, c in zip(g, w, spark_df.columns):
            assert _close(x, y, rel), f"{c}: {x!r} != {y!r}\n{g}\n{w}"
