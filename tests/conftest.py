"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection with the same tables registered as views.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from vulnframe.session import DEFAULTS

TABLES = ["advisory_files", "advisory_records", "known_exploited", "model_scores", "feature_importance", "tuning_trials"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    b = SparkSession.builder.master("local[4]").appName("vulnframe-tests")
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    s = (
        b.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(scratch / "ckpt"))
        .config("spark.sql.warehouse.dir", str(scratch / "wh"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)  # compare instants as naive UTC
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        v = v.date()  # DuckDB hands DATE columns to pandas as midnight timestamps
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(records: list, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, _sort_text(x)) for x in t))


def _sort_text(x) -> str:
    return f"{x:.6e}" if isinstance(x, float) else str(x)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None) -> None:
    """The Spark result and the SQL result hold the same multiset of rows
    (floats compared with a relative tolerance of 1e-9, NaN read as null)."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    want = rows_of(duck_df[columns].to_dict("records"), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert same_value(g, w), f"row differs:\n got {g}\nwant {w}"
