"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from orderloom.session import build_session

PROJECT_TABLES = ["customers", "products", "retail_orders", "order_items", "pricing_history",
                  "data_quality_log", "customer_intake", "events"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="orderloom-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="orderloom-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda r: tuple((v is None, str(type(v)), str(v)) for v in r)
    return sorted(a, key=key) == sorted(b, key=key)
