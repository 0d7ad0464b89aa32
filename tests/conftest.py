"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tierline.session import WAREHOUSE_CONF, configure


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tierline-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tierline-tests")
        .config("spark.driver.memory", "6g")  # for a landed file of 200 MB
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config(WAREHOUSE_CONF, os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return data_dir("odd")


def duck(base: str, tables=("shop_products", "shop_carts", "shop_cart_lines", "landing_files",
                            "product_docs", "cart_docs")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def plain(value):
    """Comparable form of a result cell: naive UTC datetimes, tuples for lists."""
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        from datetime import timezone

        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(plain(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(plain(v) for v in r) for r in records), key=repr)
