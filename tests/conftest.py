from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tradeflux.session import RECOMMENDED_CONF

TABLES = ["trade_records", "trade_feed_lines", "text_parts", "trade_archives", "trade_arrivals"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("tradeflux-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflux-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new empty folder for files written by one test."""
    return tempfile.mkdtemp(prefix="tradeflux-test-")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``folder`` as a view, plus ``transactions``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(
        "CREATE VIEW transactions AS SELECT country_or_area AS country, year, category, flow, "
        "trade_usd AS amount FROM trade_records"
    )
    return con


def _key(value):
    return (value is None, str(type(value)), value if value is not None else 0)


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Multiset equality of a Spark result and expected tuples."""
    got = spark_df.collect()
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    assert sorted_rows(got) == sorted_rows(expected_rows)
