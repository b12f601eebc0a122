"""Readers for the landed tables, with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflux import schema as S


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_trade_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed declarations (``trade_records``) at ``path``."""
    return spark.read.schema(S.TRADE_RECORDS_SCHEMA).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered delimited files (``trade_feed_lines``) at ``path``."""
    return spark.read.schema(S.FEED_LINES_SCHEMA).parquet(path)


def read_text_parts(spark: SparkSession, path: str) -> DataFrame:
    """Files of many-part text folders (``text_parts``) at ``path``."""
    return spark.read.schema(S.TEXT_PARTS_SCHEMA).parquet(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Delivered archives (``trade_archives``) at ``path``."""
    return spark.read.schema(S.ARCHIVES_SCHEMA).parquet(path)


# The same mapping as ``transactions_from_records``, as a SQL common table
# expression over a ``trade_records`` view.
TRANSACTIONS_FROM_RECORDS_SQL = (
    "WITH transactions AS (SELECT country_or_area AS country, year, category, flow, "
    "trade_usd AS amount FROM trade_records) "
)


def transactions_from_records(records: DataFrame) -> DataFrame:
    """Map landed declarations to the report columns, keeping every row as it is.

    Reports group on ``country``; the landed table calls it ``country_or_area``
    and the amount ``trade_usd``. Nothing is cleaned or deduplicated: repeated
    deliveries count each time, and variant spellings stay distinct labels.
    """
    return records.select(
        records["country_or_area"].alias("country"),
        "year",
        "category",
        "flow",
        records["trade_usd"].alias("amount"),
    )
