"""Column names and types shared by the readers and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared value of one transaction: whole cents, up to 10^16 dollars.
AMOUNT_TYPE = T.DecimalType(18, 2)
# Sums of amounts: ten more integer digits than the amount itself.
TOTAL_TYPE = T.DecimalType(28, 2)

# Landed declarations, one row per delivered line.
TRADE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("country_or_area", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("comm_code", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("trade_usd", AMOUNT_TYPE),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("quantity_name", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Raw delivered delimited files, one row per text line.
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Many-part text folders, one row per file.
TEXT_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Delivered archives, one row per archive.
ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Typed transactions parsed from delivered files, keyed by file and line.
PARSED_TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
    ]
)

PARSED_COLUMNS = [f.name for f in PARSED_TRANSACTIONS_SCHEMA.fields]
TRANSACTION_VALUE_COLUMNS = ["country", "year", "category", "flow", "amount"]

# Header names a delivered file is expected to carry, in the usual order.
EXPECTED_FEED_COLUMNS = [
    "country_or_area",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
]
