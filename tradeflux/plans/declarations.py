"""One current row per declaration, merged from repeated and corrected deliveries.

The table is a folder that grows by one subfolder, ``load=<n>``, per merge. It holds one
row per declaration and month of delivery: the month's latest version and its number of
deliveries. A month that is merged again replaces its earlier rows, so a repeated merge
changes nothing, and the order of merges doesn't matter. Reading picks the latest version
over all months. A merge is published by one rename: if it fails, the table stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.schema import TRADE_RECORDS_SCHEMA
from tradeflux.sinks import files

COLUMNS = TRADE_RECORDS_SCHEMA.names
# Versions compare by arrival, then by the other columns in table order; nulls are lowest.
VERSION_COLUMNS = ["received_at", *[c for c in COLUMNS if c not in ("record_id", "received_at")]]


def merge_months(records: DataFrame, table: str) -> None:
    """Merge all rows of one or more calendar months of ``received_at`` into the folder ``table``.

    ``records`` must hold each of its months whole. All its months are merged in one job.
    """
    spark = records.sparkSession
    loads = [int(n.removeprefix("load=")) for n in files.child_names(spark, table) if n.startswith("load=")]
    target = f"{table}/load={max(loads, default=0) + 1:06d}"
    staging = files.staging_path(target)
    month = F.substring(F.col("received_at").cast("string"), 1, 7)
    merged = records.groupBy("record_id", month.alias("month")).agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("version"), F.count(F.lit(1)).alias("n_deliveries")
    )
    try:
        merged.hint("rebalance", "month").write.partitionBy("month").parquet(staging)
        files.publish(spark, staging, target)
    except BaseException:
        files.discard_staging(spark, staging)
        raise


def merge_month_by_month(records: DataFrame, table: str) -> None:
    """Merge each calendar month of ``records`` on its own, in order, as a monthly job would.

    Each merge reads its month only, by a range of ``received_at`` that reaches the scan.
    """
    first = F.date_trunc("month", "received_at").cast("date")
    months = [r[0] for r in records.select(first).distinct().collect()]  # one row per month
    if None in months:
        merge_months(records.where("received_at IS NULL"), table)
    for month in sorted(m for m in months if m):
        start = F.lit(month).cast(records.schema["received_at"].dataType)
        end = F.add_months(F.lit(month), 1).cast(records.schema["received_at"].dataType)
        merge_months(records.where((F.col("received_at") >= start) & (F.col("received_at") < end)), table)


def current_declarations(spark: SparkSession, table: str) -> DataFrame:
    """One row per ``record_id``: the columns of its latest version, unchanged, and ``n_deliveries``."""
    newest = {}
    for load in files.child_names(spark, table):
        if load.startswith("load="):
            newest |= {month: f"{table}/{load}/{month}" for month in files.child_names(spark, f"{table}/{load}") if "=" in month}
    if not newest:
        empty = spark.createDataFrame([], TRADE_RECORDS_SCHEMA)
        return empty.withColumn("n_deliveries", F.lit(0).cast("long"))
    current = spark.read.parquet(*newest.values()).groupBy("record_id").agg(
        F.max("version").alias("version"), F.sum("n_deliveries").alias("n_deliveries")
    )
    return current.select("record_id", "version.*", "n_deliveries").select(*COLUMNS, "n_deliveries")


CURRENT_DECLARATIONS_SQL = f"""
SELECT {", ".join(COLUMNS)}, count(*) OVER (PARTITION BY record_id) AS n_deliveries FROM trade_records
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VERSION_COLUMNS)}) = 1
"""
