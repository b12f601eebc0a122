"""Extremes per year and reporter that stay right while corrections replace earlier declarations.

A correction may withdraw the largest value of a pair, or move a declaration to another one.
A running maximum can't take a value back, so the running state is two logs: the versions of
each declaration, and how often each amount was added to or taken from each pair. A batch
looks up the earlier versions of its own declarations only, logs what changes, and
publishes new extremes for the pairs that it touches.

Each micro-batch is one folder, ``batch-<id>``, renamed into place when it is complete. So a
batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.plans.declarations import VERSION_COLUMNS
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files
from tradeflux.streaming.aggregates import record_stream

RESULT_DDL = "year int, country string, n_declarations bigint, max_amount decimal(18,2), min_amount decimal(18,2)"


def _batches(spark: SparkSession, target: str) -> list[str]:
    return [n for n in files.child_names(spark, target) if n.startswith("batch-")]


def _changes(version: str, times: int) -> list:
    """What a version adds to its pair of year and reporter, or takes from it."""
    return [
        F.col(f"{version}.year").alias("year"), F.col(f"{version}.country_or_area").alias("country"),
        F.col(f"{version}.trade_usd").alias("amount"), F.lit(times).cast("long").alias("times"),
    ]


def apply_batch(target: str) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: brings the state under ``target`` up to date with a batch of declarations."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{target}/batch-{batch_id:012d}"
        if files.exists(spark, final):
            return  # repeated after a stop
        earlier = _batches(spark, target)
        versions = batch.groupBy("record_id").agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version")).checkpoint(eager=True)
        if earlier:
            known = spark.read.parquet(*[f"{target}/{n}/versions" for n in earlier]).join(versions.select("record_id"), "record_id", "left_semi")
            known = known.groupBy("record_id").agg(F.max("version").alias("old"))
            versions = versions.join(known, "record_id", "left").where(F.col("old").isNull() | (F.col("version") > F.col("old")))
        else:
            versions = versions.withColumn("old", F.lit(None).cast(versions.schema["version"].dataType))
        versions = versions.checkpoint(eager=True)
        changes = versions.select(*_changes("version", 1)).union(versions.where("old IS NOT NULL").select(*_changes("old", -1)))
        changes = changes.groupBy("year", "country", "amount").agg(F.sum("times").alias("times")).checkpoint(eager=True)

        counts = changes.withColumn("touched", F.lit(True))
        if earlier:
            log = spark.read.parquet(*[f"{target}/{n}/changes" for n in earlier])
            counts = counts.union(log.withColumn("touched", F.lit(False)))
        counts = counts.groupBy("year", "country", "amount").agg(F.sum("times").alias("n"), F.bool_or("touched").alias("touched"))
        there = F.when(F.col("n") > 0, F.col("amount"))
        extremes = counts.groupBy("year", "country").agg(
            F.sum("n").alias("n_declarations"), F.max(there).alias("max_amount"), F.min(there).alias("min_amount"),
            F.bool_or("touched").alias("touched"),
        )
        staging = files.staging_path(final)
        try:
            versions.select("record_id", "version").write.parquet(f"{staging}/versions")
            changes.write.parquet(f"{staging}/changes")
            extremes.where("touched").drop("touched").write.parquet(f"{staging}/extremes")
            files.publish(spark, staging, final)
        except BaseException:
            files.discard_staging(spark, staging)
            raise

    return apply


def current_extremes(spark: SparkSession, target: str) -> DataFrame:
    """``year, country, n_declarations, max_amount, min_amount`` of every pair that has current declarations."""
    batches = _batches(spark, target)
    if not batches:
        return spark.createDataFrame([], RESULT_DDL)
    published = spark.read.parquet(*[f"{target}/{n}/extremes" for n in batches])
    figures = ["n_declarations", "max_amount", "min_amount"]
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch-(\d+)/extremes/[^/]*$", 1)
    latest = published.groupBy("year", "country").agg(F.max_by(F.struct(*figures), batch).alias("latest"))
    return latest.select("year", "country", "latest.*").where("n_declarations > 0")


def run_corrected_extremes(
    spark: SparkSession, source_folder: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the declarations that have arrived in ``source_folder`` and return the current extremes.

    ``root`` holds progress and state; a call with the same ``root`` goes on where the last one ended.
    """
    checkpoint_root(spark)
    records = record_stream(spark, source_folder, file_glob, max_files_per_trigger)
    query = (
        records.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(apply_batch(f"{root}/state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_extremes(spark, f"{root}/state")


CORRECTED_EXTREMES_SQL = f"""
WITH current AS (
    SELECT * FROM trade_records QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VERSION_COLUMNS)}) = 1)
SELECT year, country_or_area AS country, count(*) AS n_declarations, max(trade_usd) AS max_amount, min(trade_usd) AS min_amount
FROM current GROUP BY ALL
"""
