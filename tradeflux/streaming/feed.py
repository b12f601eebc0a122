"""Continuous ingestion of delivered files as they arrive.

The source is a folder of Parquet files of delivered lines
(``file_name, line_no, line``); every delivered file's lines arrive together,
files in any order and any grouping into micro-batches. Each micro-batch is
validated by the rules of ``tradeflux.sources.feed``: valid rows are appended
to the target table and rejected lines to the quarantine table.

Appends are exactly once. Each micro-batch is validated in one pass that
writes both outcomes into a staging folder; the valid rows are then renamed
into the table as ``batch_id=<n>`` and the rejected lines into the quarantine
the same way. A batch replayed after a restart finds its folders published and
writes only what is missing. The
stream's checkpoint records which source files each batch covered, so a
restart resumes with the files not yet consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflux.plans.ingest import QUARANTINE_DDL
from tradeflux.schema import FEED_LINES_SCHEMA, PARSED_COLUMNS, PARSED_TRANSACTIONS_SCHEMA
from tradeflux.sinks import files
from tradeflux.sources import feed


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _append_batch(batch: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Append one micro-batch's valid rows and rejected lines, each exactly once."""
    spark = batch.sparkSession
    targets = {
        feed.VALID: f"{table}/batch_id={batch_id}",
        feed.REJECTED: f"{quarantine}/batch_id={batch_id}",
    }
    missing = {v: t for v, t in targets.items() if not files.exists(spark, t)}
    if not missing:
        return  # replay of a batch whose output is already published
    staging = files.staging_path(targets[feed.VALID])
    try:
        # One validation pass writes both outcomes.
        feed.lines_with_verdict(batch).write.partitionBy("verdict").mode("errorifexists").parquet(staging)
        for verdict, target in missing.items():
            source = f"{staging}/verdict={verdict}"
            if not files.exists(spark, source):
                files.make_folder(spark, source)
            files.publish(spark, source, target)
    finally:
        files.discard_staging(spark, staging)


def start_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start appending the valid rows of arriving files to ``table``, rejected lines to ``quarantine``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, table, quarantine, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows appended so far to a streamed target table."""
    if not any(n.startswith("batch_id=") for n in files.child_names(spark, table)):
        return spark.createDataFrame([], PARSED_TRANSACTIONS_SCHEMA)
    schema = T.StructType(PARSED_TRANSACTIONS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(table).select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    if not any(n.startswith("batch_id=") for n in files.child_names(spark, quarantine)):
        return spark.createDataFrame([], QUARANTINE_DDL)
    return spark.read.schema(QUARANTINE_DDL + ", batch_id bigint").parquet(quarantine).drop("batch_id")


def run_ingest(spark: SparkSession, source_folder: str, root: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every file that has arrived in ``source_folder``; return the target table."""
    lines = line_stream(spark, source_folder, file_glob, max_files_per_trigger)
    query = start_ingest(lines, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return read_table(spark, f"{root}/table")


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tradeflux.streaming.feed --source FOLDER --root FOLDER``.

    Keeps ingesting the delivered-lines Parquet files arriving in ``--source``
    into ``ROOT/table`` (rejected lines into ``ROOT/quarantine``, progress in
    ``ROOT/checkpoint``). With ``--available-now`` it ingests what has arrived
    and stops, which suits a scheduled run; otherwise it triggers every
    ``--every`` until stopped. A restart with the same root resumes exactly
    where the last run committed.
    """
    import argparse

    from tradeflux.session import build_session

    parser = argparse.ArgumentParser(description="Continuously ingest delivered trade files.")
    parser.add_argument("--source", required=True, help="folder receiving Parquet files of delivered lines")
    parser.add_argument("--root", required=True, help="folder of the table, quarantine and progress")
    parser.add_argument("--glob", help="only files whose name matches this pattern")
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--available-now", action="store_true", help="ingest what has arrived, then stop")
    parser.add_argument("--every", default="1 minute", help="trigger interval when running continuously")
    args = parser.parse_args(argv)

    spark = build_session()
    lines = line_stream(spark, args.source, args.glob, args.max_files_per_trigger)
    query = start_ingest(
        lines, f"{args.root}/table", f"{args.root}/quarantine", f"{args.root}/checkpoint",
        available_now=args.available_now, processing_time=None if args.available_now else args.every,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
