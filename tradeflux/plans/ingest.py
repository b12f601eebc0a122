"""Loading delivered files into typed tables, with rejected lines quarantined.

Three ways in, all built on ``tradeflux.sources.feed`` so every path keeps the
same valid rows:

* ``write_quarantine``: the rejected lines as a Parquet table.
* ``ingest_to_table``: a full load. The typed table (partitioned by ``year``)
  and the quarantine are written together as a new snapshot; a small marker
  file named after the snapshot then makes it current. A rerun publishes a new
  snapshot holding the same rows (never doubled), and a failed run never
  publishes one, so readers keep the previous table.
* ``ingest_incrementally``: batch by batch. The folder part of each file name
  (``inbox/2024-01``) names its batch; batches are taken in name order. The
  new files of a batch are committed by renaming one folder, ``table/batch=<name>``,
  which holds their typed rows and, in hidden sub-folders that table readers
  skip, their quarantined lines and their names. What is new is decided file by
  file from these names: files that reach a batch later are committed as a
  further part of it, ``table/batch=<name>;1`` and so on. A run stopped at any
  point is resumed by the next run without losing or repeating a file.

Every table is written by executors; the driver only lists folder names.
"""

from __future__ import annotations

import time
import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflux.operators.joins import join_with_small
from tradeflux.schema import PARSED_COLUMNS, PARSED_TRANSACTIONS_SCHEMA
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files
from tradeflux.sources import feed

QUARANTINE_DDL = "file_name string, line_no bigint, line string, reason string"


def write_quarantine(rejected: DataFrame, target: str) -> DataFrame:
    """Write rejected lines as a Parquet table at ``target`` (must not exist); return it read back."""
    spark = rejected.sparkSession
    files.refuse_existing(spark, target)
    staging = files.staging_path(target)
    try:
        rejected.write.mode("errorifexists").parquet(staging)
        files.publish(spark, staging, target)
    except BaseException:
        files.discard_staging(spark, staging)
        raise
    return spark.read.schema(QUARANTINE_DDL).parquet(target)


def _move_verdicts(spark: SparkSession, written: str, valid_target: str, rejected_target: str) -> None:
    """Move the ``verdict=`` folders of a one-pass write to their tables (empty ones are created)."""
    for verdict, target in ((feed.VALID, valid_target), (feed.REJECTED, rejected_target)):
        source = f"{written}/verdict={verdict}"
        if files.exists(spark, source):
            files.rename(spark, source, target)
        else:
            files.make_folder(spark, target)


# --- full load into versioned snapshots --------------------------------------


def _new_version() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the current snapshot under ``root``, or None before the first load."""
    versions = [v for v in files.child_names(spark, f"{root}/_versions") if not v.startswith((".", "_"))]
    return f"{root}/snapshots/{max(versions)}" if versions else None


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The current typed table under ``root``."""
    snapshot = current_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no table has been loaded under {root}")
    return _read_valid(spark, f"{snapshot}/table")


def read_ingested_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read_rejected(spark, f"{current_snapshot(spark, root)}/quarantine")


def _read_valid(spark: SparkSession, path: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    if not _has_files(spark, path):
        return spark.createDataFrame([], PARSED_TRANSACTIONS_SCHEMA)
    extra = [T.StructField(p, T.StringType()) for p in partitions]
    return spark.read.schema(T.StructType(PARSED_TRANSACTIONS_SCHEMA.fields + extra)).parquet(path).select(
        *PARSED_COLUMNS
    )


def _read_rejected(spark: SparkSession, path: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    if not _has_files(spark, path):
        return spark.createDataFrame([], QUARANTINE_DDL)
    ddl = ", ".join([QUARANTINE_DDL, "year int"] + [f"{p} string" for p in partitions])
    return spark.read.schema(ddl).parquet(path).select("file_name", "line_no", "line", "reason")


def _has_files(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in files.child_names(spark, path))


def ingest_to_table(lines: DataFrame, root: str) -> DataFrame:
    """Load delivered lines as a new current snapshot under ``root``; return the table read back.

    One pass validates every line and writes both outcomes, partitioned by
    verdict and year; the two verdict folders become the snapshot's ``table``
    and ``quarantine``.
    """
    spark = lines.sparkSession
    rows = feed.lines_with_verdict(lines)
    version = _new_version()
    snapshot = f"{root}/snapshots/{version}"
    staging = files.staging_path(snapshot)
    try:
        # Rebalancing on (verdict, year) gives each writer task few year
        # folders; adaptive execution splits the partition of a year holding a
        # large share of the rows and merges small ones, with no sampling pass.
        (
            rows.hint("rebalance", "verdict", "year")
            .write.partitionBy("verdict", "year")
            .mode("errorifexists")
            .parquet(f"{staging}/written")
        )
        _move_verdicts(spark, f"{staging}/written", f"{staging}/table", f"{staging}/quarantine")
        files.publish(spark, staging, snapshot)
    except BaseException:
        files.discard_staging(spark, staging)
        raise
    files.make_folder(spark, f"{root}/_versions")
    files.touch(spark, f"{root}/_versions/{version}")
    return read_ingested(spark, root)


# --- incremental load, one committed folder per batch -------------------------

BATCH_PREFIX = "batch="


def batch_of(file_name) -> F.Column:
    """The batch of a delivered file: its name up to the last ``/``, or ``.`` if it has none."""
    folder = F.regexp_extract(file_name, r"^(.*)/", 1)
    return F.when(folder != "", folder).otherwise(F.lit("."))


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    names = files.child_names(spark, f"{root}/table")
    return sorted({urllib.parse.unquote(n[len(BATCH_PREFIX):].split(";")[0]) for n in names if n.startswith(BATCH_PREFIX)})


def ingested_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_name`` of every file committed under ``root``."""
    if not committed_batches(spark, root):
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(f"{root}/table/*/_files")


def read_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Every committed row of the incremental table under ``root``."""
    if not committed_batches(spark, root):
        return spark.createDataFrame([], PARSED_TRANSACTIONS_SCHEMA)
    return _read_valid(spark, f"{root}/table", partitions=("batch",))


def read_incremental_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined line of the committed batches under ``root``."""
    if not committed_batches(spark, root):
        return spark.createDataFrame([], QUARANTINE_DDL)
    return spark.read.schema(QUARANTINE_DDL).parquet(f"{root}/table/*/_quarantine")


def _folders_by_batch(spark: SparkSession, path: str) -> dict[str, str]:
    """Batch name to ``batch=...`` folder name, for the folders Spark wrote under ``path``."""
    return {
        urllib.parse.unquote(n[len(BATCH_PREFIX):]): n
        for n in files.child_names(spark, path)
        if n.startswith(BATCH_PREFIX)
    }


def _escaped(batch: str) -> str:
    return BATCH_PREFIX + urllib.parse.quote(batch, safe="")


def _free_folder(spark: SparkSession, root: str, batch: str) -> str:
    """Where the next part of ``batch`` goes."""
    first = f"{root}/table/{_escaped(batch)}"
    part = 0
    while files.exists(spark, f"{first};{part}" if part else first):
        part += 1
    return f"{first};{part}" if part else first


def ingest_incrementally(lines: DataFrame, root: str, max_batches: int | None = None) -> DataFrame:
    """Append the valid rows of files not yet committed, batch by batch in name order.

    ``max_batches`` limits how many pending batches this run takes (all by
    default). Returns the whole target table after the run.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    names = lines.select("file_name").distinct()
    new = names.join(ingested_files(spark, root), "file_name", "left_anti").withColumn("batch", batch_of(F.col("file_name")))
    new = new.checkpoint(eager=True)
    # The batch names are folder names: a short list, gathered on the driver.
    pending = sorted(r[0] for r in new.select("batch").distinct().collect())
    if max_batches is not None:
        pending = pending[:max_batches]
    if not pending:
        return read_incremental(spark, root)

    new = new.where(F.col("batch").isin(pending))
    # Parquet skips what lies outside the new files' range of names.
    first, last = new.agg(F.min("file_name"), F.max("file_name")).first()
    work = join_with_small(lines.where(F.col("file_name").between(first, last)), new.select("file_name"), "file_name", "left_semi")
    run = files.staging_path(f"{root}/run")
    try:
        # One validation pass writes both outcomes of every pending batch.
        rows = feed.lines_with_verdict(work).withColumn("batch", batch_of(F.col("file_name")))
        rows.hint("rebalance", "batch", "verdict").write.partitionBy("batch", "verdict").parquet(f"{run}/written")
        new.write.partitionBy("batch").parquet(f"{run}/files")

        files.make_folder(spark, f"{root}/table")
        files.make_folder(spark, f"{run}/commit")
        written = _folders_by_batch(spark, f"{run}/written")
        listed = _folders_by_batch(spark, f"{run}/files")
        if missing := [b for b in pending if b not in listed]:
            raise RuntimeError(f"nothing was written for {missing}")
        for batch in pending:
            staged = f"{run}/commit/{_escaped(batch)}"
            source = f"{run}/written/{written[batch]}" if batch in written else None
            if source is not None and files.exists(spark, f"{source}/verdict={feed.VALID}"):
                files.rename(spark, f"{source}/verdict={feed.VALID}", staged)
            else:
                files.make_folder(spark, staged)
            if source is not None and files.exists(spark, f"{source}/verdict={feed.REJECTED}"):
                files.rename(spark, f"{source}/verdict={feed.REJECTED}", f"{staged}/_quarantine")
            files.rename(spark, f"{run}/files/{listed[batch]}", f"{staged}/_files")
            # The commit: the files appear in the table with their rows, their
            # quarantine and their names at once.
            files.publish(spark, staged, _free_folder(spark, root, batch))
    finally:
        files.discard_staging(spark, run)
    return read_incremental(spark, root)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tradeflux.plans.ingest {full,incremental} --input PATH --root FOLDER``.

    ``full`` publishes a new snapshot of the whole input; ``incremental`` appends
    the batches not yet committed under ``FOLDER`` (run it again after a stop).
    ``PATH`` is a Parquet table of delivered lines (``--input-format lines``) or
    the delivered text files (``--input-format files``, a folder or glob).
    """
    import argparse

    from tradeflux.session import build_session
    from tradeflux.sources import tables
    from tradeflux.sources.delivered_files import read_delivered_lines

    parser = argparse.ArgumentParser(description="Load delivered trade files into the transactions table.")
    parser.add_argument("mode", choices=["full", "incremental"])
    parser.add_argument("--input", required=True, help="delivered lines (Parquet) or delivered files")
    parser.add_argument("--input-format", choices=["lines", "files"], default="lines")
    parser.add_argument("--root", required=True, help="folder of the loaded table")
    parser.add_argument("--max-batches", type=int, help="incremental: take at most this many pending batches")
    args = parser.parse_args(argv)

    spark = build_session()
    checkpoint_root(spark)
    if args.input_format == "lines":
        lines = tables.read_feed_lines(spark, args.input)
    else:
        lines = read_delivered_lines(spark, args.input)
    if args.mode == "full":
        ingest_to_table(lines, args.root)
    else:
        ingest_incrementally(lines, args.root, max_batches=args.max_batches)


if __name__ == "__main__":
    main()
