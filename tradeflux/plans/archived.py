"""Trade deliveries read straight out of ZIP and TAR archives.

Every ``.csv`` file member of every readable archive is one delivered file;
its lines are validated exactly like a plain delivery
(``tradeflux.sources.feed``). Archives are opened on the executors, once; a
member arrives as one row holding its whole text, so its header is parsed in
the same row and its lines are validated where they lie, with no join and no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.operators import reports
from tradeflux.schema import TRANSACTION_VALUE_COLUMNS
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files, text_reports
from tradeflux.sources import archives as arc
from tradeflux.sources import feed

# Joins archive path and member name into one file key; NUL never occurs in either.
_KEY_SEPARATOR = "\u0000"

# Names of the two reports written by ``archived_year_report``.
_YEAR_COUNT = "year_count"
_UNREADABLE = "unreadable"


def _members(archives: DataFrame, suffix: str) -> DataFrame:
    """``file_name, text`` of all delivered files, and a row with a ``status`` for each archive that can't be read.

    The status holds the archive's id and path; it comes from the pass that opens the archives.
    """
    entries = arc.archive_entries(archives, with_text=True, with_status=True)
    is_status = F.col("kind") == "archive"
    kept = entries.where(
        (~is_status & F.col("entry_name").endswith(suffix)) | (is_status & F.col("error").isNotNull())
    )
    return kept.select(
        F.concat_ws(_KEY_SEPARATOR, "archive_path", F.coalesce(F.col("entry_name"), F.lit(""))).alias("file_name"),
        "text",
        F.when(is_status, F.concat(F.col("archive_id").cast("string"), F.lit("\t"), F.col("archive_path"))).alias(
            "status"
        ),
    )


def _checked_members(archives: DataFrame, suffix: str) -> DataFrame:
    """The checked lines of all delivered files, and a line numbered 0 for each archive that can't be read."""
    checked = feed.member_lines_checked(_members(archives, suffix), F.col("status"))
    return checked.where((F.col("line_no") == 0) | F.col("reason").isNull())


def archived_transactions(archives: DataFrame, suffix: str = ".csv", unreadable_target: str | None = None) -> DataFrame:
    """Valid transactions of the delivered files inside the archives.

    Columns: ``archive_path, entry_name, line_no, country, year, category,
    flow, amount``; ``line_no`` is 1-based within the member. With
    ``unreadable_target``, the archives that can't be read are listed there as
    ``archive_id⇥archive_path``. Both come from one pass, whose members are
    kept in the checkpoint folder.
    """
    if unreadable_target is None:
        members = (
            arc.archive_entries(archives, with_text=True)
            .where(F.col("entry_name").endswith(suffix))
            .select(F.concat_ws(_KEY_SEPARATOR, "archive_path", "entry_name").alias("file_name"), "text")
        )
    else:
        files.refuse_existing(archives.sparkSession, unreadable_target)
        checkpoint_root(archives.sparkSession)
        found = _members(archives, suffix).checkpoint(eager=True)
        unreadable = found.where("status IS NOT NULL").select(
            F.split("status", "\t")[0].cast("long").alias("sort_1"), F.col("status").alias("line")
        )
        text_reports.write_lines(unreadable, unreadable_target)
        members = found.where("status IS NULL").select("file_name", "text")
    checked = feed.member_lines_checked(members).where(F.col("reason").isNull())
    key = F.split(F.col("file_name"), _KEY_SEPARATOR, 2)
    return checked.select(
        key.getItem(0).alias("archive_path"),
        key.getItem(1).alias("entry_name"),
        "line_no",
        *TRANSACTION_VALUE_COLUMNS,
    )


def archived_year_report(spark: SparkSession, archives: DataFrame, target: str,
                         unreadable_target: str | None = None, suffix: str = ".csv") -> DataFrame:
    """Write the per-year transaction count of archived deliveries; return it read back.

    With ``unreadable_target``, the archives that could not be read are
    written there as ``archive_id⇥archive_path`` lines, so they can be
    requested again. Both reports then come from one pass over the archives:
    the reader emits each archive's status beside its members, the status of
    an unreadable archive travels through the member validation as a line of
    its own, one aggregation counts the years and keeps the statuses, and one
    job writes both reports, which are then renamed into place.
    """
    if unreadable_target is None:
        counts = reports.count_by_year(archived_transactions(archives, suffix))
        text_reports.write_lines(text_reports.key_value_lines(counts, "year", "n_transactions"), target)
        return text_reports.read_report(spark, target)

    files.refuse_existing(spark, target)
    files.refuse_existing(spark, unreadable_target)
    is_status_line = F.col("line_no") == 0
    counted = (
        _checked_members(archives, suffix)
        .select(
            F.when(is_status_line, F.lit(_UNREADABLE)).otherwise(F.lit(_YEAR_COUNT)).alias("report"),
            F.when(is_status_line, F.col("line")).alias("status"),
            F.when(~is_status_line, F.col("year")).alias("year"),
        )
        .groupBy("report", "year", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    year_report = F.col("report") == _YEAR_COUNT
    lines = counted.select(
        "report",
        F.when(year_report, F.col("year")).alias("sort_1"),
        F.when(~year_report, F.split(F.col("status"), "\t").getItem(0).cast("long")).alias("sort_2"),
        F.when(
            year_report,
            F.concat(F.coalesce(F.col("year").cast("string"), F.lit("")), F.lit("\t"), F.col("n").cast("string")),
        ).otherwise(F.col("status")).alias("line"),
    )
    staging = files.staging_path(target)
    try:
        (
            lines.repartition("report")
            .sortWithinPartitions("report", F.col("sort_1").asc_nulls_first(), F.col("sort_2").asc_nulls_first())
            .select("report", "line")
            .write.partitionBy("report")
            .mode("errorifexists")
            .text(staging)
        )
        for report, destination in ((_YEAR_COUNT, target), (_UNREADABLE, unreadable_target)):
            written = f"{staging}/report={report}"
            if not files.exists(spark, written):
                files.make_folder(spark, written)
            files.publish(spark, written, destination)
    finally:
        files.discard_staging(spark, staging)
    return text_reports.read_report(spark, target)
