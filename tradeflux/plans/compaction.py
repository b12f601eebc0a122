"""Compaction of many-part text folders into one file per folder.

Two inputs are supported:

* ``compact_folder``: a folder on the cluster filesystem, as written by a
  Spark or MapReduce job (``part-00000``, ``part-00001``, ... plus a marker
  file and hidden checksum files);
* ``compact_text_parts``: a table of such folders, one row per file with the
  file's whole text (``dataset, file_name, content``).

In both, the included files are the folder's direct regular files whose names
do not start with ``_`` or ``.``, taken in ascending byte order of their names
(so ``part-10.txt`` precedes ``part-2.txt``), each file's lines in order. An
optional separator line follows every included file, empty ones included.
Targets that already exist are refused and the source is never deleted.

Line order is kept by sort keys, not by task order: every line carries its
file's rank and its position, and the single output file per folder is written
from rows sorted on those keys, however the input was split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.operators.joins import join_with_small
from tradeflux.operators.ordering import running_offsets
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files, text_reports

DEFAULT_SEPARATOR = "--"
_GLOB = re.compile(r"[{}\[\]*?\\]")


def _included_name(name) -> F.Column:
    return ~name.contains("/") & ~name.startswith("_") & ~name.startswith(".")


def file_lines(content) -> F.Column:
    """The lines of a file's text: split at LF; a final line without LF still counts."""
    parts = F.split(content, "\n", -1)
    ends_clean = content.endswith("\n") | (content == "")
    return F.when(ends_clean, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def text_parts_lines(parts: DataFrame, separator: str | None = None) -> DataFrame:
    """The compacted lines of every folder in a ``text_parts`` table.

    Returns ``dataset, line_no, line``, ``line_no`` being 1-based within the
    folder's compacted file. With a ``separator``, one separator line follows
    the lines of every included file.
    """
    kept = file_lines(F.col("content"))
    if separator is not None:
        kept = F.concat(kept, F.array(F.lit(separator)))
    included = parts.where(_included_name(F.col("file_name"))).select("dataset", "file_name", kept.alias("lines"))
    sizes = included.select("dataset", "file_name", F.size("lines").alias("n"))
    offsets = running_offsets(sizes, "dataset", ["file_name"], "n")
    with_offsets = join_with_small(
        included, offsets.select("dataset", "file_name", "offset"), ["dataset", "file_name"]
    )
    return with_offsets.select(
        "dataset", "offset", F.posexplode("lines").alias("pos", "line")
    ).select("dataset", (F.col("offset") + F.col("pos") + 1).alias("line_no"), "line")


def write_per_dataset(lines: DataFrame, target: str) -> None:
    """Write ``dataset, line_no, line`` as one text file per dataset under ``target``.

    Each dataset becomes the sub-folder ``dataset=<name>`` holding a single
    file. A single file has a single writer, so all lines of a dataset go to one
    task; they arrive there in any order and are sorted (with spilling) before
    the write.
    """
    spark = lines.sparkSession
    files.refuse_existing(spark, target)
    staging = files.staging_path(target)
    try:
        (
            lines.repartition("dataset")
            .sortWithinPartitions("dataset", "line_no")
            .select("dataset", "line")
            .write.partitionBy("dataset")
            .mode("errorifexists")
            .text(staging)
        )
        files.publish(spark, staging, target)
    except BaseException:
        files.discard_staging(spark, staging)
        raise


def read_per_dataset(spark: SparkSession, target: str) -> DataFrame:
    """Read back a ``write_per_dataset`` folder as ``dataset, line_no, line``."""
    numbered = text_reports.read_lines(spark, target, partition_columns=("dataset",))
    return numbered.select("dataset", "line_no", "line")


def compact_text_parts(spark: SparkSession, parts: DataFrame, target: str,
                       separator: str | None = None) -> DataFrame:
    """Compact every folder of a ``text_parts`` table into one file; return the files read back."""
    write_per_dataset(text_parts_lines(parts, separator), target)
    return read_per_dataset(spark, target)


def compact_into_files(spark: SparkSession, parts: DataFrame, target: str, num_files: int = 4) -> DataFrame:
    """Compact every folder of a ``text_parts`` table into ``num_files`` files, or one per line if there are fewer lines.

    Dataset ``d`` becomes ``dataset=d/file_no=00001`` and so on, each with one file of
    consecutive lines, so that each has its own writer. Returns ``dataset, line_no, line,
    file_no`` read back; line numbers run on across a dataset's files.
    """
    files.refuse_existing(spark, target)
    checkpoint_root(spark)
    lines = text_parts_lines(parts)
    totals = lines.groupBy("dataset").agg(F.max("line_no").alias("n")).withColumn("k", F.least(F.lit(num_files), "n"))
    totals = totals.checkpoint(eager=True)
    file_no = F.expr("(line_no - 1) * k div n + 1")
    cut = join_with_small(lines, totals, "dataset").withColumn("file_no", F.lpad(file_no.cast("string"), 5, "0"))
    staging = files.staging_path(target)
    try:
        (
            cut.repartition("dataset", "file_no")
            .sortWithinPartitions("dataset", "file_no", "line_no")
            .select("dataset", "file_no", "line")
            .write.partitionBy("dataset", "file_no")
            .text(staging)
        )
        files.publish(spark, staging, target)
    except BaseException:
        files.discard_staging(spark, staging)
        raise
    written = text_reports.read_lines(spark, target, partition_columns=("dataset", "file_no"))
    earlier = F.expr("((file_no - 1) * n + k - 1) div k")  # lines in the files before
    return join_with_small(written.withColumn("file_no", F.col("file_no").cast("int")), totals, "dataset").select(
        "dataset", (earlier + F.col("line_no")).alias("line_no"), "line", "file_no"
    )


def _folder_files(spark: SparkSession, source: str) -> list[str]:
    fs, root = files._fs_path(spark, source)
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        raise NotADirectoryError(f"not a folder: {source}")
    names = [
        status.getPath().getName()
        for status in fs.listStatus(root)
        if status.isFile()
    ]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def write_compacted_folder(
    spark: SparkSession, source: str, target: str, separator: str | None = None, num_files: int = 1
) -> None:
    """Compact the part files of folder ``source`` into ``num_files`` files in folder ``target``.

    One file has one writer, so choose more for large folders. Taken in name order, they
    hold the same lines as the single file. The lines are read once and sorted by file name
    and place; only the listing of the source folder happens on the driver.
    """
    files.refuse_existing(spark, target)
    names = _folder_files(spark, source)
    base = source.rstrip("/")
    lines = spark.createDataFrame([], "sort_1 string, sort_2 long, sort_3 long, line string")
    if names:
        # Spark takes brackets, stars and the like in a path for patterns.
        lines = text_reports.lines_in_order(spark, [_GLOB.sub(r"\\\g<0>", f"{base}/{n}") for n in names])
        lines = lines.withColumn("sort_1", F.element_at(F.split("sort_1", "/"), -1))
    if separator is not None:
        # One separator per listed file, empty files included; it sorts after every line of its file.
        after = spark.createDataFrame([(n, 2**62, 0, separator) for n in names], lines.schema)
        lines = lines.unionByName(after)
    text_reports.write_lines(lines, target, num_files)


def compact_folder(
    spark: SparkSession, source: str, target: str, separator: str | None = None, num_files: int = 1
) -> DataFrame:
    """``write_compacted_folder``, then the result read back as ``line_no, line``."""
    write_compacted_folder(spark, source, target, separator, num_files)
    return text_reports.read_report(spark, target)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tradeflux.plans.compaction SOURCE TARGET [--separator TEXT]``.

    Compacts the part files of folder ``SOURCE`` into one file in the new
    folder ``TARGET``; the source is left in place.
    """
    import argparse

    from tradeflux.session import build_session

    parser = argparse.ArgumentParser(description="Compact a many-part text folder into one file or a few.")
    parser.add_argument("source", help="folder of part files")
    parser.add_argument("target", help="folder to create, holding the single compacted file")
    parser.add_argument(
        "--separator",
        help="a line written after every included file (--separator=-- for one starting with a dash)",
    )
    parser.add_argument("--num-files", type=int, default=1, help="number of files to write (default 1)")
    args = parser.parse_args(argv)

    spark = build_session()
    checkpoint_root(spark)
    write_compacted_folder(spark, args.source, args.target, separator=args.separator, num_files=args.num_files)


if __name__ == "__main__":
    main()
