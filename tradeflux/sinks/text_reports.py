"""Sorted, headerless UTF-8 text reports, and reading them back by line number.

A report is a DataFrame with a ``line`` column (text without its LF) and the
columns it is sorted by. Reports are written as one file by default: rows are
gathered in a single task only after aggregation, when a report has at most
one line per key. ``num_files > 1`` range-partitions on the sort key, so each
file holds a consecutive run of lines and the files in name order concatenate
to the single sorted report.

Layouts (``⇥`` is a tab):

* key and value: ``key⇥value``; a null key prints as an empty string;
* a largest/smallest pair: ``Maior:⇥x`` then ``Menor:⇥y``;
* per year and reporter: ``year⇥country⇥Maior: x, Menor: y``.

Whole-dollar values are rounded half away from zero; nulls print empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflux.functions.amounts import whole_number_text
from tradeflux.operators.joins import join_with_small
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key⇥value`` lines, sorted by key (byte order, null first)."""
    line = F.concat(_text(F.col(key)), F.lit("\t"), _text(F.col(value)))
    return df.select(F.col(key).alias("sort_1"), line.alias("line"))


def extremes_pair_lines(df: DataFrame) -> DataFrame:
    """The two labelled lines of a one-row ``max_amount, min_amount`` result."""
    pairs = F.array(
        F.struct(F.lit(1).alias("sort_1"), F.concat(F.lit("Maior:\t"), whole_number_text(F.col("max_amount"))).alias("line")),
        F.struct(F.lit(2).alias("sort_1"), F.concat(F.lit("Menor:\t"), whole_number_text(F.col("min_amount"))).alias("line")),
    )
    return df.select(F.inline(pairs))


def year_country_extremes_lines(df: DataFrame) -> DataFrame:
    """``year⇥country⇥Maior: x, Menor: y`` lines, sorted by year then country."""
    line = F.concat(
        _text(F.col("year")),
        F.lit("\t"),
        _text(F.col("country")),
        F.lit("\tMaior: "),
        whole_number_text(F.col("max_amount")),
        F.lit(", Menor: "),
        whole_number_text(F.col("min_amount")),
    )
    return df.select(F.col("year").alias("sort_1"), F.col("country").alias("sort_2"), line.alias("line"))


def _sort_columns(lines: DataFrame) -> list[str]:
    return sorted(c for c in lines.columns if c.startswith("sort_"))


def write_lines(lines: DataFrame, path: str, num_files: int = 1) -> None:
    """Write a line DataFrame as a sorted report folder at ``path``.

    The folder must not exist. The report is written to a staging folder and
    renamed into place, so a failure never leaves a partial report behind.
    """
    spark = lines.sparkSession
    files.refuse_existing(spark, path)
    keys = [F.col(c).asc_nulls_first() for c in _sort_columns(lines)]
    if num_files <= 1:
        arranged = lines.repartition(1)
    else:
        arranged = lines.repartitionByRange(num_files, *keys)
    staging = files.staging_path(path)
    try:
        arranged.sortWithinPartitions(*keys).select("line").write.mode("errorifexists").text(staging)
        files.publish(spark, staging, path)
    except BaseException:
        files.discard_staging(spark, staging)
        raise


def plain_path(uri: Column) -> Column:
    """A file's path as the filesystem spells it.

    Spark's ``_metadata.file_path`` is a URI (a space is ``%20``, a ``%`` is
    ``%25``); decoding it gives the plain path. A ``+`` is kept, not read as a
    space.
    """
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def lines_in_order(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines at ``path`` as ``sort_1, sort_2, sort_3, line``, for ``write_lines``.

    The keys are the file's plain path, where the line's split begins in it, and an id that
    rises within the split. So lines can be put in order from a single scan, without
    numbering them first. The keys hold within one job only.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        plain_path(F.col("_metadata.file_path")).alias("sort_1"),
        F.col("_metadata.file_block_start").alias("sort_2"),
        F.monotonically_increasing_id().alias("sort_3"),
        F.col("value").alias("line"),
    )


def _numbered(spark: SparkSession, path: str | list[str], partition_columns: tuple[str, ...] = (),
              recursive: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(lines, splits)``: numbered lines as ``read_lines`` returns them, and
    the per-split table (``file_path, block_start, first_seq, n, offset``)
    they were numbered from, built once into a checkpoint."""
    # Lines end at LF only, so a carriage return inside a line is kept.
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive)
    if partition_columns:
        reader = reader.schema(", ".join(["value string"] + [f"{c} string" for c in partition_columns]))
    checkpoint_root(spark)
    # Spark cuts files anew at each scan, by the cores it has then. One scan, kept
    # in a reliable checkpoint, gives both the counts per split and the lines.
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
        *partition_columns,
    ).checkpoint(eager=True)
    per_split = raw.groupBy("file_path", "block_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = per_split.select(
        "file_path", "block_start", "first_seq", "n",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    ).checkpoint(eager=True)
    offsets = splits.select("file_path", "block_start", "first_seq", "offset")
    lines = join_with_small(raw, offsets, ["file_path", "block_start"]).select(
        "file_path",
        *partition_columns,
        (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )
    return lines, splits


def read_lines(spark: SparkSession, path: str | list[str], partition_columns: tuple[str, ...] = (),
               recursive: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` as ``file_path, line_no, line``.

    ``line_no`` is 1-based within each file. A large file is read in several
    splits; each split's lines carry increasing ids from the scan, so a line's
    number is the number of lines in earlier splits of its file plus its
    position in its own split. Only one row per split is ever grouped.
    ``partition_columns`` names string partition columns of the folder
    (``name=value`` sub-folders) to keep alongside; ``recursive`` reads all
    sub-folders, whatever their names.
    """
    return _numbered(spark, path, partition_columns, recursive)[0]


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back as ``line_no, line``, numbered across its files.

    Files are taken in ascending name order, so a report written as several
    files reads back as the single sorted report.
    """
    per_file, splits = _numbered(spark, path)
    # Lines per file from the split table, so the files are not read again to count them.
    counts = splits.groupBy("file_path").agg(F.sum("n").alias("n"))
    # One row per file of the report: the window sees only file names.
    before = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_offset"))
    return per_file.join(offsets, "file_path").select(
        (F.col("file_offset") + F.col("line_no")).alias("line_no"), "line"
    )
