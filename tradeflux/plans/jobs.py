"""End-to-end report jobs: delivered files in, sorted text reports out.

Each job reads the delivered lines (a ``trade_feed_lines`` Parquet dataset),
keeps the valid rows by the rules of ``tradeflux.sources.feed``, computes one
report and publishes it atomically as a single headerless UTF-8 text file
under the output folder, which must not exist yet.

The eight reports:

=====================  ===================================================
country_count          transactions of one reporter
year_count             transactions per year
category_count         transactions per commodity chapter
flow_count             transactions per trade flow
country_mean_by_year   one reporter's whole-dollar mean per year
country_year_extremes  one reporter's largest and smallest value in a year
country_export_mean    one reporter's whole-dollar mean per year in a flow
year_country_extremes  largest and smallest value per year and reporter
=====================  ===================================================

``run_all_reports`` writes all eight from one read. It first collapses the
validated rows into a summary with one row per (year, reporter, chapter,
flow): row count, exact amount sum, and largest and smallest amount. All eight
reports are re-aggregations of that summary, whose size is bounded by the
label domain rather than by the data. The summary is checkpointed once, so the
delivered files are scanned and validated exactly once.

Command line::

    python -m tradeflux.plans.jobs REPORT --input PATH --output FOLDER \
        [--input-format lines|files] [--country C] [--year Y] [--flow F]

``PATH`` is a Parquet table of delivered lines (``lines``, the default) or a
folder or glob of the delivered text files themselves (``files``).

``REPORT`` is one of the names above, ``all`` (``FOLDER`` then receives
one sub-folder per report), or ``trade_balance``: exports, imports and their
difference per year and reporter.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflux.functions.amounts import whole_mean, whole_number_text
from tradeflux.operators import reports
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files, text_reports
from tradeflux.sources import feed, tables
from tradeflux.sources.delivered_files import read_delivered_lines, read_delivered_transactions

REPORTS = [
    "country_count",
    "year_count",
    "category_count",
    "flow_count",
    "country_mean_by_year",
    "country_year_extremes",
    "country_export_mean",
    "year_country_extremes",
]


def report_lines(tx: DataFrame, report: str, country: str | None = None, year: int | None = None,
                 flow: str = "Export") -> DataFrame:
    """The sortable lines of one report over transactions ``tx``."""
    kv = text_reports.key_value_lines
    if report == "country_count":
        return kv(reports.count_for_country(tx, country), "country", "n_transactions")
    if report == "year_count":
        return kv(reports.count_by_year(tx), "year", "n_transactions")
    if report == "category_count":
        return kv(reports.count_by_category(tx), "category", "n_transactions")
    if report == "flow_count":
        return kv(reports.count_by_flow(tx), "flow", "n_transactions")
    if report == "country_mean_by_year":
        return kv(reports.avg_amount_by_year(tx, country), "year", "avg_amount")
    if report == "country_year_extremes":
        return text_reports.extremes_pair_lines(reports.extremes_for_country_year(tx, country, year))
    if report == "country_export_mean":
        return kv(reports.avg_flow_amount_by_year(tx, country, flow), "year", "avg_amount")
    if report == "year_country_extremes":
        return text_reports.year_country_extremes_lines(reports.extremes_by_year_country(tx))
    raise ValueError(f"unknown report {report!r}; expected one of {REPORTS}")


def summarize(tx: DataFrame) -> DataFrame:
    """One row per (year, country, category, flow) with the mergeable measures."""
    return tx.groupBy("year", "country", "category", "flow").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.count("amount").alias("n_amounts"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


def summary_report_lines(summary: DataFrame, report: str, country: str | None = None,
                         year: int | None = None, flow: str = "Export") -> DataFrame:
    """The lines of one report, re-aggregated from ``summarize`` output."""
    kv = text_reports.key_value_lines
    count = F.sum("n").alias("n_transactions")
    mean = whole_mean(F.sum("total"), F.sum("n_amounts")).alias("avg_amount")
    extremes = [F.max("max_amount").alias("max_amount"), F.min("min_amount").alias("min_amount")]
    of_country = summary.where(F.col("country") == F.lit(country))
    if report == "country_count":
        return kv(of_country.groupBy("country").agg(count), "country", "n_transactions")
    if report in ("year_count", "category_count", "flow_count"):
        key = report.removesuffix("_count")
        return kv(summary.groupBy(key).agg(count), key, "n_transactions")
    if report == "country_mean_by_year":
        return kv(of_country.groupBy("year").agg(mean), "year", "avg_amount")
    if report == "country_year_extremes":
        selected = of_country.where(F.col("year") == F.lit(int(year)))
        return text_reports.extremes_pair_lines(selected.agg(*extremes))
    if report == "country_export_mean":
        selected = of_country.where(F.col("flow") == F.lit(flow))
        return kv(selected.groupBy("year").agg(mean), "year", "avg_amount")
    if report == "year_country_extremes":
        return text_reports.year_country_extremes_lines(summary.groupBy("year", "country").agg(*extremes))
    raise ValueError(f"unknown report {report!r}; expected one of {REPORTS}")


def delivered_lines(spark: SparkSession, input_path: str, input_format: str = "lines") -> DataFrame:
    """Delivered lines from a Parquet table of lines (``lines``) or from the files themselves (``files``)."""
    if input_format == "lines":
        return tables.read_feed_lines(spark, input_path)
    if input_format == "files":
        return read_delivered_lines(spark, input_path)
    raise ValueError(f"unknown input format {input_format!r}; expected 'lines' or 'files'")


def valid_transactions(spark: SparkSession, input_path: str, input_format: str = "lines") -> DataFrame:
    """Valid rows of the delivered files at ``input_path``.

    Delivered text files (``files``) are validated whole file by whole file,
    without a header join; see ``tradeflux.sources.delivered_files``.
    """
    if input_format == "files":
        return read_delivered_transactions(spark, input_path)
    return feed.read_transactions(delivered_lines(spark, input_path, input_format))


def run_report(spark: SparkSession, report: str, input_path: str, output_path: str,
               country: str | None = None, year: int | None = None, flow: str = "Export",
               input_format: str = "lines") -> DataFrame:
    """Validate the delivered files, write one report at ``output_path``, return it read back."""
    files.refuse_existing(spark, output_path)
    lines = report_lines(valid_transactions(spark, input_path, input_format), report, country, year, flow)
    text_reports.write_lines(lines, output_path)
    return text_reports.read_report(spark, output_path)


def _unified(lines: DataFrame, report: str) -> DataFrame:
    """Report lines with typed sort keys shared by every report: an integer, then a text."""
    ints = [c for c in lines.columns if c.startswith("sort_") and dict(lines.dtypes)[c] == "int"]
    texts = [c for c in lines.columns if c.startswith("sort_") and dict(lines.dtypes)[c] == "string"]
    return lines.select(
        F.lit(report).alias("report"),
        (F.col(ints[0]) if ints else F.lit(None).cast("int")).alias("sort_1"),
        (F.col(texts[0]) if texts else F.lit(None).cast("string")).alias("sort_2"),
        "line",
    )


def run_all_reports(spark: SparkSession, input_path: str, output_root: str, country: str,
                    year: int, flow: str = "Export", input_format: str = "lines") -> DataFrame:
    """Write all eight reports from one validated read; return ``report, line_no, line``.

    All eight are written by one Spark job, one file per report, into a
    staging root that is renamed into place at the end, so either all eight
    report folders appear or none does.
    """
    files.refuse_existing(spark, output_root)
    checkpoint_root(spark)
    summary = summarize(valid_transactions(spark, input_path, input_format)).checkpoint(eager=True)
    parts = [_unified(summary_report_lines(summary, r, country, year, flow), r) for r in REPORTS]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    staging = files.staging_path(output_root)
    try:
        (
            every.repartition("report")
            .sortWithinPartitions("report", F.col("sort_1").asc_nulls_first(), F.col("sort_2").asc_nulls_first())
            .select("report", "line")
            .write.partitionBy("report")
            .mode("errorifexists")
            .text(staging)
        )
        for report in REPORTS:
            written = f"{staging}/report={report}"
            if files.exists(spark, written):
                files.rename(spark, written, f"{staging}/{report}")
            else:
                files.make_folder(spark, f"{staging}/{report}")
        files.publish(spark, staging, output_root)
    except BaseException:
        files.discard_staging(spark, staging)
        raise
    lines = text_reports.read_lines(spark, [f"{output_root}/{r}" for r in REPORTS])
    return lines.select(
        F.element_at(F.split("file_path", "/"), -2).alias("report"), "line_no", "line"
    )


def run_trade_balance(spark: SparkSession, input_path: str, output_path: str, input_format: str = "lines") -> DataFrame:
    """Write exports, imports and balance per year and reporter in whole dollars; return the exact values.

    Only the flows ``Export`` and ``Import``, spelled like this, count; a missing one is 0.
    """
    files.refuse_existing(spark, output_path)
    checkpoint_root(spark)
    rows = valid_transactions(spark, input_path, input_format).where(F.col("flow").isin("Export", "Import"))

    def total(flow: str) -> Column:
        return F.sum(F.when(F.col("flow") == flow, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)")))

    sums = rows.groupBy("country", "year").agg(total("Export").alias("exports"), total("Import").alias("imports"))
    balance = (F.col("exports") - F.col("imports")).cast("decimal(28,2)").alias("balance")
    # One row per year and reporter, both written and returned.
    sums = sums.select("*", balance).checkpoint(eager=True)
    figures = [whole_number_text(F.col(c)) for c in ("exports", "imports", "balance")]
    line = F.concat_ws("\t", F.col("year").cast("string"), "country", *figures)
    text_reports.write_lines(
        sums.select(F.col("year").alias("sort_1"), F.col("country").alias("sort_2"), line.alias("line")), output_path
    )
    return sums


def run_comparative_advantage(
    spark: SparkSession, input_path: str, output_path: str, flow: str = "Export", input_format: str = "lines"
) -> DataFrame:
    """Write in which chapters each country's exports are specialised, per year; return the unrounded values.

    ``advantage`` is the chapter's share in the country's exports, divided by its share in all
    countries' exports of that year (Balassa's index); null if a divisor is 0. The report has
    it with two decimals.
    """
    files.refuse_existing(spark, output_path)
    checkpoint_root(spark)
    rows = valid_transactions(spark, input_path, input_format).where(F.col("flow") == flow)
    # One row per year, country and chapter from here on.
    sums = rows.groupBy("year", "country", "category").agg(F.sum("amount").cast("decimal(28,2)").alias("exports"))

    def within(*keys: str) -> Column:
        return F.sum("exports").over(Window.partitionBy(*keys)).cast("double")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part / whole)

    own = share(F.col("exports").cast("double"), within("year", "country"))
    common = share(within("year", "category"), within("year"))
    sums = sums.withColumn("advantage", share(own, common)).checkpoint(eager=True)
    figure = F.when(F.col("advantage").isNull(), "").otherwise(F.format_string("%.2f", "advantage"))
    keys = ["year", "country", "category"]
    line = F.concat_ws("\t", F.col("year").cast("string"), "country", "category", figure)
    text_reports.write_lines(sums.select(*[F.col(k).alias(f"sort_{i}") for i, k in enumerate(keys)], line.alias("line")), output_path)
    return sums


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write trade reports from delivered files.")
    parser.add_argument("report", choices=REPORTS + ["all", "trade_balance"])
    parser.add_argument("--input", required=True, help="delivered lines (Parquet) or delivered files")
    parser.add_argument("--input-format", choices=["lines", "files"], default="lines",
                        help="lines: a Parquet table of file_name, line_no, line; files: the delivered text files")
    parser.add_argument("--output", required=True, help="report folder to create")
    parser.add_argument("--country")
    parser.add_argument("--year", type=int)
    parser.add_argument("--flow", default="Export")
    args = parser.parse_args(argv)

    from tradeflux.session import build_session

    spark = build_session()
    checkpoint_root(spark)
    if args.report == "all":
        run_all_reports(spark, args.input, args.output, args.country, args.year, args.flow, args.input_format)
    elif args.report == "trade_balance":
        run_trade_balance(spark, args.input, args.output, args.input_format)
    else:
        run_report(spark, args.report, args.input, args.output, args.country, args.year, args.flow,
                   args.input_format)


if __name__ == "__main__":
    main()
