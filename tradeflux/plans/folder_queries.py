"""Every report and job of the package, run over the tables stored in one folder.

A folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(``trade_records``, ``trade_feed_lines``, ``text_parts``, ``trade_archives``, ``trade_arrivals``).
Each function here takes ``(spark, folder)``, reads the tables the query needs
over their whole extent and returns the query's result DataFrame. Jobs that
write files write them under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.

The parameterised reports use one sample reporter, year and flow, chosen
because they occur at every size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.operators import approx, float32, levels, prices, quality, reports, reviews
from tradeflux.plans import archived, compaction, declarations, ingest, jobs
from tradeflux.session import scratch_folder
from tradeflux.sinks import text_reports
from tradeflux.sources import archives, feed, tables
from tradeflux.streaming import aggregates as stream_aggregates
from tradeflux.streaming import corrections
from tradeflux.streaming import feed as stream_feed

SAMPLE_COUNTRY = "Valdoria"
SAMPLE_YEAR = 2010
SAMPLE_FLOW = "Export"


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    records = tables.read_trade_records(spark, tables.table_path(folder, "trade_records"))
    return tables.transactions_from_records(records)


# --- reports over landed declarations --------------------------------------


def count_for_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_for_country(_tx(spark, folder), SAMPLE_COUNTRY)


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_year(_tx(spark, folder))


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_category(_tx(spark, folder))


def count_by_flow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_flow(_tx(spark, folder))


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_country(_tx(spark, folder))


def count_by_year_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_year_country(_tx(spark, folder))


def count_by_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_year_flow(_tx(spark, folder))


def count_by_category_flow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_category_flow(_tx(spark, folder))


def count_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_year_category(_tx(spark, folder))


def avg_amount_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_amount_by_year(_tx(spark, folder), SAMPLE_COUNTRY)


def avg_flow_amount_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_flow_amount_by_year(_tx(spark, folder), SAMPLE_COUNTRY, SAMPLE_FLOW)


def avg_amount_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_amount_by_country_year(_tx(spark, folder))


def avg_amount_by_country_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_amount_by_country_year_flow(_tx(spark, folder))


def avg_amount_by_year_all_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_amount_by_year_all_countries(_tx(spark, folder))


def extremes_for_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extremes_for_country_year(_tx(spark, folder), SAMPLE_COUNTRY, SAMPLE_YEAR)


def extremes_by_year_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extremes_by_year_country(_tx(spark, folder))


def extremes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extremes_by_year(_tx(spark, folder))


def extremes_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extremes_by_year_category(_tx(spark, folder))


def extremes_overall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extremes_overall(_tx(spark, folder))


def sum_amount_by_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sum_amount_by_year_flow(_tx(spark, folder))


def country_year_span(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_year_span(_tx(spark, folder))


def approx_distinct_countries_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_countries_by_year(_tx(spark, folder))


def approx_median_amount_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median_amount_by_year(_tx(spark, folder)).select("year", "median_amount", "n_amounts")


def approx_distinct_codes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    records = tables.read_trade_records(spark, tables.table_path(folder, "trade_records"))
    codes = records.select(F.col("country_or_area").alias("country"), "comm_code")
    return approx.approx_distinct_codes_by_country(codes)


# --- data-quality reviews of landed declarations ----------------------------


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_trade_records(spark, tables.table_path(folder, "trade_records"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_deliveries(_records(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(_records(spark, folder))


def extreme_declarations_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extreme_declarations_by_year(_records(spark, folder))


def main_exports_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.main_exports_by_country_year(_records(spark, folder))


def suspicious_unit_values(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.suspicious_unit_values(_records(spark, folder))


def late_arrivals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.late_arrivals_by_year(spark.read.parquet(tables.table_path(folder, "trade_arrivals")))


def current_declarations_job(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_folder(spark, "declarations")
    declarations.merge_month_by_month(_records(spark, folder), table)
    return declarations.current_declarations(spark, table)


# --- validated reading of delivered files -----------------------------------


def _feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed_lines(spark, tables.table_path(folder, "trade_feed_lines"))


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.read_transactions(_feed_lines(spark, folder))


def read_transactions_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return feed.read_transactions_lenient(_feed_lines(spark, folder))


def feed_file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_file_header_check(_feed_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "quarantine")
    return ingest.write_quarantine(feed.quarantine_bad_lines(_feed_lines(spark, folder)), target)


# --- text reports -----------------------------------------------------------


def write_key_count_report(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "category-counts")
    lines = text_reports.key_value_lines(reports.count_by_category(_tx(spark, folder)), "category", "n_transactions")
    text_reports.write_lines(lines, target)
    return text_reports.read_report(spark, target)


def write_extremes_pair_report(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "extremes-pair")
    pair = reports.extremes_for_country_year(_tx(spark, folder), SAMPLE_COUNTRY, SAMPLE_YEAR)
    text_reports.write_lines(text_reports.extremes_pair_lines(pair), target)
    return text_reports.read_report(spark, target)


def write_year_country_extremes_report(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "year-country-extremes")
    extremes = reports.extremes_by_year_country(_tx(spark, folder))
    text_reports.write_lines(text_reports.year_country_extremes_lines(extremes), target)
    return text_reports.read_report(spark, target)


def write_report_multi_file(spark: SparkSession, folder: str, num_files: int = 4) -> DataFrame:
    target = scratch_folder(spark, "year-country-extremes-parts")
    extremes = reports.extremes_by_year_country(_tx(spark, folder))
    text_reports.write_lines(text_reports.year_country_extremes_lines(extremes), target, num_files=num_files)
    return text_reports.read_report(spark, target)


def compact_report_output(spark: SparkSession, folder: str, num_files: int = 4) -> DataFrame:
    root = scratch_folder(spark, "compact-report")
    extremes = reports.extremes_by_year_country(_tx(spark, folder))
    text_reports.write_lines(text_reports.year_country_extremes_lines(extremes), f"{root}/parts", num_files=num_files)
    return compaction.compact_folder(spark, f"{root}/parts", f"{root}/compacted")


# --- compaction of many-part text folders ------------------------------------


def _text_parts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_text_parts(spark, tables.table_path(folder, "text_parts"))


def compact_text_parts(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "compacted")
    return compaction.compact_text_parts(spark, _text_parts(spark, folder), target)


def compact_text_parts_with_separator(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "compacted-separated")
    return compaction.compact_text_parts(
        spark, _text_parts(spark, folder), target, separator=compaction.DEFAULT_SEPARATOR
    )


def compact_text_parts_multi_file(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "compacted-files")
    return compaction.compact_into_files(spark, _text_parts(spark, folder), target)


# --- end-to-end report jobs over delivered files -----------------------------


def _report_job(spark: SparkSession, folder: str, report: str) -> DataFrame:
    target = scratch_folder(spark, report.replace("_", "-"))
    return jobs.run_report(
        spark, report, tables.table_path(folder, "trade_feed_lines"), target,
        country=SAMPLE_COUNTRY, year=SAMPLE_YEAR, flow=SAMPLE_FLOW,
    )


def country_count_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "country_count")


def year_count_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "year_count")


def category_count_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "category_count")


def flow_count_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "flow_count")


def country_mean_by_year_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "country_mean_by_year")


def country_year_extremes_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "country_year_extremes")


def country_export_mean_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "country_export_mean")


def year_country_extremes_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "year_country_extremes")


def all_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "all-reports")
    return jobs.run_all_reports(
        spark, tables.table_path(folder, "trade_feed_lines"), target, SAMPLE_COUNTRY, SAMPLE_YEAR, SAMPLE_FLOW
    )


def trade_balance_report_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "trade-balance")
    return jobs.run_trade_balance(spark, tables.table_path(folder, "trade_feed_lines"), target)


def comparative_advantage_report_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "advantage")
    return jobs.run_comparative_advantage(spark, tables.table_path(folder, "trade_feed_lines"), target)


# --- loading delivered files into tables --------------------------------------


def ingest_feed_to_table(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "ingested")
    return ingest.ingest_to_table(_feed_lines(spark, folder), root)


def incremental_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "incremental")
    return ingest.ingest_incrementally(_feed_lines(spark, folder), root)


# --- archived deliveries -----------------------------------------------------


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_archives(spark, tables.table_path(folder, "trade_archives"))


def read_zip_entries(spark: SparkSession, folder: str) -> DataFrame:
    return archives.read_zip_entries(_archives(spark, folder))


def read_tar_entries(spark: SparkSession, folder: str) -> DataFrame:
    return archives.read_tar_entries(_archives(spark, folder))


def archive_member_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_member_manifest(_archives(spark, folder))


def archive_unsafe_names(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_unsafe_names(_archives(spark, folder))


def corrupt_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    return archives.unreadable_archives(_archives(spark, folder))


def archived_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    unreadable = f"{scratch_folder(spark, 'archived')}/unreadable"
    return archived.archived_transactions(_archives(spark, folder), unreadable_target=unreadable)


def archived_feed_reports(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "archived-year-counts")
    return archived.archived_year_report(spark, _archives(spark, folder), target, unreadable_target=f"{target}-unreadable")


# --- streaming ----------------------------------------------------------------


def _stream_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    root = scratch_folder(spark, f"stream-{report.replace('_', '-')}")
    return stream_aggregates.run_report(spark, folder, report, root, file_glob="trade_records.parquet")


def stream_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_report(spark, folder, "count_by_year")


def stream_count_by_flow(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_report(spark, folder, "count_by_flow")


def stream_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_report(spark, folder, "count_by_country")


def stream_extremes_by_year_country(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_report(spark, folder, "extremes_by_year_country")


def stream_avg_amount_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_report(spark, folder, "avg_amount_by_country_year")


def stream_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_report(spark, folder, "arrivals_by_day")


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "stream-ingest")
    return stream_feed.run_ingest(spark, folder, root, file_glob="trade_feed_lines.parquet")


def stream_corrected_extremes(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "stream-corrections")
    return corrections.run_corrected_extremes(spark, folder, root, file_glob="trade_records.parquet")


def float32_faithful_reports(spark: SparkSession, folder: str) -> DataFrame:
    return float32.float32_report_lines(_tx(spark, folder), SAMPLE_COUNTRY, SAMPLE_YEAR, SAMPLE_FLOW)


# --- prices, weights and levels -----------------------------------------------


def missing_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """All declarations written with estimates for missing weights; the estimates are returned."""
    records = tables.read_trade_records(spark, tables.table_path(folder, "trade_records"))
    return prices.write_with_weights(spark, records, scratch_folder(spark, "weights"))


def trade_price_index_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_index_by_year(tables.read_trade_records(spark, tables.table_path(folder, "trade_records")))


def level_breaks_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return levels.level_breaks_by_country(tables.read_trade_records(spark, tables.table_path(folder, "trade_records")))
