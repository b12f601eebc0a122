"""Reviews and merged declarations against exact SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_over, scale_folder
from tradeflux.operators import reports, reviews
from tradeflux.plans import compaction, declarations, jobs, report_check
from tradeflux.plans import folder_queries as fq
from tradeflux.schema import TRADE_RECORDS_SCHEMA
from tradeflux.sinks import text_reports
from tradeflux.sources import tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (fq.main_exports_by_country_year, reviews.MAIN_EXPORTS_BY_COUNTRY_YEAR_SQL),
        (fq.suspicious_unit_values, reviews.SUSPICIOUS_UNIT_VALUES_SQL),
        (fq.late_arrivals_by_year, reviews.LATE_ARRIVALS_BY_YEAR_SQL),
        (fq.current_declarations_job, declarations.CURRENT_DECLARATIONS_SQL),
    ],
)
def test_matches_sql(spark, scale, query, sql):
    folder = scale_folder(scale)
    expected = duckdb_over(folder).execute(sql).fetchall()
    assert expected
    assert_same_rows(query(spark, folder), expected)


def _version(record_id, day, amount, month=1):
    at = dt.datetime(2024, month, day)
    return (record_id, "A", 2001, "0101", "Horses", "Export", amount, None, "No Quantity", None, "01_a", at)


def test_merging_again_changes_nothing_and_older_versions_lose(spark, scratch):
    table = f"{scratch}/table"
    january = spark.createDataFrame([_version(1, 5, Decimal(1)), _version(1, 6, None)], TRADE_RECORDS_SCHEMA)
    february = spark.createDataFrame([_version(1, 1, Decimal(3), 2), _version(2, 1, Decimal(4), 2)], TRADE_RECORDS_SCHEMA)
    for batch in (february, january, january, february):
        declarations.merge_months(batch, table)
    got = declarations.current_declarations(spark, table).select("record_id", "trade_usd", "n_deliveries")
    assert_same_rows(got, [(1, Decimal(3), 3), (2, Decimal(4), 1)])


def test_failed_merge_leaves_the_table(spark, scratch):
    table = f"{scratch}/table"
    good = spark.createDataFrame([_version(1, 5, Decimal(1))], TRADE_RECORDS_SCHEMA)
    declarations.merge_months(good, table)
    broken = good.withColumn("category", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        declarations.merge_months(broken, table)
    assert declarations.current_declarations(spark, table).count() == 1


def test_report_check_finds_changed_and_missing_pairs(spark, scratch):
    rows = [_version(1, 1, Decimal(10)), _version(2, 9, Decimal(30)), (3, "B", 2002, *_version(3, 9, Decimal(5))[3:])]
    spark.createDataFrame(rows, TRADE_RECORDS_SCHEMA).write.parquet(f"{scratch}/records")
    old = tables.transactions_from_records(spark.createDataFrame(rows[:1], TRADE_RECORDS_SCHEMA))
    lines = text_reports.year_country_extremes_lines(reports.extremes_by_year_country(old))
    text_reports.write_lines(lines, f"{scratch}/published")
    got = report_check.check_published(spark, f"{scratch}/published", f"{scratch}/records")
    assert_same_rows(got, [(2001, "A", 10, 10, 30, 10), (2002, "B", None, None, 5, 5)])


def test_trade_balance_sums_both_flows(spark, scratch):
    folder = scale_folder("sf0.01")
    path = tables.table_path(folder, "trade_feed_lines")
    got = jobs.run_trade_balance(spark, path, f"{scratch}/report")
    sums = {}
    for r in jobs.valid_transactions(spark, path).where("flow in ('Export', 'Import')").collect():
        pair = sums.setdefault((r["country"], r["year"]), {"Export": Decimal(0), "Import": Decimal(0)})
        pair[r["flow"]] += r["amount"]
    assert_same_rows(got, [(*k, v["Export"], v["Import"], v["Export"] - v["Import"]) for k, v in sums.items()])
    lines = [r["line"].split("\t") for r in text_reports.read_report(spark, f"{scratch}/report").orderBy("line_no").collect()]
    assert [(int(x[0]), x[1]) for x in lines] == sorted(((y, c) for c, y in sums), key=lambda k: (k[0], k[1].encode()))


@pytest.mark.parametrize("num_files", [1, 4, 7])
def test_several_files_hold_the_lines_of_the_single_one(spark, scratch, num_files):
    parts = spark.createDataFrame(
        [("a", "part-0", "1\n2\n\n"), ("a", "part-1", "4\n5\r\n6"), ("b", "part-0", "x\ny\n"), ("c", "part-0", "")],
        "dataset string, file_name string, content string",
    )
    got = compaction.compact_into_files(spark, parts, f"{scratch}/out", num_files).collect()
    whole = compaction.text_parts_lines(parts)
    assert_same_rows(whole, [(r["dataset"], r["line_no"], r["line"]) for r in got])
    for name, lines in (("a", 6), ("b", 2)):
        numbers = [r["file_no"] for r in sorted(got, key=lambda r: r["line_no"]) if r["dataset"] == name]
        assert numbers == sorted(numbers)
        assert set(numbers) == set(range(1, min(num_files, lines) + 1))
