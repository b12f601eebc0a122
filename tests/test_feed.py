"""Validated, lenient and quarantine reads of delivered files against a plain Python reading."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import assert_same_rows, scale_folder, sorted_rows
from plain_feed_reading import parse
from tradeflux.functions.delimited import split_fields
from tradeflux.sources import feed, tables

LINES_DDL = "file_name string, line_no bigint, line string"


def _lines(spark, scale):
    return tables.read_feed_lines(spark, f"{scale_folder(scale)}/trade_feed_lines.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reads_match_plain_reading(spark, scale):
    lines = _lines(spark, scale)
    valid, lenient, rejected = parse([tuple(r) for r in lines.collect()])
    assert_same_rows(feed.read_transactions(lines), valid)
    assert_same_rows(feed.read_transactions_lenient(lines), lenient)
    got = feed.quarantine_bad_lines(lines).select("file_name", "line_no", "line").collect()
    assert sorted_rows(got) == sorted_rows(rejected)


def test_split_fields_quoting(spark):
    # Made-up lines covering empty fields, quoted separators and doubled quotes.
    cases = [
        ("a;b;c", ["a", "b", "c"]),
        (";x", ["", "x"]),
        ("a;", ["a", ""]),
        (";;", ["", "", ""]),
        ('"x;y";z', ["x;y", "z"]),
        ('a;"say ""hi""";b', ["a", 'say "hi"', "b"]),
        ('"";b', ["", "b"]),
        ("", [""]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [r[0] for r in df.select(split_fields(df.line)).collect()]
    assert got == [expected for _, expected in cases]


def test_validation_rules(spark):
    # Made-up delivery with one example of each rule.
    header = "year;country_or_area;flow;trade_usd;category;note"
    rows = [
        ("f", 1, "\ufeff" + header + "\r"),
        ("f", 2, " 2001 ;A;Export; 12.50 ;01_x;n\r"),
        ("f", 3, "+2002;B;Import;-3;02_y;"),
        ("f", 4, "FY2003;C;Import;3;02_y;"),
        ("f", 5, "2004;D;Import;1,234;02_y;"),
        ("f", 6, "2005;;Import;3;02_y;"),
        ("f", 7, "2006;E;Import;3;02_y"),
        ("f", 8, "2007;F;Import;3.125;02_y;"),
        ("f", 9, ""),
        ("f", 10, "\r"),
        ("f", 11, '2008;"G; Ltd";Re-Export;7;03_z;"x"'),
        ("g", 1, "country_or_area;year;flow;trade_usd"),
        ("g", 2, "H;2009;Export;1"),
        ("h", 2, "I;2010;Export;1;01_x"),
    ]
    lines = spark.createDataFrame(rows, LINES_DDL)
    D = Decimal
    assert_same_rows(
        feed.read_transactions(lines),
        [
            ("f", 2, "A", 2001, "01_x", "Export", D("12.50")),
            ("f", 3, "B", 2002, "02_y", "Import", D("-3.00")),
            ("f", 11, "G; Ltd", 2008, "03_z", "Re-Export", D("7.00")),
        ],
    )
    rejected = {r.line_no: r.reason for r in feed.quarantine_bad_lines(lines).where("file_name = 'f'").collect()}
    assert sorted(rejected) == [4, 5, 6, 7, 8]
    assert feed.quarantine_bad_lines(lines).where("file_name != 'f'").count() == 2
    lenient = {(r.file_name, r.line_no): r for r in feed.read_transactions_lenient(lines).collect()}
    assert lenient[("f", 4)].year is None and lenient[("f", 4)].amount == D("3.00")
    assert lenient[("f", 6)].country is None
    assert lenient[("f", 7)].category == "02_y"
    assert lenient[("g", 2)].category is None
    assert len(lenient) == 10


def test_header_check(spark):
    rows = [
        ("a", 1, "\ufeffcountry_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"),
        ("a", 2, "X;2001;1;c;Export;5;1;u;1;01_x"),
        ("a", 3, "X;2001;1;c;Export;n/a;1;u;1;01_x"),
        ("b", 1, "year;country_or_area;flow;trade_usd;note\r"),
    ]
    result = {r.file_name: r for r in feed.feed_file_header_check(spark.createDataFrame(rows, LINES_DDL)).collect()}
    assert result["a"].missing_columns == [] and result["a"].extra_columns == []
    assert (result["a"].n_data_lines, result["a"].n_valid_lines) == (2, 1)
    assert result["b"].header_columns == ["year", "country_or_area", "flow", "trade_usd", "note"]
    assert result["b"].missing_columns == [
        "comm_code", "commodity", "weight_kg", "quantity_name", "quantity", "category"
    ]
    assert result["b"].extra_columns == ["note"]
    assert (result["b"].n_data_lines, result["b"].n_valid_lines) == (0, 0)


def test_header_check_counts_agree_with_reads(spark):
    lines = _lines(spark, "sf0.01")
    checks = feed.feed_file_header_check(lines)
    totals = checks.selectExpr("sum(n_data_lines)", "sum(n_valid_lines)").first()
    assert totals[1] == feed.read_transactions(lines).count()
    assert totals[0] == feed.read_transactions_lenient(lines).count()
