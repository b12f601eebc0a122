"""Duplicate deliveries and label variants against exact SQL and made-up edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_same_rows, duckdb_over, scale_folder
from tradeflux.operators import quality
from tradeflux.plans import folder_queries as fq
from tradeflux.schema import TRADE_RECORDS_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_duplicate_deliveries_match_sql(spark, scale):
    folder = scale_folder(scale)
    expected = duckdb_over(folder).execute(quality.DUPLICATE_DELIVERIES_SQL).fetchall()
    assert expected, "the tables hold repeated deliveries"
    assert_same_rows(fq.duplicate_deliveries(spark, folder), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_label_variants_match_sql(spark, scale):
    folder = scale_folder(scale)
    expected = duckdb_over(folder).execute(quality.LABEL_VARIANTS_SQL).fetchall()
    assert_same_rows(fq.label_variants(spark, folder), expected)


def _record(record_id, country, flow, amount, minute, category="01_a", year=2001):
    return (
        record_id, country, year, "010101", "Live horses", flow, amount, None,
        "No Quantity", None, category, dt.datetime(2024, 1, 1, 0, minute),
    )


def t(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


def test_duplicate_versions_edge_rows(spark):
    # Made-up deliveries: exact copies, a changed amount, and nulls in swapped
    # places that a naive hash of the values would confuse.
    rows = [
        _record(1, "A", "Export", Decimal("5.00"), 1),
        _record(1, "A", "Export", Decimal("5.00"), 9),
        _record(2, "A", "Export", Decimal("5.00"), 1),
        _record(2, "A", "Export", Decimal("6.00"), 2),
        _record(2, "A", "Export", Decimal("6.00"), 3),
        _record(3, "X", None, None, 1),
        _record(3, None, "X", None, 2),
        _record(4, "B", "Import", None, 4),
    ]
    records = spark.createDataFrame(rows, TRADE_RECORDS_SCHEMA)
    got = quality.duplicate_deliveries(records)
    assert_same_rows(
        got,
        [(1, 2, 1, False, t(1), t(9)), (2, 3, 2, True, t(1), t(3)), (3, 2, 2, True, t(1), t(2))],
        columns=["record_id", "n_copies", "n_versions", "values_differ", "first_received_at", "last_received_at"],
    )


def test_label_variants_edge_rows(spark):
    # Made-up labels: case and space variants, a tie broken by byte order, and
    # a label that differs inside the word (not a variant).
    rows = [
        _record(1, "Valdoria", "Export", None, 1),
        _record(2, "Valdoria", "Export", None, 1),
        _record(3, "VALDORIA", "export", None, 1),
        _record(4, " Valdoria", "Export ", None, 1),
        _record(5, "Valdoría", "Import", None, 1),
        _record(9, "Valdoria\u00a0", "Import", None, 1),
        _record(10, "Valdoria\t", "Import", None, 1),
        _record(6, "b", "Import", None, 1, category="x"),
        _record(7, "B", "Import", None, 1, category="x"),
        _record(8, None, None, None, 1, category=None),
    ]
    records = spark.createDataFrame(rows, TRADE_RECORDS_SCHEMA)
    got = quality.label_variants(records)
    assert_same_rows(
        got,
        [
            ("country_or_area", "VALDORIA", "Valdoria", 1, 2),
            ("country_or_area", " Valdoria", "Valdoria", 1, 2),
            ("country_or_area", "Valdoria\u00a0", "Valdoria", 1, 2),
            ("country_or_area", "Valdoria\t", "Valdoria", 1, 2),
            ("country_or_area", "b", "B", 1, 1),
            ("flow", "export", "Export", 1, 2),
            ("flow", "Export ", "Export", 1, 2),
        ],
        columns=["field", "label", "canonical_label", "n_rows", "n_canonical_rows"],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_extreme_declarations_match_sql(spark, scale):
    folder = scale_folder(scale)
    expected = duckdb_over(folder).execute(quality.EXTREME_DECLARATIONS_BY_YEAR_SQL).fetchall()
    assert expected
    assert_same_rows(fq.extreme_declarations_by_year(spark, folder), expected)


def test_extreme_declarations_edge_rows(spark):
    # Made-up declarations: a tie at the maximum, copies of the chosen id with
    # different flows, a null year, a year whose amounts are all null, and a
    # year with a single value that is both its maximum and its minimum.
    D = Decimal
    rows = [
        _record(7, "B", "Export", D("9.00"), 1, year=2001),
        _record(3, "A", "Import", D("9.00"), 1, year=2001),
        _record(3, "A", "Export", D("9.00"), 2, year=2001),
        _record(5, "C", "Export", D("-1.00"), 1, year=2001),
        _record(6, "D", "Export", D("4.00"), 1, year=None),
        _record(8, "E", "Export", None, 1, year=2002),
        _record(9, "F", None, D("2.50"), 1, year=2003),
    ]
    got = quality.extreme_declarations_by_year(spark.createDataFrame(rows, TRADE_RECORDS_SCHEMA))
    assert_same_rows(
        got,
        [
            (2001, D("9.00"), 3, 3, "A", "010101", "Export", D("-1.00"), 1, 5, "C", "010101", "Export"),
            (None, D("4.00"), 1, 6, "D", "010101", "Export", D("4.00"), 1, 6, "D", "010101", "Export"),
            (2003, D("2.50"), 1, 9, "F", "010101", None, D("2.50"), 1, 9, "F", "010101", None),
        ],
    )
