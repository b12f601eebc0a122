"""Trade reports against reference SQL, edge cases and report invariants."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_over, scale_folder
from tradeflux.operators import reports
from tradeflux.plans import folder_queries as fq
from tradeflux.sources import tables

PARAMS = {"country": fq.SAMPLE_COUNTRY, "year": fq.SAMPLE_YEAR, "flow": fq.SAMPLE_FLOW}

CASES = [
    ("count_for_country", reports.COUNT_FOR_COUNTRY_SQL),
    ("count_by_year", reports.COUNT_BY_YEAR_SQL),
    ("count_by_category", reports.COUNT_BY_CATEGORY_SQL),
    ("count_by_flow", reports.COUNT_BY_FLOW_SQL),
    ("count_by_country", reports.COUNT_BY_COUNTRY_SQL),
    ("count_by_year_country", reports.COUNT_BY_YEAR_COUNTRY_SQL),
    ("count_by_year_flow", reports.COUNT_BY_YEAR_FLOW_SQL),
    ("count_by_category_flow", reports.COUNT_BY_CATEGORY_FLOW_SQL),
    ("count_by_year_category", reports.COUNT_BY_YEAR_CATEGORY_SQL),
    ("avg_amount_by_year", reports.AVG_AMOUNT_BY_YEAR_SQL),
    ("avg_flow_amount_by_year", reports.AVG_FLOW_AMOUNT_BY_YEAR_SQL),
    ("avg_amount_by_country_year", reports.AVG_AMOUNT_BY_COUNTRY_YEAR_SQL),
    ("avg_amount_by_country_year_flow", reports.AVG_AMOUNT_BY_COUNTRY_YEAR_FLOW_SQL),
    ("avg_amount_by_year_all_countries", reports.AVG_AMOUNT_BY_YEAR_ALL_COUNTRIES_SQL),
    ("extremes_for_country_year", reports.EXTREMES_FOR_COUNTRY_YEAR_SQL),
    ("extremes_by_year_country", reports.EXTREMES_BY_YEAR_COUNTRY_SQL),
    ("extremes_by_year", reports.EXTREMES_BY_YEAR_SQL),
    ("extremes_by_year_category", reports.EXTREMES_BY_YEAR_CATEGORY_SQL),
    ("extremes_overall", reports.EXTREMES_OVERALL_SQL),
    ("sum_amount_by_year_flow", reports.SUM_AMOUNT_BY_YEAR_FLOW_SQL),
    ("country_year_span", reports.COUNTRY_YEAR_SPAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, scale, name, sql):
    folder = scale_folder(scale)
    result = getattr(fq, name)(spark, folder)
    con = duckdb_over(folder)
    expected = con.execute(sql.format(**PARAMS)).fetchall()
    assert_same_rows(result, expected)


# Nine made-up rows with known answers: a half to round, duplicates, a null
# amount, labels with commas and accents, zero and a value beyond 32 bits.
EDGE_ROWS = [
    ("Brazil", 2016, "01_live_animals", "Export", Decimal("2")),
    ("Brazil", 2016, "01_live_animals", "Export", Decimal("3")),
    ("Brazil", 2016, "10_cereals", "Re-Export", Decimal("16777217")),
    ("Brazil", 2015, "10_cereals", "Import", Decimal("10")),
    ("Brazil", 2015, "10_cereals", "Import", Decimal("10")),
    ("Brazil", 2015, "10_cereals", "Export", None),
    ("China, Macao SAR", 2016, "50_silk", "Re-Import", Decimal("436949155841")),
    ("Côte d'Ivoire", 1988, "50_silk", "Export", Decimal("0")),
    ("Czech Rep.", 1988, "50_silk", "Import", Decimal("7")),
]
TX_DDL = "country string, year int, category string, flow string, amount decimal(18,2)"


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, TX_DDL)


def test_edge_counts(edge):
    assert_same_rows(reports.count_for_country(edge, "Brazil"), [("Brazil", 6)])
    assert reports.count_for_country(edge, "Peru").count() == 0
    assert_same_rows(reports.count_by_year(edge), [(1988, 2), (2015, 3), (2016, 4)])
    assert_same_rows(
        reports.count_by_category(edge), [("01_live_animals", 2), ("10_cereals", 4), ("50_silk", 3)]
    )
    assert_same_rows(
        reports.count_by_flow(edge), [("Export", 4), ("Import", 3), ("Re-Export", 1), ("Re-Import", 1)]
    )


def test_edge_means_round_half_away_from_zero(edge):
    assert_same_rows(reports.avg_amount_by_year(edge, "Brazil"), [(2015, 10), (2016, 5592407)])
    assert_same_rows(reports.avg_flow_amount_by_year(edge, "Brazil"), [(2015, None), (2016, 3)])


def test_edge_extremes(edge):
    D = Decimal
    assert_same_rows(reports.extremes_for_country_year(edge, "Brazil", 2016), [(D("16777217"), D("2"))])
    assert_same_rows(reports.extremes_for_country_year(edge, "Peru", 2016), [(None, None)])
    assert_same_rows(
        reports.extremes_by_year_country(edge),
        [
            (1988, "Czech Rep.", D("7"), D("7")),
            (1988, "Côte d'Ivoire", D("0"), D("0")),
            (2015, "Brazil", D("10"), D("10")),
            (2016, "Brazil", D("16777217"), D("2")),
            (2016, "China, Macao SAR", D("436949155841"), D("436949155841")),
        ],
    )


def test_negative_means_round_away_from_zero(spark):
    rows = [("X", 1, "c", "Export", Decimal("-2")), ("X", 1, "c", "Export", Decimal("-3"))]
    df = spark.createDataFrame(rows, TX_DDL)
    assert_same_rows(reports.avg_amount_by_year(df, "X"), [(1, -3)])


def test_invariants_hold(spark):
    tx = tables.transactions_from_records(
        tables.read_trade_records(spark, f"{scale_folder('sf0.01')}/trade_records.parquet")
    )
    n = tx.count()
    for report in (reports.count_by_year, reports.count_by_category, reports.count_by_flow):
        assert report(tx).agg(F.sum("n_transactions")).first()[0] == n
    pair = reports.extremes_by_year_country(tx).where(
        (F.col("country") == fq.SAMPLE_COUNTRY) & (F.col("year") == fq.SAMPLE_YEAR)
    )
    single = reports.extremes_for_country_year(tx, fq.SAMPLE_COUNTRY, fq.SAMPLE_YEAR)
    assert tuple(pair.select("max_amount", "min_amount").first()) == tuple(single.first())
    yearly = {r.year for r in reports.avg_amount_by_year(tx, fq.SAMPLE_COUNTRY).collect()}
    exports = {r.year for r in reports.avg_flow_amount_by_year(tx, fq.SAMPLE_COUNTRY).collect()}
    assert exports <= yearly
    assert reports.extremes_by_year_country(tx).where(F.col("max_amount") < F.col("min_amount")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, edge):
    base = sorted(reports.avg_amount_by_country_year_flow(edge).collect())
    for n in (1, 3, 7):
        assert sorted(reports.avg_amount_by_country_year_flow(edge.repartition(n)).collect()) == base


def test_float32_view_rounds_to_the_float_grid(edge):
    from tradeflux.operators.float32 import float32_report_lines

    lines = {(r.report, r.line_no): r.line for r in float32_report_lines(edge, "Brazil", 2016).collect()}
    assert lines[("country_year_extremes", 1)] == "Maior:\t16777216"
    assert lines[("country_year_extremes", 2)] == "Menor:\t2"
    assert lines[("year_country_extremes", 5)] == "2016\tChina, Macao SAR\tMaior: 436949155840, Menor: 436949155840"
    assert lines[("country_mean_by_year", 2)] == "2016\t5592407"
    assert lines[("year_count", 1)] == "1988\t2"
