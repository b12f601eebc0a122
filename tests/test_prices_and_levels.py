"""Weights, prices, levels and specialisation against SQL, exhaustive search and made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import duckdb_over, scale_folder, sorted_rows
from tradeflux.operators import levels, prices
from tradeflux.plans import folder_queries as fq
from tradeflux.plans import jobs
from tradeflux.sinks import text_reports
from tradeflux.sources import tables


def assert_close(found, expected):
    """The same rows, but for the last digits of sums of doubles."""
    found, expected = sorted_rows(found), sorted_rows(expected)
    assert len(found) == len(expected) > 0
    for a, b in zip(found, expected, strict=True):
        assert a == tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [(fq.missing_weights_job, prices.MISSING_WEIGHTS_SQL), (fq.trade_price_index_by_year, prices.PRICE_INDEX_BY_YEAR_SQL)],
)
def test_matches_sql(spark, scale, query, sql):
    folder = scale_folder(scale)
    assert_close(query(spark, folder).collect(), duckdb_over(folder).execute(sql).fetchall())


def test_known_weights_stay_and_missing_ones_are_marked(spark, scratch):
    given = [(1, "a", "Export", 2001, Decimal(10), 2.0), (2, "a", "Export", 2001, Decimal(20), None), (3, "a", None, None, Decimal(5), math.nan),
             (4, "b", "Export", 2001, Decimal(7), None), (5, "a", "Export", 2001, Decimal(-1), None), (6, "a", "Export", 2001, None, 0.0),
             (2, "a", "Export", 2001, Decimal(20), None)]
    records = spark.createDataFrame(given, "record_id long, comm_code string, flow string, year int, trade_usd decimal(18,2), weight_kg double")
    found = prices.write_with_weights(spark, records, f"{scratch}/out", min_rows=1)
    assert sorted_rows(found.collect()) == sorted_rows(
        [(2, 5.0, "year", 4.0), (2, 5.0, "year", 4.0), (3, 5.0, "code", 1.0), (4, None, None, None), (5, None, None, None)]
    )
    table = spark.read.parquet(f"{scratch}/out")
    assert sorted((r["record_id"], r["weight_kg"]) for r in table.where("NOT weight_missing").collect()) == [(1, 2.0), (6, 0.0)]
    assert table.count() == len(given)
    with pytest.raises(FileExistsError):
        prices.write_with_weights(spark, records, f"{scratch}/out")


def test_periods_are_the_best_of_all_divisions():
    rng = random.Random(1)

    def cost(values, begins):
        parts = [values[a:b] for a, b in zip(begins, [*begins[1:], len(values)], strict=True)]
        return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + 10 for p in parts)

    for size in [*range(1, 10)] * 8:
        values = [rng.choice([0, 0, 5, 5.5, 12]) + rng.choice([0, 0, rng.random()]) for _ in range(size)]
        every = [[0, *c] for n in range(size) for c in itertools.combinations(range(1, size), n)]
        least = min(cost(values, begins) for begins in every)
        expected = min((b for b in every if cost(values, b) < least + 1e-9), key=lambda b: (len(b), b))
        assert levels.best_periods(values, 10) == expected
    assert levels.best_periods([], 10) == []


def test_levels_by_country(spark):
    rows = [("A", y, Decimal(100 if y < 2005 else 100_000)) for y in range(2000, 2010) for _ in range(3)]
    rows += [("B", 2001, Decimal(-5)), ("B", 2003, Decimal(8)), (None, 2001, Decimal(1)), ("C", None, Decimal(1)), ("D", 2001, None)]
    records = spark.createDataFrame(rows, "country_or_area string, year int, trade_usd decimal(18,2)")
    found = levels.level_breaks_by_country(records).collect()
    assert_close(found, [("A", 2000, 2004, 5, 100.0), ("A", 2005, 2009, 5, 100_000.0), ("B", 2003, 2003, 1, 8.0)])


def test_every_year_with_a_positive_mean_lies_in_one_period(spark):
    folder = scale_folder("sf0.01")
    n = duckdb_over(folder).execute(
        "SELECT count(*) FROM (SELECT 1 FROM trade_records WHERE country_or_area IS NOT NULL AND year IS NOT NULL "
        "GROUP BY country_or_area, year HAVING avg(trade_usd) > 0)"
    ).fetchone()[0]
    assert fq.level_breaks_by_country(spark, folder).agg({"n_years": "sum"}).first()[0] == n


def test_comparative_advantage(spark, scratch):
    path = tables.table_path(scale_folder("sf0.01"), "trade_feed_lines")
    found = jobs.run_comparative_advantage(spark, path, f"{scratch}/report").collect()
    sums = defaultdict(Decimal)
    for r in jobs.valid_transactions(spark, path).where("flow = 'Export'").collect():
        for key in itertools.product((r["country"], None), (r["category"], None)):
            sums[(r["year"], *key)] += r["amount"]

    def advantage(y, country, category):
        own, whole, common = sums[y, country, None], sums[y, None, None], sums[y, None, category]
        return float(sums[y, country, category] / own / (common / whole)) if own and whole and common else None

    expected = [(*k, v, advantage(*k)) for k, v in sums.items() if None not in k]
    assert_close(found, expected)
    lines = [r["line"] for r in text_reports.read_report(spark, f"{scratch}/report").orderBy("line_no").collect()]
    ordered = sorted(found, key=lambda r: (r["year"], r["country"].encode(), r["category"].encode()))
    assert [x.split("\t")[:3] for x in lines] == [[str(r["year"]), r["country"], r["category"]] for r in ordered]
    assert all(x.split("\t")[3] == "" if r["advantage"] is None else abs(float(x.split("\t")[3]) - r["advantage"]) <= 0.00501 for x, r in zip(lines, ordered, strict=True))
