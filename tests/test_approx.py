"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from conftest import scale_folder
from tradeflux.plans import folder_queries as fq
from tradeflux.sources import tables


def _records(spark, scale):
    return tables.read_trade_records(spark, f"{scale_folder(scale)}/trade_records.parquet").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_countries_within_five_percent(spark, scale):
    exact = defaultdict(set)
    for r in _records(spark, scale):
        exact[r.year]
        if r.country_or_area is not None:
            exact[r.year].add(r.country_or_area)
    got = {r.year: r.n_countries for r in fq.approx_distinct_countries_by_year(spark, scale_folder(scale)).collect()}
    assert set(got) == set(exact)
    for year, labels in exact.items():
        assert abs(got[year] - len(labels)) <= 0.05 * len(labels)
        assert (got[year] == 0) == (len(labels) == 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_codes_within_five_percent(spark, scale):
    exact = defaultdict(set)
    for r in _records(spark, scale):
        if r.country_or_area is not None:
            exact[r.country_or_area].add(r.comm_code)
    got = {r.country: r.n_codes for r in fq.approx_distinct_codes_by_country(spark, scale_folder(scale)).collect()}
    assert set(got) == set(exact)
    for country, codes in exact.items():
        assert abs(got[country] - len(codes)) <= 0.05 * len(codes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_rank_within_one_percent(spark, scale):
    values = defaultdict(list)
    for r in _records(spark, scale):
        if r.trade_usd is not None:
            values[r.year].append(r.trade_usd)
    got = {r.year: (r.median_amount, r.n_amounts) for r in fq.approx_median_amount_by_year(spark, scale_folder(scale)).collect()}
    assert set(got) == set(values)
    for year, vs in values.items():
        median, n = got[year]
        assert n == len(vs)
        assert median in vs
        lo = sum(1 for v in vs if v < median) + 1
        hi = sum(1 for v in vs if v <= median)
        middle = math.ceil(n / 2)
        nearest = min(max(middle, lo), hi)
        assert abs(nearest - middle) <= 0.01 * n
