"""Physical plans: map-side aggregation, pushed filters, pruned columns, no Python in the reports."""

from __future__ import annotations

import pytest

from conftest import scale_folder
from tradeflux.plans import folder_queries as fq

REPORTS = [
    "count_for_country",
    "count_by_year",
    "count_by_category",
    "count_by_flow",
    "avg_amount_by_year",
    "extremes_for_country_year",
    "avg_flow_amount_by_year",
    "extremes_by_year_country",
    "avg_amount_by_country_year_flow",
    "sum_amount_by_year_flow",
    "country_year_span",
    "approx_distinct_countries_by_year",
    "approx_median_amount_by_year",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_aggregate_map_side_without_python(spark, name):
    plan = _plan(getattr(fq, name)(spark, scale_folder("sf0.01")))
    assert "partial_" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["count_for_country", "avg_amount_by_year", "extremes_for_country_year", "avg_flow_amount_by_year"])
def test_parameter_filters_reach_the_scan(spark, name):
    plan = _plan(getattr(fq, name)(spark, scale_folder("sf0.01")))
    pushed = [part.split("]")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert any("EqualTo(country_or_area,Valdoria)" in filters for filters in pushed)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(fq.count_by_flow(spark, scale_folder("sf0.01")))
    assert "ReadSchema: struct<flow:string>" in plan
    plan = _plan(fq.extremes_by_year_country(spark, scale_folder("sf0.01")))
    assert "ReadSchema: struct<country_or_area:string,year:int,trade_usd:decimal(18,2)>" in plan


def test_feed_validation_runs_in_the_jvm(spark):
    plan = _plan(fq.read_transactions(spark, scale_folder("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The header side is small here, so it is broadcast and the lines are not shuffled.
    assert "BroadcastHashJoin" in plan
    assert plan.count("regexp_extract_all") <= 2


def test_reviews_read_only_what_they_need(spark):
    plan = _plan(fq.label_variants(spark, scale_folder("sf0.01")))
    assert "ReadSchema: struct<country_or_area:string,flow:string,category:string>" in plan
    # The declarations are scanned while the tie rows are checkpointed; the
    # returned plan reads only that checkpoint.
    plan = _plan(fq.extreme_declarations_by_year(spark, scale_folder("sf0.01")))
    assert "FileScan parquet" not in plan
