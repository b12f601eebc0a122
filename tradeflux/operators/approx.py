"""Approximate per-group statistics with bounded memory per group.

Exact distinct counts and medians need every distinct value (or every value)
of a group in one place, which a reporter holding a large share of rows makes
expensive. These reports use mergeable sketches instead: HyperLogLog for
distinct counts and Greenwald-Khanna summaries for the median. Both combine
map-side, so a shuffle carries one small sketch per group and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 buckets: a relative standard deviation of 0.8%, and close to exact for groups of
# up to some hundred values, which the sketch keeps as a list.
DISTINCT_LG_BUCKETS = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, lg_buckets: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_buckets)), F.lit(0))


def approx_distinct_countries_by_year(tx: DataFrame, lg_buckets: int = DISTINCT_LG_BUCKETS) -> DataFrame:
    """Estimated number of distinct non-null reporter labels per year."""
    return tx.groupBy("year").agg(_distinct("country", lg_buckets).alias("n_countries"))


def approx_median_amount_by_year(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median amount and exact number of amounts per year.

    Years without any non-null amount get no row. The median is a value that
    occurs in the year, with a rank within ``n / accuracy`` of the middle rank.
    """
    amounts = tx.where(F.col("amount").isNotNull())
    return amounts.groupBy("year").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
        F.count(F.lit(1)).alias("n_amounts"),
    )


def approx_distinct_codes_by_country(records: DataFrame, lg_buckets: int = DISTINCT_LG_BUCKETS) -> DataFrame:
    """Estimated number of distinct commodity codes per non-null reporter.

    ``records`` needs ``country`` and ``comm_code`` columns; codes compare as
    text, leading zeros kept.
    """
    return (
        records.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(_distinct("comm_code", lg_buckets).alias("n_codes"))
    )
