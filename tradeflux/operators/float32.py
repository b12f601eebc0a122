"""The eight trade reports as a pipeline carrying amounts as 32-bit floats prints them.

Figures produced by jobs that hold amounts in 32-bit floats differ from exact
ones in their low digits: every value above 2^24 is rounded to the float32
grid. This module reproduces that view for comparison with such figures:

* extremes are the float32 of the largest and smallest amount, which is what a
  float32 pipeline prints whatever order it saw the rows in (rounding to float32
  preserves order);
* counts are unchanged;
* means are the float32 rounding of the mean of the float32 amounts. A float32
  pipeline that accumulates a running float32 sum adds rounding error that
  depends on the order in which rows reach the reducer; no distributed plan can
  reproduce that order, so the mean here is the deterministic float32 value
  closest to it.

Values are printed as whole numbers, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflux.session import checkpoint_root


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


def _as_float32(amount: Column) -> Column:
    return amount.cast("float")


def _whole(value: Column) -> Column:
    return F.coalesce(F.round(value.cast("double"), 0).cast("long").cast("string"), F.lit(""))


def summarize_float32(tx: DataFrame) -> DataFrame:
    """One row per (year, country, category, flow) with float32-carried measures."""
    carried = _as_float32(F.col("amount"))
    return tx.groupBy("year", "country", "category", "flow").agg(
        F.count(F.lit(1)).alias("n"),
        # Exact decimal sum of the float32 values: independent of row order.
        F.sum(carried.cast("decimal(38,10)")).alias("total"),
        F.count("amount").alias("n_amounts"),
        F.max(carried).alias("max_amount"),
        F.min(carried).alias("min_amount"),
    )


def _mean(summary: DataFrame, keys: list[str]) -> DataFrame:
    n = F.sum("n_amounts")
    mean = F.when(n > 0, (F.sum("total") / n).cast("float"))
    return summary.groupBy(*keys).agg(mean.alias("avg_amount"))


def float32_report_lines(tx: DataFrame, country: str, year: int, flow: str = "Export") -> DataFrame:
    """``report, line_no, line`` of the eight reports in their float32 rendering.

    The eight reports re-aggregate one summary (one row per year, reporter,
    chapter and flow, bounded by the label domain); it is checkpointed once so
    the declarations are scanned once, not once per report.
    """
    checkpoint_root(tx.sparkSession)
    summary = summarize_float32(tx).checkpoint(eager=True)
    of_country = summary.where(F.col("country") == F.lit(country))
    count = F.sum("n").alias("n_transactions")
    extremes = [F.max("max_amount").alias("max_amount"), F.min("min_amount").alias("min_amount")]

    def kv(df: DataFrame, key: str, value: Column, report: str) -> DataFrame:
        line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\t"), value)
        return df.select(
            F.lit(report).alias("report"),
            (F.col(key) if key == "year" else F.lit(None)).cast("int").alias("sort_1"),
            (F.col(key) if key != "year" else F.lit(None)).cast("string").alias("sort_2"),
            line.alias("line"),
        )

    parts = [
        kv(of_country.groupBy("country").agg(count), "country", F.col("n_transactions").cast("string"), "country_count"),
        kv(summary.groupBy("year").agg(count), "year", F.col("n_transactions").cast("string"), "year_count"),
        kv(summary.groupBy("category").agg(count), "category", F.col("n_transactions").cast("string"), "category_count"),
        kv(summary.groupBy("flow").agg(count), "flow", F.col("n_transactions").cast("string"), "flow_count"),
        kv(_mean(of_country, ["year"]), "year", _whole(F.col("avg_amount")), "country_mean_by_year"),
        kv(_mean(of_country.where(F.col("flow") == F.lit(flow)), ["year"]), "year", _whole(F.col("avg_amount")),
           "country_export_mean"),
    ]
    pair = of_country.where(F.col("year") == F.lit(int(year))).agg(*extremes)
    parts.append(
        pair.select(
            F.inline(
                F.array(
                    F.struct(F.lit(1).alias("sort_1"), F.concat(F.lit("Maior:\t"), _whole(F.col("max_amount"))).alias("line")),
                    F.struct(F.lit(2).alias("sort_1"), F.concat(F.lit("Menor:\t"), _whole(F.col("min_amount"))).alias("line")),
                )
            )
        ).select(F.lit("country_year_extremes").alias("report"), "sort_1", F.lit(None).cast("string").alias("sort_2"), "line")
    )
    per_pair = summary.groupBy("year", "country").agg(*extremes)
    parts.append(
        per_pair.select(
            F.lit("year_country_extremes").alias("report"),
            F.col("year").alias("sort_1"),
            F.col("country").alias("sort_2"),
            F.concat(
                F.coalesce(F.col("year").cast("string"), F.lit("")), F.lit("\t"),
                F.coalesce(F.col("country"), F.lit("")), F.lit("\tMaior: "), _whole(F.col("max_amount")),
                F.lit(", Menor: "), _whole(F.col("min_amount")),
            ).alias("line"),
        )
    )
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    # A report has at most one line per key of its (small) key domain.
    order = Window.partitionBy("report").orderBy(F.col("sort_1").asc_nulls_first(), F.col("sort_2").asc_nulls_first())
    return lines.select("report", F.row_number().over(order).cast("long").alias("line_no"), "line")

