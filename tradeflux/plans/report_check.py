"""Checks a published report of yearly extremes against freshly computed figures.

Command line::

    python -m tradeflux.plans.report_check PUBLISHED --input PATH --output FOLDER

``PUBLISHED`` is the report's folder or file, ``PATH`` a Parquet table of declarations.
The differences are written to the new folder ``FOLDER`` as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.functions.amounts import whole_number
from tradeflux.operators import reports
from tradeflux.sources import tables

_LINE = r"^(-?\d+)\t([^\t]*)\tMaior: (-?\d+), Menor: (-?\d+)$"


def reportable(tx: DataFrame) -> DataFrame:
    """Transactions that a report line can show: nothing null, no tab or line break in the label."""
    return tx.dropna(subset=["year", "country", "amount"]).where(~F.col("country").rlike(r"[\t\n\r]"))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """``year, country, published_max, published_min`` of every line of a report; a malformed line is an error."""
    lines = spark.read.option("lineSep", "\n").text(path)
    wrong = F.raise_error(F.concat(F.lit("not a line of a report of extremes: "), F.col("value")))
    value = F.when(F.col("value").rlike(_LINE), F.col("value")).otherwise(wrong.cast("string"))

    def part(i: int) -> Column:
        return F.regexp_extract(value, _LINE, i)

    return lines.select(
        part(1).cast("int").alias("year"), part(2).alias("country"),
        part(3).cast("long").alias("published_max"), part(4).cast("long").alias("published_min"),
    )


def check_published(spark: SparkSession, published: str, input_path: str) -> DataFrame:
    """Every year and reporter that only one side has, or whose figures differ.

    Figures are whole numbers. They differ if they are more than a millionth of the
    published value apart, because older reports carried 32-bit floats.
    """
    tx = tables.transactions_from_records(tables.read_trade_records(spark, input_path))
    fresh = reports.extremes_by_year_country(reportable(tx)).select(
        "year", "country",
        whole_number(F.col("max_amount")).alias("fresh_max"), whole_number(F.col("min_amount")).alias("fresh_min"),
    )

    def differs(kind: str) -> Column:
        old, new = (F.col(f"{side}_{kind}").cast("decimal(20,0)") for side in ("published", "fresh"))
        return old.isNull() | new.isNull() | (F.abs(new - old) * 1_000_000 > F.abs(old))

    return (
        read_published(spark, published)
        .join(fresh, ["year", "country"], "full")
        .where(differs("max") | differs("min"))
        .select("year", "country", "published_max", "published_min", "fresh_max", "fresh_min")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Check a published report of yearly extremes.")
    parser.add_argument("published", help="the report's folder or text file")
    parser.add_argument("--input", required=True, help="Parquet table of declarations")
    parser.add_argument("--output", required=True, help="folder to create for the differences")
    args = parser.parse_args(argv)

    from tradeflux.session import build_session

    check_published(build_session(), args.published, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
