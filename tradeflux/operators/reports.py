"""The trade reports, as DataFrame-to-DataFrame functions.

Every function takes ``tx``, a DataFrame with the transaction columns
``country, year, category, flow, amount`` (see
``tradeflux.sources.tables.transactions_from_records`` and
``tradeflux.sources.feed.read_transactions``), and returns an unordered,
typed result. Ordering and text layout belong to the report writer.

Rows are taken as they come: repeated rows count each time, labels compare
exactly (case, spaces, accents), and nulls form their own groups, as in SQL
``GROUP BY``. Counts use ``count(*)``; means, minima and maxima ignore null
amounts. Every aggregate is decomposable, so Spark combines map-side before
the shuffle and a reporter holding a large share of rows costs no more than
any other key. Filters on the country, year and flow are plain equalities, so
they reach the Parquet scan as pushed filters.

Each report has a reference statement in SQL (``*_SQL``) over a view named
``transactions`` with the same five columns; ``{country}``, ``{year}`` and
``{flow}`` stand for the report's parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflux.functions.amounts import whole_mean
from tradeflux.schema import TOTAL_TYPE


def _count_by(tx: DataFrame, keys: list[str]) -> DataFrame:
    return tx.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_transactions"))


def _mean_columns(with_count: bool) -> list[Column]:
    total = F.sum("amount")
    n = F.count("amount")
    cols = [whole_mean(total, n).alias("avg_amount")]
    if with_count:
        cols.append(n.alias("n_amounts"))
    return cols


def _extremes_columns() -> list[Column]:
    return [F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount")]


def _equals(column: str, value) -> Column:
    # A plain equality never matches null, which is the intended semantics.
    return F.col(column) == F.lit(value)


# Integer mean of the non-null amounts, halves away from zero, computed exactly
# from the unscaled (cents) sum.
_MEAN_SQL = (
    "CASE WHEN count(amount) = 0 THEN NULL ELSE "
    "sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + 100 * count(amount)) "
    "// (200 * count(amount))) END"
)


# --- counts -----------------------------------------------------------------


def count_for_country(tx: DataFrame, country: str) -> DataFrame:
    """Number of transactions of one reporter; no row when it has none."""
    return _count_by(tx.where(_equals("country", country)), ["country"])


COUNT_FOR_COUNTRY_SQL = (
    "SELECT country, count(*) AS n_transactions FROM transactions "
    "WHERE country = '{country}' GROUP BY country"
)


def count_by_year(tx: DataFrame) -> DataFrame:
    """Transactions per year, all reporters."""
    return _count_by(tx, ["year"])


COUNT_BY_YEAR_SQL = "SELECT year, count(*) AS n_transactions FROM transactions GROUP BY year"


def count_by_category(tx: DataFrame) -> DataFrame:
    """Transactions per commodity chapter label."""
    return _count_by(tx, ["category"])


COUNT_BY_CATEGORY_SQL = "SELECT category, count(*) AS n_transactions FROM transactions GROUP BY category"


def count_by_flow(tx: DataFrame) -> DataFrame:
    """Transactions per trade flow label."""
    return _count_by(tx, ["flow"])


COUNT_BY_FLOW_SQL = "SELECT flow, count(*) AS n_transactions FROM transactions GROUP BY flow"


def count_by_country(tx: DataFrame) -> DataFrame:
    """Transactions per reporter, all reporters."""
    return _count_by(tx, ["country"])


COUNT_BY_COUNTRY_SQL = "SELECT country, count(*) AS n_transactions FROM transactions GROUP BY country"


def count_by_year_country(tx: DataFrame) -> DataFrame:
    """Transactions per year and reporter: which reporters report in which years."""
    return _count_by(tx, ["year", "country"])


COUNT_BY_YEAR_COUNTRY_SQL = (
    "SELECT year, country, count(*) AS n_transactions FROM transactions GROUP BY year, country"
)


def count_by_year_flow(tx: DataFrame) -> DataFrame:
    """Transactions per year and trade flow."""
    return _count_by(tx, ["year", "flow"])


COUNT_BY_YEAR_FLOW_SQL = "SELECT year, flow, count(*) AS n_transactions FROM transactions GROUP BY year, flow"


def count_by_category_flow(tx: DataFrame) -> DataFrame:
    """Transactions per commodity chapter and trade flow."""
    return _count_by(tx, ["category", "flow"])


COUNT_BY_CATEGORY_FLOW_SQL = (
    "SELECT category, flow, count(*) AS n_transactions FROM transactions GROUP BY category, flow"
)


def count_by_year_category(tx: DataFrame) -> DataFrame:
    """Transactions per year and commodity chapter."""
    return _count_by(tx, ["year", "category"])


COUNT_BY_YEAR_CATEGORY_SQL = (
    "SELECT year, category, count(*) AS n_transactions FROM transactions GROUP BY year, category"
)


# --- means ------------------------------------------------------------------


def avg_amount_by_year(tx: DataFrame, country: str) -> DataFrame:
    """Whole-dollar mean amount per year for one reporter, all flows."""
    return tx.where(_equals("country", country)).groupBy("year").agg(*_mean_columns(False))


AVG_AMOUNT_BY_YEAR_SQL = (
    f"SELECT year, CAST({_MEAN_SQL} AS BIGINT) AS avg_amount FROM transactions "
    "WHERE country = '{country}' GROUP BY year"
)


def avg_flow_amount_by_year(tx: DataFrame, country: str, flow: str = "Export") -> DataFrame:
    """Whole-dollar mean amount per year of one reporter's transactions in one flow."""
    selected = tx.where(_equals("country", country) & _equals("flow", flow))
    return selected.groupBy("year").agg(*_mean_columns(False))


AVG_FLOW_AMOUNT_BY_YEAR_SQL = (
    f"SELECT year, CAST({_MEAN_SQL} AS BIGINT) AS avg_amount FROM transactions "
    "WHERE country = '{country}' AND flow = '{flow}' GROUP BY year"
)


def avg_amount_by_country_year(tx: DataFrame) -> DataFrame:
    """Whole-dollar mean and number of amounts per reporter and year."""
    return tx.groupBy("country", "year").agg(*_mean_columns(True))


AVG_AMOUNT_BY_COUNTRY_YEAR_SQL = (
    f"SELECT country, year, CAST({_MEAN_SQL} AS BIGINT) AS avg_amount, count(amount) AS n_amounts "
    "FROM transactions GROUP BY country, year"
)


def avg_amount_by_country_year_flow(tx: DataFrame) -> DataFrame:
    """Whole-dollar mean and number of amounts per reporter, year and flow."""
    return tx.groupBy("country", "year", "flow").agg(*_mean_columns(True))


AVG_AMOUNT_BY_COUNTRY_YEAR_FLOW_SQL = (
    f"SELECT country, year, flow, CAST({_MEAN_SQL} AS BIGINT) AS avg_amount, "
    "count(amount) AS n_amounts FROM transactions GROUP BY country, year, flow"
)


def avg_amount_by_year_all_countries(tx: DataFrame) -> DataFrame:
    """Whole-dollar mean and number of amounts per year over all reporters."""
    return tx.groupBy("year").agg(*_mean_columns(True))


AVG_AMOUNT_BY_YEAR_ALL_COUNTRIES_SQL = (
    f"SELECT year, CAST({_MEAN_SQL} AS BIGINT) AS avg_amount, count(amount) AS n_amounts "
    "FROM transactions GROUP BY year"
)


# --- extremes ---------------------------------------------------------------


def extremes_for_country_year(tx: DataFrame, country: str, year: int) -> DataFrame:
    """Largest and smallest amount of one reporter in one year: always one row."""
    selected = tx.where(_equals("country", country) & _equals("year", int(year)))
    return selected.agg(*_extremes_columns())


EXTREMES_FOR_COUNTRY_YEAR_SQL = (
    "SELECT max(amount) AS max_amount, min(amount) AS min_amount FROM transactions "
    "WHERE country = '{country}' AND year = {year}"
)


def extremes_by_year_country(tx: DataFrame) -> DataFrame:
    """Largest and smallest amount for every (year, reporter) pair present."""
    return tx.groupBy("year", "country").agg(*_extremes_columns())


EXTREMES_BY_YEAR_COUNTRY_SQL = (
    "SELECT year, country, max(amount) AS max_amount, min(amount) AS min_amount "
    "FROM transactions GROUP BY year, country"
)


def extremes_by_year(tx: DataFrame) -> DataFrame:
    """Largest and smallest amount per year over all reporters."""
    return tx.groupBy("year").agg(*_extremes_columns())


EXTREMES_BY_YEAR_SQL = (
    "SELECT year, max(amount) AS max_amount, min(amount) AS min_amount FROM transactions GROUP BY year"
)


def extremes_by_year_category(tx: DataFrame) -> DataFrame:
    """Largest and smallest amount per year and commodity chapter."""
    return tx.groupBy("year", "category").agg(*_extremes_columns())


EXTREMES_BY_YEAR_CATEGORY_SQL = (
    "SELECT year, category, max(amount) AS max_amount, min(amount) AS min_amount "
    "FROM transactions GROUP BY year, category"
)


def extremes_overall(tx: DataFrame) -> DataFrame:
    """Largest and smallest amount of the whole table, with its row count."""
    return tx.agg(*_extremes_columns(), F.count(F.lit(1)).alias("n_transactions"))


EXTREMES_OVERALL_SQL = (
    "SELECT max(amount) AS max_amount, min(amount) AS min_amount, count(*) AS n_transactions "
    "FROM transactions"
)


# --- totals and coverage ----------------------------------------------------


def sum_amount_by_year_flow(tx: DataFrame) -> DataFrame:
    """Row count and exact total amount per year and flow."""
    return tx.groupBy("year", "flow").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


SUM_AMOUNT_BY_YEAR_FLOW_SQL = (
    "SELECT year, flow, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount "
    "FROM transactions GROUP BY year, flow"
)


def country_year_span(tx: DataFrame) -> DataFrame:
    """First and last reporting year, distinct years and rows per reporter.

    Rows lacking a reporter or a year are ignored. The distinct years are
    counted in two steps: rows collapse to (reporter, year) counts first, with a
    map-side combine, and only those few rows are regrouped per reporter.
    """
    per_year = (
        tx.where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_year.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.sum("n").alias("n_transactions"),
    )


COUNTRY_YEAR_SPAN_SQL = (
    "SELECT country, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years, "
    "count(*) AS n_transactions FROM transactions "
    "WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country"
)
