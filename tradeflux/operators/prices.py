"""Unit values: estimates for missing weights, and price changes from year to year.

The unit value of a declaration is its dollars per kilogram. It comes closest to a price in
trade data, and leads back from a value to a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflux.operators.joins import join_with_small
from tradeflux.operators.ordering import running_offsets
from tradeflux.session import checkpoint_root
from tradeflux.sinks import files


def _priced(records: DataFrame) -> DataFrame:
    """Rows with a positive amount and a positive, finite weight."""
    return records.where((F.col("trade_usd") > 0) & (F.col("weight_kg") > 0) & (F.col("weight_kg") < float("inf")))


def typical_unit_values(records: DataFrame) -> DataFrame:
    """``basis, comm_code, flow, year, n, typical_value``: exact lower medians of the unit values at three levels.

    ``basis`` is ``year`` (per code, flow and year), ``flow`` (per code and flow) or ``code``; the
    columns that a level leaves out are null. Equal values are counted first and the medians
    found along the counts, so no code's values are gathered in one task.
    """
    unit_value = (F.col("trade_usd").cast("double") / F.col("weight_kg")).alias("unit_value")
    counts = _priced(records).groupBy("comm_code", "flow", "year", unit_value).agg(F.count(F.lit(1)).alias("n"))

    def level(basis: str, known: Column, *columns: str) -> Column:
        kept = [(F.col(c) if c in columns else F.lit(None).cast(kind)).alias(c) for c, kind in (("flow", "string"), ("year", "int"))]
        return F.when(known, F.struct(F.lit(basis).alias("basis"), "comm_code", *kept))

    has_flow, has_year = F.col("flow").isNotNull(), F.col("year").isNotNull()
    levels = F.array(
        level("year", has_flow & has_year, "flow", "year"), level("flow", has_flow, "flow"), level("code", F.lit(True))
    )
    counts = counts.select(F.explode(levels).alias("key"), "unit_value", "n").where("key IS NOT NULL")
    counts = counts.groupBy("key", "unit_value").agg(F.sum("n").alias("count"))
    placed = running_offsets(counts, "key", ["unit_value"], "count")
    totals = placed.groupBy("key").agg(F.sum("count").alias("n"))
    middle = F.ceil(F.col("n") / 2)
    found = join_with_small(placed, totals, "key").where(
        (F.col("offset") < middle) & (middle <= F.col("offset") + F.col("count"))
    )
    return found.select("key.*", "n", F.col("unit_value").alias("typical_value"))


def estimate_weights(records: DataFrame, min_rows: int = 10) -> DataFrame:
    """``records`` with missing weights filled in, and ``typical_value, basis, weight_missing``.

    A weight is missing if it is null or NaN. It is estimated from the typical unit value of the rows
    with the same code, flow and year, or else code and flow, if there are ``min_rows`` of
    them, or else of the same code. ``basis`` says which it was. Without a positive amount or
    any such rows, the weight stays as it was. Known weights are never changed, and take
    part in no join.
    """
    checkpoint_root(records.sparkSession)
    missing = F.col("weight_kg").isNull() | F.isnan("weight_kg")
    typical = typical_unit_values(records).where((F.col("n") >= min_rows) | (F.col("basis") == "code")).checkpoint(eager=True)
    rows = records.where(missing)
    keys = {"year": ["comm_code", "flow", "year"], "flow": ["comm_code", "flow"], "code": ["comm_code"]}
    for basis, on in keys.items():
        values = typical.where(F.col("basis") == basis).select(*on, F.col("typical_value").alias(f"by_{basis}"))
        rows = join_with_small(rows, values, on, "left")
    can = F.col("trade_usd") > 0
    value = F.when(can, F.coalesce("by_year", "by_flow", "by_code"))
    basis = F.when(can, F.coalesce(*[F.when(F.col(f"by_{b}").isNotNull(), F.lit(b)) for b in keys]))
    estimated = rows.withColumn("typical_value", value).withColumn("basis", basis).withColumn(
        "weight_kg", F.coalesce(F.col("trade_usd").cast("double") / F.col("typical_value"), "weight_kg")
    )
    known = records.where(~missing).withColumn("typical_value", F.lit(None).cast("double")).withColumn("basis", F.lit(None).cast("string"))
    columns = [*records.columns, "typical_value", "basis"]
    return known.select(*columns, F.lit(False).alias("weight_missing")).union(estimated.select(*columns, F.lit(True).alias("weight_missing")))


def write_with_weights(spark: SparkSession, records: DataFrame, target: str, min_rows: int = 10) -> DataFrame:
    """Write ``estimate_weights`` as a new Parquet table; return its estimates: ``record_id, typical_value, basis, estimated_kg``.

    A row whose weight could not be estimated is returned with nulls.
    """
    files.refuse_existing(spark, target)
    staging = files.staging_path(target)
    try:
        estimate_weights(records, min_rows).write.parquet(staging)
        files.publish(spark, staging, target)
    except BaseException:
        files.discard_staging(spark, staging)
        raise
    kilograms = F.when(F.col("basis").isNotNull(), F.col("weight_kg")).alias("estimated_kg")
    return spark.read.parquet(target).where("weight_missing").select("record_id", "typical_value", "basis", kilograms)


MISSING_WEIGHTS_SQL = """
WITH priced AS (
    SELECT comm_code, flow, year, trade_usd::DOUBLE / weight_kg AS unit_value
    FROM trade_records WHERE trade_usd > 0 AND weight_kg > 0 AND isfinite(weight_kg)),
by_year AS (SELECT comm_code, flow, year, quantile_disc(unit_value, 0.5) AS value FROM priced GROUP BY ALL HAVING count(*) >= 10),
by_flow AS (SELECT comm_code, flow, quantile_disc(unit_value, 0.5) AS value FROM priced GROUP BY ALL HAVING count(*) >= 10),
by_code AS (SELECT comm_code, quantile_disc(unit_value, 0.5) AS value FROM priced GROUP BY ALL),
found AS (
    SELECT record_id, trade_usd, CASE WHEN trade_usd > 0 THEN coalesce(y.value, f.value, c.value) END AS typical_value,
        CASE WHEN typical_value IS NULL THEN NULL WHEN y.value IS NOT NULL THEN 'year' WHEN f.value IS NOT NULL THEN 'flow' ELSE 'code' END AS basis
    FROM trade_records t LEFT JOIN by_year y ON (t.comm_code = y.comm_code AND t.flow = y.flow AND t.year = y.year)
        LEFT JOIN by_flow f ON (t.comm_code = f.comm_code AND t.flow = f.flow) LEFT JOIN by_code c ON (t.comm_code = c.comm_code)
    WHERE weight_kg IS NULL OR isnan(weight_kg))
SELECT record_id, typical_value, basis, trade_usd::DOUBLE / typical_value AS estimated_kg FROM found
"""


def price_index_by_year(records: DataFrame) -> DataFrame:
    """How prices moved per flow: ``flow, year, n_matched, price_change, price_index``.

    Codes traded in a year and the year before are compared by their average unit values.
    ``price_change`` is Fisher's index: the geometric mean of the changes weighed by the
    earlier and by the later year's kilograms. It is null without a year before; the
    chained ``price_index`` then starts at 100. Rows without a flow, a year, a positive
    amount and a positive, finite weight don't count.
    """
    rows = _priced(records).where("flow IS NOT NULL AND year IS NOT NULL")
    # One row per flow, year and code from here on.
    yearly = rows.groupBy("flow", "year", "comm_code").agg(
        F.sum("weight_kg").alias("w"), (F.sum("trade_usd").cast("double") / F.sum("weight_kg")).alias("p")
    )
    code = Window.partitionBy("flow", "comm_code").orderBy("year")
    follows = F.lag("year").over(code) == F.col("year") - 1
    paired = yearly.select(
        "flow", "year", "w", "p", F.when(follows, F.lag("w").over(code)).alias("w0"), F.when(follows, F.lag("p").over(code)).alias("p0")
    )
    p, w, p0, w0 = map(F.col, ("p", "w", "p0", "w0"))
    later = F.when(p0.isNotNull(), p * w)  # of matched codes only
    change = F.sqrt(F.sum(p * w0) / F.sum(p0 * w0) * F.sum(later) / F.sum(p0 * w))
    changes = paired.groupBy("flow", "year").agg(F.count("p0").alias("n_matched"), change.alias("price_change"))
    # One row per flow and year. A year without a change begins a new chain.
    so_far = Window.partitionBy("flow").orderBy("year")
    chained = changes.withColumn("chain", F.count_if(F.col("price_change").isNull()).over(so_far))
    product = F.exp(F.sum(F.coalesce(F.ln("price_change"), F.lit(0.0))).over(Window.partitionBy("flow", "chain").orderBy("year")))
    return chained.select("flow", "year", "n_matched", "price_change", (100 * product).alias("price_index"))


PRICE_INDEX_BY_YEAR_SQL = """
WITH yearly AS (
    SELECT flow, year, comm_code, sum(weight_kg) AS w, sum(trade_usd)::DOUBLE / sum(weight_kg) AS p FROM trade_records
    WHERE flow IS NOT NULL AND year IS NOT NULL AND trade_usd > 0 AND weight_kg > 0 AND isfinite(weight_kg) GROUP BY ALL),
changes AS (
    SELECT a.flow, a.year, count(b.p) AS n_matched,
        sqrt((sum(a.p * b.w) / sum(b.p * b.w)) * (sum(a.p * a.w) FILTER (b.p IS NOT NULL) / sum(b.p * a.w))) AS price_change
    FROM yearly a LEFT JOIN yearly b ON (a.flow = b.flow AND a.comm_code = b.comm_code AND a.year = b.year + 1) GROUP BY ALL),
chained AS (SELECT *, count(*) FILTER (price_change IS NULL) OVER (PARTITION BY flow ORDER BY year) AS chain FROM changes)
SELECT flow, year, n_matched, price_change,
    100 * exp(sum(coalesce(ln(price_change), 0)) OVER (PARTITION BY flow, chain ORDER BY year)) AS price_index
FROM chained
"""
