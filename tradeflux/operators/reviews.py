"""Reviews over landed declarations: main exports, odd unit values and late arrivals.

* ``main_exports_by_country_year``: the commodity chapters that make up most of each
  reporter's exports in each year.
* ``suspicious_unit_values``: declarations whose value per kilogram is far from what is
  usual for their commodity. Such errors distort means and extremes.
* ``late_arrivals_by_year``: how many lines arrive after later-stamped ones, and how late,
  which tells how long a streaming report must wait.

Each has a reference statement in SQL over a view named like its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflux.operators.joins import join_with_small
from tradeflux.operators.ordering import running_offsets
from tradeflux.session import checkpoint_root


def main_exports_by_country_year(records: DataFrame, flow: str = "Export", k: int = 5) -> DataFrame:
    """The ``k`` chapters with the largest total per country and year: ``country, year, rank, category, total_amount, share``.

    Equal totals rank by chapter in byte order. ``share`` is of all chapters' total, and
    null if that is 0. Rows with a null country, year, chapter or amount don't count.
    The ranking sees one row per chapter, after the sums.
    """
    columns = [F.col("country_or_area").alias("country"), "year", "category", "trade_usd"]
    rows = records.where(F.col("flow") == flow).select(*columns).dropna()
    totals = rows.groupBy("country", "year", "category").agg(F.sum("trade_usd").alias("total_amount"))
    pair = Window.partitionBy("country", "year")
    every = F.sum("total_amount").over(pair).cast("double")
    return (
        totals.withColumn("rank", F.row_number().over(pair.orderBy(F.desc("total_amount"), "category")))
        .withColumn("share", F.when(every != 0, F.col("total_amount").cast("double") / every))
        .where(F.col("rank") <= k)
        .select("country", "year", "rank", "category", "total_amount", "share")
    )


MAIN_EXPORTS_BY_COUNTRY_YEAR_SQL = """
WITH totals AS (
    SELECT country_or_area AS country, year, category, sum(trade_usd) AS total_amount FROM trade_records
    WHERE flow = 'Export' AND country_or_area IS NOT NULL AND year IS NOT NULL AND category IS NOT NULL
      AND trade_usd IS NOT NULL
    GROUP BY ALL)
SELECT country, year, row_number() OVER (PARTITION BY country, year ORDER BY total_amount DESC, category) AS rank,
    category, total_amount,
    total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY country, year), 0)::DOUBLE AS share
FROM totals QUALIFY rank <= 5
"""


def suspicious_unit_values(records: DataFrame, factor: float = 100.0) -> DataFrame:
    """Declarations whose dollars per kilogram are over ``factor`` times above or below their commodity's median.

    The median is exact, the lower one of an even number of rows. It is found by counting
    along the sorted values, so that no commodity's values are gathered in one task.
    Rows without a positive amount and a positive, finite weight don't count.
    """
    weight = F.col("weight_kg")
    priced = records.where((F.col("trade_usd") > 0) & (weight > 0) & (weight < float("inf"))).select(
        "record_id", F.col("country_or_area").alias("country"), "year", "comm_code", "flow",
        F.col("trade_usd").alias("amount"), "weight_kg", (F.col("trade_usd").cast("double") / weight).alias("unit_value"),
    )
    counts = priced.groupBy("comm_code", "unit_value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_offsets(counts, "comm_code", ["unit_value"], "n")
    totals = placed.groupBy("comm_code").agg(F.sum("n").alias("total"))
    middle = F.ceil(F.col("total") / 2)
    typical = (
        join_with_small(placed, totals, "comm_code")
        .where((F.col("offset") < middle) & (middle <= F.col("offset") + F.col("n")))
        .select("comm_code", F.col("unit_value").alias("typical_value"))
    )
    value, usual = F.col("unit_value"), F.col("typical_value")
    return join_with_small(priced, typical, "comm_code").where((value > factor * usual) | (usual > factor * value)).select(
        "record_id", "country", "year", "comm_code", "flow", "amount", "weight_kg", "unit_value", "typical_value"
    )


SUSPICIOUS_UNIT_VALUES_SQL = """
WITH priced AS (
    SELECT record_id, country_or_area AS country, year, comm_code, flow, trade_usd AS amount, weight_kg,
        trade_usd::DOUBLE / weight_kg AS unit_value
    FROM trade_records WHERE trade_usd > 0 AND weight_kg > 0 AND isfinite(weight_kg)),
typical AS (SELECT comm_code, quantile_disc(unit_value, 0.5) AS typical_value FROM priced GROUP BY comm_code)
SELECT priced.*, typical_value FROM priced JOIN typical USING (comm_code)
WHERE unit_value > 100 * typical_value OR typical_value > 100 * unit_value
"""


def late_arrivals_by_year(arrivals: DataFrame) -> DataFrame:
    """Per trade year: ``n_arrivals``, ``n_late`` and ``max_late_seconds``, rounded up.

    A line is late if any line with a smaller ``arrival_seq`` has a later ``received_at``.
    The latest stamp so far is found within ranges of ``arrival_seq`` first; each range then
    takes over the latest stamp of those before it, so no task orders the whole table.
    """
    spark = arrivals.sparkSession
    checkpoint_root(spark)
    ranged = (
        arrivals.select("arrival_seq", "year", "received_at")
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "arrival_seq")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per range.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("part").agg(F.max("received_at").alias("latest")).select(
        "part", F.max("latest").over(before).alias("carried")
    )
    so_far = Window.partitionBy("part").orderBy("arrival_seq").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("received_at").over(so_far), F.col("carried"))
    late_by = F.when(latest > F.col("received_at"), latest - F.col("received_at"))
    longest = "max(late_by)"
    seconds = (
        f"86400 * extract(DAY FROM {longest}) + 3600 * extract(HOUR FROM {longest}) "
        f"+ 60 * extract(MINUTE FROM {longest}) + ceil(extract(SECOND FROM {longest}))"
    )
    return (
        join_with_small(ranged, carried, "part")
        .select("year", late_by.alias("late_by"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_arrivals"),
            F.count("late_by").alias("n_late"),
            F.coalesce(F.expr(seconds), F.lit(0)).cast("long").alias("max_late_seconds"),
        )
    )


LATE_ARRIVALS_BY_YEAR_SQL = """
WITH seen AS (
    SELECT year, received_at, max(received_at) OVER (
        ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM trade_arrivals)
SELECT year, count(*) AS n_arrivals, count(*) FILTER (latest > received_at) AS n_late,
    coalesce(max(ceil((epoch_us(latest) - epoch_us(received_at)) / 1e6)) FILTER (latest > received_at), 0)::BIGINT
        AS max_late_seconds
FROM seen GROUP BY year
"""
