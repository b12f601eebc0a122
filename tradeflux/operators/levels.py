"""Years in which a reporter's mean transaction value shifts to a new level.

A reporter's yearly means, as logarithms, are cut into periods so that the squared distances
from the periods' averages, plus a penalty per period, are as small as possible. The best
cuts are found by dynamic programming over the years, from one row per reporter and year.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this count as equal; then fewer periods win, then earlier breaks.
TIE = 1e-9
LEVELS_DDL = "country string, first_year int, last_year int, n_years bigint, level double"


def best_periods(values: list[float], penalty: float) -> list[int]:
    """Where the periods of the cheapest division of ``values`` begin."""
    sums, squares = [0.0], [0.0]
    centre = sum(values) / len(values) if values else 0.0
    for v in values:
        sums.append(sums[-1] + v - centre)
        squares.append(squares[-1] + (v - centre) ** 2)
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, len(values) + 1):
        chosen = None
        for start in range(end):
            total = sums[end] - sums[start]
            spread = max(squares[end] - squares[start] - total * total / (end - start), 0.0)
            cost, begins = best[start][0] + spread + penalty, [*best[start][1], start]
            if chosen is None or cost < chosen[0] - TIE or (
                cost < chosen[0] + TIE and (len(begins), begins) < (len(chosen[1]), chosen[1])
            ):
                chosen = cost, begins
        best.append(chosen)
    return best[-1][1]


def level_breaks_by_country(records: DataFrame, penalty: float = 10.0) -> DataFrame:
    """One row per country and period: ``country, first_year, last_year, n_years, level``.

    ``level`` is the geometric mean of the period's yearly means. Rows with a null country, year
    or amount don't count, nor years whose mean is not positive; gaps between years don't matter.
    """
    rows = records.select(F.col("country_or_area").alias("country"), "year", "trade_usd").dropna()
    means = rows.groupBy("country", "year").agg((F.sum("trade_usd").cast("double") / F.count(F.lit(1))).alias("mean"))

    def periods(years: pa.Table) -> pa.Table:
        points = sorted(zip(years["year"].to_pylist(), map(math.log, years["mean"].to_pylist()), strict=True))
        begins = best_periods([v for _, v in points], penalty)
        found = []
        for first, end in zip(begins, [*begins[1:], len(points)], strict=True):
            level = math.exp(math.fsum(v for _, v in points[first:end]) / (end - first))
            found.append((years["country"][0].as_py(), points[first][0], points[end - 1][0], end - first, level))
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
        names = ["country", "first_year", "last_year", "n_years", "level"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    # A group holds one row per year.
    return means.where("mean > 0").groupBy("country").applyInArrow(periods, LEVELS_DDL)
