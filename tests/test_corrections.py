"""Extremes over a stream of made-up corrections, compared with a full recount after every delivery."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from conftest import assert_same_rows, duckdb_over, scale_folder
from tradeflux.plans import folder_queries as fq
from tradeflux.schema import TRADE_RECORDS_SCHEMA
from tradeflux.streaming import corrections


def _recount(versions):
    """``versions``: rows of the table; the latest of each id counts, nulls being lowest."""
    key = lambda r: tuple((v is not None, v) if v is not None else (False,) for v in (r[11], *r[1:11]))
    current = {}
    for r in versions:
        if r[0] not in current or key(r) > key(current[r[0]]):
            current[r[0]] = r
    pairs = {}
    for r in current.values():
        pairs.setdefault((r[2], r[1]), []).append(r[6])
    known = {k: [a for a in v if a is not None] for k, v in pairs.items()}
    return [(*k, len(v), max(known[k], default=None), min(known[k], default=None)) for k, v in pairs.items()]


def test_equals_a_recount_after_every_delivery(spark, scratch):
    rng, delivered = random.Random(4), []
    for delivery in range(5):
        rows = [
            (
                rng.randrange(12), rng.choice(["A", "B", None]), rng.choice([2001, 2002, None]), "0101", "Horses", "Export",
                rng.choice([None, *map(Decimal, range(-2, 9))]), None, "No Quantity", None, "01_a", dt.datetime(2024, 1, rng.randint(1, 9)),
            )
            for _ in range(8)
        ]
        delivered += rows
        spark.createDataFrame(rows, TRADE_RECORDS_SCHEMA).coalesce(2).write.parquet(f"{scratch}/in/{delivery}")
        found = corrections.run_corrected_extremes(spark, f"{scratch}/in/*", f"{scratch}/root", max_files_per_trigger=1)
        assert_same_rows(found, _recount(delivered))
    # A batch that comes again after a stop changes nothing.
    again = spark.createDataFrame(delivered[:8], TRADE_RECORDS_SCHEMA)
    corrections.apply_batch(f"{scratch}/root/state")(again, 0)
    assert_same_rows(corrections.current_extremes(spark, f"{scratch}/root/state"), _recount(delivered))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    folder = scale_folder(scale)
    expected = duckdb_over(folder).execute(corrections.CORRECTED_EXTREMES_SQL).fetchall()
    assert_same_rows(fq.stream_corrected_extremes(spark, folder), expected)
