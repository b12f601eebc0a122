"""Streaming reports and ingestion: stop, restart, late rows, and equality with the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import scale_folder, sorted_rows
from tradeflux.operators import reports
from tradeflux.sources import feed, tables
from tradeflux.sources.tables import transactions_from_records
from tradeflux.streaming import feed as stream_feed


def _deliver(df, folder, n_files, key):
    """Write ``df`` as ``n_files`` Parquet files, newest arrivals first, each row in exactly one file."""
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(n_files)))
    for b in range(n_files):
        bucketed.where(F.col("_bucket") == b).drop("_bucket").orderBy(F.col(key).desc()).coalesce(1).write.parquet(
            f"{folder}/part-{b}"
        )
        # The file source expects files directly in the folder.
        for name in os.listdir(f"{folder}/part-{b}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part-{b}/{name}", f"{folder}/file-{b:03d}.parquet")


@pytest.fixture(scope="module")
def records(spark):
    return tables.read_trade_records(spark, f"{scale_folder('odd')}/trade_records.parquet")


def test_stream_ingest_survives_restart(spark, scratch):
    lines = tables.read_feed_lines(spark, f"{scale_folder('sf0.01')}/trade_feed_lines.parquet")
    incoming = f"{scratch}/incoming"
    staged = f"{scratch}/staged"
    _deliver(lines, staged, 4, "file_name")
    os.makedirs(incoming)
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    os.rename(f"{staged}/{names[0]}", f"{incoming}/{names[0]}")
    stream_feed.run_ingest(spark, incoming, f"{scratch}/q", max_files_per_trigger=1)
    for name in names[1:]:
        os.rename(f"{staged}/{name}", f"{incoming}/{name}")
    table = stream_feed.run_ingest(spark, incoming, f"{scratch}/q", max_files_per_trigger=1)
    assert sorted_rows(table.collect()) == sorted_rows(feed.read_transactions(lines).collect())
    quarantine = stream_feed.read_quarantine(spark, f"{scratch}/q/quarantine")
    assert sorted_rows(quarantine.collect()) == sorted_rows(feed.quarantine_bad_lines(lines).collect())


def test_stream_ingest_from_the_command_line(spark, scratch):
    import subprocess
    import sys

    lines = tables.read_feed_lines(spark, f"{scale_folder('sf0.001')}/trade_feed_lines.parquet")
    _deliver(lines, f"{scratch}/incoming", 3, "file_name")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    command = [sys.executable, "-m", "tradeflux.streaming.feed", "--source", f"{scratch}/incoming",
               "--root", f"{scratch}/q", "--glob", "*.parquet", "--available-now"]
    # A second run finds nothing new and appends nothing.
    for _ in range(2):
        result = subprocess.run(command, cwd=repo, capture_output=True, text=True, timeout=600, env=env)
        assert result.returncode == 0, result.stderr[-2000:]
    table = stream_feed.read_table(spark, f"{scratch}/q/table")
    assert sorted_rows(table.collect()) == sorted_rows(feed.read_transactions(lines).collect())
