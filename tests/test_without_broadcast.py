"""The joins that broadcast a measured small side, run with broadcasting turned off.

On large inputs the per-file header table, the split offsets and the file
offsets outgrow the broadcast budget and the joins become sort-merge joins.
These tests force that path and check it gives the same rows.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import functions as F

from conftest import assert_same_rows, scale_folder, sorted_rows
from plain_feed_reading import parse
from test_text_reports import _expected_compaction
from tradeflux.plans import compaction
from tradeflux.sinks import text_reports
from tradeflux.sources import feed, tables

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_reads_with_shuffled_header_join(spark):
    lines = tables.read_feed_lines(spark, f"{scale_folder('odd')}/trade_feed_lines.parquet")
    valid, lenient, rejected = parse([tuple(r) for r in lines.collect()])
    with settings(spark, NO_BROADCAST):
        result = feed.read_transactions(lines)
        assert "BroadcastHashJoin" not in _plan(result)
        assert_same_rows(result, valid)
        assert_same_rows(feed.read_transactions_lenient(lines), lenient)
        got = feed.quarantine_bad_lines(lines).select("file_name", "line_no", "line").collect()
        assert sorted_rows(got) == sorted_rows(rejected)


def test_compaction_with_shuffled_offset_join(spark, scratch):
    parts = tables.read_text_parts(spark, f"{scale_folder('odd')}/text_parts.parquet")
    rows = [tuple(r) for r in parts.collect()]
    with settings(spark, NO_BROADCAST):
        got = compaction.compact_text_parts(spark, parts, f"{scratch}/c", separator="--")
        assert sorted(tuple(r) for r in got.collect()) == _expected_compaction(rows, "--")


def test_line_numbers_with_shuffled_split_join(spark, scratch):
    os.makedirs(f"{scratch}/big")
    expected = {}
    for f in range(3):
        lines = [f"file {f} line {i} " + "y" * (i % 40) for i in range(5000 + f)]
        expected[f"part-{f:05d}"] = lines
        with open(f"{scratch}/big/part-{f:05d}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    with settings(spark, {**NO_BROADCAST, "spark.sql.files.maxPartitionBytes": "32768"}):
        assert spark.read.text(f"{scratch}/big").rdd.getNumPartitions() > 3
        df = text_reports.read_lines(spark, f"{scratch}/big")
        assert "BroadcastHashJoin" not in _plan(df)
        got = [(r.file_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in df.collect()]
    want = [(name, i + 1, line) for name, lines in expected.items() for i, line in enumerate(lines)]
    assert sorted(got) == sorted(want)


def test_small_side_is_measured_before_broadcasting(spark):
    from tradeflux.operators.joins import join_with_small, measured_bytes

    # Made-up rows: a multi-byte character and a null string.
    small = spark.createDataFrame([("abc", 1), ("é", 2), (None, 3)], "k string, v int")
    assert measured_bytes(small) == 3 * (32 + 8) + 3 + 2
    nested = spark.createDataFrame([(["ab", "c"], 1)], "a array<string>, v int")
    assert measured_bytes(nested) == 32 + 8 + len('["ab","c"]')
    big = spark.range(100).select(F.when(F.col("id") % 2 == 0, "abc").otherwise("é").alias("k"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" in _plan(join_with_small(big, small, "k"))
    with settings(spark, {**NO_BROADCAST, "spark.sql.autoBroadcastJoinThreshold": "100"}):
        joined = join_with_small(big, small, "k")
        assert "BroadcastHashJoin" not in _plan(joined)
        assert joined.count() == 100
