"""Late and folderless files, changing file splits, damaged archives, and odd numbers."""

from __future__ import annotations

import io
import os
import tarfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tradeflux.operators import approx
from tradeflux.plans import compaction, ingest
from tradeflux.sinks import text_reports
from tradeflux.sources import feed

HEADER = "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"


def _row(year="2001", amount="5"):
    return f"Land;{year};010101;Things;Import;{amount};;;;01_x"


def _lines(spark, names, path):
    rows = [(n, i + 1, x) for n in names for i, x in enumerate([HEADER, _row()])]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_late_and_folderless_files_load_once(spark, scratch):
    root, seen = f"{scratch}/table", []
    for i, new in enumerate((["in/a/1.csv", "in/b/1.csv"], ["in/a/2.csv"], ["x.csv"], [], ["in/a/0.csv", "y.csv"])):
        seen += new
        lines = _lines(spark, seen, f"{scratch}/lines{i}")
        while ingest.ingest_incrementally(lines, root, max_batches=1).count() < len(seen):
            pass  # a run stopped after each batch
        loaded = [r["file_name"] for r in ingest.read_incremental(spark, root).collect()]
        assert sorted(loaded) == sorted(seen)


def test_carriage_returns_after_numbers_are_rejected(spark):
    rows = [("a", i + 1, x) for i, x in enumerate([HEADER, _row("2001\r"), _row(amount="5\r"), _row(" 2001 ", " 5 ")])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert [r["line_no"] for r in feed.read_transactions(lines).collect()] == [4]
    assert sorted(r["line_no"] for r in feed.quarantine_bad_lines(lines).collect()) == [2, 3]


def test_lines_survive_other_file_splits(spark, scratch):
    n, key = 1_500_000, "spark.sql.files.minPartitionNum"
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/part-0", "w") as file:
        file.writelines(f"line number {i:08d}\n" for i in range(1, n + 1))
    try:
        spark.conf.set(key, "3")
        lines = text_reports.read_lines(spark, f"{scratch}/in")
        spark.conf.set(key, "17")
        right = F.col("line") == F.concat(F.lit("line number "), F.lpad(F.col("line_no").cast("string"), 8, "0"))
        assert lines.agg(F.count("*"), F.count_if(right)).first() == (n, n)
        several = compaction.compact_folder(spark, f"{scratch}/in", f"{scratch}/out", num_files=3)
        assert several.agg(F.count("*"), F.count_if(right)).first() == (n, n)
    finally:
        spark.conf.unset(key)
    parts = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part"))
    assert len(parts) == 3
    joined = b"".join(open(f"{scratch}/out/{p}", "rb").read() for p in parts)
    assert joined == open(f"{scratch}/in/part-0", "rb").read()


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def _tar(members, mode="w"):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=mode) as archive:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            archive.addfile(info, io.BytesIO(data))
    return out.getvalue()


def _damaged(data, at):
    return data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1 :]


@pytest.fixture()
def members():
    return {"a.csv": os.urandom(3000), "b.csv": b"some text\n" * 500}


def test_distinct_counts_of_small_groups(spark):
    rows = spark.range(4000).select(F.col("id").alias("year"), F.explode(F.sequence(F.lit(1), F.col("id") % 20 + 1)).alias("k"))
    tx = rows.select("year", F.concat_ws("-", "year", "k").alias("country"))
    found = approx.approx_distinct_countries_by_year(tx)
    assert found.where(F.abs(F.col("n_countries") - (F.col("year") % 20 + 1)) > 0.05 * (F.col("year") % 20 + 1)).count() == 0
