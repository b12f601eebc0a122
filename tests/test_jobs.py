"""End-to-end report jobs and ingestion, against a plain Python reading of the same files."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import scale_folder, sorted_rows
from plain_feed_reading import parse
from tradeflux.plans import ingest, jobs
from tradeflux.sources import feed, tables

COUNTRY, YEAR, FLOW = "Valdoria", 2010, "Export"


def _whole(x: Decimal) -> str:
    return str(int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP)))


def expected_reports(valid):
    """Each report's lines computed directly from the valid rows."""
    by = defaultdict(lambda: defaultdict(list))
    for _, _, country, year, category, flow, amount in valid:
        by["year"][year].append(amount)
        by["category"][category].append(amount)
        by["flow"][flow].append(amount)
        by["pair"][(year, country)].append(amount)
        if country == COUNTRY:
            by["mean"][year].append(amount)
            if flow == FLOW:
                by["export"][year].append(amount)

    def key_lines(groups, value):
        return [f"{k}\t{value(v)}" for k, v in sorted(groups.items(), key=lambda kv: str(kv[0]).encode())]

    def mean(values):
        return _whole(sum(values) / len(values))

    n_country = sum(1 for r in valid if r[2] == COUNTRY)
    chosen = [r[6] for r in valid if r[2] == COUNTRY and r[3] == YEAR]
    return {
        "country_count": [f"{COUNTRY}\t{n_country}"] if n_country else [],
        "year_count": key_lines(by["year"], len),
        "category_count": key_lines(by["category"], len),
        "flow_count": key_lines(by["flow"], len),
        "country_mean_by_year": key_lines(by["mean"], mean),
        "country_year_extremes": [
            "Maior:\t" + (_whole(max(chosen)) if chosen else ""),
            "Menor:\t" + (_whole(min(chosen)) if chosen else ""),
        ],
        "country_export_mean": key_lines(by["export"], mean),
        "year_country_extremes": [
            f"{y}\t{c}\tMaior: {_whole(max(v))}, Menor: {_whole(min(v))}"
            for (y, c), v in sorted(by["pair"].items(), key=lambda kv: (kv[0][0], kv[0][1].encode()))
        ],
    }


@pytest.fixture(scope="module")
def feed_path():
    return f"{scale_folder('sf0.01')}/trade_feed_lines.parquet"


@pytest.fixture(scope="module")
def expected(spark, feed_path):
    rows = [tuple(r) for r in tables.read_feed_lines(spark, feed_path).collect()]
    valid, _, _ = parse(rows)
    return expected_reports(valid)


@pytest.mark.parametrize("report", jobs.REPORTS)
def test_report_job_lines(spark, scratch, feed_path, expected, report):
    out = jobs.run_report(spark, report, feed_path, f"{scratch}/out", COUNTRY, YEAR, FLOW)
    got = [r.line for r in out.orderBy("line_no").collect()]
    assert got == expected[report]
    with open(next(p for p in (os.path.join(f"{scratch}/out", n) for n in os.listdir(f"{scratch}/out"))
                   if not os.path.basename(p).startswith(("_", "."))), "rb") as fh:
        data = fh.read()
    assert data == "".join(line + "\n" for line in expected[report]).encode()


def test_all_reports_from_one_read(spark, scratch, feed_path, expected):
    out = jobs.run_all_reports(spark, feed_path, f"{scratch}/all", COUNTRY, YEAR, FLOW)
    got = defaultdict(list)
    for r in out.orderBy("report", "line_no").collect():
        got[r.report].append(r.line)
    assert dict(got) == {k: v for k, v in expected.items() if v}
    folders = sorted(n for n in os.listdir(f"{scratch}/all") if not n.startswith(("_", ".")))
    assert folders == sorted(jobs.REPORTS)
    with pytest.raises(FileExistsError):
        jobs.run_all_reports(spark, feed_path, f"{scratch}/all", COUNTRY, YEAR, FLOW)


def test_failed_report_leaves_nothing(spark, scratch, feed_path):
    with pytest.raises(ValueError):
        jobs.run_report(spark, "no_such_report", feed_path, f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad")
    assert [n for n in os.listdir(scratch) if "staging" in n] == []


def test_ingest_rerun_replaces(spark, scratch, feed_path):
    lines = tables.read_feed_lines(spark, feed_path)
    expected = sorted_rows(feed.read_transactions(lines).collect())
    first = ingest.ingest_to_table(lines, f"{scratch}/t")
    assert sorted_rows(first.collect()) == expected
    again = ingest.ingest_to_table(lines, f"{scratch}/t")
    assert sorted_rows(again.collect()) == expected
    quarantine = ingest.read_ingested_quarantine(spark, f"{scratch}/t")
    assert quarantine.count() == feed.quarantine_bad_lines(lines).count()
    snapshot = ingest.current_snapshot(spark, f"{scratch}/t")
    assert any(n.startswith("year=") for n in os.listdir(f"{snapshot}/table"))


def test_failed_ingest_keeps_previous_table(spark, scratch, feed_path):
    lines = tables.read_feed_lines(spark, feed_path)
    before = sorted_rows(ingest.ingest_to_table(lines, f"{scratch}/t").collect())
    # A delivery whose amount column cannot be typed makes the job fail midway.
    broken = spark.createDataFrame([("x", 1, "a")], "file_name string, line_no string, line string")
    with pytest.raises(Exception):
        ingest.ingest_to_table(broken.selectExpr("file_name", "cast(line_no as bigint) / 0 as line_no", "line"), f"{scratch}/t")
    assert sorted_rows(ingest.read_ingested(spark, f"{scratch}/t").collect()) == before


def test_incremental_resumes_without_loss_or_duplicates(spark, scratch, feed_path):
    lines = tables.read_feed_lines(spark, feed_path)
    expected = sorted_rows(feed.read_transactions(lines).collect())
    root = f"{scratch}/inc"
    ingest.ingest_incrementally(lines, root, max_batches=2)
    assert len(ingest.committed_batches(spark, root)) == 2
    # A run that stopped after staging its output but before committing it.
    os.makedirs(f"{root}/_run.staging-abandoned/table/batch=inbox%2F2024-03")
    ingest.ingest_incrementally(lines, root, max_batches=3)
    final = ingest.ingest_incrementally(lines, root)
    assert sorted_rows(final.collect()) == expected
    again = ingest.ingest_incrementally(lines, root)
    assert sorted_rows(again.collect()) == expected
    batches = ingest.committed_batches(spark, root)
    assert batches == sorted(batches) and len(batches) == len(set(batches))
    quarantined = ingest.read_incremental_quarantine(spark, root)
    assert sorted_rows(quarantined.collect()) == sorted_rows(feed.quarantine_bad_lines(lines).collect())


def _write_delivered_files(spark, feed_path, folder):
    files_by_name = defaultdict(list)
    for r in tables.read_feed_lines(spark, feed_path).collect():
        files_by_name[r.file_name].append((r.line_no, r.line))
    for name, numbered in files_by_name.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(numbered)))
    return files_by_name


def test_command_line_job_on_delivered_files(spark, scratch, feed_path, expected):
    import subprocess
    import sys

    _write_delivered_files(spark, feed_path, f"{scratch}/inbox-copy")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "tradeflux.plans.jobs", "flow_count", "--input-format", "files",
         "--input", f"{scratch}/inbox-copy/*/*/*.csv", "--output", f"{scratch}/flow"],
        cwd=repo, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"},
    )
    assert result.returncode == 0, result.stderr[-2000:]
    part = next(n for n in os.listdir(f"{scratch}/flow") if n.startswith("part-"))
    with open(f"{scratch}/flow/{part}", encoding="utf-8") as fh:
        assert fh.read() == "".join(line + "\n" for line in expected["flow_count"])


def test_incremental_load_from_the_command_line(spark, scratch):
    import subprocess
    import sys

    feed_path = f"{scale_folder('sf0.001')}/trade_feed_lines.parquet"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    command = [sys.executable, "-m", "tradeflux.plans.ingest", "incremental", "--input", feed_path,
               "--root", f"{scratch}/loaded"]
    # A first run that stops after three batches, then a run that finishes.
    for extra in (["--max-batches", "3"], []):
        result = subprocess.run(command + extra, cwd=repo, capture_output=True, text=True, timeout=600, env=env)
        assert result.returncode == 0, result.stderr[-2000:]
    loaded = ingest.read_incremental(spark, f"{scratch}/loaded")
    expected = feed.read_transactions(tables.read_feed_lines(spark, feed_path))
    assert sorted_rows(loaded.collect()) == sorted_rows(expected.collect())
