"""Report layouts, byte-exact files, multi-file order and reading back by line number."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import pytest

from conftest import scale_folder
from tradeflux.operators import reports
from tradeflux.plans import compaction
from tradeflux.sinks import text_reports
from tradeflux.sources import tables


def _files(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", ".")))


def _bytes(folder):
    return b"".join(open(p, "rb").read() for p in _files(folder))


def test_key_value_report_bytes(spark, scratch):
    df = spark.createDataFrame([("b", 2), (None, 5), ("a", 1), ("Á", 3)], "k string, v bigint")
    target = f"{scratch}/r"
    text_reports.write_lines(text_reports.key_value_lines(df, "k", "v"), target)
    assert len(_files(target)) == 1
    assert _bytes(target) == "\t5\na\t1\nb\t2\nÁ\t3\n".encode()
    back = [tuple(r) for r in text_reports.read_report(spark, target).orderBy("line_no").collect()]
    assert back == [(1, "\t5"), (2, "a\t1"), (3, "b\t2"), (4, "Á\t3")]


def test_existing_target_is_refused(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    text_reports.write_lines(text_reports.key_value_lines(df, "k", "v"), f"{scratch}/r")
    with pytest.raises(FileExistsError):
        text_reports.write_lines(text_reports.key_value_lines(df, "k", "v"), f"{scratch}/r")
    assert _bytes(f"{scratch}/r") == b"a\t1\n"


def test_extremes_pair_layout(spark, scratch):
    df = spark.createDataFrame([(Decimal("19331323904.50"), Decimal("-4.50"))], "max_amount decimal(18,2), min_amount decimal(18,2)")
    text_reports.write_lines(text_reports.extremes_pair_lines(df), f"{scratch}/p")
    assert _bytes(f"{scratch}/p") == b"Maior:\t19331323905\nMenor:\t-5\n"
    empty = spark.createDataFrame([(None, None)], "max_amount decimal(18,2), min_amount decimal(18,2)")
    text_reports.write_lines(text_reports.extremes_pair_lines(empty), f"{scratch}/e")
    assert _bytes(f"{scratch}/e") == b"Maior:\t\nMenor:\t\n"


def test_year_country_layout_and_order(spark, scratch):
    D = Decimal
    rows = [
        (1988, "Côte d'Ivoire", D("0"), D("0")),
        (1988, "Czech Rep.", D("7"), D("7")),
        (None, "X", D("1"), D("1")),
        (2016, None, None, None),
        (2016, "China, Macao SAR", D("436949155841"), D("2.5")),
    ]
    df = spark.createDataFrame(rows, "year int, country string, max_amount decimal(18,2), min_amount decimal(18,2)")
    text_reports.write_lines(text_reports.year_country_extremes_lines(df), f"{scratch}/y")
    assert _bytes(f"{scratch}/y").decode() == (
        "\tX\tMaior: 1, Menor: 1\n"
        "1988\tCzech Rep.\tMaior: 7, Menor: 7\n"
        "1988\tCôte d'Ivoire\tMaior: 0, Menor: 0\n"
        "2016\t\tMaior: , Menor: \n"
        "2016\tChina, Macao SAR\tMaior: 436949155841, Menor: 3\n"
    )


def test_multi_file_report_concatenates_to_single(spark, scratch):
    tx = tables.transactions_from_records(
        tables.read_trade_records(spark, f"{scale_folder('sf0.01')}/trade_records.parquet")
    )
    lines = text_reports.year_country_extremes_lines(reports.extremes_by_year_country(tx))
    text_reports.write_lines(lines, f"{scratch}/one")
    text_reports.write_lines(lines, f"{scratch}/four", num_files=4)
    parts = _files(f"{scratch}/four")
    assert len(parts) == 4
    assert all(os.path.getsize(p) > 0 for p in parts)
    assert _bytes(f"{scratch}/four") == _bytes(f"{scratch}/one")
    multi = text_reports.read_report(spark, f"{scratch}/four").orderBy("line_no").collect()
    assert [r.line_no for r in multi] == list(range(1, len(multi) + 1))
    assert "\n".join(r.line for r in multi) + "\n" == _bytes(f"{scratch}/one").decode()


def test_read_lines_numbers_across_splits(spark, scratch):
    os.makedirs(f"{scratch}/big")
    expected = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    with open(f"{scratch}/big/part-00000", "w") as fh:
        fh.write("\n".join(expected) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = text_reports.read_lines(spark, f"{scratch}/big")
        assert df.rdd.getNumPartitions() > 1
        got = [r.line for r in df.orderBy("line_no").collect()]
        nums = sorted(r.line_no for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected
    assert nums == list(range(1, len(expected) + 1))


def test_compact_folder_keeps_order_and_skips_hidden(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(f"{src}/nested")
    content = {
        "part-10.txt": "j\nk",
        "part-2.txt": "c\nd\n",
        "part-1.txt": "",
        "part-0.txt": "a\tx\nb\n",
        "_SUCCESS": "",
        ".part-0.txt.crc": "\x00\x01",
        "nested/part-0": "skip\n",
    }
    for name, text in content.items():
        with open(f"{src}/{name}", "w") as fh:
            fh.write(text)
    out = compaction.compact_folder(spark, src, f"{scratch}/dst")
    assert [r.line for r in out.orderBy("line_no").collect()] == ["a\tx", "b", "j", "k", "c", "d"]
    assert _bytes(f"{scratch}/dst") == b"a\tx\nb\nj\nk\nc\nd\n"
    sep = compaction.compact_folder(spark, src, f"{scratch}/dst2", separator="--")
    assert [r.line for r in sep.orderBy("line_no").collect()] == [
        "a\tx", "b", "--", "--", "j", "k", "--", "c", "d", "--"
    ]
    assert os.path.exists(f"{src}/part-0.txt")
    with pytest.raises(FileExistsError):
        compaction.compact_folder(spark, src, f"{scratch}/dst")


def _expected_compaction(rows, separator=None):
    out = {}
    for dataset, name, text in sorted(rows, key=lambda r: (r[0], r[1].encode())):
        if "/" in name or name.startswith(("_", ".")):
            continue
        lines = text.split("\n")
        if text == "" or text.endswith("\n"):
            lines = lines[:-1]
        if separator is not None:
            lines = lines + [separator]
        out.setdefault(dataset, []).extend(lines)
    return sorted((d, i + 1, line) for d, ls in out.items() for i, line in enumerate(ls))


@pytest.mark.parametrize("separator", [None, "--"])
def test_compact_text_parts_matches_plain_reading(spark, scratch, separator):
    parts = tables.read_text_parts(spark, f"{scale_folder('sf0.01')}/text_parts.parquet")
    rows = [tuple(r) for r in parts.collect()]
    got = compaction.compact_text_parts(spark, parts, f"{scratch}/c", separator=separator)
    assert sorted(tuple(r) for r in got.collect()) == _expected_compaction(rows, separator)
    datasets = {r[0] for r in rows}
    assert len(glob.glob(f"{scratch}/c/dataset=*")) == len(datasets)
    for folder in glob.glob(f"{scratch}/c/dataset=*"):
        assert len(_files(folder)) == 1


def test_running_offsets_spread_over_partitions(spark):
    from tradeflux.operators.ordering import running_offsets

    rows = [("hot", f"f{i:05d}", i % 7) for i in range(3000)] + [("cold", "a", 5), ("cold", "b", 2)]
    df = spark.createDataFrame(rows, "g string, k string, n int")
    got = {(r.g, r.k): r.offset for r in running_offsets(df, "g", ["k"], "n", num_partitions=6).collect()}
    total = 0
    for g, k, n in sorted(rows):
        if g == "cold" and k == "a":
            total = 0
        if g == "hot" and k == "f00000":
            total = 0
        assert got[(g, k)] == total
        total += n


def test_compaction_from_the_command_line(spark, scratch):
    import subprocess
    import sys

    src = f"{scratch}/src"
    os.makedirs(src)
    for name, text in {"part-00001": "c\nd\n", "part-00000": "a\nb", "_SUCCESS": ""}.items():
        with open(f"{src}/{name}", "w") as fh:
            fh.write(text)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    result = subprocess.run(
        [sys.executable, "-m", "tradeflux.plans.compaction", src, f"{scratch}/dst", "--separator=--"],
        cwd=repo, capture_output=True, text=True, timeout=600, env=env,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert _bytes(f"{scratch}/dst") == b"a\nb\n--\nc\nd\n--\n"


@pytest.mark.parametrize("num_files", [1, 3])
def test_separators_follow_their_own_file_whatever_its_name(spark, scratch, num_files):
    names = ["a b.txt", "a%20b.txt", "a+b.txt", "c[1].txt", "d{x,y}.txt", "e*.txt", "empty file", "z\\1", "Ünï çode.txt", "東京.txt"]
    os.makedirs(f"{scratch}/src/nested")
    for name in [*names, "_SUCCESS", ".hidden", "nested/x"]:
        with open(f"{scratch}/src/{name}", "w", encoding="utf-8") as out:
            out.write("" if name == "empty file" else f"{name} 1\r\n\n{name} 3")
    expected = []
    for name in sorted(names):
        expected += [*([] if name == "empty file" else [f"{name} 1\r", "", f"{name} 3"]), "--"]
    out = compaction.compact_folder(spark, f"{scratch}/src", f"{scratch}/dst", "--", num_files)
    assert [r["line"] for r in out.orderBy("line_no").collect()] == expected


def test_a_file_of_several_splits_stays_in_order(spark, scratch):
    os.makedirs(f"{scratch}/src")
    lines = [f"{i} {'x' * (i % 50)}" for i in range(20_000)]
    with open(f"{scratch}/src/part-0", "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        compaction.write_compacted_folder(spark, f"{scratch}/src", f"{scratch}/dst")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    [written] = [n for n in os.listdir(f"{scratch}/dst") if n.startswith("part-")]
    with open(f"{scratch}/dst/{written}", encoding="utf-8") as file:
        assert file.read().splitlines() == lines
