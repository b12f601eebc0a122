"""Archive readers against archives built here, and archived ingest against a plain reading."""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
import zipfile

import pyarrow as pa
import pytest

from conftest import  sorted_rows
from plain_feed_reading import parse
from tradeflux.plans import archived

HEADER = "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"
# Made-up delivery members.
CSV_A = (HEADER + "\r\nA;2001;1;c;Export;5;1;u;1;01_x\r\nB;19xx;1;c;Export;5;1;u;1;01_x\r\n").encode()
CSV_B = (HEADER + "\nC;2002;1;c;Import;7.5;1;u;1;02_y").encode()


def _zip(members, dirs=()):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for d in dirs:
            z.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _tar(members, gz=False, dirs=(), links=()):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as t:
        for d in dirs:
            info = tarfile.TarInfo(d)
            info.type = tarfile.DIRTYPE
            t.addfile(info)
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
        for name, target in links:
            info = tarfile.TarInfo(name)
            info.type = tarfile.SYMTYPE
            info.linkname = target
            t.addfile(info)
    return buf.getvalue()


@pytest.fixture()
def delivered(spark):
    rows = [
        (1, "d/a.zip", _zip({"x/a.csv": CSV_A, "../up.csv": CSV_B, "empty.csv": b"", "README.txt": b"hi"}, dirs=("x/",))),
        (2, "d/b.tar", _tar({"b.csv": CSV_B, "/abs/c.csv": CSV_A}, dirs=("2024",), links=(("latest.csv", "b.csv"),))),
        (3, "d/c.tgz", _tar({"c.csv": CSV_A}, gz=True)),
        (4, "d/gz-named.tar", gzip.compress(_tar({"g.csv": CSV_B}))),
        (5, "d/bad.zip", b"<html><body>Service unavailable</body></html>"),
        (6, "d/zip-named.tar.gz", _zip({"z.csv": CSV_B})),
        (7, "d/safe.zip", _zip({"a..b/c.csv": CSV_B})),
    ]
    return spark.createDataFrame(
        [(i, p, None, c) for i, p, c in rows],
        "archive_id bigint, archive_path string, received_at timestamp_ntz, content binary",
    )


def test_archived_ingest_validates_like_plain_files(delivered):
    got = sorted_rows(archived.archived_transactions(delivered).collect())
    members = {
        ("d/a.zip", "x/a.csv"): CSV_A, ("d/a.zip", "../up.csv"): CSV_B, ("d/a.zip", "empty.csv"): b"",
        ("d/b.tar", "b.csv"): CSV_B, ("d/b.tar", "/abs/c.csv"): CSV_A, ("d/c.tgz", "c.csv"): CSV_A,
        ("d/gz-named.tar", "g.csv"): CSV_B, ("d/zip-named.tar.gz", "z.csv"): CSV_B, ("d/safe.zip", "a..b/c.csv"): CSV_B,
    }
    lines = [
        (f"{p}\x00{n}", i + 1, line)
        for (p, n), data in members.items()
        for i, line in enumerate(data.decode().split("\n"))
    ]
    valid, _, _ = parse(lines)
    expected = sorted_rows(tuple(r[0].split("\x00")) + tuple(r[1:]) for r in valid)
    assert got == expected
    # One valid line in each of the three copies of the first member and five of the second.
    assert len(got) == 3 + 5


def _report_text(folder):
    import glob
    import os

    parts = sorted(p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", ".")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)
