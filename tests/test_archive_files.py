"""Archives in a folder, read by range, against the same archives opened whole. All archives are made up."""

from __future__ import annotations

import io
import os
import tarfile
import zipfile
from collections import defaultdict

import pytest

from tradeflux.sources import archive_files

MEMBERS = {
    "a.csv": b"x;y\n1;2\n", "deep/er/b b.txt": b"", "../up": b"up", "/abs": b"abs", "big.bin": os.urandom(300_000) + b"\0" * 700_000,
    "Ünï.txt": "東京".encode(), **{f"many/{i}": b"%d" % i * i for i in range(200)},
}


def _zip(method=zipfile.ZIP_DEFLATED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        archive.writestr("deep/", "")
        for name, content in MEMBERS.items():
            archive.writestr(name, content)
    return out.getvalue()


def _tar(mode="w") -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=mode) as archive:
        link = tarfile.TarInfo("link")
        link.type, link.linkname = tarfile.SYMTYPE, "a.csv"
        archive.addfile(link)
        for name, content in MEMBERS.items():
            info = tarfile.TarInfo(name)
            info.size = len(content)
            archive.addfile(info, io.BytesIO(content))
    return out.getvalue()


def _flipped(data: bytes, at: int) -> bytes:
    return data[:at] + bytes([data[at] ^ 255]) + data[at + 1 :]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("archives with space")
    good = {
        "one.zip": _zip(), "stored.zip": _zip(zipfile.ZIP_STORED), "lzma.zip": _zip(zipfile.ZIP_LZMA), "sub/two.tar": _tar(),
        "three.tgz": _tar("w:gz"), "really gzip.tar": _tar("w:gz"), "four.tar.bz2": _tar("w:bz2"), "five.tar.xz": _tar("w:xz"),
        "self extracting.exe": b"#!/bin/sh\n" + _zip(), "100%+.zip": _zip(),
    }
    bad = {
        "page.zip": b"<html>not found</html>", "cut.zip": _zip()[:-50], "cut.tar": _tar()[:400_000], "cut.tgz": _tar("w:gz")[:-20],
        "damaged.zip": _flipped(_zip(), 100_000), "damaged.tgz": _flipped(_tar("w:gz"), 100_000), "damaged.tar": _flipped(_tar(), 1024 + 512),
    }
    # Spark does not list files without bytes.
    for name, data in {**good, **bad, "no bytes.zip": b""}.items():
        path = root / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(data)
    return str(root), sorted(os.path.basename(n) for n in good), sorted(bad)


def test_every_member_of_every_whole_archive(spark, folder, scratch):
    path, good, bad = folder
    found = defaultdict(dict)
    for r in archive_files.read_folder_entries(spark, path, f"{scratch}/bad").collect():
        assert r["n_bytes"] == len(r["content"]) and r["entry_name"] not in found[r["file_name"]]
        found[r["file_name"]][r["entry_name"]] = bytes(r["content"])
    assert sorted(found) == good
    assert all(members == MEMBERS for members in found.values())
    assert sorted(os.path.basename(r["value"]) for r in spark.read.text(f"{scratch}/bad").collect()) == bad


def test_large_members_arrive_in_pieces_from_several_tasks(spark, folder):
    path, good, _ = folder
    pieces = archive_files.read_pieces(spark, path, piece_bytes=65_536, run_bytes=100_000)
    rows = pieces.selectExpr("archive_path", "entry_name", "piece", "n_bytes", "content", "spark_partition_id() AS task").collect()
    whole, tasks = defaultdict(bytes), defaultdict(set)
    for r in sorted(rows, key=lambda r: (r["archive_path"], r["entry_name"], r["piece"])):
        assert len(r["content"]) == min(65_536, r["n_bytes"] - 65_536 * r["piece"])
        whole[r["archive_path"], r["entry_name"]] += bytes(r["content"])
        tasks[os.path.basename(r["archive_path"])].add(r["task"])
    assert len(whole) == len(good) * len(MEMBERS)
    assert all(content == MEMBERS[name] for (_, name), content in whole.items())
    assert len(tasks["one.zip"]) > 1 and len(tasks["two.tar"]) > 1 and len(tasks["three.tgz"]) == 1
