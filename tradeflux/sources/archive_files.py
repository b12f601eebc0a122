"""Reading archives of any size from a folder, by several tasks and in bounded pieces.

An archive that is one row must fit into one, and a single task opens it. Here the archives
stay files, and Spark works on a table of their members:

1. ``member_runs`` reads only the directory of each archive (the end of a ZIP, the headers of
   a TAR) and returns runs of members of about 64 MB, with their places in the file.
2. ``read_pieces`` deals the runs to all tasks. Each fetches the ranges of its members and
   gives them out in pieces, so no task holds an archive or a large member.

A compressed TAR can only be read from its beginning, so it is one run; it is expanded in
passing and never held whole. Executors open the files through ``pyarrow.fs`` (local and
shared folders, HDFS, S3, GCS).

An archive with any damage gives no members, as in ``tradeflux.sources.archives``. Spark
does not list files without bytes, so those are neither read nor reported.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import tarfile
import zipfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflux.operators.joins import join_with_small
from tradeflux.session import checkpoint_root
from tradeflux.sources.archives import CHUNK_BYTES, UNREADABLE

RUN_BYTES = 64 * 1024 * 1024
PIECE_BYTES = 8 * 1024 * 1024
_RUN = pa.schema(
    [
        ("archive_path", pa.string()), ("format", pa.string()), ("names", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64())),
        ("places", pa.list_(pa.int64())), ("error", pa.string()),
    ]
)
RUN_DDL = "archive_path string, format string, names array<string>, sizes array<bigint>, places array<bigint>, error string"
_PIECE = pa.schema(
    [("archive_path", pa.string()), ("entry_name", pa.string()), ("n_bytes", pa.int64()), ("piece", pa.int64()), ("content", pa.binary())]
)
PIECE_DDL = "archive_path string, entry_name string, n_bytes bigint, piece bigint, content binary"


@lru_cache(maxsize=64)
def _filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def open_file(path: str):
    """A seekable stream of the file that Spark lists as ``path``."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest if colon else path).lstrip("/"))
    authority, _, name = rest.removeprefix("//").partition("/")
    system, base = _filesystem(f"{scheme}://{authority}/")
    return system.open_input_file(f"{base.rstrip('/')}/{name}")


def _expanded(file):
    """``file``, or what it holds if it is compressed as a whole."""
    head = file.read(6)
    file.seek(0)
    if head[:2] == b"\x1f\x8b":
        return gzip.GzipFile(fileobj=file)
    if head[:3] == b"BZh":
        return bz2.BZ2File(file)
    return lzma.LZMAFile(file) if head == b"\xfd7zXZ\0" else file


def _zip_members(file) -> list[tuple[str, int, int]]:
    members = enumerate(zipfile.ZipFile(file).infolist())
    return [(m.filename, m.file_size, i) for i, m in members if not m.is_dir()]


def _tar_members(file) -> list[tuple[str, int, int]]:
    plain = _expanded(file)
    archive = tarfile.open(fileobj=plain, mode="r:")
    members = archive.getmembers()
    # A damaged header ends the list without an error; a whole archive ends in zeros.
    plain.seek(archive.offset)
    if plain.read(tarfile.BLOCKSIZE).strip(b"\0"):
        raise tarfile.ReadError("damaged member header")
    end = plain.seek(0, 2) or plain.tell()  # also checks the sum of a compressed file
    members = [m for m in members if m.isfile()]
    if any(m.issparse() or m.offset_data + m.size > end for m in members):
        raise tarfile.ReadError("truncated or sparse member")
    return [(m.name, m.size, m.offset_data) for m in members]


def _runs(path: str, run_bytes: int) -> Iterator[tuple]:
    """Rows of ``RUN_DDL`` for one archive; if it has no readable directory, one that says why."""
    error = ""
    with open_file(path) as file:
        is_zip = file.read(2) == b"PK"
        for kind in ("zip", "tar") if is_zip else ("tar", "zip"):
            file.seek(0)
            try:
                members = _zip_members(file) if kind == "zip" else _tar_members(file)
            except UNREADABLE as exc:
                error = error or f"{kind}: " + " ".join(str(exc).split())
                continue
            file.seek(0)
            one_run = kind == "tar" and _expanded(file) is not file
            first, size = 0, 0
            for i, member in enumerate(members):
                if i > first and not one_run and size + member[1] > run_bytes:
                    yield path, kind, *map(list, zip(*members[first:i], strict=True)), None
                    first, size = i, 0
                size += member[1]
            if members:
                yield path, kind, *map(list, zip(*members[first:], strict=True)), None
            return
    yield path, None, None, None, None, error


def member_runs(spark: SparkSession, path: str, run_bytes: int = RUN_BYTES) -> DataFrame:
    """The members of all archives under ``path``, in runs (``RUN_DDL``); no member is read."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                for run in _runs(archive, run_bytes):
                    yield pa.RecordBatch.from_pylist([dict(zip(_RUN.names, run, strict=True))], _RUN)

    # Without its content, the binary source reads no file.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    return files.repartition(4 * spark.sparkContext.defaultParallelism, "path").mapInArrow(listed, RUN_DDL)


def _contents(run: dict) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """``name, size, chunks`` of the members of a run, one after the other."""
    with open_file(run["archive_path"]) as file:
        archive = zipfile.ZipFile(file) if run["format"] == "zip" else None
        plain = None if archive else _expanded(file)
        for name, size, place in zip(run["names"], run["sizes"], run["places"], strict=True):
            if archive:
                with archive.open(archive.infolist()[place]) as stream:
                    yield name, size, iter(lambda stream=stream: stream.read(CHUNK_BYTES), b"")
            else:
                plain.seek(place)
                yield name, size, (plain.read(min(CHUNK_BYTES, size - at)) for at in range(0, size, CHUNK_BYTES))


def damaged_archives(runs: DataFrame) -> DataFrame:
    """``archive_path, error`` of the archives that cannot be read whole.

    ZIP members are read and checked by all tasks. TAR members have no checksums; what can be
    checked has been when they were listed.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                error = run["error"]
                try:
                    for _, size, chunks in _contents(run) if run["format"] == "zip" else ():
                        if sum(map(len, chunks)) != size:
                            raise EOFError("truncated member")
                except UNREADABLE as exc:
                    error = "zip: " + " ".join(str(exc).split())
                if error is not None:
                    yield pa.RecordBatch.from_pydict({"archive_path": [run["archive_path"]], "error": [error]})

    return runs.mapInArrow(check, "archive_path string, error string").groupBy("archive_path").agg(F.min("error").alias("error"))


def read_pieces(
    spark: SparkSession, path: str, unreadable_target: str | None = None, piece_bytes: int | None = PIECE_BYTES,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """The file members of all archives under ``path`` in pieces: ``archive_path, entry_name, n_bytes, piece, content``.

    Pieces count from 0 and hold ``piece_bytes`` each but for the last; an empty member has one.
    ``n_bytes`` is the size of the whole member. With ``piece_bytes`` null, each member is one
    piece. With ``unreadable_target``, the paths of damaged archives are written there, one per line.
    """
    checkpoint_root(spark)
    runs = member_runs(spark, path, run_bytes).checkpoint(eager=True)  # names and places only
    # Spread by run, since one archive may hold most of the bytes.
    runs = runs.repartition(4 * spark.sparkContext.defaultParallelism, "archive_path", F.col("places")[0])
    damaged = damaged_archives(runs).checkpoint(eager=True)
    if unreadable_target:
        damaged.select("archive_path").write.text(unreadable_target)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, waiting_bytes = [], 0
        for batch in batches:
            for run in batch.to_pylist():
                for name, size, chunks in _contents(run):
                    piece, held = 0, bytearray()
                    for chunk in chunks:
                        held += chunk
                        while piece_bytes and len(held) > piece_bytes:
                            row = (run["archive_path"], name, size, piece, bytes(held[:piece_bytes]))
                            yield pa.RecordBatch.from_pylist([dict(zip(_PIECE.names, row, strict=True))], _PIECE)
                            del held[:piece_bytes]
                            piece += 1
                    row = (run["archive_path"], name, size, piece, bytes(held))
                    waiting.append(dict(zip(_PIECE.names, row, strict=True)))
                    waiting_bytes += len(held)
                    if waiting_bytes > PIECE_BYTES or len(waiting) == 5000:
                        yield pa.RecordBatch.from_pylist(waiting, _PIECE)
                        waiting, waiting_bytes = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, _PIECE)

    whole = join_with_small(runs.where("format IS NOT NULL"), damaged.select("archive_path"), "archive_path", "left_anti")
    return whole.select(*_RUN.names).mapInArrow(read, PIECE_DDL)


def read_folder_entries(spark: SparkSession, path: str, unreadable_target: str | None = None) -> DataFrame:
    """One row per file member of all archives in a folder, whatever their names: ``file_name, entry_name, n_bytes, content``.

    A member must fit into a row (2 GB); take ``read_pieces`` for larger ones.
    """
    members = read_pieces(spark, path, unreadable_target, piece_bytes=None)
    return members.select(F.element_at(F.split("archive_path", "/"), -1).alias("file_name"), "entry_name", "n_bytes", "content")
