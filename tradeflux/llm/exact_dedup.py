"""Exact deduplication with composable polynomial fingerprints.

The fingerprint of a text is the polynomial with its bytes as coefficients, taken at a
fixed base modulo each of four primes, together with the length. Fingerprints compose:
``fp(a + b) = fp(a) * base**len(b) + fp(b)``. So the chunks of a long text are hashed
side by side (one matrix product) and combined afterwards.

Equal fingerprints are then confirmed: the texts that share one are streamed chunk by
chunk, and at each place the smallest and the largest chunk must be the same. Spark
combines these on the map side, so of thousands of copies one chunk per task travels.
Texts whose fingerprints agree by chance are told apart by their content.

The Python functions here are declared non-deterministic, which they are not: Spark then
evaluates them once per row instead of again in each filter that it derives from a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradeflux.llm.columns import packed, unpacked
from tradeflux.llm.worker_state import keep_nothing
from tradeflux.session import checkpoint_root

CHUNK = 4096
# The largest primes below 2**31. A chunk's sums stay below 2**53, where doubles are exact.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASE = 1_000_003
COMPARE_BYTES = 64 * 1024


@dataclass(frozen=True)
class Fingerprint:
    """Residues of a byte string's polynomial, and its length."""

    residues: tuple[int, ...]
    length: int

    def then(self, other: Fingerprint, primes: tuple[int, ...] = PRIMES) -> Fingerprint:
        """The fingerprint of this string followed by the other."""
        joined = (
            (a * pow(BASE, other.length, p) + b) % p
            for a, b, p in zip(self.residues, other.residues, primes, strict=True)
        )
        return Fingerprint(tuple(joined), self.length + other.length)


def _powers(primes: tuple[int, ...]) -> np.ndarray:
    """``base**(CHUNK - 1 - i) % prime``, a column for each prime."""
    return np.array([[pow(BASE, CHUNK - 1 - i, p) for p in primes] for i in range(CHUNK)], dtype=np.float64)


def fingerprint(data: bytes, powers: np.ndarray, primes: tuple[int, ...] = PRIMES) -> Fingerprint:
    """Hash the chunks of ``data`` together, 256 at a time, then combine them in order."""
    # Zero bytes in front change no residue, so the first chunk may be filled up there.
    total = Fingerprint((0,) * len(primes), 0)
    first = len(data) % CHUNK
    if first:
        values = np.frombuffer(data, dtype=np.uint8, count=first) @ powers[CHUNK - first :]
        total = Fingerprint(tuple(int(v) % p for v, p in zip(values, primes, strict=True)), first)
    for at in range(first, len(data), CHUNK * 256):
        some = np.frombuffer(data, dtype=np.uint8, offset=at, count=min(CHUNK * 256, len(data) - at))
        for values in some.reshape(-1, CHUNK) @ powers:
            total = total.then(Fingerprint(tuple(int(v) % p for v, p in zip(values, primes, strict=True)), CHUNK), primes)
    return total


def _fingerprint_column(text: Column, primes: tuple[int, ...]) -> Column:
    powers = _powers(primes)

    @arrow_udf("binary")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keep_nothing()
        for texts in batches:
            found = (fingerprint((t.as_py() or b"").lower(), powers, primes) for t in texts)
            yield pa.array([np.array([*f.residues, f.length], dtype=">u8").tobytes() for f in found], pa.binary())

    return hashed.asNondeterministic()(text.cast("binary"))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in hexadecimal."""

    @arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([hashlib.sha256((t.as_py() or b"").lower()).hexdigest() for t in texts], pa.string())

    return digest.asNondeterministic()(text.cast("binary"))


def normalised(text: Column) -> Column:
    """The text's UTF-8 bytes with A to Z in lower case; null counts as empty."""

    @arrow_udf("binary")
    def lower(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([t.as_py().lower() for t in texts], pa.binary())

    return lower.asNondeterministic()(F.coalesce(text.cast("binary"), F.lit(b"")))


def _collisions(prepared: DataFrame, repeated: DataFrame) -> DataFrame:
    """The fingerprints among ``repeated`` whose texts differ in some chunk."""
    chunk = F.expr(f"substring(_text, _at * {COMPARE_BYTES} + 1, {COMPARE_BYTES})")
    # A merge join whatever the sizes: Spark splits the partitions of texts with very many copies.
    return (
        prepared.select("_fp", "text")
        .join(repeated.hint("merge"), "_fp", "left_semi")
        .select("_fp", normalised(F.col("text")).alias("_text"))
        .withColumn("_at", F.explode(F.sequence(F.lit(0), (F.length("_text") / COMPARE_BYTES).cast("int"))))
        .select("_fp", "_at", chunk.alias("_chunk"))
        .groupBy("_fp", "_at")
        .agg(F.min("_chunk").alias("_least"), F.max("_chunk").alias("_most"))
        .where("_least <> _most")
        .select("_fp")
        .distinct()
    )


def _with_classes(docs: DataFrame, primes: tuple[int, ...], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """All documents with ``_fp`` and ``_exact``, which together name a class of equal texts; and a narrow copy.

    ``_exact`` is the text itself where different texts share a fingerprint, else null.
    """
    checkpoint_root(docs.sparkSession)
    prepared = docs.withColumn("_fp", _fingerprint_column(F.col("text"), primes))
    narrow = prepared.select("doc_id", *columns, "_fp").checkpoint(eager=True)
    repeated = narrow.groupBy("_fp").count().where("count > 1").select("_fp")
    collided = _collisions(prepared, repeated).checkpoint(eager=True)
    if collided.isEmpty():
        none = F.lit(None).cast("binary")
        return prepared.withColumn("_exact", none), narrow.withColumn("_exact", none)
    marked = prepared.join(collided.withColumn("_hit", F.lit(True)), "_fp", "left")
    marked = marked.withColumn("_exact", F.when(F.col("_hit"), normalised(F.col("text")))).drop("_hit")
    return marked, marked.select("doc_id", *columns, "_fp", "_exact").checkpoint(eager=True)


def _same_class(a: str, b: str) -> Column:
    return (F.col(f"{a}._fp") == F.col(f"{b}._fp")) & F.col(f"{a}._exact").eqNullSafe(F.col(f"{b}._exact"))


def mark_duplicates(docs: DataFrame, columns: list[str] | None = None, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """One row per document: ``doc_id``, ``columns``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when identical after lower-casing A to Z; null counts as empty. Of
    equal texts the row with the largest ``doc_id`` stays (nulls lose). If that id is
    itself repeated, exactly one of its rows is marked as kept.
    """
    _, narrow = _with_classes(docs, primes, columns or [])
    # The row numbers hold within the checkpoint, which is read from files.
    narrow = narrow.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    classes = narrow.groupBy("_fp", "_exact").agg(
        F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size")
    )
    return narrow.alias("d").join(classes.alias("c"), _same_class("d", "c")).select(
        "d.doc_id",
        *[f"d.{c}" for c in columns or []],
        F.col("_keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """The documents that ``mark_duplicates`` keeps, with all their columns."""
    marked, narrow = _with_classes(packed(docs, "doc_id", "text"), primes, [])
    # An id in the join key deals out even the copies of a very frequent text.
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id")
    keep = narrow.select("_fp", "_exact", known).groupBy("_fp", "_exact").agg(F.max("_id").alias("_id"))
    kept = marked.withColumn("_id", known).alias("d").join(
        keep.hint("merge").alias("k"), _same_class("d", "k") & (F.col("d._id") == F.col("k._id")), "left_semi"
    )
    return unpacked(kept.dropDuplicates(["_fp", "_exact", "_id"]), docs, "doc_id", "text")
