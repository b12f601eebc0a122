"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Each text is the set of its runs of ``n`` words, as 64-bit hashes. Groups are found by
``tradeflux.llm.prefix_join``. Rarest first is decided by a table of fixed size: every
document adds its n-grams to about four million counters, so the order is known without
a row per n-gram. Candidate pairs pass a suffix filter (how many n-grams fall in each of
32 ranges of hashes bounds what two sets can share), and each pair left is verified once,
on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradeflux.llm.prefix_join import group_similar, prefix_length
from tradeflux.llm.worker_state import keep
from tradeflux.session import checkpoint_root

COUNTERS = 1 << 22
SLICE = 1 << 14
RANGES = 32
#: Size of the map that thins out texts before they are joined; effective for some ten million candidates.
MAP_BITS = 1 << 26
PIECE_BITS = 1 << 15
_MAX_WORDS = 100_000


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of a shorter text, one of all its words.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    known = keep("word hashes", dict)
    if len(known) > _MAX_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    length = min(n, len(words))
    mixed = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def count_ngrams(docs: DataFrame, n: int) -> bytes:
    """For each counter, how many documents have an n-gram in it, as a level from 0 to 255.

    Tasks count whole documents and send slices of their counters, which are added up slice
    by slice. The driver gets one byte per counter, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for text in batch.column(0):
                counts[(ngram_set(text.as_py() or b"", n) % np.uint64(COUNTERS)).astype(np.int64)] += 1
        pack = zstandard.ZstdCompressor(level=1).compress
        used = [i for i in range(COUNTERS // SLICE) if counts[i * SLICE : (i + 1) * SLICE].any()]
        packed = [pack(counts[i * SLICE : (i + 1) * SLICE].tobytes()) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[i] = totals.get(i, 0) + np.frombuffer(unpack(packed), dtype=np.uint32).astype(np.uint64)
        levels = [np.minimum(4 * np.log2(1.0 + t), 255).round().astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, schema)
    table = bytearray(COUNTERS)
    for row in counted.repartition("slice").mapInArrow(add, schema).collect():
        table[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = row["counts"]
    return bytes(table)


def _sign(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id, text_hash, set_key, n, prefix, ranges``."""
    shared = docs.sparkSession.sparkContext.broadcast(count_ngrams(docs, n))

    @arrow_udf("set_key binary, n int, prefix array<long>, ranges array<int>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        levels = np.frombuffer(shared.value, dtype=np.uint8)
        for texts in batches:
            keys, sizes, prefixes, ranges = [], [], [], []
            for text in texts:
                grams = ngram_set(text.as_py() or b"", n)
                # The counter's level in the top byte puts rare n-grams first.
                level = levels[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                ordered = level << np.uint64(56) | grams >> np.uint64(8)
                length = prefix_length(len(grams), percent)
                if length < len(ordered):
                    ordered = np.partition(ordered, length - 1)[:length]
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sizes.append(len(grams))
                prefixes.append(np.sort(ordered).view(np.int64))
                ranges.append(np.bincount((grams >> np.uint64(59)).astype(np.int64), minlength=RANGES))
            yield pa.StructArray.from_arrays(
                [
                    pa.array(keys, pa.binary()),
                    pa.array(sizes, pa.int32()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(ranges, pa.list_(pa.int32())),
                ],
                names=["set_key", "n", "prefix", "ranges"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signed(F.col("text").cast("binary")).alias("_s")).select(
        "doc_id", "text_hash", "_s.*"
    )


def only_hashed(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column``, a hash, is not in ``wanted``: a join's input made smaller.

    The hashes in ``wanted`` set bits in a map of fixed size, which the driver gathers in
    pieces of 4 KB and sends to all tasks. With more hashes than bits it lets most rows
    through; the join decides in any case.
    """
    bit = F.pmod(F.col(column), F.lit(MAP_BITS)) + 1
    pieces = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    # Spark's pieces are numbered from 1 and begin with bit 1.
    found = {r["piece"]: bytes(r["bits"]) for r in pieces.collect()}
    shared = rows.sparkSession.sparkContext.broadcast(found)

    @arrow_udf("boolean")
    def may_be_wanted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        none = bytes(PIECE_BITS // 8)
        bits = np.frombuffer(b"".join(shared.value.get(i + 1, none) for i in range(MAP_BITS // PIECE_BITS)), dtype=np.uint8)
        for places in batches:
            at = places.to_numpy(zero_copy_only=False) - 1
            yield pa.array(bits[at >> 3] >> (at & 7) & 1 == 1, pa.bool_())

    return rows.where(may_be_wanted(bit))


def _confirm(docs: DataFrame, sets: DataFrame, n: int, percent: int, pairs: DataFrame) -> DataFrame:
    """The similar ones among ``pairs`` of set ids."""

    def of(side: str, table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])

    most = F.expr("aggregate(zip_with(a_ranges, b_ranges, (x, y) -> least(x, y)), 0, (s, x) -> s + x)")
    pairs = (
        pairs.join(of("a", sets, "n", "ranges"), "a")
        .join(of("b", sets, "n", "ranges"), "b")
        .where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n")))
        .select("a", "b")
        .checkpoint(eager=True)
    )
    ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = sets.join(ids, "set_id").select("set_id", "found_in.*").checkpoint(eager=True)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    texts = only_hashed(texts, "text_hash", wanted).alias("t").join(
        wanted.hint("merge").alias("w"),
        _same_row("t", "w"),
    )
    texts = texts.select("set_id", "text")

    @arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for ones, others in batches:
            found = []
            for one, other in zip(ones, others, strict=True):
                a, b = ngram_set(one.as_py(), n), ngram_set(other.as_py(), n)
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(found, pa.bool_())

    both = pairs.join(of("a", texts, "text").hint("merge"), "a").join(of("b", texts, "text").hint("merge"), "b")
    # Repeated rows give a pair more than once.
    return both.where(similar("a_text", "b_text")).select("a", "b").distinct()


def _same_row(one: str, other: str) -> Column:
    return F.col(f"{one}.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (
        F.col(f"{one}.text_hash") == F.col(f"{other}.text_hash")
    )


def near_groups(docs: DataFrame, n: int, percent: int, among: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_shingles`` and ``first``, which names its group.

    ``first`` has the ``doc_id`` and ``text_hash`` of the group's document with the smallest id
    (nulls last, then by ``text_hash``); it is null for texts without words. With ``among``
    (``doc_id, text_hash``), only the documents listed there are compared and returned.
    """
    checkpoint_root(docs.sparkSession)
    signed = _sign(docs, n, percent)
    if among is not None:
        signed = signed.alias("d").join(among.hint("merge").alias("w"), _same_row("d", "w"), "left_semi")
    signed = signed.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    sets = (
        signed.where("n > 0")
        .groupBy("set_key")
        .agg(
            F.min("_row").alias("set_id"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("found_in"),
            *[F.first(c).alias(c) for c in ("n", "ranges")],
        )
        .checkpoint(eager=True)
    )
    # Of documents with equal sets, one is looked up.
    looked_up = signed.select(F.col("_row").alias("set_id"), "n", "prefix").join(
        sets.select("set_id").hint("merge"), "set_id", "left_semi"
    )
    groups = group_similar(looked_up, percent, lambda pairs: _confirm(docs, sets, n, percent, pairs))
    named = sets.select("set_key", "set_id", "found_in").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id")).checkpoint(eager=True)
    least = named.groupBy("component").agg(F.min("found_in").alias("first"))
    of_set = named.join(least, "component").select("set_key", "first")
    return (
        signed.select("doc_id", "text_hash", "set_key", F.col("n").cast("long").alias("n_shingles"))
        .join(of_set, "set_key", "left")
        .select("doc_id", "text_hash", "n_shingles", "first")
    )


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``.

    Two documents are linked when their sets' Jaccard similarity is ``percent`` or more;
    ``component_id`` is the smallest ``doc_id`` that a document reaches through links, itself
    included. Texts without words, and null ones, have an empty set and no links. Equal sets are
    linked however often they occur. Rows that share a ``doc_id`` are documents of their own.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return near_groups(docs, n, percent).select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``, nulls last.

    Documents are told apart by id and text, so those that share an id, or have none, stay or
    go each by its own links. Rows with the same id and text stay or go together. Texts
    without words all stay.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    dropped = near_groups(docs, n, percent).where((F.col("n_shingles") > 0) & ~stays).select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.xxhash64("d.text") == F.col("x.text_hash"))
    return docs.alias("d").join(dropped.hint("merge").alias("x"), same, "left_anti")
