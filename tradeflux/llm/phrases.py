"""Phrases whose words occur together far more often than apart.

Counting every run of two or three words exactly would shuffle the corpus several times
over, though few runs are frequent. So the corpus is read twice, after the partition method
of Savasere, Omiecinski and Navathe:

1. It is divided into a few shards. What occurs often enough in the whole corpus occurs in
   one of them at least its proportional number of times. Each shard is mined completely
   for such runs; they are counted by short hashes, so that a run costs four bytes.
2. The runs found in any shard are counted exactly in the whole corpus, by their words.

Hashes that clash only add runs to be counted in the second step. The first step sends a
map of the hashes found to all tasks. The map has a bounded size; in a very large corpus it
lets more runs through, which are then counted and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflux.llm.worker_state import keep_nothing
from tradeflux.session import checkpoint_root

# All of these end a piece of text; the full stop stands for them.
_ENDS = bytes(0x2E if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256))
_SLICE_CHARS = 4_000_000
_MOST_WAITING = 6_000_000
#: Two to this power is the number of bits in the largest map of candidates, 32 MB.
MAX_MAP_BITS = 28
_BUCKET_CHARS = 2_000_000
#: A language's phrases are ranked in so many shares, then the best of them in fewer, and at last all together.
SHARES = (256, 8, 1)


class Words:
    """The words of some texts in a row, as numbers; 0 stands between pieces."""

    def __init__(self, texts: list[bytes]):
        words = (b"." + b".".join(texts)).lower().translate(_ENDS).replace(b".", b" . ").split()
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}  # the first one is a full stop
        self.spelt = list(numbers)
        self.ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))

    def runs(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words begin that lie within one piece."""
        inside = self.ids != 0
        found = inside[: len(inside) - length + 1].copy()
        for i in range(1, length):
            found &= inside[i : i + len(found)]
        return np.flatnonzero(found)

    def hashes(self, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
        """64-bit hashes of the runs of ``length`` words that begin at ``starts``."""
        of_word = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.spelt), dtype=np.uint64, count=len(self.spelt))
        mixed = np.full(len(starts), seed ^ length, dtype=np.uint64)
        for i in range(length):
            mixed = (mixed ^ of_word[self.ids[starts + i]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)

    def distinct(self, starts: np.ndarray, length: int) -> tuple[list[str], np.ndarray]:
        """The different runs among those that begin at ``starts``, and how often each occurs."""
        key = self.ids[starts]
        for i in range(1, length):
            if i > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.spelt) + self.ids[starts + i]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        rows = self.ids[starts[first][:, None] + np.arange(length)].tolist()
        return [b" ".join([self.spelt[i] for i in row]).decode() for row in rows], counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, in groups of one language and bounded length."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    total = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or b""
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            total += len(text)
            if total > _SLICE_CHARS:
                largest = max(sizes, key=sizes.get)
                total -= sizes.pop(largest)
                yield largest, Words(waiting.pop(largest))
    for lang, texts in waiting.items():
        yield lang, Words(texts)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)


def _mine(docs: DataFrame, longest: int, support: int, shards: int, bucket_bits: int) -> DataFrame:
    """``bucket, found``: hashes (their 32 bits after the bucket's) with ``support`` occurrences in one of the shards."""
    schema = "shard int, bucket int, hashes binary, counts binary"
    drop = np.uint64(32 - bucket_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        shard = TaskContext.get().partitionId() % shards
        keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]

        def dealt() -> pa.RecordBatch:
            found, n = _merged(keys, counts)
            n = np.minimum(n, support).astype("<u4")
            buckets = (found >> np.uint64(32)).astype(np.int64)
            firsts = np.flatnonzero(np.diff(buckets, prepend=-1))
            ranges = list(zip(firsts, np.append(firsts, len(found))[1:], strict=True))
            rests = found.astype("<u4")  # the lower half
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard] * len(ranges), pa.int32()), pa.array(buckets[firsts], pa.int32()),
                    pa.array([rests[a:b].tobytes() for a, b in ranges], pa.binary()),
                    pa.array([n[a:b].tobytes() for a, b in ranges], pa.binary()),
                ],
                ["shard", "bucket", "hashes", "counts"],
            )

        for lang, words in _by_language(batches):
            seed = xxhash.xxh64_intdigest(lang)
            for length in range(1, longest + 1):
                found, n = np.unique(words.hashes(words.runs(length), length, seed) >> drop, return_counts=True)
                keys.append(found)
                counts.append(n)
            if sum(map(len, keys)) > _MOST_WAITING:
                found, n = _merged(keys, counts)
                keys, counts = [found], [n]
                if len(found) > _MOST_WAITING // 2:
                    yield dealt()
                    keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        yield dealt()

    def keep_frequent(shard: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_py(), "<u4") for x in shard["hashes"]]
        found, n = _merged(keys, [np.frombuffer(x.as_py(), "<u4") for x in shard["counts"]])
        found = found[n >= support].astype("<u4")
        return pa.table({"bucket": pa.array([shard["bucket"][0].as_py()], pa.int32()), "found": pa.array([found.tobytes()], pa.binary())})

    return docs.mapInArrow(count, schema).groupBy("shard", "bucket").applyInArrow(keep_frequent, "bucket int, found binary")


def _candidate_map(found: DataFrame, bucket_bits: int) -> tuple[int, np.ndarray]:
    """The found hashes as a map of bits, numbered by the hashes' first bits."""
    n = found.agg(F.sum(F.octet_length("found") / 4)).first()[0] or 0
    bits = min(max(int(16 * n).bit_length(), bucket_bits + 3), MAX_MAP_BITS)
    drop, size = np.uint64(32 + bucket_bits - bits), 1 << bits - bucket_bits

    def mark(shards: pa.Table) -> pa.Table:
        marked = np.zeros(size, np.uint8)
        for hashes in shards["found"]:
            marked[(np.frombuffer(hashes.as_py(), "<u4").astype(np.uint64) >> drop).astype(np.int64)] = 1
        return pa.table({"bucket": shards["bucket"][:1], "bits": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    whole = np.zeros((1 << bucket_bits, size // 8), np.uint8)
    for row in found.groupBy("bucket").applyInArrow(mark, "bucket int, bits binary").collect():
        whole[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bits, whole.ravel()


def frequent_runs(docs: DataFrame, min_count: int = 10, longest: int = 3, shards: int = 3) -> DataFrame:
    """``lang, phrase, n``: every run of 1 to ``longest`` words with ``min_count`` occurrences in texts of a language.

    The empty phrase has the number of all words.
    """
    checkpoint_root(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    docs = docs.select(lang, F.col("text").cast("string").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(max((size // _BUCKET_CHARS).bit_length(), 4), 22)
    found = _mine(docs, longest, -(-min_count // shards), shards, bucket_bits).checkpoint(eager=True)
    shared = docs.sparkSession.sparkContext.broadcast(_candidate_map(found, bucket_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        bits, marked = shared.value
        for lang, words in _by_language(batches):
            seed = xxhash.xxh64_intdigest(lang)
            phrases, counts = [""], [np.array([np.count_nonzero(words.ids)])]
            for length in range(1, longest + 1):
                starts = words.runs(length)
                at = (words.hashes(starts, length, seed) >> np.uint64(64 - bits)).astype(np.int64)
                starts = starts[marked[at >> 3] << (at & 7) & 128 > 0]
                spelt, n = words.distinct(starts, length)
                phrases += spelt
                counts.append(n)
            counted = np.concatenate(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counted, pa.int64())],
                ["lang", "phrase", "n"],
            )

    counted = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _part(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def score() -> Column:
    """The whole part of ``1000000 * a * a / (l * r)``; the products may pass 64 bits."""
    a, left, right = [f"CAST({c} AS DECIMAL(19))" for c in "alr"]
    return F.expr(f"({a} * {a} * 1000000) DIV ({left} * {right})")


def collocations(
    docs: DataFrame, min_count: int = 10, longest: int = 3, inside_percent: int = 50, top: int = 2000, shards: int = 3
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased from A to Z and end at ``.,;:!?`` and line ends; spaces and tabs
    separate words. A phrase has 2 to ``longest`` words and occurs ``a`` times, at least
    ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times, and ``score`` is the whole
    part of ``1000000 * a * a / (l * r)``; the cut with the lowest score counts, then the
    first one. ``n`` is the number of words in the language. A phrase is dropped if a
    longer one around it occurs at least ``inside_percent`` percent as often. Ties in the
    ranking go to the larger ``a``, then to the phrase that sorts first.

    A null ``lang`` is ``und``; null and empty texts have no words; repeated rows count each
    time; other columns are ignored.
    """
    runs = frequent_runs(docs, min_count, longest, shards).checkpoint(eager=True)
    words = F.split("phrase", " ")
    long = runs.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    count_of = {side: runs.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r"))}
    scored = (
        cuts.join(count_of["left"], ["lang", "left"]).join(count_of["right"], ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut"))
    )

    # Every phrase of two words or more that lies in a longer one.
    inner = long.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = (
        inner.select("lang", _part(F.col("words"), F.col("first"), F.col("length")).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    )
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a"))
    )
    # Most phrases may be of one language, so each is ranked among shares of them first.
    for shares in SHARES:
        order = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = runs.where("phrase = ''").select("lang", F.col("n"))  # one row per language
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
