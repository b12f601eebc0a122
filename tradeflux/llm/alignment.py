"""Which tokens of two tokenizers stand for the same stretch of text.

Both token lists of a text are given by where their tokens end, counted in bytes. Offsets
where both have an end cut the lists into groups: one or more tokens of the one say the
same as one or more of the other. Within a group, tokens that share a byte are linked.

A single space between two other characters starts a new token in both tokenizers, so
such a place always cuts. Texts are split there first, and each different word of some
texts is aligned once.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tradeflux.llm.byte_bpe import byte_letters
from tradeflux.llm.word_bpe import slices
from tradeflux.llm.worker_state import keep
from tradeflux.session import scratch_folder

SPACE = "▁"
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Pairs whose counts are sent to all tasks; the counts of rarer ones reach the documents by a join.
MAX_SENT_PAIRS = 1_000_000
_MAX_WORDS = 150_000
_MAX_WORD_CHARS = 100

PAIR, TIMES = np.dtype("<i8"), np.dtype("<u4")
_NONE = b""
#: The alignment of a text that is not what its tokens spell.
NO_TOKENS = (0, 0, 0, "", b"")

Group = tuple[int, int, int, int]


def common_groups(a_at: dict[int, int], b_at: dict[int, int]) -> Iterator[Group]:
    """The groups, as ``(first, end)`` in the one list and in the other.

    Each dictionary says for every offset where a token ends how many tokens end up to there.
    """
    a = b = 0
    for end in sorted(a_at.keys() & b_at.keys()):
        a_end, b_end = a_at[end], b_at[end]
        yield a, a_end, b, b_end
        a, b = a_end, b_end


def overlaps(group: Group, a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of the linked tokens of a group. Inside it no two ends are equal, so one list moves on at a time."""
    a, a_stop, b, b_stop = group
    while a < a_stop and b < b_stop:
        yield a, b
        if a_ends[a] < b_ends[b]:
            a += 1
        else:
            b += 1


class Aligner:
    """Aligned words of a byte-level BPE tokenizer (``a``) and a sentencepiece model (``b``)."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = json.loads(a_json)["model"]["vocab"]
        self.a_bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if all(c in letters for c in t)}
        self.b_size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [
            bytes.fromhex(found[1]) if (found := _BYTE_PIECE.fullmatch(p)) else p.replace(SPACE, " ").encode() for p in pieces
        ]
        self.a_shown, self.b_shown = {i: str(i) for i in self.a_bytes}, [str(i) for i in range(self.b_size)]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, tuple] = {}

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` that can be aligned on their own, each without the space before it."""
        if not text:
            return []
        return _WORD_START.split(text) if self.by_word else [text]

    def align(self, text: str, a: list[int], b: list[int]) -> tuple:
        """``n_a, n_b, n_groups, groups, links`` of ``text``; ``NO_TOKENS`` if the tokens do not spell it.

        ``links`` has one 64-bit number per link: the id in ``a`` times the size of ``b``'s
        vocabulary, plus the id in ``b``.
        """
        spelt, size = text.encode(), self.b_size
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != spelt or b"".join(b_parts) != spelt:
            return NO_TOKENS
        a_at = dict(zip(accumulate(map(len, a_parts)), count(1)))
        b_at = dict(zip(accumulate(map(len, b_parts)), count(1)))
        a_shown, b_shown, shown, links = self.a_shown, self.b_shown, [], []
        for i, j, k, m in common_groups(a_at, b_at):
            some_a, some_b = a[i:j], b[k:m]
            shown.append(",".join([a_shown[x] for x in some_a]) + "|" + ",".join([b_shown[y] for y in some_b]))
            if j - i == 1 or m - k == 1:
                links += [x * size + y for x in some_a for y in some_b]
            else:
                links += [a[x] * size + b[y] for x, y in overlaps((i, j, k, m), list(a_at), list(b_at))]
        return len(a), len(b), len(shown), ";".join(shown), array("q", links).tobytes()

    def look_up(self, words: list[str]) -> dict[str, tuple]:
        """``align`` for every different one of ``words``. Words that return are remembered."""
        counts = Counter(words)
        found = {w: self.known[w] for w in counts.keys() & self.known.keys()}
        if len(self.known) > _MAX_WORDS:
            self.known = found.copy()
        new = list(counts.keys() - found.keys())
        a_lists = self.a.encode_batch_fast([" " + w for w in new], add_special_tokens=False)
        for word, a, b in zip(new, a_lists, self.b.encode(new, num_threads=1), strict=True):
            found[word] = self.align(" " + word, a.ids, b)
        self.known.update((w, found[w]) for w in new if counts[w] > 1 and len(w) <= _MAX_WORD_CHARS)
        return found

    def describe(self, texts: list[str]) -> list[tuple]:
        """For each text ``n_a, n_b, n_groups, groups_sha256, pairs, times``: its different links and how often it has each."""
        split = [self.words(t) for t in texts]
        found = self.look_up(list(chain.from_iterable(split)))
        rows = []
        for words in split:
            parts = [found[w] for w in words]
            if not parts or NO_TOKENS in parts:
                rows.append((0, 0, 0, "", _NONE, _NONE))
                continue
            n_a, n_b, n_groups, shown, links = zip(*parts, strict=True)
            pairs, times = np.unique(np.frombuffer(b"".join(links), PAIR), return_counts=True)
            digest = hashlib.sha256(";".join(shown).encode()).hexdigest()
            rows.append((sum(n_a), sum(n_b), sum(n_groups), digest, pairs.tobytes(), times.astype(TIMES).tobytes()))
        return rows


def _describe_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document with what ``Aligner.describe`` says of it."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = keep(("aligner", hash(shared.value)), lambda: Aligner(*shared.value))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
        names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for first, some in slices(texts, 2_000_000):
                columns = zip(*aligner.describe(some), strict=True)
                arrays = [ids.slice(first, len(some)), *[pa.array(c, k) for c, k in zip(columns, kinds[1:], strict=True)]]
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary, times binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(described, schema)


def count_pairs(described: DataFrame) -> DataFrame:
    """``pair, count``: how many links of all documents hold each pair of ids."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting = np.empty(0, PAIR), np.empty(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([pairs, *[p for p, _ in waiting]])
            weights = np.concatenate([counts, *[t for _, t in waiting]])
            found, place = np.unique(every, return_inverse=True)
            totals = np.zeros(len(found), np.int64)
            np.add.at(totals, place, weights)
            return found, totals

        for batch in batches:
            for p, t in zip(batch.column(0), batch.column(1), strict=True):
                waiting.append((np.frombuffer(p.as_py(), PAIR), np.frombuffer(t.as_py(), TIMES)))
                if len(waiting) == 2000:
                    (pairs, counts), waiting = merged(), []
            if len(pairs) > MAX_SENT_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])
                pairs, counts = np.empty(0, PAIR), np.empty(0, np.int64)
        pairs, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    partial = described.select("pairs", "times").mapInArrow(add, "pair long, count long")
    return partial.groupBy("pair").agg(F.sum("count").alias("count"))


def _sent_from(counts: DataFrame, most: int) -> int:
    """The least count such that at most ``most`` pairs have it or a larger one, to the next power of two."""
    levels = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, 1 << 62
    for row in levels:
        total += row["count"]
        if total > most:
            return least
        least = 1 << row["level"]
    return 0


def align_documents(docs: DataFrame, a_file: str, b_file: str, max_sent_pairs: int = MAX_SENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are.

    ``a_file`` is a byte-level BPE tokenizer file, ``b_file`` a sentencepiece model that puts a
    space before each text; the first one gets that space too. Returns ``doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256``. A pair's count is the number of
    links between its two ids in all documents. ``count_sum`` adds up the counts of a
    document's links; ``n_best`` is the number of links whose count is the highest that
    their id in ``b`` has with any other. ``groups_sha256`` is the digest of the groups,
    written as ``1,2|3;4|5,6``.

    Null and empty texts have no tokens, nor have texts that either tokenizer changes; all their
    numbers are 0 and the digest is empty. Repeated rows count each time; other columns are
    ignored. The counts of the commonest pairs (at most ``max_sent_pairs``) are sent to
    all tasks, the others are joined to the few documents that have them.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "aligned")
    rows = _describe_documents(docs, a_file, b_file).withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    with open(b_file, "rb") as file:
        b_size = sentencepiece.SentencePieceProcessor(model_proto=file.read()).get_piece_size()
    counts = count_pairs(rows).checkpoint(eager=True)
    best = np.zeros(b_size, np.int64)  # one number per id of the vocabulary
    for row in counts.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("count").alias("best")).collect():
        best[row["b"]] = row["best"]
    least = _sent_from(counts, max_sent_pairs)
    sent = counts.where(F.col("count") >= least).sort("pair").toArrow()
    shared = spark.sparkContext.broadcast((sent["pair"].to_numpy(), sent["count"].to_numpy(), best))

    @arrow_udf("n_links long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    def looked_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, known_counts, highest = shared.value
        rare_type = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
        for all_pairs, all_times in batches:
            found = []
            for p, t in zip(all_pairs, all_times, strict=True):
                pairs, times = np.frombuffer(p.as_py(), PAIR), np.frombuffer(t.as_py(), TIMES).astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                count = known_counts[at[here]]
                is_best = count == highest[pairs[here] % len(highest)]
                rare = [{"pair": a, "times": b} for a, b in zip(pairs[~here].tolist(), times[~here].tolist(), strict=True)]
                found.append((int(times.sum()), int(times[here][is_best].sum()), int((times[here] * count).sum()), rare))
            n_links, n_best, count_sum, rare = zip(*found, strict=True) if found else ((), (), (), ())
            numbers = [pa.array(c, pa.int64()) for c in (n_links, n_best, count_sum)]
            yield pa.StructArray.from_arrays([*numbers, pa.array(rare, rare_type)], names=["n_links", "n_best", "count_sum", "rare"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    result = rows.select("row", *kept, looked_up("pairs", "times").alias("_l")).select("row", *kept, "_l.*")
    if least:
        result = result.checkpoint(eager=True)
        highest = counts.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("count").alias("best"))
        rare = (
            result.select("row", F.inline("rare")).join(counts.where(F.col("count") < least), "pair")
            .withColumn("b", F.col("pair") % b_size).join(F.broadcast(highest), "b")  # one row per id of the vocabulary
            .groupBy("row").agg(
                F.sum(F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                F.sum(F.col("times") * F.col("count")).alias("more_sum"),
            )
        )
        result = (
            result.join(rare, "row", "left").fillna(0, ["more_best", "more_sum"])
            .withColumn("n_best", F.col("n_best") + F.col("more_best"))
            .withColumn("count_sum", F.col("count_sum") + F.col("more_sum"))
        )
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
