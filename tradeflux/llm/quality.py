"""Quality rules: repetition within a document, and lines that many documents of a host share.

Menus, notices and other boilerplate show up as lines found in many documents of the
same host. Lines are normalised and hashed, the distinct documents of each are counted
per host, lines above the limit are removed, and a document is rejected when little of
it is left.

Copies of one document are not boilerplate, however many there are. So a group of exact
or near copies counts as one document. Near copies are looked for only among the
documents with a line that is above the limit when all different texts are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradeflux.llm.columns import packed, unpacked
from tradeflux.llm.ngram_join import near_groups, only_hashed
from tradeflux.llm.worker_state import keep_nothing
from tradeflux.session import checkpoint_root

WINDOW = 8
#: Near copies share this percentage of their runs of so many words. Pages that are nine tenths boilerplate share less.
COPY_WORDS = 3
COPY_PERCENT = 90
_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\v\f\r"
_PROFILE = [
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("lines", pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int64())]))),
]
PROFILE_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<hash: long, words: long>>"
)


def repeated_words(word_ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` (a power of two) words that occur at least twice."""
    runs, length = word_ids, 1
    while length < window:  # runs of double length, numbered anew
        if len(runs) <= length:
            return 0
        runs = np.unique(runs[:-length] * np.int64(len(word_ids) + 1) + runs[length:], return_inverse=True)[1]
        length *= 2
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(word_ids) + 1, dtype=np.int64)
    edges[:-window] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def normalise_line(line: bytes) -> bytes:
    """Lower-case A to Z, one space between words, none around them."""
    return b" ".join(line.lower().split())


def line_hash(line: bytes) -> int:
    return xxhash.xxh64_intdigest(normalise_line(line)) - 2**63


def profile(text: bytes) -> tuple:
    """The values of ``PROFILE_TYPE`` for one text; words are what ASCII white space separates."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    joined = b"".join(words)
    seen: set[bytes] = set()
    lines: dict[int, int] = {}
    repeated = 0
    for line in text.split(b"\n"):
        if n_words := len(line.split()):
            repeated += line in seen
            seen.add(line)
            key = line_hash(line)
            lines[key] = lines.get(key, 0) + n_words
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        repeated,
        repeated_words(ids),
        [{"hash": k, "words": v} for k, v in lines.items()],
    )


def _profile_column(text: Column) -> Column:
    kind = pa.struct(_PROFILE)

    @arrow_udf(PROFILE_TYPE)
    def profiled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keep_nothing()
        for texts in batches:
            rows = [profile(t.as_py() or b"") for t in texts]
            columns = zip(*rows, strict=True) if rows else [[] for _ in _PROFILE]
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, (_, k) in zip(columns, _PROFILE, strict=True)], fields=list(kind)
            )

    return profiled(text.cast("binary"))


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def frequent_lines(docs: DataFrame, lines: DataFrame, max_documents: int) -> DataFrame:
    """``host, hash`` of the lines found in more than ``max_documents`` different documents of the host.

    ``lines`` has a row for each of ``docs`` and distinct line: ``doc_id, text_hash, host,
    hash``. Exact copies and groups of linked near copies count as one document.
    """
    often = (
        lines.select("host", "hash", "text_hash").distinct().groupBy("host", "hash").count()
        .where(F.col("count") > max_documents).select("host", "hash")
    )
    found = (
        lines.join(often, ["host", "hash"]).groupBy("host", "hash", "text_hash").agg(F.min("doc_id").alias("doc_id"))
        .checkpoint(eager=True)
    )
    if found.isEmpty():
        return found.select("host", "hash")
    # Of equal texts, one is compared.
    wanted = found.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).checkpoint(eager=True)
    texts = only_hashed(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), "text_hash", wanted)
    copies = near_groups(texts, COPY_WORDS, COPY_PERCENT, wanted).select("text_hash", F.col("first.text_hash").alias("copies_of"))
    return (
        found.join(copies.distinct(), "text_hash").select("host", "hash", "copies_of").distinct()
        .groupBy("host", "hash").count().where(F.col("count") > max_documents).select("host", "hash")
    )


def judge(
    docs: DataFrame, host: str = "source", max_documents: int = 50, least_left: float = 0.2,
    least_words: int = 20, most_repeated: int = 30,
) -> DataFrame:
    """One row per document: ``doc_id``, counts, ``removed_words``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in runs of eight that occur twice or more. Such documents are not
    kept, nor those of which less than the share ``least_left`` remains once lines above
    the limit are removed (see ``frequent_lines``).

    A null text is empty and fails; documents with a null ``host`` form a host of their
    own; each repeated row is judged.
    """
    checkpoint_root(docs.sparkSession)
    rows = (
        docs.select("doc_id", _host(host).alias("host"), F.xxhash64("text").alias("text_hash"), _profile_column(F.col("text")).alias("_p"))
        .select("doc_id", "host", "text_hash", "_p.*")
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)  # fixes the row numbers; no texts
    )
    lines = rows.select("_row", "doc_id", "text_hash", "host", F.inline("lines"))
    frequent = frequent_lines(docs, lines, max_documents)
    removed = lines.join(frequent, ["host", "hash"]).groupBy("_row").agg(F.sum("words").alias("removed_words"))
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        rows.join(removed, "_row", "left")
        .fillna(0, ["removed_words"])
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))
        .drop("_row", "lines")
    )


def keep_good(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged.

    Equal texts of one host get one verdict, so rejected rows are found by id, host and text.
    """
    rejected = judge(docs, host, **limits).where(~F.col("kept")).select("doc_id", "host", "text_hash").distinct()
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
        & (_host(f"d.{host}") == F.col("r.host"))
        & (F.xxhash64("d.text") == F.col("r.text_hash"))
    )
    # A merge join whatever the sizes: the rejected grow with the corpus.
    return docs.alias("d").join(rejected.hint("merge").alias("r"), same, "left_anti")


def remove_lines(docs: DataFrame, host: str = "source", max_documents: int = 50) -> DataFrame:
    """``docs`` with the lines above the limit cut out of ``text``; other columns stay as they are."""
    checkpoint_root(docs.sparkSession)
    rows = packed(docs, "text").withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    lines = rows.select(
        "_row", F.xxhash64("text").alias("text_hash"), _host(f"_rest.{host}").alias("host"), _profile_column(F.col("text")).alias("_p")
    ).select("_row", F.col("_row").alias("doc_id"), "text_hash", "host", F.inline("_p.lines"))
    numbered = rows.select(F.col("_row").alias("doc_id"), "text")
    found = lines.join(frequent_lines(numbered, lines, max_documents), ["host", "hash"])
    # At most a document's own lines.
    per_row = found.groupBy("_row").agg(F.collect_list("hash").alias("_cut"))

    @arrow_udf("string")
    def without(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            kept = []
            for text, cut in zip(texts.to_pylist(), cuts.to_pylist(), strict=True):
                gone = set(cut or ())
                lines = text.split("\n") if gone and text is not None else None
                kept.append("\n".join(x for x in lines if line_hash(x.encode()) not in gone) if lines else text)
            yield pa.array(kept, pa.string())

    return unpacked(rows.join(per_row, "_row", "left").withColumn("text", without("text", "_cut")), docs, "text")
