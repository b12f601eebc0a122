"""Near-duplicate lines across a corpus, found and removed with Spark's own functions.

Each line is the set of its runs of five words (a shorter line: one of all its words).
An exact set-similarity join finds the lines with a Jaccard similarity of 0.8 or more, by
their rarest tokens (see ``tradeflux.llm.prefix_join``). Of lines that are linked,
directly or through others, the earliest stays and later ones go.

Neighbouring runs overlap, so they are looked up together: each run goes by the first of
its parts of three words, in an order common to all lines. Equal runs have the same
first part, and a few parts stand for all the runs that must be looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflux.llm.columns import quoted
from tradeflux.llm.prefix_join import group_similar
from tradeflux.session import checkpoint_root

WORDS = 5
PART = 3
#: So many of the most frequent parts are put last in the common order; the rest follow their hash.
FREQUENT = 256


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[ \t\x0B\f\r]+"), "")


def _with_parts(lines: DataFrame) -> DataFrame:
    """``lines`` with ``n_words``, and ``parts``: hashes of the runs of three words, none for a line under five words."""
    part = ", ".join(f"_hashes[i + {k}]" for k in range(PART))
    parts = F.expr(f"CASE WHEN n_words >= {WORDS} THEN transform(sequence(0, n_words - {PART}), i -> xxhash64({part})) END")
    lines = lines.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("n_words", F.size("words"))
    return lines.withColumn("parts", parts).drop("_hashes")


def _runs(value: str) -> str:
    """SQL for ``value`` of each run of five words, where ``i`` is the place of its first part."""
    return f"transform(sequence(0, n_words - {WORDS}), i -> {value})"


#: Distinct hashes of the runs; two parts that share a word make a run.
_DISTINCT_RUNS = f"array_distinct({_runs(f'xxhash64(parts[i], parts[i + {WORDS - PART}])')})"


def _with_tokens(lines: DataFrame) -> DataFrame:
    """``lines`` with ``tokens``, distinct hashes of the runs of five words, instead of ``line``."""
    tokens = F.expr(f"CASE WHEN n_words >= {WORDS} THEN {_DISTINCT_RUNS} WHEN n_words > 0 THEN array(xxhash64(words)) END")
    return _with_parts(lines.withColumn("words", _words(F.col("line")))).withColumn("tokens", tokens).drop("line", "words", "n_words", "parts")


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, line`` of every line that has a word; lines count from 0."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^ \t\x0B\f\r]"))


def _with_keys(lines: DataFrame) -> DataFrame:
    """``lines`` with ``words`` instead of ``line``, and two hashes that together name its wording."""
    lines = lines.withColumn("words", _words(F.col("line"))).drop("line")
    return lines.withColumn("key", F.xxhash64("words")).withColumn("key2", F.xxhash64(F.lit(1), "words"))


def frequent_parts(lines: DataFrame) -> list[int]:
    """The most frequent parts of all lines, least frequent first, from a sketch of fixed size."""
    # Outer, because Spark would check for empty arrays first and compute all parts twice.
    top = _with_parts(lines.select("words")).select(F.explode_outer("parts").alias("part"))
    found = top.agg(F.expr(f"approx_top_k(part, {FREQUENT}, 16384)").alias("top")).first()["top"]
    return [row["item"] for row in reversed(found or []) if row["item"] is not None]


def _prefixed(lines: DataFrame, percent: int) -> DataFrame:
    """``lines`` with ``n``, the number of different runs, and ``prefix``, the parts to look up, instead of ``words``.

    Rare parts come first, as negative numbers by their hash, then frequent ones by their
    place. A line under five words is similar to equal ones only and has no prefix.
    """
    last = frequent_parts(lines)
    places = F.array(*[F.lit(p).cast("long") for p in last])

    def place(part: Column) -> Column:
        rare = part.bitwiseOR(F.lit(-(2**63)))
        return F.when(part.isin(last), F.array_position(places, part)).otherwise(rare) if last else rare

    rows = _with_parts(lines)
    rows = rows.withColumn("n", F.expr(f"CASE WHEN n_words >= {WORDS} THEN size({_DISTINCT_RUNS}) ELSE 1 END"))
    rows = rows.withColumn("parts", F.transform("parts", place))
    first = _runs("least(" + ", ".join(f"parts[i + {k}]" for k in range(WORDS - PART + 1)) + ")")
    # Runs that occur again in the line take up places too.
    again = F.col("n_words") - (WORDS - 1) - F.col("n")
    length = (F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100) + 1 + again).cast("int")
    rows = rows.withColumn("_first", F.expr(f"CASE WHEN n_words >= {WORDS} THEN sort_array({first}) END"))
    rows = rows.withColumn("prefix", F.slice("_first", F.lit(1), length))
    prefix = F.when(again > 0, F.array_distinct("prefix")).otherwise(F.col("prefix"))
    return rows.withColumn("prefix", prefix).drop("words", "n_words", "parts", "_first")


def later_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The lines to remove: ``doc_id, text_hash, line_no`` and ``first_doc_id, first_line_no``, the line that stays.

    Lines are in the order of ``doc_id`` (nulls first), a hash of the text, and line
    number. Rows with the same id and text are one document, whose lines are listed once. Lines
    without words always stay; null and empty texts have none. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    lines = document_lines(docs)
    place = F.struct("doc_id", "text_hash", "line_no")
    keyed = _with_keys(lines)
    sets = (
        _prefixed(keyed, percent)
        .groupBy("key", "key2")
        .agg(F.min(place).alias("place"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
        .withColumn("set_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    groups = group_similar(sets, percent, lambda pairs: _confirm(docs, sets, percent, pairs))
    named = sets.select("key", "key2", "set_id", "place").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id")).checkpoint(eager=True)
    first = named.groupBy("component").agg(F.min("place").alias("first"))
    first = named.join(first, "component").select("key", "key2", "first")
    return (
        keyed.drop("words")
        .join(first, ["key", "key2"])
        .where(place != F.col("first"))
        .select(
            "doc_id", "text_hash", "line_no",
            F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
        )
        .distinct()
    )


def _confirm(docs: DataFrame, sets: DataFrame, percent: int, pairs: DataFrame) -> DataFrame:
    """The similar ones among ``pairs`` of set ids, by their whole sets of tokens."""
    pairs = pairs.checkpoint(eager=True)
    ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = sets.join(ids, "set_id").select("set_id", "place.*")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.xxhash64("d.text") == F.col("w.text_hash"))
    # A document that is delivered twice has each line twice.
    found = docs.alias("d").join(wanted.hint("merge").alias("w"), same).select("set_id", F.split("text", "\n")[F.col("line_no")].alias("line"))
    tokens = _with_tokens(found).groupBy("set_id").agg(F.first("tokens").alias("tokens")).checkpoint(eager=True)
    tokens = tokens.withColumn("n", F.size("tokens")).withColumn("bits", _bits("tokens"))

    def of(side: str, *columns: str) -> DataFrame:
        return tokens.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])

    # Most pairs are ruled out without their whole sets, which take much room beside each pair.
    differ = F.expr("aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    near = pairs.join(of("a", "n", "bits"), "a").join(of("b", "n", "bits"), "b")
    near = near.where((100 + percent) * differ <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (
        near.join(of("a", "tokens"), "a")
        .join(of("b", "tokens"), "b")
        .where(100 * both >= percent * (F.size("a_tokens") + F.size("b_tokens") - both))
        .select("a", "b")
    )


def _bits(tokens: str) -> Column:
    """256 bits in four numbers; each token flips one, so two sets differ in as many tokens as bits, or more."""
    return F.expr(
        f"transform(sequence(0, 3), w -> aggregate(filter({tokens}, t -> (shiftright(t, 6) & 3) = w), 0L, "
        "(s, t) -> s ^ shiftleft(1L, cast(t & 63 as int))))"
    )


def remove_later_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``later_copies`` lists; other columns stay as they are."""
    # At most a document's own lines.
    cut = later_copies(docs, percent).groupBy("doc_id", "text_hash").agg(F.collect_list("line_no").alias("cut"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
    left = F.array_join(F.filter(F.split("d.text", "\n"), lambda line, i: ~F.array_contains("c.cut", i)), "\n")
    text = F.when(F.col("c.cut").isNull(), F.col("d.text")).otherwise(left).alias("text")
    return docs.alias("d").join(cut.alias("c"), same, "left").select(*[text if c == "text" else F.col(f"d.{quoted(c)}") for c in docs.columns])
