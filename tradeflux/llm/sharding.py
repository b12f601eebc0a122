"""Spreading documents over weighted shards by rendezvous hashing.

Each (key, shard) pair has a pseudo-random score; a row goes to the shard with its
highest score. Adding a shard adds one score per row and changes no other, so the
only rows that move are those for which the new shard wins. A shard's expected share
of the rows is its share of the weights.

Everything here is built from Spark's own functions. Rows are placed one by one, so
a frequent key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflux.session import checkpoint_root

# Scores use 53 bits of the hash, which a double holds exactly.
_UNIT = 2.0**-53


def rendezvous_shard(key: Column, n_shards: int, weights: list[float] | None = None) -> Column:
    """The shard, 0 to ``n_shards - 1``, that ``key`` belongs to.

    ``weights`` has one positive number per shard (default: equal). A null key is a
    key like any other: all its rows share one shard.
    """
    weights = weights or [1.0] * n_shards
    if len(weights) != n_shards or min(weights) <= 0:
        raise ValueError("weights needs one positive number per shard")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(_UNIT)
        return F.struct((F.lit(weight) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_within(df: DataFrame, group: str, order: list[str], out: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, and without one task per group.

    Rows are dealt by a hash of ``order`` into cells, as many per group as the session
    has shuffle partitions. The rows of a cell are numbered in ``order``, after those of
    the group's earlier cells. Rows equal in all of ``order`` may swap numbers.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells))).checkpoint(eager=True)
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and cell.
    first = dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first")
    )
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    return (
        dealt.join(first, [group, "_cell"])
        .withColumn(out, F.col("_first") + F.row_number().over(within) - 1)
        .drop("_cell", "_first")
    )


def shard_documents(docs: DataFrame, n_shards: int, weights: list[float] | None = None) -> DataFrame:
    """Place every document by its ``doc_id``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` the row's place in its shard.
    Documents without an id are placed by their text, so that they spread too. Repeated
    rows get the same shard and slots of their own; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        _document_key(text).alias("_key"),
    ).withColumn("shard", rendezvous_shard(F.col("_key"), n_shards, weights))
    return number_within(placed, "shard", ["_key", "doc_id", "text_crc32", "size"])


def _document_key(text: Column) -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))


def with_one_more_shard(placed: DataFrame, n_shards: int, out: str = "grown_shard") -> DataFrame:
    """Add the shard that each row of ``shard_documents`` has once there are ``n_shards + 1`` of equal weight."""
    return placed.withColumn(out, rendezvous_shard(F.col("_key"), n_shards + 1))
