"""Groups of similar token sets, found through their rarest tokens.

Two sets of sizes a and b with a Jaccard similarity of t or more share at least
``t / (1 + t) * (a + b)`` tokens. With tokens in one order for all sets, rarest first,
they share one within their first ``n - ceil(t * n) + 1`` tokens. So sets are looked up by
these prefixes only. A pair is also ruled out when the sizes differ too much, or when too
few tokens stand after the first shared one.

A group of m similar sets has m * m / 2 links, most of which say nothing new. So each set
is first compared with one other in every list: the one in which the shared token stands
furthest to the front, that is, which has the fewest tokens of its own. Then only pairs
that are still in different groups are compared. No group is lost that way, and the pairs
stay close to the number of sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflux.llm.components import components
from tradeflux.session import checkpoint_root


def prefix_length(n: int, percent: int) -> int:
    """How many of the first tokens of a set of size ``n`` must be looked up."""
    return n + percent * n // -100 + 1 if n else 0


def _may_match(percent: int, n: str, at: str, other_n: str, other_at: str) -> Column:
    """Length and positional filter for a pair whose first shared token stands at these places."""
    a, b = F.col(n), F.col(other_n)
    most = F.least(a - F.col(at), b - F.col(other_at))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * most >= percent * (a + b))


def group_similar(
    sets: DataFrame, percent: int, confirm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``node, component`` of every set that is similar to another one.

    ``sets`` has ``set_id, n, prefix``: a number, the size, and the first
    ``prefix_length`` tokens as numbers; one number may stand for several tokens that follow
    one another in the common order, and is then repeated for each. No two rows hold the same set. ``confirm`` takes
    pairs ``a, b`` of ids, each pair once, and returns those that are similar.
    """
    checkpoint_root(sets.sparkSession)
    places = (
        sets.select("set_id", F.col("n").cast("int"), "prefix", F.posexplode("prefix").alias("at", "token"))
        .where((F.col("at") == 0) | (F.get("prefix", F.col("at") - 1) != F.col("token")))
        .drop("prefix")
    )
    # Partly grouped before the shuffle, and joined back, so that Spark can split the list of a frequent token.
    first = places.groupBy("token").agg(F.min(F.struct("at", "set_id", "n")).alias("first"), F.count(F.lit(1)).alias("sets"))
    lists = (
        places.join(first.where("sets > 1").select("token", "first"), "token")
        .where("first.set_id <> set_id")
        .select(
            "token", "set_id", "n", "at", F.col("first.set_id").alias("other"), F.col("first.n").alias("other_n"),
            F.col("first.at").alias("other_at"),
        )
        .checkpoint(eager=True)
    )
    near = lists.where(_may_match(percent, "n", "at", "other_n", "other_at"))
    compared = _pairs(near, "set_id", "other").checkpoint(eager=True)
    links = confirm(compared).checkpoint(eager=True)
    groups = components(links).checkpoint(eager=True)

    def with_group(rows: DataFrame, node: str, out: str) -> DataFrame:
        named = groups.select(F.col("node").alias(node), F.col("component").alias(out))
        return rows.join(named, node, "left").withColumn(out, F.coalesce(out, node))

    # Of two sets in different groups, one at least is not in the group of the list's first set.
    rest = with_group(with_group(lists.select("token", "set_id", "n", "at", "other"), "set_id", "g"), "other", "first_g")
    rest = rest.select("token", "set_id", "n", "at", "g", (F.col("g") != F.col("first_g")).alias("apart")).checkpoint(eager=True)
    other = rest.select("token", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "at", "g", "apart")])
    still = rest.where("apart").join(other, "token").where(
        (F.col("g") != F.col("other_g"))
        & (~F.col("other_apart") | (F.col("set_id") < F.col("other_set_id")))
        & _may_match(percent, "n", "at", "other_n", "other_at")
    )
    more = confirm(_pairs(still, "set_id", "other_set_id").join(compared, ["a", "b"], "left_anti"))
    return components(links.union(more))


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
