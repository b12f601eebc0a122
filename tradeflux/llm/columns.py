"""Keeps a table's own columns clear of the names that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one struct named ``_rest``."""
    rest = [F.col(quoted(c)) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*(rest or [F.lit(None).alias("none")])).alias("_rest"))


def unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``rows``, made from ``packed(docs, *used)``, with the columns of ``docs``."""

    def column(name: str) -> Column:
        return F.col(name) if name in used else F.col(f"_rest.{quoted(name)}").alias(name)

    return rows.select(*[column(c) for c in docs.columns])


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
