"""Joining a large DataFrame with a small one whose size is measured first.

Broadcasting the small side avoids shuffling the large one, but only a side of
known, bounded size may be broadcast. ``join_with_small`` materialises the small
side once (a reliable checkpoint), measures it with one aggregation (its rows,
the bytes of its string and binary columns, the JSON length of nested ones;
other columns count at a fixed width) and broadcasts it when that size fits the session's broadcast threshold. Beyond that it falls back to an
ordinary shuffle join, where adaptive execution splits the partitions of hot
keys.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflux.session import checkpoint_root

_UNITS = {"": 1, "b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}

# Per row of a broadcast hash table: row header and hash-map entry.
ROW_OVERHEAD_BYTES = 32
# Per non-string column (numbers, dates, small fixed-width values).
FIXED_COLUMN_BYTES = 8


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (negative: disabled)."""
    text = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not match:
        return 10 * 1024 * 1024
    return int(match.group(1)) * _UNITS.get(match.group(2), 1)


def _variable_bytes(field: T.StructField):
    """Bytes of one value of a variable-width column, or None for a fixed-width one."""
    column = F.col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.octet_length(column)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        # Nested values are estimated by the length of their JSON text.
        return F.octet_length(F.to_json(column))
    return None


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: one aggregation, one result row."""
    variable = [(f, _variable_bytes(f)) for f in df.schema.fields]
    sized = [size for _, size in variable if size is not None]
    fixed = len(variable) - len(sized)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.sum(size), F.lit(0)).alias(f"b{i}") for i, size in enumerate(sized)],
    ).first()
    n = row["n"]
    return n * (ROW_OVERHEAD_BYTES + FIXED_COLUMN_BYTES * fixed) + sum(row[f"b{i}"] for i in range(len(sized)))


def join_with_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only when its measured size fits.

    ``small`` is typically an aggregate or a filter over the same large input
    as ``big``. It is computed once, into a reliable checkpoint, and both the
    measurement and the join read that checkpoint, so the large input is not
    scanned again to build it.
    """
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    limit = broadcast_threshold(big)
    if limit > 0 and measured_bytes(small) <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
