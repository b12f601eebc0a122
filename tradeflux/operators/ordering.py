"""Running offsets within ordered groups, without gathering a group in one task.

Numbering lines across the files of a folder needs, for every file, the total
size of the files before it in the folder. A window partitioned by folder
would put every file of a folder in one task; one folder may hold a large
share of all files. Instead the rows are range-partitioned on
``(group, order)`` (Spark samples the keys, so a large group spreads over many
partitions) and the sum is taken in two bounded steps:

1. inside each range partition, an exclusive running sum per group, ordered by
   the order columns (bounded by the partition size);
2. across partitions, the carry of a group into a partition is the sum of its
   totals in earlier partitions (a group spans at most as many rows here as
   there are partitions).

The partition index of each row is fixed by a reliable checkpoint, so both
steps and any recomputation after a lost executor see the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflux.session import checkpoint_root


def running_offsets(df: DataFrame, group: str, order: list[str], size: str, out: str = "offset",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``size`` over earlier rows of the same ``group``.

    Rows are ordered by ``order`` within the group; the order must be unique
    within a group. The result keeps every input column.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, group, *order)
        .withColumn("_range_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_range_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(size).over(local), F.lit(0)))
    totals = ranged.groupBy("_range_part", group).agg(F.sum(size).alias("_part_total"))
    earlier = Window.partitionBy(group).orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        "_range_part", group, F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_carry")
    )
    return (
        with_local.join(carries, ["_range_part", group])
        .withColumn(out, F.col("_carry") + F.col("_local"))
        .drop("_range_part", "_local", "_carry")
    )
