"""Positions in a global order without funnelling rows through one task.

A window ordered over a whole table runs on a single partition. Instead the rows are
range-partitioned on the order and sorted within each partition; every row is then tagged
with its partition index and a monotonically increasing id (partition index in the high
bits, position within the partition in the low bits), and the tagged rows are
checkpointed so that the numbering is fixed even if an executor is lost and a stage
reruns. A table with one row per partition supplies each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import checkpointed

# monotonically_increasing_id keeps the row's position within its partition in these bits
_ROW_BITS = 33


def running_totals(df: DataFrame, order: list, weight: str | None = None,
                   name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (or the row count) over all rows up to and
    including this one in ``order``.

    ``order`` is a list of column names or sort expressions; rows that tie on it may be
    numbered in any order. With an empty ``order`` the rows are numbered densely in the
    order they already have, which skips the range shuffle. Counting rows needs no
    further shuffle; a weighted sum adds a window over each partition's own rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if order:
        # a hash of the whole row comes last, so that rows which tie spread over partitions
        sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
        sort_cols.append(F.xxhash64(*df.columns))
        ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    else:
        ranged = df
    tagged = checkpointed(ranged.select("*", F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_id")))
    if weight is None:
        local = tagged.withColumn(
            "_local", F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS) + 1)
        totals = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_total"))
    else:
        w = F.coalesce(F.col(weight).cast("long"), F.lit(0))
        within = (Window.partitionBy("_part").orderBy("_id")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        local = tagged.withColumn("_local", F.sum(w).over(within))
        totals = tagged.groupBy("_part").agg(F.sum(w).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_part", "_id", "_local", "_offset"))
