"""Deal documents to shards of nearly equal size while equal texts stay together.

Longest-processing-time scheduling: the groups, largest first, each go to the shard with
the least load so far, kept in a heap. Only a bounded number of loads is scheduled: groups
that weigh a noticeable part of a shard by themselves, and bundles of all smaller groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.repeats import stored

GROUP = ["text_hash", "text_crc32", "size"]
LOADS_PER_SHARD = 256
SLOT_BLOCKS = 64


def schedule(loads: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (load, name): largest first, to the least loaded shard so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for load, name in sorted(loads, key=lambda x: (-x[0], x[1])):
        total, shard = heap[0]
        placed[name] = shard
        heapq.heapreplace(heap, (total + load, shard))
    return placed


def balanced_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shards: int = 40, row_overhead: int = 16) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal ``size`` totals.

    ``size`` is the text's UTF-8 bytes plus ``row_overhead``. Null texts count as empty and
    are equal to empty ones. ``slot`` numbers the rows of a shard from 0 without gaps;
    repeated rows get slots of their own. At most ``2 * LOADS_PER_SHARD`` loads per shard
    reach the driver: a group is scheduled alone when it weighs at least one part in
    ``LOADS_PER_SHARD`` of an even shard, and is bundled by hash otherwise.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_hash"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        (F.octet_length(body) + F.lit(row_overhead)).cast("long").alias("size")), "sizes")
    parts = shards * LOADS_PER_SHARD
    groups = rows.groupBy(*GROUP).agg(F.sum("size").alias("load"))
    least = (rows.agg(F.sum("size")).first()[0] or 0) / parts
    large = [tuple(r) for r in groups.where(F.col("load") >= least).collect()]
    bundle = F.pmod("text_hash", F.lit(parts)).cast("int")
    small = groups.where(F.col("load") < least).groupBy(bundle.alias("bundle")).agg(
        F.sum("load").alias("load")).collect()
    placed = schedule([(r[-1], (1, *r[:-1])) for r in large]
                      + [(r["load"], (0, r["bundle"])) for r in small], shards)
    alone = spark.createDataFrame(
        [(*name[1:], shard) for name, shard in placed.items() if name[0]],
        "text_hash long, text_crc32 long, size long, own_shard int")
    bundled = spark.createDataFrame(
        [(name[1], shard) for name, shard in placed.items() if not name[0]],
        "bundle int, bundle_shard int")
    sharded = (rows.withColumn("bundle", bundle)
               .join(F.broadcast(alone), GROUP, "left")
               .join(F.broadcast(bundled), "bundle", "left")
               .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
               .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"),
                                           F.lit(SLOT_BLOCKS)).cast("int")))
    blocks = sharded.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block")
    offsets = blocks.select("shard", "block",
                            (F.sum("n").over(before) - F.col("n")).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_hash")
    return (sharded.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place")).alias("slot")))
