"""Balanced shards for groups that must stay together.

Longest-processing-time scheduling: items sorted by size go, largest first, to the
least-loaded shard through a heap. An item is either one large group or a lot: all
small groups whose text hashes to the same of a fixed number of lots. So the heap holds
a bounded number of items at every input size, while no group is ever cut.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import names_kept, running_total, without


def schedule_largest_first(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (item, size), largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(items, key=lambda pair: (-pair[1], pair[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_groups(
    rows: DataFrame,
    group: Column,
    size: Column,
    key: list[str],
    shards: int = 8,
    lots: int = 4096,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to `rows`; rows of one `group` share a shard.

    Sizes must be positive. Shard sizes differ by about one lot (total / `lots`) or by
    the largest group, if that is larger than a shard's share. A group above half a
    lot's mean size is an item of its own; there are fewer than 2 x `lots` of those. ``slot``
    numbers the rows of a shard from 0 without gaps, in an order that depends on `key`
    only. Null groups are one group. Columns of these names in `rows` are replaced.
    """
    # Until they hold the results, these columns hold what the rows are dealt out by.
    return _shard(rows.withColumns({"shard": F.xxhash64(group), "size": size.cast("long")}), key, shards, lots)


@names_kept
def _shard(rows: DataFrame, key: list[str], shards: int, lots: int) -> DataFrame:
    rows = without(rows.withColumns({"_group": F.col("shard"), "_size": F.col("size")}), "size", "shard", "slot")
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("_size"))
    total = rows.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    large = F.col("_size") * 2 * lots > total
    lot = F.pmod("_group", F.lit(lots))
    # Lots are numbered below zero beside the hashes of large groups, as one item list.
    items = (
        groups.select(F.when(large, F.col("_group")).alias("group"), F.when(~large, lot).alias("lot"), "_size")
        .groupBy("group", "lot")
        .agg(F.sum("_size").alias("size"))
        .collect()
    )
    placed = schedule_largest_first([(i, row["size"]) for i, row in enumerate(items)], shards)
    spark = rows.sparkSession
    own = [(row["group"], placed[i]) for i, row in enumerate(items) if row["group"] is not None]
    shared = [(row["lot"], placed[i]) for i, row in enumerate(items) if row["lot"] is not None]
    # Both tables have at most 2 x `lots` rows.
    by_group = F.broadcast(spark.createDataFrame(own, "_group long, _own int"))
    by_lot = F.broadcast(spark.createDataFrame(shared, "_lot long, _shared int"))
    placed_rows = (
        rows.withColumn("_lot", lot)
        .join(by_group, "_group", "left")
        .join(by_lot, "_lot", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
        .withColumnRenamed("_size", "size")
        .withColumn("_one", F.lit(1))
        .drop("_group", "_lot", "_own", "_shared")
    )
    return running_total(placed_rows, "shard", key, "_one", "slot").drop("_one")
