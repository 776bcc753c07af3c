from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.llm.sharding import schedule_largest_first, shard_groups


def test_largest_items_go_to_the_least_loaded_shard():
    assert schedule_largest_first([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_groups_stay_whole_and_slots_have_no_gaps(spark):
    rows = [(i, None if i % 50 == 7 else f"g{i % 90 if i % 3 else 0}", 1 + i % 17, "old") for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, name string, weight long, SLOT string")
    placed = shard_groups(table, F.col("name"), F.col("weight"), ["doc_id"], shards=4, lots=64).collect()
    assert len(placed) == len(rows)
    shards, slots, loads = defaultdict(set), defaultdict(list), defaultdict(int)
    for row in placed:
        shards[row["name"]].add(row["shard"])
        slots[row["shard"]].append(row["slot"])
        loads[row["shard"]] += row["size"]
    assert all(len(found) == 1 for found in shards.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    hot = sum(row["size"] for row in placed if row["name"] == "g0")
    others = [load for shard, load in loads.items() if shard not in shards["g0"]]
    assert max(loads.values()) == hot and max(others) - min(others) < 0.1 * max(others)


def test_small_groups_give_nearly_equal_shards(spark):
    table = spark.range(20_000).withColumn("size_of", F.col("id") % 100 + 1)
    placed = shard_groups(table, F.col("id"), F.col("size_of"), ["id"], shards=8)
    loads = [row["n"] for row in placed.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * max(loads)


def test_an_empty_table_has_no_shards(spark):
    table = spark.createDataFrame([], "doc_id long, name string")
    assert shard_groups(table, F.col("name"), F.lit(1), ["doc_id"]).count() == 0
