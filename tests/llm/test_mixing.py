import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm.mixing import in_mix_order, mix_sources, plan_mix, schedule_period


def test_every_prefix_of_a_schedule_is_within_one_block_of_the_weights():
    rng = random.Random(4)
    for _ in range(60):
        weights = {f"s{i}": rng.choice([1, 1, 2, 5, 40, 300]) for i in range(rng.randint(1, 12))}
        period, slots = sum(weights.values()), schedule_period(weights)
        order = sorted((slot, source) for source, own in slots.items() for slot in own)
        assert [slot for slot, _ in order] == list(range(period))
        done = Counter()
        for slot, source in order:
            done[source] += 1
            assert all(abs(done[s] - (slot + 1) * w / period) < 1 for s, w in weights.items())


def test_phases_place_every_block_once():
    blocks, weights = {"a": 50, "b": 7, "c": 0, "d": 23}, {"a": 1, "b": 3, "c": 9, "d": 2}
    places = []
    phases = plan_mix(blocks, weights)
    for source, count in blocks.items():
        for block in range(count):
            _, first, weight, period, start, slots = [p for p in phases if p[0] == source and p[1] <= block][-1]
            places.append(start + (block - first) // weight * period + slots[(block - first) % weight])
    assert sorted(places) == list(range(80))


def test_the_mix_follows_the_weights_and_keeps_all_rows(spark):
    sources = ["hot"] * 4 + ["b", "c", None]
    rows = [(i, "x" * (i * 37 % 400), sources[i % 7], "old") for i in range(7000)]
    rows += [(None, None, "b", None), (3, "twice", "b", None), (3, "twice", "b", None), (9001, "y" * 100_000, "c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, MIX_SLOT string")
    weights = {"hot": 2.0, "b": 1.0, "c": 4.0, None: 1.0}
    mixed = mix_sources(table, weights, block_chars=2_000, period=80)
    assert mixed.columns == ["doc_id", "text", "source", "mix_slot", "mix_offset"]
    found = mixed.orderBy("mix_slot", "mix_offset").collect()
    assert len(found) == len(rows)
    # Until the first source runs out, each has its share of the text to within a block and a document.
    chars, total = Counter(), sum(weights.values())
    for row in found:
        if row["mix_slot"] > 120:
            break
        chars[row["source"]] += len(row["text"] or "") + 1
    for source, weight in weights.items():
        assert abs(chars[source] - 121 * 2_000 * weight / total) < 2_500 + 100_000 * (source == "c")


def test_shares_follow_the_root_of_a_source_s_size(spark):
    rows = [(i, "x" * 999, "large" if i % 101 else "small") for i in range(10_100)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=1_000, size_power=0.5)
    early = Counter(row["source"] for row in mixed.where("mix_slot < 550").collect())
    assert abs(early["small"] - 50) <= 1 and abs(early["large"] - 500) <= 1


def test_sorting_into_the_mix_keeps_the_table(spark):
    table = spark.range(500).select("id", F.lit("text").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    assert sorted(in_mix_order(table, id_column="id").collect()) == sorted(table.collect())
    assert mix_sources(table.limit(0), id_column="id").count() == 0
