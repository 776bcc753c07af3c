import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import neighbours
from ledgerlake.llm.neighbours import balanced_parts, find_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        near = sorted((math.dist(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        found[q] = [(i, round(d, 9)) for d, i in near]
    return found


def answers(df):
    found = {}
    for row in sorted(df.collect()):
        assert row["rank"] == len(found.setdefault(row["query_id"], [])) + 1
        found[row["query_id"]].append((row["vec_id"], round(row["score"], 9)))
    return found


def groups(n, width=8, seed=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, width)) * 2
    points = (centres[rng.integers(0, 20, n)] + rng.normal(size=(n, width)) * 0.6).astype("float32")
    return {i: [float(x) for x in p] for i, p in enumerate(points)}


def test_parts_are_balanced_and_keep_neighbours(spark):
    points = np.array(list(groups(2000).values()))
    ties = neighbours._nearest(points, points, 10, True)
    part = balanced_parts(ties, points, 8)
    assert np.bincount(part, minlength=8).max() <= 2000 / 8 * 1.05 + 2
    assert (part[ties] == part[:, None]).mean() > 0.6


def test_finds_nearly_all_and_splits_parts_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BASE_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    monkeypatch.setattr(neighbours, "SAMPLE", 1500)
    vectors = groups(4000)
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    got = answers(find_neighbours(table, F.col("vec_id") % 20 == 0, dimensions=8, parts=16))
    wanted = brute_force(vectors, range(0, 4000, 20), 10)
    assert set(got) == set(wanted) and all(len(found) == 10 for found in got.values())
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 10 for q in wanted]) >= 0.9


def test_small_and_odd_tables_are_exact(spark):
    vectors = {i: v for i, v in groups(60).items()}
    vectors |= {100 + i: vectors[3] for i in range(30)}  # one vector many times: ties
    bad = [None, [], [0.0] * 8, [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] * 8]
    rows = [(i, v, None) for i, v in vectors.items()] + [(1000 + i, v, "x") for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert answers(find_neighbours(table, F.lit(True), dimensions=8)) == brute_force(vectors, vectors, 10)
    few = table.where("vec_id < 4")
    assert answers(find_neighbours(few, F.col("vec_id") < 2, dimensions=8)) == brute_force({i: vectors[i] for i in range(4)}, range(2), 10)
    assert find_neighbours(table.where("vec_id >= 1000"), F.lit(True), dimensions=8).collect() == []
    assert answers(find_neighbours(table.where("vec_id = 1"), F.lit(True), dimensions=8)) == {}
