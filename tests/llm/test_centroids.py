import hashlib
import math

import numpy as np

from ledgerlake.llm.centroids import Simplex, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, Cluster string, label int"


def brute_force(rows, clusters, rounds, dimensions):
    grids = {
        i: [math.floor(64 * float(np.float32(x))) for x in v]
        for i, v, *_ in rows
        if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    }
    first = sorted(grids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [grids[i] for i in first]

    def assigned():
        found = {}
        for i, v in grids.items():
            squared = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found[i] = squared.index(min(squared)), min(squared)
        return found

    for _ in range(rounds):
        found = assigned()
        for number in range(len(centroids)):
            members = [grids[i] for i, (own, _) in found.items() if own == number]
            if members:
                centroids[number] = [sum(x) // len(members) for x in zip(*members)]
    found, digests = assigned(), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for _, d in found.values())
    return {
        (i, own, d, sum(e for o, e in found.values() if o == own), total, digests[own]) for i, (own, d) in found.items()
    }


def test_bounds_hold():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 10)) * 20
    points[5] = points[3]  # a repeated pivot adds no corner
    simplex = Simplex(points[:7])
    assert len(simplex.pivots) == 6
    apexes = simplex.project(points)
    real = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    low = np.sqrt(((apexes[:, None] - apexes) ** 2).sum(2))
    apexes_turned = apexes * np.array([1] * (apexes.shape[1] - 1) + [-1])
    high = np.sqrt(((apexes[:, None] - apexes_turned) ** 2).sum(2))
    assert (low <= real + 1e-6).all() and (real <= high + 1e-6).all()


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6) * (1 + i % 3)], "old", i) for i in range(300)]
    rows += [(1000 + i, rows[7][1], None, None) for i in range(80)]  # one vector many times
    rows += [(2000, None, "x", 1), (2001, [], "x", 1), (2002, [1.0] * 5, "x", 1), (2003, [1.0] * 5 + [None], "x", 1),
             (2004, [1.0] * 5 + [math.nan], "x", 1), (2005, [1.0] * 5 + [math.inf], "x", 1), (2006, [0.0] * 6, "x", None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for clusters in (16, 5):
        found = cluster_vectors(table, clusters=clusters, dimensions=6)
        assert found.columns[:3] == ["vec_id", "embedding", "label"]
        got = found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect()
        assert len(got) == 381
        assert set(map(tuple, got)) == brute_force(rows, clusters, 3, 6)


def test_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(3)], SCHEMA)
    assert [tuple(r) for r in cluster_vectors(same, dimensions=2).select("cluster", "distance").collect()] == [(0, 0)] * 3
    assert cluster_vectors(same.limit(0), dimensions=2).collect() == []
    assert cluster_vectors(same, dimensions=3).columns[-1] == "centroid_sha256"
