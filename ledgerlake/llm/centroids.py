"""Centroid clustering in exact integers, with distance bounds from an n-simplex projection.

A few pivots span a simplex. A vector's distances to them place it as one more corner, the
apex, above that simplex; the coordinates are worked out once and kept. For two apexes the
Euclidean distance is a lower bound of the vectors' distance, and the distance after turning
one apex's height round is an upper bound. Every centroid whose lower bound lies above the
smallest upper bound is out; the others are compared exactly, in integers.

Each round sends on one row of sums for each task and cluster, so neither a large cluster nor
a frequent vector ever gathers anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import checkpointed, names_kept, without

PIVOTS = 8
SCALE = 64
LIMIT = 2**20  # of a component's size, so that sums of squares stay exact in 64 bits
SLACK = 1e-6  # of the bounds, far above the error of their floating-point numbers


def grid(vector: str, dimensions: int, scale: int = SCALE):
    """The vector as integers floor(scale * x), or null if it can't take part.

    It must have `dimensions` components, none of them null, NaN or infinite.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LIMIT / scale))
    return F.when((F.size(vector) == dimensions) & finite, whole)


class Simplex:
    """The simplex of some pivots, onto which vectors are projected by their distances."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, self.corners = pivots[:1].astype("float64"), np.zeros((1, 0))
        for pivot in pivots[1:].astype("float64"):
            apex = self.project(pivot[None])[0]
            if apex[-1] > 1e-3:  # else it lies in the span of the others and would tell nothing new
                self.pivots = np.vstack([self.pivots, pivot])
                self.corners = np.vstack([np.pad(self.corners, [(0, 0), (0, 1)]), apex])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of each vector, the height above the simplex last."""
        squared = ((vectors[:, None, :] - self.pivots) ** 2).sum(2)
        apex, height = np.zeros((len(vectors), len(self.pivots))), squared[:, 0]
        for i in range(1, len(self.pivots)):
            corner = self.corners[i]
            known = apex[:, : i - 1] @ corner[: i - 1]
            apex[:, i - 1] = (squared[:, 0] - squared[:, i] + corner @ corner - 2 * known) / (2 * corner[i - 1])
            height = height - apex[:, i - 1] ** 2
        apex[:, -1] = np.sqrt(np.maximum(height, 0))
        return apex


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smallest) and its squared distance.

    `vectors` and `centroids` are 64-bit integers; `apexes` and `tops` their projections.
    """
    base = (apexes[:, None, :-1] - tops[:, :-1]) ** 2
    base = base.sum(2)
    low = base + (apexes[:, None, -1] - tops[:, -1]) ** 2
    high = base + (apexes[:, None, -1] + tops[:, -1]) ** 2
    near = low <= high.min(1, keepdims=True) * (1 + SLACK) + SLACK * SCALE**2
    cluster, distance = np.zeros(len(vectors), "int32"), np.full(len(vectors), np.iinfo("int64").max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(near[:, number])
        found = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return cluster, distance


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _assign(centroids: np.ndarray, simplex: Simplex):
    """Reads batches of (grid, apex), gives (batch, vectors, cluster, distance)."""
    tops = simplex.project(centroids.astype("float64"))

    def over(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            vectors = _matrix(batch.column("_grid"), "int64", centroids.shape[1])
            apexes = _matrix(batch.column("_apex"), "float64", tops.shape[1])
            yield batch, vectors, *nearest(vectors, apexes, centroids, tops)

    return over


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty ones stay."""
    assign, (k, width) = _assign(centroids, simplex), centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, "int64"), np.zeros((k, width), "int64")
        for _, vectors, cluster, _ in assign(batches):
            count += np.bincount(cluster, minlength=k)
            for number in np.unique(cluster):
                total[number] += vectors[cluster == number].sum(0)
        held = np.flatnonzero(count)
        columns = [held.astype("int32"), count[held], *total[held].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "n", *[f"x{i}" for i in range(width)]])

    parts = ", ".join(["cluster int", "n long", *[f"x{i} long" for i in range(width)]])
    found = placed.select("_grid", "_apex").mapInArrow(sums, parts).groupBy("cluster")
    moved = centroids.copy()
    for row in found.agg(F.sum("n"), *[F.sum(f"x{i}") for i in range(width)]).collect():  # one row a cluster
        moved[row[0]] = np.array(row[2:], "int64") // row[1]
    return moved


@names_kept
def cluster_vectors(
    rows: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 1,
) -> DataFrame:
    """Add each vector's cluster after `rounds` rounds of moving the centroids.

    Vectors count as integers (see `grid`); rows whose vector is null, has another length or a
    null, NaN, infinite or huge component (2^14 or more) are left out. The centroids start as
    the vectors whose `seed:id` has the smallest sha256; with fewer vectors than `clusters`
    there are fewer centroids. Repeated rows each count. Adds ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all), and ``centroid_sha256``, a digest of the centroid's components joined by commas;
    earlier columns of these names are replaced, all others stay.
    """
    added = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    result = without(rows, *added)
    kept = result.withColumn("_grid", grid(vector_column, dimensions)).where("_grid is not null")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = kept.select("_grid", key.alias("key")).orderBy("key", "_grid").limit(clusters).collect()  # at most `clusters` rows
    if not first:
        kinds = ["int", "long", "long", "long", "string"]
        return result.limit(0).withColumns({c: F.lit(None).cast(kind) for c, kind in zip(added, kinds)})
    centroids = np.array([row["_grid"] for row in first], "int64")
    simplex = Simplex(centroids[:PIVOTS])

    @F.arrow_udf("array<double>")
    def apex(grids: pa.Array) -> pa.Array:
        return pa.array(list(simplex.project(_matrix(grids, "float64", dimensions))), pa.list_(pa.float64()))

    placed = checkpointed(kept.withColumn("_apex", apex("_grid")))
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex)

    assign = _assign(centroids, simplex)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in assign(batches):
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name not in ("_grid", "_apex")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cluster), pa.array(distance)], names)

    names = [*result.columns, "cluster", "distance"]
    schema = result.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}).schema
    labelled = checkpointed(placed.mapInArrow(label, schema))
    inertia = {row[0]: row[1] for row in labelled.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row a cluster
    facts = [
        (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    about = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(about), "cluster").select(*result.columns, *added)
