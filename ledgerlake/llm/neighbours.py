"""Approximate nearest neighbours through learned partitions.

On a bounded sample, a graph ties every vector to its nearest ones, and the graph is cut into
parts of nearly equal size with few ties between them. A small network learns to tell from a
vector alone in which parts its neighbours lie. It then places every row in its likeliest part
and sends each query to its several likeliest ones, where distances are worked out exactly.

How many parts a query visits isn't set by hand: held-out vectors of the sample are looked up,
and as many parts are visited as find the wanted share of their neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import checkpointed

SAMPLE = 8192  # vectors that the partitions and the network are fitted on
PARTS = 32
SMALLEST_PART = 50  # of the sample; smaller tables get fewer parts
TIES = 10  # neighbours of each vector in the graph
HIDDEN, EPOCHS, BATCH, PACE = 128, 40, 512, 0.003
BASE_ROWS, QUERY_ROWS = 16_384, 2_048  # compared by one task at a time
CELLS = 4_000_000


def _nearest(queries: np.ndarray, base: np.ndarray, k: int, skip_own: bool) -> np.ndarray:
    """Places in `base` of the `k` nearest of each query; rows of `queries` lead `base` if `skip_own`."""
    found, size = [], max(1, CELLS // len(base))
    squares = (base**2).sum(1)
    for first in range(0, len(queries), size):
        rows = queries[first : first + size]
        distance = squares - 2 * rows @ base.T
        if skip_own:
            distance[np.arange(len(rows)), first + np.arange(len(rows))] = np.inf
        found.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(ties: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into parts of nearly equal size, with few ties from one to another.

    Starts from halves along the direction of most spread, halved again and again. Then each
    vector moves to the part that holds most of its neighbours, those that gain most first, as
    long as the part has room.
    """
    n = len(vectors)
    part, todo = np.zeros(n, "int64"), [(np.arange(n), 0, parts)]
    while todo:
        rows, first, count = todo.pop()
        if count == 1:
            part[rows] = first
            continue
        own = vectors[rows] - vectors[rows].mean(0)
        axis = np.linalg.eigh(own.T @ own)[1][:, -1]
        order, left = rows[np.argsort(own @ axis, kind="stable")], count // 2
        cut = len(rows) * left // count
        todo += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    room = int(np.ceil(n / parts * 1.05)) + 1
    a, b = np.repeat(np.arange(n), ties.shape[1]), ties.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        held = np.bincount(a * parts + part[b], minlength=n * parts).reshape(n, parts)
        gain = held - held[np.arange(n), part][:, None]
        best, moved = gain.argmax(1), 0
        for row in np.argsort(-gain.max(1), kind="stable"):
            to = best[row]
            if gain[row, to] <= 0:
                break
            if sizes[to] < room:
                sizes[part[row]] -= 1
                sizes[to] += 1
                part[row], moved = to, moved + 1
        if not moved:
            break
    return part


class Router:
    """A network of one hidden layer: how likely a vector's neighbours lie in each part."""

    def __init__(self, vectors: np.ndarray, wanted: np.ndarray, seed: int = 0):
        """Learn `wanted`, the share of each part among a vector's neighbours."""
        rng, (n, width) = np.random.default_rng(seed), vectors.shape
        self.scale = 1 / max(float(np.sqrt((vectors**2).mean())), 1e-30)
        self.weights = [
            rng.normal(size=(width, HIDDEN)) * np.sqrt(2 / width), np.zeros(HIDDEN),
            rng.normal(size=(HIDDEN, wanted.shape[1])) * np.sqrt(1 / HIDDEN), np.zeros(wanted.shape[1]),
        ]
        mean, spread, step = [0.0] * 4, [0.0] * 4, 0
        for epoch in range(EPOCHS):
            order = rng.permutation(n)
            for first in range(0, n, BATCH):
                rows, step = order[first : first + BATCH], step + 1
                x = vectors[rows] * self.scale
                inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = (self._shares(inner) - wanted[rows]) / len(rows)
                back = error @ self.weights[2].T * (inner > 0)
                for i, slope in enumerate([x.T @ back, back.sum(0), inner.T @ error, error.sum(0)]):
                    mean[i] = 0.9 * mean[i] + 0.1 * slope
                    spread[i] = 0.999 * spread[i] + 0.001 * slope**2
                    pace = PACE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[i] = self.weights[i] - pace * mean[i] / (np.sqrt(spread[i]) + 1e-8)

    def _shares(self, inner: np.ndarray) -> np.ndarray:
        out = inner @ self.weights[2] + self.weights[3]
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the likeliest first."""
        inner = np.maximum(vectors * self.scale @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-self._shares(inner), axis=1, kind="stable")


@dataclass
class Index:
    router: Router
    parts: int
    visits: int  # parts that a query visits


def fit_index(vectors: np.ndarray, parts: int = PARTS, recall: float = 0.95) -> Index:
    """Fit partitions and router on sampled vectors; a tenth of them are held out to set the visits."""
    parts = max(1, min(parts, len(vectors) // SMALLEST_PART))
    held_out = len(vectors) // 10 if parts > 1 else 0
    tests, known = vectors[:held_out], vectors[held_out:]
    ties = _nearest(known, known, min(TIES, len(known) - 1), True) if parts > 1 else np.zeros((len(known), 0), "int64")
    part = balanced_parts(ties, known, parts)
    near = np.column_stack([part, part[ties]]) if parts > 1 else part[:, None]
    wanted = (near[:, :, None] == np.arange(parts)).mean(1)
    router = Router(known, wanted)
    if parts == 1:
        return Index(router, 1, 1)
    placed = router.order(known)[:, 0]
    targets = placed[_nearest(tests, known, min(TIES, len(known)), False)]
    rank = np.argsort(router.order(tests), axis=1)  # of each part for each test vector
    ranks = np.take_along_axis(rank, targets, axis=1).ravel()
    found = np.cumsum(np.bincount(ranks, minlength=parts)) / len(ranks)
    return Index(router, parts, int(np.searchsorted(found, recall)) + 1)


def _vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, width)


def closest(queries: np.ndarray, names: np.ndarray, base: np.ndarray, ids: np.ndarray, k: int):
    """The `k` nearest rows of each query but its own: (query, id, distance), ties to smaller ids.

    Products of matrices find the rows that can matter; their distances are then taken
    from the differences, as exactly as 64-bit numbers allow.
    """
    squares, found = (base**2).sum(1), []
    size = max(1, CELLS // max(1, len(base)))
    for first in range(0, len(queries), size):
        rows, own = queries[first : first + size], names[first : first + size]
        norms = (rows**2).sum(1)[:, None]
        rough = norms + squares - 2 * rows @ base.T
        rough[own[:, None] == ids] = np.inf
        last = np.partition(rough, min(k, len(base)) - 1, axis=1)[:, min(k, len(base)) - 1 : min(k, len(base))]
        last = np.where(np.isinf(last), np.finfo("float64").max, last)
        at, to = np.nonzero(rough <= last + 1e-9 * (norms + squares.max()))
        exact = np.empty(len(at))
        for i in range(0, len(at), 50_000):  # there may be very many equal vectors
            here = slice(i, i + 50_000)
            exact[here] = np.sqrt(((rows[at[here]] - base[to[here]]) ** 2).sum(1))
        order = np.lexsort([ids[to], exact, at])
        at, to, exact = at[order], to[order], exact[order]
        best = np.arange(len(at)) - np.searchsorted(at, at) < k
        found.append((own[at[best]], ids[to[best]], exact[best]))
    return [np.concatenate(column) for column in zip(*found)]


def find_neighbours(
    rows: DataFrame,
    queries: Column,
    k: int = 10,
    dimensions: int = 64,
    parts: int = PARTS,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The `k` nearest rows found for every row that meets `queries`, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the distance in double
    precision; ties go to the smaller id. A row is never its own neighbour. Rows take no part
    if their vector is null, zero, of another length, or has a null, NaN or infinite component.
    A query gets `k` rows whenever the table has that many others. Ids must be unique whole
    numbers; other columns are not looked at.

    The index is fitted on at most `SAMPLE` rows, those whose ids hash lowest; all rows are
    indexed and all queries looked up. `recall` is the share of neighbours to find among
    held-out rows of the sample. Parts are compared in blocks, so that one of any size is
    spread over tasks.
    """
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (F.size("vector") == dimensions) & F.forall("vector", real) & F.exists("vector", lambda x: x != 0)
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where(usable)
    empty = "query_id long, rank int, vec_id long, score double"
    sample = vectors.select("vector", F.xxhash64("id").alias("place"), "id").orderBy("place", "id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return rows.sparkSession.createDataFrame([], empty).withColumnRenamed("vec_id", id_column)
    index = fit_index(_vectors(sample["vector"], dimensions), parts, recall)
    router = index.router

    @F.arrow_udf("int")
    def part_of(vector: pa.Array) -> pa.Array:
        return pa.array(router.order(_vectors(vector, dimensions))[:, 0].astype("int32"))

    placed = checkpointed(vectors.withColumn("part", part_of("vector")))
    held = np.zeros(index.parts, "int64")
    for part, count in placed.groupBy("part").count().collect():  # one row a part
        held[part] = count

    @F.arrow_udf("array<int>")
    def visited(vector: pa.Array) -> pa.Array:
        order = router.order(_vectors(vector, dimensions))
        # Beyond the usual visits only while too few rows have been seen to fill the answer.
        seen = np.cumsum(held[order], axis=1) - held[order]
        visits = np.maximum((seen <= k).sum(1), index.visits)
        return pa.array([row[:n].astype("int32") for row, n in zip(order, visits)], pa.list_(pa.int32()))

    asked = checkpointed(placed.where("asks").select("id", "vector", F.explode(visited("vector")).alias("part")))
    asking = np.zeros(index.parts, "int64")
    for part, count in asked.groupBy("part").count().collect():  # one row a part
        asking[part] = count

    def blocks(counts: np.ndarray, size: int) -> Column:
        return F.get(F.array(*[F.lit(int(-(-n // size)) or 1) for n in counts]), F.col("part")).cast("long")

    across, down, place = blocks(held, BASE_ROWS), blocks(asking, QUERY_ROWS), F.xxhash64("id")
    base = placed.where(F.get(F.array(*[F.lit(bool(n)) for n in asking]), F.col("part"))).select(
        "part", F.pmod(place, across).alias("x"), F.explode(F.sequence(F.lit(0).cast("long"), down - 1)).alias("y"),
        F.lit(False).alias("asks"), "id", "vector",
    )
    asked = asked.select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), across - 1)).alias("x"), F.pmod(place, down).alias("y"),
        F.lit(True).alias("asks"), "id", "vector",
    )

    def compare(block: pa.Table) -> pa.Table:
        asks, ids, every = block["asks"].to_numpy(), block["id"].to_numpy(), _vectors(block["vector"], dimensions)
        columns = closest(every[asks], ids[asks], every[~asks], ids[~asks], k) if 0 < asks.sum() < len(asks) else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(["query_id", "near_id", "score"], columns, kinds)})

    found = base.unionByName(asked).groupBy("part", "x", "y").applyInArrow(compare, "query_id long, near_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "near_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("near_id").alias(id_column), "score")
