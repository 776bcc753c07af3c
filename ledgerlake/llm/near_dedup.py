"""Near duplicates by BagMinHash over word shingles.

A document is the multiset of its runs of five words. Each distinct shingle starts Poisson
processes of points in time, one for each level of a doubling scale of counts, and a
document of n copies of it takes the points up to n. Of the points that fall to each of a
signature's places the earliest wins, so two signatures agree in a place with a probability
equal to the documents' weighted Jaccard similarity, without bias. Late points can't win and
are never drawn, which makes the cost follow a document's length and not its signature's.

Bands of the signatures find candidates; their texts are then compared in full. First a few
pairs of each bucket are, which puts most near copies into classes. Then every other pair of
a bucket whose documents are not in one class yet is compared too, block by block, so no link
between documents that share a band is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from ledgerlake.llm.frames import checkpointed, forget_later_half, in_small_batches, text_or_empty, without, worker_memory

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5  # finds a pair of similarity 0.8 with probability 0.99995
PLACES = BANDS * ROWS
SINGLE_POINTS, POINT_BLOCK = 6, 64  # points drawn one by one, then in blocks
WORDS_AT_ONCE = 40_000
BLOCK_ROWS, BLOCK_CHARS = 500, 1_000_000  # of a bucket, compared at once
CELLS_AT_ONCE = 2_000_000

LINK = StructType([StructField("a", BinaryType()), StructField("b", BinaryType())])

def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: list[str]) -> np.ndarray:
    known = worker_memory("word hashes", dict)
    try:
        return np.fromiter(map(known.__getitem__, words), "uint64", len(words))
    except KeyError:
        if len(known) > 200_000:  # bounds the memory; hashes don't depend on it
            forget_later_half(known)
        known.update((word, xxhash.xxh3_64_intdigest(word)) for word in set(words).difference(known))
        return np.fromiter(map(known.__getitem__, words), "uint64", len(words))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of a text, sorted, and their counts.

    A text of fewer words than a shingle is one shingle by itself.
    """
    words = _word_hashes(text.split())
    if len(words) < SHINGLE_WORDS:
        words = np.append(words, np.zeros(SHINGLE_WORDS - len(words), "uint64"))
    n = len(words) - SHINGLE_WORDS + 1
    found = np.zeros(n, "uint64")
    for i in range(SHINGLE_WORDS):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    found = np.sort(_mix(found))
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    return found[starts], np.diff(np.append(starts, n))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared shingles by all shingles, counted with repeats."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = int(np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum())
    return shared / (int(a[1].sum()) + int(b[1].sum()) - shared)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], reach: float = 9.0) -> np.ndarray:
    """BagMinHash signatures, one row of `PLACES` winning times for each bag.

    Points are drawn up to the time by which each place expects `reach` of them; a bag that
    still has an empty place is drawn again to twice that time, with the same points.
    """
    element = np.concatenate([bag[0] for bag in bags])
    count = np.concatenate([bag[1] for bag in bags]).astype("float64")
    doc = np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags])
    total = np.array([bag[1].sum() for bag in bags], "float64")
    # Levels of the count: (0, 1], (1, 2], (2, 4], (4, 8] and so on.
    levels = 1 + np.ceil(np.log2(count)).astype("int64")
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    element, count, doc = (np.repeat(x, levels) for x in (element, count, doc))
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = _mix(element + level.astype("uint64") * np.uint64(0xD1B54A32D192ED03))
    until, time, place = reach / total[doc], np.zeros(len(doc)), doc * PLACES
    won = np.full(len(bags) * PLACES, np.inf)
    step = 0
    while len(seed):
        size = 1 if step < SINGLE_POINTS else POINT_BLOCK
        steps = np.arange(step + 1, step + size + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)
        bits = _mix(seed[:, None] + steps)
        wait = -np.log(((bits >> np.uint64(11)).astype("float64") + 0.5) / 2.0**53)
        times = time[:, None] + np.cumsum(wait, axis=1) / (PLACES * width)[:, None]
        bits = _mix(bits)
        count_at = low[:, None] + width[:, None] * ((bits & np.uint64(0xFFFFFFFF)).astype("float64") / 2.0**32)
        at = place[:, None] + ((bits >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)).astype("int64")
        taken = (times <= until[:, None]) & (count_at < count[:, None])
        np.minimum.at(won, at[taken], times[taken])
        time, step = times[:, -1], step + size
        more = time <= until
        seed, until, time, place, low, width, count = (x[more] for x in (seed, until, time, place, low, width, count))
    won = won.reshape(len(bags), PLACES)
    again = np.flatnonzero(np.isinf(won).any(axis=1))
    if len(again):
        won[again] = signatures([bags[i] for i in again], 2 * reach)
    return won


def _bands(won: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    # Rounded, so that the last bits of a logarithm never matter.
    values = won.astype("float32").view("uint32").astype("uint64").reshape(len(won), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype="uint64"), (len(won), BANDS))
    for i in range(ROWS):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
    return keys.view("int64")


@F.arrow_udf(ArrayType(LongType()))
def _band_keys(texts: pa.Array) -> pa.Array:
    found, bags, words = [], [], 0
    for text in texts:
        bags.append(shingles(text.as_py()))
        words += len(bags[-1][0])
        if words > WORDS_AT_ONCE:
            found.append(_bands(signatures(bags)))
            bags, words = [], 0
    if bags:
        found.append(_bands(signatures(bags)))
    keys = np.concatenate(found).ravel() if found else np.zeros(0, "int64")
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, BANDS, dtype="int32")), pa.array(keys))


@F.arrow_udf(DoubleType())
def _text_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    found, last, bag = [], None, None
    for one, other in zip(a.to_pylist(), b.to_pylist()):
        if one != last:
            last, bag = one, shingles(one)
        found.append(similarity(bag, shingles(other)))
    return pa.array(found, pa.float64())


def _links(batches):
    """Candidate pairs from rows sorted by band key, next band's key and text.

    Rows that agree in the next band too are linked to the first of them, and those firsts
    to the one before and to the first of the whole bucket. So a bucket of n rows gives
    fewer than 2n pairs, and the likeliest ones.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.concat_batches([last, batch])
        n = batch.num_rows
        key, following = (batch.column(i).to_numpy() for i in (0, 1))
        new = np.append(True, key[1:] != key[:-1])
        new_part = new | np.append(True, following[1:] != following[:-1])
        rows = np.arange(n)
        bucket = np.maximum.accumulate(np.where(new, rows, 0))
        part = np.maximum.accumulate(np.where(new_part, rows, 0))
        before = np.append(0, part[:-1])
        inner, firsts = ~new_part, new_part & ~new
        left = np.concatenate([part[inner], before[firsts], bucket[firsts]])
        right = np.concatenate([rows[inner], rows[firsts], rows[firsts]])
        text = batch.column(2)
        yield pa.RecordBatch.from_arrays([text.take(pa.array(left)), text.take(pa.array(right))], names=["a", "b"])
        # The next batch may go on with this bucket: take its first rows along.
        last = batch.take(pa.array(np.unique([bucket[-1], part[-1], n - 1])))


def _shared_shingles(bags: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray) -> np.ndarray:
    """Shingles that each of the bags `left` shares with each bag, counted with repeats."""
    sizes = [int(bag[1].sum()) for bag in bags]
    count = np.concatenate([bag[1] for bag in bags])
    copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    # The n-th copy of a shingle is an element by itself, so that bags become sets.
    element = _mix(np.repeat(np.concatenate([bag[0] for bag in bags]), count) + copy.astype("uint64") * np.uint64(0xD1B54A32D192ED03))
    row = np.repeat(np.arange(len(bags)), sizes)
    order = np.argsort(element)
    element, row = element[order], row[order]
    starts = np.flatnonzero(np.append(True, element[1:] != element[:-1]))
    times = np.diff(np.append(starts, len(element)))
    common = np.repeat(times > 1, times)
    row, column = row[common], np.repeat(np.cumsum(times > 1) - 1, times)[common]
    shared = np.zeros((len(left), len(bags)))
    width = max(1, CELLS_AT_ONCE // len(bags))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [first, first + width]))
        has = np.zeros((len(bags), min(width, int(column[-1]) + 1 - first)), "float32")
        has[row[here], column[here] - first] = 1
        shared += has[left] @ has.T
    return shared


def class_links(texts: list[str], roots: list[bytes], left: np.ndarray, threshold: float) -> list[tuple[bytes, bytes]]:
    """Pairs of classes that tie together all classes with a link from a text of `left`.

    One pair for each class that joins others, however many links there are.
    """
    bags = [shingles(text) for text in texts]
    sizes = np.array([bag[1].sum() for bag in bags], "float64")
    shared = _shared_shingles(bags, left)
    near = shared / (sizes[left][:, None] + sizes - shared) >= threshold
    names, own = np.unique(np.array(roots, "object"), return_inverse=True)
    joined, found = np.arange(len(names)), []
    for i, row in zip(left, near):
        others = np.unique(joined[own[row]])
        others = others[others != joined[own[i]]]
        if len(others):
            found += [(names[own[i]], names[other]) for other in others]
            joined[np.isin(joined, others)] = joined[own[i]]
    return found


def _links_between(nodes: DataFrame, texts: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """All links between classes whose documents share a band: rows (a, b) of class roots.

    `nodes` has node, root, chars and keys. In a bucket of several classes, each document
    outside the largest is compared with all others. Large buckets are cut into blocks, and
    pairs of blocks go to tasks of their own.
    """
    banded = nodes.select("node", "root", "chars", F.explode("keys").alias("key"))
    mixed = (
        banded.groupBy("key")
        .agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("node", "root")])
        .where("min_root <> max_root")
    )
    # Most buckets are a single pair, and that has been compared.
    done = (mixed["n"] == 2) & (mixed["min_node"] == compared["a"]) & (mixed["max_node"] == compared["b"])
    rows = checkpointed(banded.join(mixed.join(compared, done, "left_anti").select("key"), "key", "left_semi"))
    classes = rows.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    plan = classes.groupBy("key").agg(
        F.max_by("root", "n").alias("largest"),
        *[F.sum(c).alias(f"all_{c}") for c in ("n", "chars")],
        *[(F.sum(c) - F.max_by(c, "n")).alias(f"rest_{c}") for c in ("n", "chars")],
    )

    def blocks(part: str):
        return F.ceil(F.greatest(F.lit(1), F.col(f"{part}_n") / BLOCK_ROWS, F.col(f"{part}_chars") / BLOCK_CHARS)).cast("int")

    plan = plan.select("key", "largest", blocks("all").alias("across"), blocks("rest").alias("down"))
    place = F.xxhash64("node")
    x, y = F.pmod(place, "across").cast("int"), F.pmod(place, "down").cast("int")
    as_any = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: F.struct(x.alias("x"), i.alias("y")))
    as_rest = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda i: F.struct(i.alias("x"), y.alias("y")))
    rest = F.col("root") != F.col("largest")
    sent = rows.join(plan, "key").select(
        "key", "node", "root", rest.alias("rest"), F.explode(F.when(rest, F.array_union(as_any, as_rest)).otherwise(as_any)).alias("at")
    )

    def compare(block: pa.Table) -> pa.Table:
        left = np.flatnonzero(block["rest"].to_numpy())
        found = class_links(block["text"].to_pylist(), block["root"].to_pylist(), left, threshold) if len(left) else []
        return pa.table({name: pa.array([pair[i] for pair in found], pa.binary()) for i, name in enumerate("ab")})

    return (
        sent.join(texts, "node")
        .select("key", "at.x", "at.y", "root", "rest", "text")
        .groupBy("key", "x", "y")
        .applyInArrow(compare, LINK)
    )


def connected(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest member of the component of every node in `links` (a, b): rows (node, root).

    Each round ties every node's neighbours to the smallest of them, first the larger then
    the smaller ones, until only stars are left; their number of rounds grows with the
    logarithm of a component's size. Work is in joins and grouped minima: a node with very
    many neighbours never needs them in one task.
    """
    # Kept with the larger node first.
    tied = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    seen = None
    for _ in range(max_rounds):
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = checkpointed(
            down.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        )
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"the classes of near copies are not complete after {max_rounds} rounds")
    return tied.select(F.col("a").alias("node"), F.col("b").alias("root"))


def find_near_copies(
    docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Put documents whose shingles overlap by `threshold` or more into one class.

    Returns one row per input row: the id, ``class_id`` (smallest id in the class), and
    ``class_size``. Equal texts are in one class, null texts count as empty. Links chain: a
    class holds all documents that links connect. Other columns are not looked at. A link is
    found if its signatures share a band, which at a similarity of 0.8 all but 1 in 20,000 do.
    """
    # Equal texts are one node, so copies cost no more than one text from here on.
    text = text_or_empty(text_column)
    rows = in_small_batches(docs).select(F.col(id_column).alias("id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    sketches = checkpointed(rows.select("id", "node", F.char_length("text").alias("chars"), _band_keys("text").alias("keys")))
    nodes = sketches.groupBy("node").agg(F.first("keys").alias("keys"), F.first("chars").alias("chars"))
    following = F.concat(F.slice("keys", 2, BANDS - 1), F.slice("keys", 1, 1))
    banded = nodes.select("node", F.inline(F.arrays_zip(F.col("keys").alias("key"), following.alias("following"))))
    order = ["key", "following", "node"]
    pairs = (
        banded.select(*order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_links, LINK)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
    )
    pairs = checkpointed(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = rows.select("node", "text").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    links = (
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .where(_text_similarity("text_a", "text_b") >= threshold)
        .select("a", "b")
    )
    first = connected(links)
    rooted = nodes.join(first, "node", "left").withColumn("root", F.coalesce("root", "node"))
    joined = connected(_links_between(rooted, rows.select("node", "text").dropDuplicates(["node"]), pairs, threshold))
    final = joined.select(F.col("node").alias("root"), F.col("root").alias("final"))
    members = sketches.select("id", "node").join(first, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = members.join(final, "root", "left").select("id", F.coalesce("final", "root").alias("root"))
    classes = members.groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "root").select(F.col("id").alias(id_column), "class_id", "class_size")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of `docs` whose id is the smallest of their class, with all their columns.

    Rows without an id stay only if their class has no id at all. Ids should be unique:
    repeated ones stay together.
    """
    found = find_near_copies(docs, id_column=id_column, text_column=text_column, **options)
    kept = found.where(F.col(id_column).eqNullSafe(F.col("class_id"))).select(F.col(id_column).alias("_kept")).distinct()
    return docs.join(kept, docs[id_column].eqNullSafe(kept["_kept"]), "left_semi")
