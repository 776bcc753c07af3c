import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import near_dedup
from ledgerlake.llm.near_dedup import connected, find_near_copies, shingles, signatures, similarity


def plain_similarity(a, b):
    """Multiset overlap of five-word runs, by counting."""
    bags = []
    for words in (a.split(), b.split()):
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.random()}"
    return words


def test_signatures_estimate_weighted_similarity_without_bias():
    rng, errors = random.Random(1), []
    for _ in range(200):
        words = [f"w{rng.randint(0, 12)}" for _ in range(rng.randint(30, 200))] + ["same"] * rng.randint(0, 50)
        a, b = shingles(" ".join(words)), shingles(" ".join(edited(rng, words, rng.randint(0, 6))))
        one, other = signatures([a, b])
        errors.append((one == other).mean() - similarity(a, b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(60, 300))]
        texts += [" ".join(edited(rng, words, edits)) for edits in (0, 0, 1, 2, 8)]
    texts += [" ".join(passage + [f"x{rng.random()}" for _ in range(40)]) for _ in range(60)]
    source = [f"h{i}" for i in range(400)]
    texts += [" ".join(edited(rng, source, 2)) for _ in range(150)] + ["", "", "two words", "two  words", "two", "y " * 50_000]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(5000, None, None), (None, "two", None)]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(texts):
        for j in range(i):
            if abs(len(a) - len(texts[j])) < 0.3 * max(len(a), 8) and plain_similarity(a, texts[j]) >= 0.8:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    table = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(3)
    found = {row["doc_id"]: row["class_id"] for row in find_near_copies(table).collect()}
    assert len(found) == len(rows)
    assert {i: found[i] for i in range(len(texts))} == {i: find(i) for i in range(len(texts))}
    assert found[5000] == texts.index("") and found[None] == texts.index("two")


@pytest.mark.parametrize("block_rows", [500, 40])
def test_a_family_with_similarities_around_the_threshold(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    source = [f"h{i}" for i in range(400)]
    texts = [" ".join(edited(rng, source, rng.choice((4, 5, 6, 6, 7)))) for _ in range(400)]
    bags = [Counter(zip(*[text.split()[i:] for i in range(5)])) for text in texts]
    links = [
        (i, j) for i, a in enumerate(bags) for j in range(i) if (shared := len(a.keys() & bags[j].keys())) / (len(a) + len(bags[j]) - shared) >= 0.8
    ]
    root = list(range(len(texts)))
    for i, j in links:
        low, high = sorted((root[i], root[j]))
        root = [low if x == high else x for x in root]
    found = find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert 1 < len(set(root)) < len(texts)
    assert {row["doc_id"]: row["class_id"] for row in found} == dict(enumerate(root))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (9, 9)], "a long, b long")
    roots = {row["node"]: row["root"] for row in connected(links).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def test_an_empty_table_has_no_classes(spark):
    assert find_near_copies(spark.range(0).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))).count() == 0
