import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.quality import VIEW_WIDTHS, Logistic, _surest_in, certainties, co_train, score_quality


def test_views_teach_each_other():
    """Made-up views: a few labels and a pool whose rows both views can tell apart."""
    rng = np.random.default_rng(1)
    labels, truth = rng.integers(0, 2, 40), rng.integers(0, 2, 4000)

    def view(y):
        found = y[:, None] * 2.0 - 1 + rng.normal(0, 1, (len(y), 12))
        return np.hstack([np.ones((len(y), 1)), found]).astype("float32")

    pool = view(truth), view(truth)

    def surest(models, counts, least):
        taught = []
        for own, teacher in ((0, 1), (1, 0)):
            logits = models[teacher].logit(pool[teacher])
            rows = np.concatenate([np.argsort(logits)[: counts[0]], np.argsort(-logits)[: counts[1]]])
            taught.append((pool[own][rows], np.repeat([0, 1], [counts[0], counts[1]])))
        return tuple(taught)

    model = co_train((view(labels), view(labels)), labels, surest)
    tested = rng.integers(0, 2, 2000)
    assert np.mean((model.score((view(tested), view(tested))) > 0.5) == tested) > 0.97


def test_held_out_documents_are_scored_right(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.where(F.col("doc_id") % 2 == 0)
    scored = score_quality(docs, known).join(labels.where(F.col("doc_id") % 2 == 1), "doc_id")
    found = np.array([(r["quality"], r["quality_score"]) for r in scored.select("quality", "quality_score").collect()])
    good, bad = found[found[:, 0] == 1, 1], found[found[:, 0] == 0, 1]
    assert np.mean(good >= 0.5) > 0.99 and np.mean(bad < 0.5) > 0.93


def test_surest_rows_come_from_the_whole_pool(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(5000, sum(VIEW_WIDTHS))).astype("float16")
    x[:, [0, VIEW_WIDTHS[0]]] = 1
    pool = spark.createDataFrame([(i, bytes(row.tobytes())) for i, row in enumerate(x)], "place long, x binary").repartition(6)
    models = []
    for width in VIEW_WIDTHS:
        models.append(Logistic(np.zeros(width - 1), np.ones(width - 1), np.append(rng.normal(size=width - 1), 0.0)))
    views = x[:, : VIEW_WIDTHS[0]].astype("float32"), x[:, VIEW_WIDTHS[0] :].astype("float32")
    taught = _surest_in(pool)(tuple(models), {0: 7, 1: 12}, 0.9)
    for own, teacher in ((0, 1), (1, 0)):
        logits = models[teacher].logit(views[teacher])
        rows, told = taught[own]
        for label, order in ((0, np.argsort(logits)[:7]), (1, np.argsort(-logits)[:12])):
            assert sorted(map(tuple, rows[told == label])) == sorted(map(tuple, views[own][order]))


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, random.Random(i).choice(["good words here", "#### !!!! ####", "", None]), None, "s") for i in range(50)]
    rows += [(None, "no id", "en", None), (1, "again", "en", "s"), (99, "long " * 100_000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("QUALITY_SCORE", F.lit(7))
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = score_quality(table, none)
    assert scored.columns == ["doc_id", "text", "lang", "source", "quality_score"]
    assert [r["quality_score"] for r in scored.collect()] == [1.0] * len(rows)
    some = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, None), (None, 1), (7, 5)], "doc_id long, quality int")
    assert score_quality(table, some).count() == len(rows)
    assert score_quality(table.limit(0), some).count() == 0


def test_rounds_read_a_pool_that_is_written_down(spark, monkeypatch):
    """Made-up texts and labels: what the rounds look through is not joined anew each time."""
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web") for i in range(20)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    pools = []
    monkeypatch.setattr("ledgerlake.llm.quality._surest_in", lambda pool: pools.append(pool))
    score_quality(docs, labels)
    assert pools[0].count() == 12
    plan = pools[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_each_round_scores_a_row_once(spark):
    """A second scoring in the same task would also double the Python workers and their memory."""
    models = tuple(Logistic(np.zeros(width - 1), np.ones(width - 1), np.ones(width)) for width in VIEW_WIDTHS)
    rows = [(i, bytes(np.full(sum(VIEW_WIDTHS), i, "float16").tobytes())) for i in range(3)]
    found = certainties(spark.createDataFrame(rows, "place long, x binary"), models)
    assert found.count() == 12
    assert found.where("sure > 0")._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
