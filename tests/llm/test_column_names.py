"""Columns of the input whose names operators use themselves stay as they are."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import byte_bpe, centroids, exact_dedup, html_text, mixing, near_dedup, quality, sharding, token_counts

NAMES = [
    "_id", "_label", "_source", "_group", "_size", "_count", "_content", "_html", "_chars", "_range", "_place", "_lot", "_one",
    "_grid", "_apex", "_repeat", "_block", "_phase", "_kept", "_inside", "id", "place", "x",
]


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


OPERATORS = {
    "mixing": mixing.mix_sources,
    "quality": lambda t: quality.score_quality(t, t.select("doc_id", (F.col("doc_id") % 2).alias("quality"))),
    "sharding": lambda t: sharding.shard_groups(t, F.col("text"), F.length("text"), ["doc_id"]),
    "token counts": lambda t: token_counts.count_tokens(t, {"a": -1.0, "\u2581": -2.0}),
    "exact copies": exact_dedup.drop_copies,
    "near copies": near_dedup.drop_near_copies,
    "pages": html_text.extract_text,
    "encoding": lambda t: byte_bpe.encode_documents(t, rank_file()),
    "centroids": lambda t: centroids.cluster_vectors(t, dimensions=2, id_column="doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_stay(spark, name):
    rows = [(i, f"text number {i} of a few words", "s", "en", "<p>x</p>", [1.0, float(i)]) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, html string, embedding array<double>")
    table = table.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in NAMES})
    found = OPERATORS[name](table).select("doc_id", *NAMES).collect()
    assert len(found) == 30
    assert all(row[c] == f"{c}{row['doc_id']}" for row in found for c in NAMES)
