import hashlib
import re

from pyspark.sql import Row

from ledgerlake.llm.exact_dedup import drop_copies, find_copies

SCHEMA = "doc_id long, text string, keep_id string"


def expected(rows):
    """Groups found with a dictionary, by the same law."""
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {
        (doc_id, min(members)[1], len(members), hashlib.sha256(content.encode()).hexdigest())
        for content, members in groups.items()
        for _, doc_id in members
    }


def as_set(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()}


def made_up_rows():
    hot = [(i, "the same text" + " " * (i % 3), "x") for i in range(400)]
    others = [(1000 + i, f"text {i % 150}\t{'é' * (i % 4)}", None) for i in range(600)]
    odd = [(2000, None, "a"), (2001, "", None), (2002, " \n\t", "b"), (2003, "\xa0", "c"), (2004, "y" * 200_000, "d")]
    return hot + others + odd


def test_groups_equal_a_dictionary_and_hot_groups_cross_partitions(spark):
    rows = made_up_rows()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).cache()
        assert as_set(found) == expected(rows)
        kept = {r.doc_id for r in found.where("kept").collect()}
        assert kept == {keep for _, keep, _, _ in expected(rows)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (None, "c", None), (None, "c", None), (3, None, "z")]
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "keep_id"]
    assert sorted(kept.collect(), key=str) == sorted(
        [Row(doc_id=1, text="a b", keep_id="x"), Row(doc_id=None, text="c", keep_id=None), Row(doc_id=3, text=None, keep_id="z")],
        key=str,
    )


def test_an_empty_table_has_no_groups(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
