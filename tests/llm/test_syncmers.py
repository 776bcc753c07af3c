import hashlib
import re

from pyspark.sql import functions as F

from ledgerlake.llm.syncmers import RUN, UNIT, fingerprint_documents, likeness, with_anchors, with_shared_places


def rows_for_test():
    texts = [" ".join(f"word{(i * j) % 101}" for j in range(i * 3 % 90)) for i in range(300)]
    rows = [(i * 5 - 20, text, "x") for i, text in enumerate(texts)]
    return rows + [(None, "no id at all", "y"), (7001, None, None), (7002, "日本語" * 4000, "z"), (7003, "a", "z"), (7003, "a", "z")]


def test_anchors_have_their_smallest_unit_at_an_edge(spark):
    table = spark.createDataFrame([(text,) for _, text, _ in rows_for_test()[:80]], "text string")
    hashed = table.withColumn("units", F.transform(F.regexp_extract_all("text", F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u)))
    for row in with_anchors(hashed, "text", "places", "hashes").collect():
        units = row["units"] + [2**63 - 1] * (RUN - 1)
        runs = [units[i : i + RUN] for i in range(len(row["units"]))]
        assert row["places"] == [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])]
        assert len(row["hashes"]) == len(row["places"]) and bool(row["places"]) == bool(row["text"])


def test_texts_are_edited_with_the_next_document(spark):
    rows = rows_for_test()
    table = spark.createDataFrame(rows, "doc_id long, text string, anchors string").repartition(3)
    found = fingerprint_documents(table).withColumns(
        {"near_edited": likeness("anchors", "edited_anchors"), "near_next": likeness("anchors", "next_anchors")}
    )
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    expected = []
    for (doc_id, text, _), (_, following, _) in zip(ordered, ordered[1:] + ordered[:1]):
        text = text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    result = found.withColumn("sha", F.sha2("edited_text", 256)).collect()
    assert sorted(((r["doc_id"], r["n_chars"], r["sha"]) for r in result), key=str) == sorted(expected, key=str)
    for row in result:
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        if row["text"] == row["edited_text"]:
            assert row["near_edited"] == 1 and row["anchors"] == row["edited_anchors"]


def test_likeness_follows_the_shared_share_of_a_text(spark):
    """Made-up texts of which a known part is kept."""
    words = [hashlib.md5(str(i).encode()).hexdigest()[:7] for i in range(4000)]
    whole, kept = " ".join(words[:2000]), " ".join(words[:1000] + words[3000:])
    table = spark.createDataFrame([(1, whole), (2, kept), (3, re.sub("[0-9a-f]", "q", whole))], "doc_id long, text string")
    near = {r["doc_id"]: r["near"] for r in fingerprint_documents(table).withColumn("near", likeness("anchors", "next_anchors")).collect()}
    assert 0.3 < near[1] < 0.7 and near[2] < 0.05
    assert fingerprint_documents(table.limit(0)).count() == 0


def test_likeness_is_the_exact_share_of_common_anchors(spark):
    for row in fingerprint_documents(spark.createDataFrame(rows_for_test(), "doc_id long, text string, x string")).withColumn(
        "near", likeness("anchors", "next_anchors")
    ).collect():
        own, following = set(row["anchors"]), set(row["next_anchors"])
        assert row["near"] == (2 * len(own & following) / (len(own) + len(following)) if own or following else 1)


def test_a_short_passage_is_located_in_very_long_texts(spark):
    """Made-up texts of 12,000 words that share 60 of them, at different places."""
    words = [hashlib.md5(str(i).encode()).hexdigest()[:7] for i in range(24_000)]
    passage = [f"shared{i}" for i in range(60)]
    one, other = words[:12_000], words[12_000:]
    one[500:500], other[9000:9000] = passage, passage
    rows = spark.createDataFrame([(" ".join(one), " ".join(other))], "one string, other string")
    found = with_anchors(with_anchors(rows, "one", "places_a", "a"), "other", "places_b", "b")
    row = with_shared_places(found, "a", "b", "shared").first()
    assert len(row["shared"]) > 15
    units = {row["places_a"][a] - row["places_b"][b] for a, b in row["shared"]}
    assert len(units) == 1  # all at one distance: a single passage
    expected = {h: i for i, h in reversed(list(enumerate(row["b"])))}
    assert [tuple(p) for p in row["shared"]] == [(i, expected[h]) for i, h in enumerate(row["a"]) if h in expected]


def test_text_without_spaces_keeps_its_anchors_when_a_character_is_put_before_it(spark):
    text = "".join(chr(0x4E00 + i * 7919 % 5000) for i in range(400))
    table = spark.createDataFrame([(1, text), (2, "日" + text)], "doc_id long, text string")
    assert fingerprint_documents(table).select(likeness("anchors", "next_anchors")).first()[0] > 0.97
