"""Document fingerprints from closed syncmers, in DataFrame functions only.

A text is a row of units: pieces of words of up to four letters, and single characters in
scripts that put no spaces between words. Of all runs of `RUN` units, about as many as five
words have, those are anchors whose smallest unit, by hash, is the first or the last. Whether
a run is an anchor depends on its own units and nothing around it, so two texts that share a
passage share its anchors, wherever it stands. A fingerprint is the hashes of all anchors of a
text, in their order: it grows with the text, and what two texts share can be located.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import shuffle_partitions, text_or_empty

# Up to four letters of alphabets below U+0E00; of Thai, Chinese, Japanese and the rest, one.
UNIT = r"[\x21-\u0DFF]{1,4}|\S"
RUN = 8
MAX_RANGES = 1_000
END = 2**63 - 1  # stands after the last unit, above every hash
FIRST_ID = -(2**63)  # a null id sorts first


def with_anchors(rows: DataFrame, text: str, positions: str, hashes: str) -> DataFrame:
    """Add the places of a text's anchors (unit numbers from 0) and the anchors' hashes.

    The end of a text counts as `RUN` - 1 units more, so every text with a word has anchors.
    """
    units = F.transform(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), lambda unit: F.xxhash64(unit))
    ended = F.concat(units, F.array_repeat(F.lit(END), RUN - 1))

    def run(at: Column) -> list[Column]:
        return [F.get("_units", at + i) for i in range(RUN)]  # a slice would copy all units

    def is_anchor(at: Column) -> Column:
        return F.least(*run(at)) == F.least(F.get("_units", at), F.get("_units", at + RUN - 1))

    places = F.when(F.size("_units") < RUN, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.size("_units") - RUN)
    )
    return (
        rows.withColumn("_units", ended)
        .withColumn(positions, F.filter(places, is_anchor))
        .withColumn(hashes, F.transform(positions, lambda at: F.xxhash64(*run(at)).bitwiseAND(F.lit(2**32 - 1))))
        .drop("_units")
    )


def as_text(anchors: str) -> Column:
    """Anchor hashes as a string of eight hexadecimal digits each."""
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Share of common anchors: twice the shared ones by both texts' number, repeats aside.

    1 for two texts without words.
    """
    both, shared = F.size(F.array_union(a, b)), F.size(F.array_intersect(a, b))
    return F.when(both == 0, 1.0).otherwise(2 * shared / (both + shared))


def with_shared_places(rows: DataFrame, a: str, b: str, shared: str) -> DataFrame:
    """Add where the anchors `a` and `b` of two texts match: an array of places (a, b).

    Places number a text's anchors from 0; a passage that both texts hold is a stretch of
    pairs that rise together. Of an anchor that repeats in a text, its first place counts.
    Pairs are sorted, and one sort of both texts' anchors finds them, however long they are.
    """

    def entries(anchors: str, text: int) -> Column:
        return F.transform(anchors, lambda x, i: F.struct(x.alias("hash"), F.lit(text).alias("text"), i.alias("place")))

    def first_of_its_text(x: Column, i: Column) -> Column:
        before = F.get("_entries", i - 1)
        return (i == 0) | (before["hash"] != x["hash"]) | (before["text"] != x["text"])

    def pair(x: Column, i: Column) -> Column:
        after = F.get("_entries", i + 1)
        return F.when(after["hash"] == x["hash"], F.struct(x["place"].alias("a"), after["place"].alias("b")))

    return (
        rows.withColumn("_entries", F.array_sort(F.concat(entries(a, 0), entries(b, 1))))
        .withColumn("_entries", F.filter("_entries", first_of_its_text))
        .withColumn(shared, F.array_sort(F.array_compact(F.transform("_entries", pair))))
        .drop("_entries")
    )


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next greater `key`, a long.

    After the last row comes the first. Rows go to ranges of keys whose limits are keys that
    occur, so the row a range needs from the next one is known beforehand and is sent to
    both. Rows of one key follow one another in the order of `columns`.
    """
    ranges = min(MAX_RANGES, 4 * shuffle_partitions(rows.sparkSession))  # several to a task even out
    shares = [i / ranges for i in range(ranges)]
    found = rows.agg(F.min(key).alias("least"), F.percentile_approx(key, shares, 10_000).alias("limits")).first()
    if found["least"] is None:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    limits = sorted({found["least"], *found["limits"]})
    own = F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit <= F.col(key)))
    before = F.when(F.col("_own") == 1, len(limits)).otherwise(F.col("_own") - 1)
    copies = F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("borrowed")))
    borrowed = F.array(F.struct(before.alias("range"), F.lit(True).alias("borrowed")))
    sent = F.when(F.col(key).isin(limits), F.concat(copies, borrowed)).otherwise(copies)
    following = Window.partitionBy("_to.range").orderBy("_to.borrowed", key, *columns)
    return (
        rows.withColumn("_own", own)
        .withColumn("_to", F.explode(sent))
        .withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .where(~F.col("_to.borrowed"))
        .drop("_own", "_to")
    )


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced.

    The last floor(n / 2) of a text's n code points give way to as many from the start of
    the next document by id (all it has, if fewer). Returns the id, ``n_chars``,
    ``edited_text``, the fingerprints ``anchors``, ``next_anchors`` and ``edited_anchors``, and
    ``text``. Null texts count as empty; null ids come first; other columns are left out.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(FIRST_ID)).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    paired = with_next(with_anchors(rows, "text", "_places", "anchors").drop("_places"), "key", ["text", "anchors"])
    chars = F.char_length("text")
    replaced = F.floor(chars / 2).cast("int")
    edited = F.concat(F.left("text", chars - replaced), F.left("next_text", replaced))
    return (
        with_anchors(paired.withColumn("edited_text", edited), "edited_text", "_places", "edited_anchors")
        .withColumn("n_chars", chars.cast("long"))
        .select(F.col("id").alias(id_column), "n_chars", "text", "edited_text", "anchors", "next_anchors", "edited_anchors")
    )
