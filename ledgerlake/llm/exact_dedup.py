"""Exact duplicates by content sort.

Texts are compared without white space. Sampled splitters range-partition the
normalised texts, Spark's external sort places equal texts next to each other, and one
pass over each sorted partition compares every text in full with its neighbour. The
sort key ends with length and id, so copies of one very common text spread over as many
partitions as their number needs; only the first and last run of each partition can go
on in another one, and those few runs are merged by their text afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.frames import checkpointed, names_kept, text_or_empty

# The characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


class _Run:
    """Rows of one text met so far in a sorted partition."""

    def __init__(self, batch: pa.RecordBatch, start: int, stop: int, is_first: bool = False):
        ids, text, chars, sha = (batch.column(i)[start] for i in range(4))
        self.text, self.chars, self.sha, self.is_first = text.as_py(), chars.as_py(), sha.as_py(), is_first
        self.ids = [batch.column(0).slice(start, stop - start)]

    def rows(self, part: int, names: list[str], is_last: bool = False) -> pa.RecordBatch:
        ids = pa.concat_arrays(self.ids)
        n = len(ids)
        text = self.text if self.is_first or is_last else None
        columns = [
            ids,
            pa.repeat(pa.scalar(self.sha, pa.string()), n),
            ids.take(pa.array(np.zeros(n, "int64"))),
            pa.array(np.full(n, self.chars, "int32")),
            pa.array(np.full(n, n, "int64")),
            pa.array(np.arange(n) == 0),
            pa.array(np.full(n, part, "int32")),
            pa.array([text] + [None] * (n - 1), pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)


def _closed_runs(batch: pa.RecordBatch, begin: np.ndarray, stop: int, part: int, names: list[str]):
    """Rows of runs that start at `begin` and all end inside this batch."""
    ids, _, chars, sha = (batch.column(i) for i in range(4))
    sizes = np.diff(np.append(begin, stop))
    first, n = int(begin[0]), int(stop - begin[0])
    head = np.repeat(begin, sizes)
    columns = [
        ids.slice(first, n),
        sha.slice(first, n),
        ids.take(pa.array(head)),
        chars.take(pa.array(head)),
        pa.array(np.repeat(sizes, sizes)),
        pa.array(np.arange(first, stop) == head),
        pa.array(np.full(n, part, "int32")),
        pa.nulls(n, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _runs(names: list[str]):
    """Find the runs of equal texts in a sorted partition by comparing neighbours."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        run: _Run | None = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            text = batch.column(1)
            differs = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            begin = np.concatenate([[0], np.flatnonzero(differs) + 1]).astype("int64")
            end = int(begin[1]) if len(begin) > 1 else n
            if run is None:
                run, begin = _Run(batch, 0, end, is_first=True), begin[1:]
            elif run.text == text[0].as_py():
                run.ids.append(batch.column(0).slice(0, end))
                begin = begin[1:]
            if not len(begin):
                continue
            yield run.rows(part, names)
            if len(begin) > 1:
                yield _closed_runs(batch, begin[:-1], int(begin[-1]), part, names)
            run = _Run(batch, int(begin[-1]), n)
        if run is not None:
            yield run.rows(part, names, is_last=True)

    return scan


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the rows whose texts are equal without white space.

    Returns one row per input row: the id, ``keep_id`` (of the row that stays: most
    code points in the original text, then smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null texts count as empty, and all empty
    texts are one group. A null id sorts before all others. Of repeated rows with one
    id and text exactly one is ``kept``. Other columns are not looked at.
    """
    text = text_or_empty(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
        F.char_length(text).alias("chars"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    # Splitters hold the start of a text and its checksum, not the text: a sample of long
    # texts would fill the driver.
    start, tail = [F.substring("content", 1, 32), F.col("text_sha256")], [F.col("chars").desc(), F.col("id")]
    ordered = rows.repartitionByRange(*start, *tail).sortWithinPartitions(*start, "content", *tail)
    schema = T.StructType(
        [
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("head_id", rows.schema["id"].dataType),
            T.StructField("head_chars", T.IntegerType()),
            T.StructField("run_size", T.LongType()),
            T.StructField("is_head", T.BooleanType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("edge_text", T.StringType()),
        ]
    )
    # Written once: another sampling of the splitters could cut the runs elsewhere.
    runs = checkpointed(
        ordered.select("id", "content", "chars", "text_sha256").mapInArrow(_runs(schema.names), schema)
    )
    # At most two runs a partition: their number never grows with a group.
    best = F.min(F.struct(-F.col("head_chars"), F.col("head_id"), F.col("part"))).alias("best")
    edges = (
        runs.where(F.col("edge_text").isNotNull())
        .groupBy("edge_text")
        .agg(F.first("text_sha256").alias("text_sha256"), F.sum("run_size").alias("size"), best)
        .select(
            "text_sha256",
            "size",
            F.col("best.head_id").alias("best_id"),
            F.col("best.part").alias("best_part"),
        )
    )
    merged = runs.join(F.broadcast(edges), "text_sha256", "left")
    whole = F.col("size").isNull()
    return merged.select(
        F.col("id").alias(id_column),
        F.when(whole, F.col("head_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("is_head") & (whole | (F.col("part") == F.col("best_part")))).alias("kept"),
        "text_sha256",
    )


@names_kept
def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that :func:`find_copies` keeps, with all their columns."""
    content = F.sha2(F.translate(text_or_empty(text_column), WHITE_SPACE, ""), 256)
    kept = (
        find_copies(docs, id_column, text_column)
        .where("kept")
        .select(F.col(id_column).alias("_kept_id"), F.col("text_sha256").alias("_kept_content"))
    )
    rows = docs.withColumn("_content", content)
    same = rows[id_column].eqNullSafe(kept["_kept_id"]) & (rows["_content"] == kept["_kept_content"])
    # Repeated rows (one id, one text) all match the kept one; the first stays.
    repeated = Window.partitionBy("_content", id_column).orderBy(F.char_length(text_column).desc())
    return (
        rows.join(kept, same, "left_semi")
        .withColumn("_repeat", F.row_number().over(repeated))
        .where("_repeat = 1")
        .drop("_repeat", "_content")
    )
