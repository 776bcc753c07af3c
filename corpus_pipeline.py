"""A corpus made ready for training: judged, deduplicated, mixed and encoded.

Each stage takes the documents that the one before kept, as written to Parquet and read
again, and returns documents with the same columns; the last returns their token ids and
their places in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from ledgerlake.llm.frames import read_table
from ledgerlake.llm.queries import tokenizer_path
from ledgerlake.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("quality_score") >= quality.ACCEPTED).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those whose texts are equal, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which a source's share goes with the square root of its size."""
    return mixing.in_mix_order(docs, size_power=mixing.DAMPED)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, in mix order.

    Readers may take files in any order, so each row also has its place: sorted by
    ``mix_slot`` and ``mix_offset``, the documents are the mix.
    """
    encoded = byte_bpe.encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    order = ["mix_slot", "mix_offset"]
    placed = mixing.mix_sources(encoded, size_power=mixing.DAMPED).select(
        "doc_id", "source", byte_bpe.token_count().alias("n_tokens"), "token_ids", *order
    )
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
