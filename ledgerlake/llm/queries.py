"""The corpus operators applied to the tables of a folder, each with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_bpe,
    centroids,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    neighbours,
    quality,
    sharding,
    syncmers,
    token_counts,
    token_files,
)
from ledgerlake.llm.frames import read_table, text_or_empty
from ledgerlake.session import scratch_path


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave all sources; each one's share goes with the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, size_power=mixing.DAMPED).select("doc_id", "source", "mix_slot", "mix_offset")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document: runs of five words, similarity 0.8 or more."""
    return near_dedup.find_near_copies(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learned from the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality.score_quality(docs, labels)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= quality.ACCEPTED).alias("accepted"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    scores = token_counts.read_scores(tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, scores).select("doc_id", "n_words", "n_tokens")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts, and how alike they are."""
    found = syncmers.fingerprint_documents(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        syncmers.as_text("anchors").alias("fingerprint"),
        syncmers.as_text("edited_anchors").alias("edited_fingerprint"),
        syncmers.likeness("anchors", "edited_anchors").alias("near_edited"),
        syncmers.likeness("anchors", "next_anchors").alias("near_next"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes; equal texts share a shard."""
    docs = read_table(spark, folder, "documents")
    text = text_or_empty()
    rows = docs.select("doc_id", F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content"), (F.octet_length(text) + 1).alias("bytes"))
    placed = sharding.shard_groups(rows, F.col("content"), F.col("bytes"), ["doc_id"], shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by the multilingual rank file, and what they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, ranks).select("doc_id", "token_ids")
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        byte_bpe.token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to seekable files and read every frame back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = token_files.write_token_files(
        docs, tokenizer_path("word_bpe_49k.json"), scratch_path(spark, "token-files"), end_id=2
    )
    return token_files.read_token_files(files)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, white space aside, and which one of them stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector among sixteen centroids after three rounds."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.find_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
