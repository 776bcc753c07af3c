import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerlake.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, decode_documents, encode_documents, read_ranks

ALPHABETS = ["ab", "aA ", "thein g", "éèaou ñ", "日本語テキ", "0123 \n\t", "́ab👍🏽", "!?-=_#* ", "a  b\x1c", "it's 're"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_random_texts_encode_as_by_repeated_merging(rank_file, library):
    own, rng = BytePairEncoder(read_ranks(rank_file), words_kept=500), random.Random(5)
    for _ in range(8000):
        letters = rng.choice(ALPHABETS)
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))
        assert own.encode(text) == as_bytes(library.encode_ordinary(text)), repr(text)
    for text in ("a" * 50_000, "ab" * 20_000, " " * 30_000 + "x"):
        assert own.encode(text) == as_bytes(library.encode_ordinary(text))


def test_documents_round_trip(spark, rank_file, library):
    rows = [(1, None, "x"), (2, "", "y"), (3, "Ein Text,  mit\n\nLücken <|endoftext|>", None), (3, "the the", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, Token_IDs string")
    encoded = decode_documents(encode_documents(table, rank_file), rank_file)
    assert encoded.columns == ["doc_id", "text", "token_ids", "decoded"]
    for row in encoded.collect():
        assert bytes(row["token_ids"]) == as_bytes(library.encode_ordinary(row["text"] or ""))
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert encode_documents(table.limit(0), rank_file).count() == 0


def test_two_vocabularies_in_one_worker(spark, rank_file):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    table = spark.createDataFrame([(1, "Größere Wörter, naïve façade 日本語 and plain text")], "doc_id long, text string").coalesce(1)
    for path in (rank_file, other, rank_file):
        wanted = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
        row = encode_documents(table, path).first()
        assert bytes(row["token_ids"]) == as_bytes(wanted.encode_ordinary(row["text"]))
