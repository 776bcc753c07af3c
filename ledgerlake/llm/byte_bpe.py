"""Byte-level BPE encoding and decoding in linear time.

A byte string's merges give one encoding, and two neighbouring tokens can stand in it
only if re-merging their joined bytes leaves both as they are. So the encoder needs no
merge loop: an Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1)
finds the longest token at each place, and backtracking to shorter tokens keeps the
first sequence whose neighbours are all compatible. Compatibility is memoised by pair.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import forget_later_half, in_small_batches, text_or_empty, without, worker_memory

# The split pattern published with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


# A space between two characters that aren't white space: a piece always starts there,
# so the words that such spaces start can be encoded, and remembered, by themselves.
WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a .tiktoken rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes and decodes text by merge ranks.

    `words_kept` bounds the memory for encoded words (about 200 bytes each); it doesn't
    change results.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, words_kept: int = 500_000):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.words_kept = words_kept
        self.token = [b""] * (max(ranks.values(), default=-1) + 1)
        self.longest = max(map(len, ranks), default=0)
        # Bytes as the Latin-1 characters of the same number.
        self.latin = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = ahocorasick.Automaton()
        for text, rank in self.latin.items():
            self.token[rank] = text.encode("latin-1")
            self.tokens.add_word(text, rank)
        self.edges: dict[int, tuple[list[int], list[int]]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _edge_tokens(self, token: int) -> tuple[list[int], list[int]]:
        """The tokens that stand at the left and at the right edge while merges build `token`.

        Each list starts with a single byte and ends with `token`.
        """
        if token not in self.edges:
            parts = [self.ranks[bytes([b])] for b in self.token[token]]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                merged = [self.ranks.get(self.token[a] + self.token[b], _NEVER) for a, b in zip(parts, parts[1:])]
                at = merged.index(min(merged))
                if merged[at] == _NEVER:
                    break
                parts[at : at + 2] = [merged[at]]
                if at == 0:
                    left.append(merged[at])
                if at == len(parts) - 1:
                    right.append(merged[at])
            self.edges[token] = left, right
        return self.edges[token]

    def _fits(self, a: int, b: int) -> bool:
        """Whether merges leave token `a` followed by token `b` as they are.

        Replays how both tokens grow at their common border. A merge across it happens
        if it ranks before the next merge on either side; among equals the left is first.
        """
        known = self.compatible.get((a, b))
        if known is None:
            left, right = self._edge_tokens(a)[1], self._edge_tokens(b)[0]
            known, i, j = left[-1] == a and right[-1] == b, 0, 0
            while known:
                left_next = left[i + 1] if i + 1 < len(left) else _NEVER
                right_next = right[j + 1] if j + 1 < len(right) else _NEVER
                across = self.ranks.get(self.token[left[i]] + self.token[right[j]], _NEVER)
                if across < left_next and across <= right_next and across != _NEVER:
                    known = False
                elif left_next == right_next == _NEVER:
                    break
                elif left_next <= right_next:
                    i += 1
                else:
                    j += 1
            self.compatible[a, b] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern."""
        text, token_of = piece.encode().decode("latin-1"), self.latin.get
        if (token := token_of(text)) is not None:
            return [token]
        longest_prefix, known, fits = self.tokens.longest_prefix, self.compatible.get, self._fits
        # One place is reached by one sequence at most, so a place found dead stays dead.
        ids: list[int] = []
        places, dead, at, last, size = [0], set(), 0, -1, longest_prefix(text)
        while True:
            while size:
                token = token_of(text[at : at + size])
                if token is not None and at + size not in dead:
                    fit = True if last < 0 else known((last, token))
                    if fit or fit is None and fits(last, token):
                        break
                size -= 1
            if size:
                ids.append(token)
                at += size
                if at == len(text):
                    return ids
                places.append(at)
                last, size = token, longest_prefix(text[at : at + self.longest])
            elif ids:  # the token before leads nowhere: try a shorter one in its place
                dead.add(places.pop())
                ids.pop()
                size, at = at - places[-1] - 1, places[-1]
                last = ids[-1] if ids else -1
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def _encode_word(self, word: str) -> bytes:
        ids = [x for piece in self.split(word) for x in self.encode_piece(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids of `text` as little-endian unsigned 32-bit integers."""
        first, *words = text.split(" ")
        known = self.words  # by word, with the space before it
        try:
            return self._encode_word(first) + b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > self.words_kept:
            forget_later_half(known)
        if len(self.compatible) > 2 * self.words_kept:
            forget_later_half(self.compatible)
        new = set(words).difference(known)
        if not text or text[-1].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in (first, *new)):
            # White space beside a space belongs to one piece with it.
            return b"".join(map(self._encode_word, WORD_STARTS.split(text)))
        for word in new:
            known[word] = self._encode_word(" " + word)
        return self._encode_word(first) + b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_NEVER = 1 << 40


def _share(spark: SparkSession, rank_file: str) -> tuple[str, Broadcast]:
    """The ranks for all workers, with a checksum of the whole file that names them."""
    with open(rank_file, "rb") as file:
        checksum = hashlib.sha256(file.read()).hexdigest()
    return checksum, spark.sparkContext.broadcast(read_ranks(rank_file))


def _encoder(shared: tuple[str, Broadcast]) -> BytePairEncoder:
    """The encoder of a Python worker, made anew when the vocabulary is another one."""
    checksum, ranks = shared
    return worker_memory(f"encoder {checksum}", lambda: BytePairEncoder(ranks.value))


def encode_documents(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """Add ``token_ids``: each text's token ids as little-endian unsigned 32-bit integers.

    Null texts count as empty and have no tokens. Special tokens are ordinary text. Rows,
    order and the other columns stay; an earlier column ``token_ids`` is replaced.
    """
    ranks = _share(in_small_batches(docs).sparkSession, rank_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = _encoder(ranks)
        return pa.array([own.encode(text.as_py()) for text in texts], pa.binary())

    return without(docs, "token_ids").withColumn("token_ids", encode(text_or_empty(text_column)))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the bytes that the ids in ``token_ids`` stand for (null: none)."""
    ranks = _share(in_small_batches(encoded).sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        own = _encoder(ranks)
        return pa.array([own.decode(x.as_py() or b"") for x in ids], pa.binary())

    return without(encoded, "decoded").withColumn("decoded", decode("token_ids"))


def token_count(ids: str = "token_ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")
