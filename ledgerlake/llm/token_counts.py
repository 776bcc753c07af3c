"""Token counts under a unigram vocabulary, by dynamic programming shared in a trie.

The best segmentation of a word maximises the sum of its pieces' scores. Words that start
alike share the scores of that start: distinct words enter a trie, each node's best score
is computed once from the nodes above it, and a word's count is read off at its last node.
"""

from __future__ import annotations

import functools
import math
from array import array

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import in_small_batches, names_kept, text_or_empty, without

WORD_START = "▁"  # stands for the space before a word


def read_scores(model_file: str) -> dict[str, float]:
    """Piece scores from a sentencepiece model: log probabilities by Zipf's law.

    The vocabulary's own order ranks the pieces by frequency, so the piece of rank r gets
    -log(r). Control, unknown and byte pieces have no text of their own and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, start=2)}


class UnigramCounter:
    """Counts the tokens of texts. `nodes_kept` bounds the trie; it doesn't change results.

    A character outside the vocabulary is a token for each of its UTF-8 bytes, each with
    a score below that of any piece. Of equally good segmentations the one with fewer
    tokens counts.
    """

    def __init__(self, scores: dict[str, float], nodes_kept: int = 1_000_000):
        self.scores = scores
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.nodes_kept = nodes_kept
        # Lengths of the pieces that end in each character, so that a node looks at no others.
        self.lengths: dict[str, list[int]] = {}
        for piece in scores:
            self.lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {last: sorted(sizes) for last, sizes in self.lengths.items()}
        self._clear()

    def _clear(self) -> None:
        # Nodes are numbers; a child is found by its parent's number and its letter.
        self.children: dict[int, int] = {}
        self.score, self.tokens = array("d", [0.0]), array("l", [0])
        self.counts: dict[str, int] = {}

    def _best_end(self, word: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best score of `word[:end]` and minus its tokens, from the nodes of its prefixes."""
        letter, best = word[end - 1], (-math.inf, 0)
        for size in self.lengths.get(letter, ()):
            if size > end:
                break
            score = self.scores.get(word[end - size : end])
            if score is not None:
                before = path[end - size]
                best = max(best, (self.score[before] + score, -self.tokens[before] - 1))
        if letter not in self.scores:
            size = len(letter.encode())
            best = max(best, (self.score[path[-1]] + size * self.byte_score, -self.tokens[path[-1]] - size))
        return best

    def _insert(self, word: str) -> int:
        """Token count of `word`; adds the nodes that no earlier word has made."""
        path = [0]
        for end, letter in enumerate(word, start=1):
            key = path[-1] << 21 | ord(letter)
            node = self.children.get(key)
            if node is None:
                score, minus = self._best_end(word, end, path)
                node = self.children[key] = len(self.score)
                self.score.append(score)
                self.tokens.append(-minus)
            path.append(node)
        return self.tokens[path[-1]]

    def count(self, text: str) -> int:
        words = text.split()
        try:
            return sum(map(self.counts.__getitem__, words))
        except KeyError:
            pass
        if len(self.score) > self.nodes_kept:
            self._clear()
        for word in sorted(set(words).difference(self.counts)):
            self.counts[word] = self._insert(WORD_START + word)
        return sum(map(self.counts.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _counter(scores: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(dict(scores))


@names_kept
def count_tokens(docs: DataFrame, scores: dict[str, float], text_column: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``n_words``: tokens and words (between white space) of each text.

    Null and empty texts have none. An earlier column of either name is replaced.
    """
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(tuple(scores.items()))

    @F.arrow_udf("struct<tokens: long, words: long>")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        found = [(counter.count(text), len(text.split())) for text in texts.to_pylist()]
        columns = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["tokens", "words"])

    counted = without(docs, "n_tokens", "n_words").withColumn("_count", count(text_or_empty(text_column)))
    return counted.withColumns({"n_tokens": F.col("_count.tokens"), "n_words": F.col("_count.words")}).drop("_count")
