import math
import os
import random
from functools import cache

from ledgerlake.llm.token_counts import WORD_START, UnigramCounter, count_tokens, read_scores


def best_by_trying_all(word, scores, byte_score):
    """Score and minus the token count of the best segmentation, over every cut."""

    @cache
    def best(end):
        if not end:
            return 0.0, 0
        options = [(scores[word[i:end]], -1, i) for i in range(end) if word[i:end] in scores]
        if word[end - 1] not in scores:
            size = len(word[end - 1].encode())
            options.append((size * byte_score, -size, end - 1))
        return max((best(i)[0] + score, best(i)[1] + tokens) for score, tokens, i in options)

    return -best(len(word))[1]


def test_counts_equal_the_best_of_all_segmentations():
    rng = random.Random(2)
    scores = {WORD_START: -3.0} | {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))): -rng.uniform(1, 9) for _ in range(40)}
    counter = UnigramCounter(scores, nodes_kept=400)
    for _ in range(1500):
        words = ["".join(rng.choice("aabbcé") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(0, 4))]
        expected = sum(best_by_trying_all(WORD_START + word, scores, counter.byte_score) for word in words)
        assert counter.count("  ".join(words)) == expected, words


def test_documents_keep_their_rows_and_columns(spark):
    scores = read_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(scores) > 30_000 and all(-math.inf < score < 0 for score in scores.values())
    rows = [(1, None, 5), (2, " \n", 5), (3, "the the", 5), (3, "the the", 5), (None, "日" * 50_000, None)]
    counted = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, N_Words long"), scores)
    assert counted.columns == ["doc_id", "text", "n_tokens", "n_words"]
    found = [(row["doc_id"], row["n_tokens"], row["n_words"]) for row in counted.collect()]
    assert found[:4] == [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2)] and found[4][1] > 10_000
    assert count_tokens(counted.limit(0), scores).count() == 0
