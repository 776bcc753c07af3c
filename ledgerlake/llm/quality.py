"""Document quality by co-training.

Two classifiers look at a document through different views: one at how its text is
written, one at its metadata. Starting from the same labelled rows, each labels those
unlabelled rows that it is sure of for the other one, over several rounds. Held-out labels
then calibrate both views and weigh them into one probability, which scores all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerlake.llm.frames import checkpointed, in_small_batches, names_kept, text_or_empty, without

# Kinds of bytes in UTF-8 text; all other bytes are of kind 0.
BYTE_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,",
    b";:",
    b"!?",
    b"\"'`",
    b"()[]{}<>",
    b"-",
    b"|/\\",
    b"#$%&*+=@^_~",
    bytes(range(128, 256)),
]
KINDS = len(BYTE_KINDS) + 1
KIND_OF = np.zeros(256, "uint8")
for _kind, _bytes in enumerate(BYTE_KINDS, start=1):
    KIND_OF[list(_bytes)] = _kind

ACCEPTED = 0.3  # documents below are rejected: only with 70 % certainty, to keep good ones

LANGUAGES, SOURCES = 16, 64  # buckets for names in the metadata view
VIEW_WIDTHS = 1 + KINDS * KINDS + 2, 1 + LANGUAGES + SOURCES + 3


def text_features(text: str) -> np.ndarray:
    """How a text is written: shares of neighbouring byte kinds, and how often words repeat.

    The first number is the trust in the others, which a text of a few words earns little of.
    """
    kinds = KIND_OF[np.frombuffer(f" {text} ".encode(), "uint8")]
    pairs = np.bincount(kinds[:-1].astype("int16") * KINDS + kinds[1:], minlength=KINDS * KINDS)
    words = text.split()
    distinct = len(set(words)) / max(1, len(words))
    pairs_of_words = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    trust = len(kinds) / (len(kinds) + 40)
    return np.concatenate([[trust], np.sqrt(pairs / pairs.sum()), [distinct, pairs_of_words]]).astype("float32")


def metadata_features(text: str, language: str | None, source: str | None) -> np.ndarray:
    """What is known about a document beside its wording: language, source, size and layout."""
    found = np.zeros(VIEW_WIDTHS[1], "float32")
    found[0] = 1  # trust
    found[1 + zlib.crc32((language or "").encode()) % LANGUAGES] = 1
    found[1 + LANGUAGES + zlib.crc32((source or "").encode()) % SOURCES] = 1
    lines = text.count("\n") + 1
    found[-3:] = np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines)
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised features, each row scaled by its first number."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
        model = cls(x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0) + 1e-3, np.zeros(x.shape[1]))
        weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
        ridge[-1] = 1e-6
        for _ in range(steps):  # Newton's method, over blocks of rows to save memory
            slope, curve = ridge * weights, np.diag(ridge)
            for start in range(0, len(x), 2048):
                rows = x[start : start + 2048]
                z = np.hstack([model._standard(rows), np.ones((len(rows), 1))]).astype("float64")
                p = _sigmoid(z @ weights)
                slope += z.T @ (p - y[start : start + 2048])
                curve += (z * (p * (1 - p) + 1e-6)[:, None]).T @ z
            weights = weights - np.linalg.solve(curve, slope)
        model.weights = weights
        return model

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x[:, 1:] - self.mean) / self.scale, -5, 5) * x[:, :1]

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self._standard(x) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    """Both views' classifiers and the weights of their calibrated scores."""

    views: tuple[Logistic, Logistic] | None
    combined: Logistic | None
    prior: float

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability that each document is good."""
        if self.views is None:
            return np.full(len(views[0]), self.prior)
        return _sigmoid(self.combined.logit(_logits(self.views, views)))


def _logits(models: tuple[Logistic, Logistic], views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    logits = [np.clip(m.logit(x), -12, 12) for m, x in zip(models, views)]
    return np.column_stack([np.ones(len(logits[0])), *logits])


Views = tuple[np.ndarray, np.ndarray]
Taught = tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]  # for each view: rows and their labels


def co_train(
    views: Views,
    labels: np.ndarray,
    surest: Callable[[tuple[Logistic, Logistic], dict[int, int], float], Taught] | None = None,
    rounds: int = 4,
    per_round: int = 1_500,
    least: float = 0.95,
) -> QualityModel:
    """Fit both views on labelled rows and on what each is sure of among unlabelled ones.

    ``surest(models, counts, least)`` looks through all unlabelled rows. For each view it gives
    those that the other view is surest of, at most ``counts[label]`` of a label (`per_round`
    more of both together in every round) and none with a certainty under `least`.

    Every fifth labelled row is held out for calibration. Without labels of both kinds
    the model gives every document the share of good labels (1 without any).
    """
    held = np.arange(len(labels)) % 5 == 0
    if min(np.bincount(labels[~held], minlength=2)) < 2 or len(set(labels[held])) < 2:
        return QualityModel(None, None, float(labels.mean()) if len(labels) else 1.0)
    known = labels[~held]
    taught = tuple((view[:0], known[:0]) for view in views)
    for turn in range(rounds + 1):
        models = tuple(
            Logistic.fit(np.vstack([view[~held], rows]), np.concatenate([known, told])) for view, (rows, told) in zip(views, taught)
        )
        if turn == rounds or surest is None:
            break
        counts = {label: max(1, round(per_round * (turn + 1) * np.mean(known == label))) for label in (0, 1)}
        taught = surest(models, counts, least)
    combined = Logistic.fit(_logits(models, tuple(view[held] for view in views)), labels[held])
    return QualityModel(models, combined, float(labels.mean()))


def _view_features(texts: pa.Array, languages: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = list(zip(texts.to_pylist(), languages.to_pylist(), sources.to_pylist()))
    return (
        np.array([text_features(text) for text, _, _ in rows]).reshape(-1, VIEW_WIDTHS[0]),
        np.array([metadata_features(*row) for row in rows]).reshape(-1, VIEW_WIDTHS[1]),
    )


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array, languages: pa.Array, sources: pa.Array) -> pa.Array:
    # Half precision is enough to fit on, and halves what goes to the driver.
    rows = np.hstack(_view_features(texts, languages, sources)).astype("float16")
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _as_views(rows: pa.Array | list[bytes]) -> Views:
    x = np.array([np.frombuffer(row.as_py() if isinstance(row, pa.Scalar) else row, "float16") for row in rows], "float32")
    x = x.reshape(len(rows), sum(VIEW_WIDTHS))
    return x[:, : VIEW_WIDTHS[0]], x[:, VIEW_WIDTHS[0] :]


def certainties(pool: DataFrame, models: tuple[Logistic, Logistic]) -> DataFrame:
    """How sure each view is of each label for the rows of `pool` (place, x): rows (place, kind, sure).

    Kinds 0 and 1 are the log odds of labels 0 and 1 by the first view, 2 and 3 those by the second.
    """

    @F.arrow_udf("array<double>")
    def certain(rows: pa.Array) -> pa.Array:
        good = [model.logit(x) for model, x in zip(models, _as_views(rows))]
        return pa.array(list(np.column_stack([-good[0], good[0], -good[1], good[1]])), pa.list_(pa.float64()))

    # No array is empty. The plain form would check that first, and score every row twice for it,
    # with two Python workers a task.
    return pool.withColumn("certain", certain("x")).select("place", F.posexplode_outer("certain").alias("kind", "sure"))


def _surest_in(pool: DataFrame):
    """The search of :func:`co_train` over all rows of `pool` (place, x), which holds their features."""

    def surest(models: tuple[Logistic, Logistic], counts: dict[int, int], least: float) -> Taught:
        # Only numbers are ranked, and ranks above the count are dropped before the shuffle.
        ranked = certainties(pool, models).where(F.col("sure") >= np.log(least / (1 - least)))
        rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("sure"), "place"))
        allowed = F.when(F.col("kind") % 2 == 0, counts[0]).otherwise(counts[1])
        chosen = ranked.withColumn("rank", rank).where(F.col("rank") <= max(counts.values())).where(F.col("rank") <= allowed)
        found = pool.join(F.broadcast(chosen.select("place", "kind")), "place").orderBy("kind", "place").collect()
        taught = []
        for view, teacher in ((0, 1), (1, 0)):
            rows = [row for row in found if row["kind"] // 2 == teacher]
            taught.append((_as_views([row["x"] for row in rows])[view], np.array([row["kind"] % 2 for row in rows], "int64")))
        return tuple(taught)

    return surest


@names_kept
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_labelled: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good, to every row.

    `labels` holds ids and 0 / 1 labels (others and nulls don't count). The model is fitted
    on at most `max_labelled` labelled documents, chosen by a hash of their ids, and on what
    the views teach each other about all the others; it then scores all rows. Null texts count
    as empty, null names as a name of their own. An earlier column ``quality_score`` is replaced.
    """
    columns = [text_or_empty(text_column), F.col(language_column).cast("string"), F.col(source_column).cast("string")]
    known = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(F.col(label_column).cast("int")).alias("label"))
    )
    features = checkpointed(in_small_batches(docs).select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("place"), _features(*columns).alias("x")))
    # Repeated ids count once. Only ids and labels are sorted, and the chosen ones are few.
    ids = features.select("id", "place").distinct()
    sample = known.join(ids, "id").orderBy("place", "id").limit(max_labelled)
    found = features.join(F.broadcast(sample.select("id", "label")), "id").dropDuplicates(["id"]).orderBy("place", "id").collect()
    # Every round of co-training reads the pool twice: written down, it is shuffled once for all of them.
    pool = checkpointed(features.join(known, "id", "left_anti").select("place", "x"))
    model = co_train(_as_views([row["x"] for row in found]), np.array([row["label"] for row in found], "int64"), _surest_in(pool))

    @F.arrow_udf("double")
    def score(texts: pa.Array, languages: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(model.score(_view_features(texts, languages, sources)), pa.float64())

    return without(docs, "quality_score").withColumn("quality_score", score(*columns))
