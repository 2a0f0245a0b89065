"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts that nobody has confirmed as toxic are not taken as clean: they are a mixture, of which a known
share (the class prior) is toxic.  A linear classifier is fitted to the non-negative estimate of the
risk that this implies.  The risk on clean texts is the one on all texts less the toxic ones' part; it
cannot be negative, so where the estimate falls below zero, the fit steps back instead of going on.

A text is described by its distinct words and word beginnings, hashed to a fixed number of features.
Several classifiers, each fitted in a task of its own to a bounded sample of the corpus, are averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from matchlab.llm import hashing
from matchlab.llm.batches import with_python_column

FEATURE_BITS = 20

#: Lengths in bytes of the word beginnings that are features of their own.
BEGINNINGS = (4, 5, 6)

#: Confirmed toxic texts, and texts of any kind, that each classifier sees, about.
POSITIVES = 1_500
UNLABELLED = 6_000
CLASSIFIERS = 4

#: Steps of the fit, its rate, the pull of every weight towards 0, and the toxic texts a feature must occur in.
STEPS = 300
RATE = 1.0
SHRINKAGE = 0.0005
SEEN = 4

#: Only features so many times as frequent in toxic texts as in all texts tell anything.
MORE_OFTEN = 3

#: Weights below this don't count, so that very long texts don't gather evidence by chance.
LEAST_WEIGHT = 0.05

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Classifier(NamedTuple):
    """Weights of the features that count, and the score's offset."""

    features: np.ndarray
    weights: np.ndarray
    offset: float


def _word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word's text, and its feature, repeats included."""
    block, edges = hashing.join_texts([text.encode() if text else b"" for text in texts])
    block = _LOWERED[block]
    starts, ends = hashing.word_edges(block, _IS_WORD)
    row = np.searchsorted(edges, starts, "right") - 1
    whole, *begun = hashing.word_hashes(block, starts, ends, *[np.minimum(ends, starts + n) for n in BEGINNINGS])
    longer = [ends - starts > n for n in BEGINNINGS]
    features = np.concatenate([whole, *[hashes[long] for hashes, long in zip(begun, longer)]])
    rows = np.concatenate([row, *[row[long] for long in longer]])
    return rows, (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << FEATURE_BITS | features)
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


def text_features(texts: list[str | None]) -> list[bytes]:
    """The distinct features of each text, packed."""
    rows, features = _distinct(*_word_features(texts))
    packed = features.astype("<u4")
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]


def _expit(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _side_by_side(packed: list[bytes], column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each feature that has a column."""
    columns = column[np.frombuffer(b"".join(packed), "<u4")]
    rows = np.repeat(np.arange(len(packed)), [len(ids) // 4 for ids in packed])
    return rows[columns >= 0], columns[columns >= 0]


def fit_classifier(toxic: list[bytes], unlabelled: list[bytes], class_prior: float) -> Classifier:
    """Minimise the non-negative risk over packed features of toxic and of unlabelled texts."""
    counts = np.bincount(np.frombuffer(b"".join(toxic), "<u4"), minlength=1 << FEATURE_BITS)
    common = np.bincount(np.frombuffer(b"".join(unlabelled), "<u4"), minlength=1 << FEATURE_BITS)
    telling = counts * len(unlabelled) >= MORE_OFTEN * common * max(1, len(toxic))
    features = np.flatnonzero(telling & (counts >= min(SEEN, len(toxic))))
    offset = float(np.log(class_prior / (1 - class_prior)))  # what a text without telling words scores
    column = np.full(1 << FEATURE_BITS, -1)
    column[features] = np.arange(len(features))
    (toxic_rows, toxic_columns), (rows, columns) = _side_by_side(toxic, column), _side_by_side(unlabelled, column)
    n = len(features)
    weights, pace, average = np.zeros(n), np.zeros(n), np.zeros(n)
    for step in range(1, STEPS + 1):
        toxic_score = _expit(np.bincount(toxic_rows, weights[toxic_columns], len(toxic)) + offset)
        score = _expit(np.bincount(rows, weights[columns], len(unlabelled)) + offset)
        toxic_slope = class_prior * toxic_score * (1 - toxic_score) / len(toxic)
        slope = score * (1 - score) / len(unlabelled)
        if score.mean() >= class_prior * toxic_score.mean():
            toxic_slope *= -2  # misses among the toxic texts, and their part in the risk of all texts
        else:
            slope *= -1
        gradient = np.bincount(toxic_columns, toxic_slope[toxic_rows], n) + np.bincount(columns, slope[rows], n)
        pace = 0.9 * pace - RATE * gradient
        weights += pace
        weights = np.sign(weights) * np.maximum(np.abs(weights) - SHRINKAGE, 0)
        if 2 * step > STEPS:
            average += weights / (STEPS - STEPS // 2)
    counting = np.abs(average) >= LEAST_WEIGHT
    return Classifier(features[counting], average[counting], offset)


def fit(df: DataFrame, labels: DataFrame, class_prior: float | None = None, key: str = "doc_id", column: str = "text",
        label: str = "toxic") -> Classifier:
    """Learn from the texts of ``df`` and the ids that ``labels`` marks with 1.

    Without a class prior, the share of toxic texts among the labelled ones is taken.  The samples are
    drawn by hashes of the ids, about POSITIVES and UNLABELLED for each of the CLASSIFIERS.  Texts
    without an id are not learned from.  Without a toxic text, every score is the class prior.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    n_toxic, n_marked = marked.agg(F.count_if(F.col(label) == 1), F.count(F.lit(1))).first()
    prior = min(max((n_toxic / n_marked if n_marked else 0.0) if class_prior is None else class_prior, 1e-3), 0.999)
    offset = float(np.log(prior / (1 - prior)))
    if not n_toxic:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), offset)

    def drawn(share: float, salt: int):
        return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30))

    # at most about POSITIVES short rows, whatever the size of the corpus
    toxic = F.broadcast(marked.where((F.col(label) == 1) & drawn(POSITIVES / n_toxic, -1)).select(
        F.col(key).alias("toxic_id"), F.lit(True).alias("is_toxic")))
    texts = df.where(F.col(key).isNotNull()).select(key, column)
    share = UNLABELLED / max(1, texts.count())
    turns = F.filter(F.array(*[F.when(drawn(share, i), i) for i in range(CLASSIFIERS)]), lambda i: i.isNotNull())
    sample = texts.join(toxic, F.col(key) == F.col("toxic_id"), "left").select(
        column, F.coalesce("is_toxic", F.lit(False)).alias("is_toxic"), turns.alias("turns")).where("is_toxic or size(turns) > 0")
    featured = with_python_column(sample, column, "features", BinaryType(), lambda: text_features)
    everywhere = F.when(F.col("is_toxic"), F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))).otherwise(F.array().cast("array<int>"))
    uses = featured.select("features", F.explode(F.concat(
        F.transform("turns", lambda turn: F.struct(turn.alias("turn"), F.lit(False).alias("is_toxic"))),
        F.transform(everywhere, lambda turn: F.struct(turn.alias("turn"), F.lit(True).alias("is_toxic"))))).alias("use"),
    ).select("features", "use.*")

    def fit_one(rows: pa.Table) -> pa.Table:
        is_toxic = rows["is_toxic"]
        one = fit_classifier(rows.filter(is_toxic)["features"].to_pylist(),
                             rows.filter(pc.invert(is_toxic))["features"].to_pylist(), prior)
        return pa.table({"features": [one.features.tolist()], "weights": [one.weights.tolist()], "bias": [one.offset]},
                        pa.schema({"features": pa.list_(pa.int64()), "weights": pa.list_(pa.float64()), "bias": pa.float64()}))

    fitted = uses.groupBy("turn").applyInArrow(fit_one, "features array<long>, weights array<double>, bias double").collect()
    total = np.zeros(1 << FEATURE_BITS)
    for row in fitted:
        total[np.array(row["features"], np.int64)] += np.array(row["weights"]) / len(fitted)
    features = np.flatnonzero(np.abs(total) >= LEAST_WEIGHT)
    return Classifier(features, total[features], sum(row["bias"] for row in fitted) / len(fitted) if fitted else offset)


def score(df: DataFrame, classifier: Classifier, column: str = "text", name: str = "score") -> DataFrame:
    """Append the toxicity of each whole text, from 0 to 1; 0.5 and more is toxic.

    A null text scores like an empty one, by the offset alone.  An existing column of that name is replaced.
    """

    def build():
        weights = np.zeros(1 << FEATURE_BITS)
        weights[classifier.features] = classifier.weights

        def score_texts(texts: list[str | None]) -> list[float]:
            rows, features = _word_features(texts)
            counting = weights[features] != 0
            rows, features = _distinct(rows[counting], features[counting])
            return _expit(np.bincount(rows, weights[features], len(texts)) + classifier.offset).tolist()

        return score_texts

    return with_python_column(df, column, name, DoubleType(), build)
