"""Text quality by positive-unlabelled learning.

Only good documents are trusted: what is not labelled good is unlabelled web text, a mix of good and bad. With the
share of good documents in that mix, the class prior, the risk on bad documents is the risk of calling the whole mix
bad less the part that its good documents cause. A flexible model can push that difference below zero by
memorising the trusted documents; it is therefore held at zero, and the steps that would lower it further are undone
(the non-negative risk estimator). The model is a logistic one on how a text is written, not on what it says:
shares of kinds of characters, repetition, word and line lengths, each cut into ranges.
"""


from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.hashing import SPACED, chains, span_hashes, spans
from cardwatch.llm.labelled import bounded_sample, sampled_texts

#: Kinds of bytes whose shares are features: capitals, small letters, digits, non-ASCII, line ends, spaces, and others.
KINDS = np.full(256, 6)
for kind, members in enumerate([range(65, 91), range(97, 123), range(48, 58), range(128, 256), [10, 13], [32, 9]]):
    KINDS[[*members]] = kind


@dataclass(frozen=True)
class Training:
    """Bounds of the trusted and the unlabelled sample, ranges per feature, and the steps of the descent."""

    trusted: int = 15_000
    unlabelled: int = 15_000
    ranges: int = 12
    steps: int = 400
    rate: float = 0.05
    decay: float = 1e-4


def style(text: str | None) -> np.ndarray:
    """Features of how a text is written; an empty or null text has all zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = spans(data, SPACED)
    if not len(starts):
        return np.zeros(17)
    kinds = np.bincount(KINDS[data], minlength=7) / len(data)
    lengths, words = ends - starts, span_hashes(data, starts, ends)
    count = len(words)
    tail = KINDS[data[ends - 1]]
    return np.array([
        *kinds, np.log1p(count), lengths.mean(), lengths.std(), *(distinct_share(chains(words, n)) for n in (1, 2, 5)),
        (words[1:] == words[:-1]).mean() if count > 1 else 0, (tail == 6).mean(), (KINDS[data[starts]] == 0).mean(),
        (lengths == 1).mean(),
    ])


def distinct_share(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def style_rows(texts: DataFrame, *kept: str) -> DataFrame:
    """The features of each text with the given columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [style(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), *batch.columns[1:]],
                                             ["features", *kept])

    schema = texts.select(F.array(F.lit(0.0)).alias("features"), *kept).schema
    return texts.select("text", *kept).mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the ranges of each feature; a score is the probability that a document is good."""

    bounds: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.take_along_axis(self.weights, in_ranges(features, self.bounds).T, 1).sum(0) + self.bias)))


def in_ranges(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the range that each value of each feature falls in."""
    return np.column_stack([np.searchsorted(edges, column, "right") for edges, column in zip(bounds, features.T, strict=True)])


def fit_non_negative(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, training: Training) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with logistic loss, by Adam on whole samples."""
    bounds = np.quantile(np.vstack([trusted, unlabelled]), np.linspace(0, 1, training.ranges + 1)[1:-1], axis=0).T
    width = training.ranges
    place = np.arange(trusted.shape[1]) * width
    good, mixed = in_ranges(trusted, bounds) + place, in_ranges(unlabelled, bounds) + place
    theta = np.zeros(width * trusted.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def gradient(cells: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        summed = np.bincount(cells.ravel(), np.repeat(slopes, cells.shape[1]), len(theta) - 1)
        return np.r_[summed, slopes.sum()] / len(cells)

    for step in range(1, training.steps + 1):
        at_good, at_mixed = theta[good].sum(1) + theta[-1], theta[mixed].sum(1) + theta[-1]
        p_good, p_mixed = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_mixed))
        bad_risk = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        on_bad = gradient(mixed, p_mixed) - prior * gradient(good, p_good)
        slope = prior * gradient(good, p_good - 1) + on_bad if bad_risk >= 0 else -on_bad
        slope[:-1] += training.decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta -= training.rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(bounds, theta[:-1].reshape(-1, width), float(theta[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> QualityModel:
    """Learn from the labels (doc_id, quality): those of 1 are trusted, and their share is the class prior.

    Both samples are bounded by `training`; all other documents only receive scores. Null labels are ignored.
    Without any trusted document, every score is the prior of one half.
    """
    judged = labels.where("quality is not null and doc_id is not null")
    prior = judged.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    sample = (bounded_sample(judged.where("quality = 1"), training.trusted).withColumn("trusted", F.lit(True))
              .union(bounded_sample(docs, training.unlabelled).withColumn("trusted", F.lit(False))))
    rows = style_rows(sampled_texts(docs, sample), "trusted").collect()
    trusted, unlabelled = (np.array([row.features for row in rows if row.trusted == kind]) for kind in (True, False))
    if not prior or not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros((17, 0)), np.zeros((17, 1)), 0.0)
    return fit_non_negative(trusted, unlabelled, min(prior, 0.99), training)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `docs` with `score`, the probability that the text is good; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.array([style(text) for text in texts]).reshape(-1, 17)))

    return docs.withColumn("score", score("text"))
