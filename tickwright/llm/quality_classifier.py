"""A quality classifier from trusted good documents and unlabelled web text.

There are no trusted bad documents: unlabelled text is a mixture of good and bad.  With the share of good
documents in it, the class prior, the risk on bad documents is the risk on the mixture less that on its good
part.  This estimate is unbiased; held at zero or above, it stays sound for a flexible model (Kiryo et al., 2017).
Spark sums risk, slope and curvature over all documents, once for each step of Newton's method.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.shared import saved
from tickwright.llm.text_features import NAMES, text_features

#: Most passes over the features for one fit; about ten are usual.
PASSES = 25
#: Pull of all weights but the first towards zero, besides one that fades with the number of good documents.
DECAY = 1e-4
#: Steps of the score, 0 to 1, at which good and unlabelled documents are compared for the class prior.
LEVELS = 200


@dataclass
class Model:
    """A logistic model of standardised features and their squares."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return np.concatenate([np.ones((len(x), 1)), x, np.minimum(x * x, 16)], axis=1)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.inputs(features) @ self.weights, -30, 30)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(features)))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(NAMES)).astype(np.float64)


def total(rows: DataFrame, measure, width: int) -> np.ndarray:
    """The sum of ``measure(features, good, unlabelled)``, ``width`` numbers, over all rows; the driver gets the sum alone."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(width)
        for batch in batches:
            held += measure(_matrix(batch["features"]), *(batch[c].to_numpy(zero_copy_only=False).astype(np.float64) for c in ("good", "unlabelled")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(held)], names=["slot", "value"])

    sums = rows.select("features", "good", "unlabelled").mapInArrow(part, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value"))
    out = np.zeros(width)
    for slot, value in sums.collect():
        out[slot] = value
    return out


def risk_parts(model: Model, features: np.ndarray, good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Sums for one step: losses as bad of both kinds, good margins, slopes of both kinds, curvature of the unlabelled."""
    x, margin = model.inputs(features), model.margins(features)
    loss, high = np.logaddexp(0, margin), model.scores(features)
    return np.concatenate([[unlabelled @ loss, good @ loss, good @ margin], x.T @ (unlabelled * high), x.T @ good,
                           ((x * (unlabelled * high * (1 - high))[:, None]).T @ x).ravel()])


def fit(rows: DataFrame, model: Model, prior: float, n_good: int, n_unlabelled: int, close: float = 1e-3) -> Model:
    """Minimise the non-negative risk over all rows, until a step lowers it by less than ``close``.

    With the logistic loss the unbiased risk is convex.  A step must lower it and leave the estimated risk on bad
    documents at zero or above; otherwise a shorter one is tried, closer to steepest descent.
    """
    width = len(model.weights)
    pull = np.full(width, DECAY + 1 / n_good)
    best, least, damping, step = model.weights, np.inf, 1e-3, np.zeros(width)
    for _ in range(PASSES):
        tried = Model(model.mean, model.spread, best + step)
        sums = total(rows, lambda *x, m=tried: risk_parts(m, *x), 3 + 2 * width + width * width)
        as_bad = sums[0] / n_unlabelled - prior * sums[1] / n_good
        risk = sums[0] / n_unlabelled - prior * sums[2] / n_good + pull @ tried.weights**2 / 2
        if risk < least and as_bad >= 0:
            done = least - risk < close
            best, least, damping = tried.weights, risk, max(damping / 5, 1e-4)
            slope = sums[3 : 3 + width] / n_unlabelled - prior * sums[3 + width : 3 + 2 * width] / n_good + pull * best
            curve = sums[3 + 2 * width :].reshape(width, width) / n_unlabelled + np.diag(pull)
        else:
            done = np.abs(step).max() < 1e-3
            damping *= 10
        if done:
            break
        step = -np.linalg.solve(curve + damping * np.eye(width), slope)
    return Model(model.mean, model.spread, np.round(best, 9))   # sums differ in their last digits from run to run


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents in the mixture, from both kinds' counts per level of a score.

    Above any cutoff the mixture holds at least its good part: share(unlabelled) >= prior * share(good).  The cutoff
    with the smallest ratio, margins of error included, comes closest (Garg et al., 2021).
    """
    above_good, above_mixed = np.cumsum(good[::-1]) / good.sum(), np.cumsum(unlabelled[::-1]) / unlabelled.sum()
    error = np.sqrt(np.log(40) / 2 / good.sum()) + np.sqrt(np.log(40) / 2 / unlabelled.sum())
    best = np.argmin((above_mixed + error) / np.maximum(above_good, 1e-9))
    return float(np.clip(above_mixed[best] / max(above_good[best], 1e-9), 0.02, 0.98))


def learn(rows: DataFrame) -> Model:
    """A model from all rows of (features, good, unlabelled); without good or unlabelled rows every score is 0.5."""
    width = len(NAMES)
    sums = total(rows, lambda x, g, u: np.concatenate([[g.sum(), u.sum()], g @ x, g @ (x * x)]), 2 + 2 * width)
    n_good, n_unlabelled = sums[:2]
    start = Model(np.zeros(width), np.ones(width), np.zeros(2 * width + 1))
    if not n_good or not n_unlabelled:
        return start
    start.mean = sums[2 : 2 + width] / n_good
    start.spread = np.sqrt(np.maximum(sums[2 + width :] / n_good - start.mean**2, 0)) + 1e-3
    rough = fit(rows, start, 0.5, n_good, n_unlabelled)   # its order of the documents is enough to estimate the prior

    def levels(x: np.ndarray, g: np.ndarray, u: np.ndarray) -> np.ndarray:
        at = np.minimum((rough.scores(x) * LEVELS).astype(np.int64), LEVELS - 1)
        return np.concatenate([np.bincount(at, g, LEVELS), np.bincount(at, u, LEVELS)])

    counts = total(rows, levels, 2 * LEVELS)
    return fit(rows, start, class_prior(counts[:LEVELS], counts[LEVELS:]), n_good, n_unlabelled)


def _features(text: Column) -> Column:
    @F.arrow_udf("array<float>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = text_features(texts)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(NAMES)), pa.array(rows.ravel()))

    return describe(text)


def scored(docs: DataFrame, labels: DataFrame, carry: Column, unlabelled: Column | None = None, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(carry, score) for every document; the score, 0 to 1, is higher for likelier good documents.

    ``labels`` (id, quality) gives the trusted good documents; other labels serve for nothing.  The unlabelled
    mixture is all rows where ``unlabelled``, a condition on ``id``, holds.  Scores depend on the text alone.
    Null texts count as empty; equal texts score alike; texts of any length are read whole.
    """
    described = saved(docs.select(carry.alias("carry"), F.col(id_column).alias("id"), _features(F.col(text)).alias("features")), "text_features")
    good = labels.where("quality = 1").select(F.col(id_column).alias("id"), F.lit(True).alias("good")).distinct()
    mixed = F.coalesce(unlabelled, F.lit(False)) if unlabelled is not None else F.lit(True)
    rows = described.select("id", "features", mixed.alias("unlabelled")).join(good, "id", "left").select(
        "features", F.coalesce("good", F.lit(False)).alias("good"), "unlabelled").where("good or unlabelled")
    model = learn(saved(rows, "classifier_rows"))

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(rows)))

    return described.select("carry", score("features").alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7, text: str = "text", **options) -> DataFrame:
    """The documents that score at least ``least``, with all their columns.

    Rows wait beside the features of their texts until the model is known, so no text is shuffled.
    """
    judged = scored(docs, labels, F.struct("*"), text=text, **options)
    return judged.where(F.col("score") >= least).select("carry.*")
