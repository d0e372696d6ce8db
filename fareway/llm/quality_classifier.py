"""A text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: bad texts need no labels. The unlabelled texts are a mixture
of good and bad ones in proportions given by the class prior, so the risk on bad texts is the
risk on the mixture less the good texts' part of it. The prior itself is estimated from how a
first model scores the trusted and the unlabelled texts. That difference cannot be negative, and
training steps back where it would be, which keeps it from overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of printable punctuation and of layout, each a feature of its own.
MARKS = [b for b in range(128) if not chr(b).isalnum() and (b >= 32 or chr(b) in "\n\t")]
N_FEATURES = len(MARKS) + 8
# Too high a prior takes rare kinds of bad texts for good ones; a lower one only makes scores stricter.
PRIOR_MARGIN = 0.85


def text_features(texts: pd.Series) -> np.ndarray:
    """One row of N_FEATURES numbers per text, from all its bytes and words; null is empty."""
    features = np.zeros((len(texts), N_FEATURES))
    for row, text in zip(features, texts):
        text = text or ""
        encoded = np.frombuffer(text.encode("utf-8", "replace"), "u1")
        bytes_ = np.bincount(encoded, minlength=256) / max(1, len(encoded))
        words = text.split()
        n = max(1, len(words))
        row[:len(MARKS)] = np.sqrt(bytes_[MARKS])
        row[len(MARKS):] = (
            np.sqrt(bytes_[65:91].sum()), np.sqrt(bytes_[97:123].sum()), np.sqrt(bytes_[48:58].sum()),
            np.sqrt(bytes_[128:].sum()), np.log1p(len(words)) / 10, min(2.0, len(encoded) / n / 10),
            1 - len(set(words)) / n, sum(map(str.__eq__, words, words[1:])) / n)
    return features


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of standardized text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        x = np.clip((features - self.mean) / self.scale, -10, 10)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -500, 500)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02,
        decay: float = 1e-4) -> QualityModel:
    """Minimises the non-negative unbiased risk with logistic loss, by Adam on all rows."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.c_[np.clip((x - mean) / scale, -10, 10), np.ones(len(x))] for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin_p, margin_u = p @ w, u @ w
        sigma_p, sigma_u = (1 / (1 + np.exp(-np.clip(m, -500, 500))) for m in (margin_p, margin_u))
        bad_risk = np.logaddexp(0, margin_u).mean() - prior * np.logaddexp(0, margin_p).mean()
        bad_gradient = sigma_u @ u / len(u) - prior * (sigma_p @ p) / len(p)
        gradient = -bad_gradient if bad_risk < 0 else bad_gradient - prior * ((1 - sigma_p) @ p) / len(p)
        gradient = gradient + decay * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from the scores of both.

    Unlabelled good texts are scored like trusted ones. So above any threshold the share of the
    unlabelled is at least the prior times that of the trusted, and it is no more where the
    threshold turns all bad texts away. So the least ratio over the thresholds that half of the
    trusted ones pass bounds the prior from above, and PRIOR_MARGIN of it is used.
    """
    thresholds = np.quantile(good, np.linspace(0, 0.5, 46))
    ratios = [(unlabelled >= t).mean() / (good >= t).mean() for t in thresholds]
    return PRIOR_MARGIN * max(0.05, min(1.0, *ratios))


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents that no label may be learned from."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Learns from at most ``max_rows`` good and ``max_rows`` unlabelled texts outside the held-out fold.

    Both samples are those with the smallest hashes of their ids. Labels of bad texts are not
    needed. Without any good text there is no model. Repeated rows are learned from each time.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    samples = []
    for ids in (known.where("label = 1").select("doc_id"), texts.where(~in_held_out_fold(F.col("doc_id"))).select("doc_id")):
        chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()
        rows = texts.join(F.broadcast(chosen), "doc_id").select("text").mapInPandas(_feature_rows, "features array<double>")
        samples.append(np.array([r.features for r in rows.collect()]).reshape(-1, N_FEATURES))
    good, unlabelled = samples
    if not len(good) or not len(unlabelled):
        return None
    first = fit(good, unlabelled, prior=0.5, steps=500)
    return fit(good, unlabelled, class_prior(first.score(good), first.score(unlabelled)))


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"features": list(text_features(batch["text"]))})


def score_documents(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 if score >= ``threshold``).

    Only the text is scored; null counts as empty. Without a model every score is 0.5.
    Columns of ``docs`` named score or predicted are replaced, the others pass unchanged.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(text_features(texts)))

    scored = docs.withColumn("score", score(F.col(text_col)) if model else F.lit(0.5))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
