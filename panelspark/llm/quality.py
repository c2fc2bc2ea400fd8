"""Document quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_BYTES = np.arange(256)
_KINDS = np.array([
    np.isin(_BYTES, list(range(ord("A"), ord("Z") + 1))),
    np.isin(_BYTES, list(range(ord("0"), ord("9") + 1))),
    np.isin(_BYTES, list(b".,;:?'\"()-")),
    np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    _BYTES == ord("\n"),
    _BYTES >= 128,
], float)
FEATURES = ["words", "word_length", "distinct_words", "commonest_word", "repeated_next", "repeated_lines", "entropy",
            "upper_case", "digits", "punctuation", "symbols", "line_ends", "beyond_ascii"]


def text_statistics(text: bytes | None) -> np.ndarray:
    """Statistics of a whole UTF-8 text, on log scales so that each class is
    near a normal distribution. Null and empty texts give the same finite values."""
    data = text or b""
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, n_words = max(len(data), 1), max(len(words), 1)
    seen = Counter(words)
    shares = counts[counts > 0] / n
    shape = [np.log1p(len(words)), np.log((len(data) + 1) / n_words), np.log((len(seen) + 1) / n_words),
             np.log((max(seen.values(), default=0) + 1) / (n_words + 1)),
             np.log(0.02 + sum(map(eq, words, words[1:])) / n_words),
             np.log(0.02 + 1 - len(set(lines)) / max(len(lines), 1)), -(shares * np.log2(shares)).sum()]
    return np.concatenate((shape, np.log(_KINDS @ counts / n + 1e-3)))


@dataclass(frozen=True)
class Discriminant:
    """Two normal densities: means, inverse Cholesky factors of the shrunken
    covariances, and log weights (prior and determinant); then the scale and
    offset that turn their log odds into calibrated ones."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    offset: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, for rows of statistics."""
        z = np.einsum("kij,nkj->nki", self.factors, x[:, None, :] - self.means)
        density = self.weights - 0.5 * (z**2).sum(axis=2)
        return density[:, 1] - density[:, 0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.log_odds(x) + self.offset, -500, 500)))


def _calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and offset of a logistic fit of the labels on log odds, by Newton
    steps with a small penalty: real texts have longer tails than a normal
    density, which alone would call unusual good texts bad."""
    spread = odds.std() or 1.0
    u, beta, penalty = np.column_stack((odds / spread, np.ones(len(odds)))), np.zeros(2), np.array([1e-4, 1e-6])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(u @ beta, -30, 30)))
        curve = (u.T * (p * (1 - p))) @ u / len(u) + np.diag(penalty)
        step = np.linalg.solve(curve, u.T @ (labels - p) / len(u) - penalty * beta)
        beta = beta + step / max(1.0, np.abs(step).max() / 2)
    return float(beta[0] / spread), float(beta[1])


def fit_discriminant(x: np.ndarray, labels: np.ndarray, shrinkage: float = 0.02) -> Discriminant:
    """Fit class means and covariances; each covariance is drawn towards its
    own diagonal by ``shrinkage``. A class without rows takes the other's place
    with prior one half, so that every text scores one half."""
    means, factors, weights = [], [], []
    for k in (0, 1):
        own = x[labels == k] if (labels == k).any() else x
        own = own if len(own) else np.zeros((1, len(FEATURES)))
        cov = np.cov(own, rowvar=False, bias=True)
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + 1e-4)
        lower = np.linalg.cholesky(cov)
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        weights.append(np.log(max((labels == k).mean() if len(labels) else 0, 1e-9)) - np.log(np.diag(lower)).sum())
    if len(set(labels.tolist())) < 2:
        return Discriminant(np.array(means[:1] * 2), np.array(factors[:1] * 2), np.array(weights[:1] * 2))
    model = Discriminant(np.array(means), np.array(factors), np.array(weights))
    scale, offset = _calibrate(model.log_odds(x), labels)
    return replace(model, scale=scale, offset=offset)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", *, max_rows: int = 20_000, shrinkage: float = 0.02) -> Discriminant:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    The rows are those with the smallest hashes of their ids, so the sample is
    random and repeatable. Only 0 and 1 count as labels; rows without an id or
    with other labels are ignored. The sample is small by that bound, so it is
    sent to the scan of ``docs`` and only its documents' texts are looked at.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("__label"))
    sample = known.orderBy(F.xxhash64(id_col), id_col, "__label").limit(max_rows)
    rows = (docs.select(id_col, F.col(text_col).cast("binary").alias("__text")).join(F.broadcast(sample), id_col)
            .select(_statistics("__text").alias("x"), "__label").toPandas())
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_discriminant(x, rows["__label"].to_numpy(), shrinkage)


@pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts], dtype=object)


def quality_score(text: Column, model: Discriminant) -> Column:
    """Score from 0 to 1 of a text column; higher means that label 1 is likelier.

    Null counts as empty."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.stack([text_statistics(t) for t in texts])))

    return score(text.cast("binary"))


def classify_quality(docs: DataFrame, model: Discriminant, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` and ``predicted`` (1 from a score of one half) for every row."""
    return docs.select(id_col, quality_score(F.col(text_col), model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: Discriminant, text_col: str = "text") -> DataFrame:
    """The rows whose text the model takes for good, with the columns of ``docs``."""
    return docs.where(quality_score(F.col(text_col), model) >= 0.5)
