"""Text quality learnt from trusted good documents and unlabelled ones.

Bad text has no complete examples, so the classifier never sees a negative label.  It minimises the
non-negative unbiased risk: the share of good text among the unlabelled rows (the class prior) is
estimated first, and the loss that good text would cause as "bad" is subtracted from the unlabelled
loss, but never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import free_name, map_batches, read

CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!", "?",
           "|/\\", "*", "#$%&", "'\"()[]", "-_=+<>~^`{}@")
"""Characters that count as alike; beyond them stand control bytes and bytes outside ASCII."""
_N = len(CLASSES) + 2
_CLASS_OF = np.array([next((i for i, c in enumerate(CLASSES) if chr(b) in c), _N - 1 if b > 127 else _N - 2)
                      for b in range(256)], np.uint16)
N_FEATURES = _N * _N + 6
_CHUNK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Square roots of class-pair frequencies, and repetition and length measures, over the whole text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    pairs = np.zeros(_N * _N)
    for i in range(0, max(len(data) - 1, 0), _CHUNK):
        kind = _CLASS_OF[data[i:i + _CHUNK + 1]]
        pairs += np.bincount(kind[:-1] * np.uint16(_N) + kind[1:], minlength=_N * _N)
    words = text.split()
    lines = [x for x in text.split("\n") if x]
    same = sum(map(str.__eq__, words, words[1:]))
    extra = (np.log1p(len(data)), np.log1p(len(words)), len(set(words)) / max(len(words), 1) ** 0.8,
             np.sqrt(same / max(len(words), 1)), 1 - len(set(lines)) / max(len(lines), 1),
             sum(map(len, words)) / max(len(words), 1) / 10)
    return np.concatenate((np.sqrt(pairs / max(len(data) - 1, 1)), extra)).astype(np.float32)


@dataclass
class Network:
    """One hidden layer over standardised features; gives the log-odds of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return z, np.maximum(z @ self.weights[0] + self.weights[1], 0)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x)[1] @ self.weights[2] + self.weights[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(x))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 3000, batch: int = 256,
        rate: float = 2e-3, decay: float = 1e-2, seed: int = 0) -> Network:
    """Minimise the non-negative unbiased risk with Adam on mini-batches."""
    rng = np.random.default_rng(seed)
    both = np.concatenate((good, unlabelled))
    net = Network(both.mean(0), both.std(0) + 0.02, [
        rng.normal(0, np.sqrt(2 / both.shape[1]), (both.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
        rng.normal(0, np.sqrt(1 / hidden), hidden).astype(np.float32), np.zeros((), np.float32)])
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, steps + 1):
        x = np.concatenate((good[rng.integers(len(good), size=batch)], unlabelled[rng.integers(len(unlabelled), size=batch)]))
        z, h = net.hidden(x)
        odds = h @ net.weights[2] + net.weights[3]
        p, loss_bad = _sigmoid(odds), np.logaddexp(0, odds)
        bad_risk = loss_bad[batch:].mean() - prior * loss_bad[:batch].mean()
        slope = np.concatenate((-prior * p[:batch], p[batch:])) / batch
        if bad_risk < 0:
            slope = -slope
        else:
            slope[:batch] -= prior * (1 - p[:batch]) / batch
        back = np.outer(slope, net.weights[2]) * (h > 0)
        grads = [z.T @ back, back.sum(0), h.T @ slope, slope.sum()]
        for i, g in enumerate(grads):
            g = g + decay * net.weights[i] * (i % 2 == 0)
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            net.weights[i] = (net.weights[i] - rate * (first[i] / (1 - 0.9 ** step))
                              / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return _calibrated(net, good, unlabelled, prior)


def _calibrated(net: Network, good: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 1e-2) -> Network:
    """Stretch and shift the log-odds by the line that minimises the unbiased logistic risk (Newton's method)."""
    g, u = (np.stack((s := net.log_odds(x), np.ones_like(s)), 1).astype(np.float64) for x in (good, unlabelled))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(u @ line)
        slope = u.T @ p / len(u) - prior * g.mean(0) + ridge * (line - (1, 0))
        curve = (u * (p * (1 - p))[:, None]).T @ u / len(u) + ridge * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, slope), -1, 1)
    a, b = np.clip(line, (0.1, -8), (4, 8))
    return Network(net.mean, net.scale, [*net.weights[:2], net.weights[2] * np.float32(a), net.weights[3] * a + b])


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, seed: int = 0) -> float:
    """Share of good text among the unlabelled rows.

    A classifier of good against unlabelled rows is fitted on one half.  On the other half, every
    score threshold bounds the share from above by the ratio of the rows that pass it; the
    smallest bound, widened by the sampling error of each ratio, is the estimate.
    """
    net = fit(good[::2], unlabelled[::2], 0.5, steps=500, decay=3e-2, seed=seed)
    g, u = np.sort(net.log_odds(good[1::2])), np.sort(net.log_odds(unlabelled[1::2]))
    at = np.quantile(g, np.linspace(0, 0.6, 61))
    pass_g, pass_u = 1 - np.searchsorted(g, at) / len(g), 1 - np.searchsorted(u, at) / len(u)
    error = 2 * np.sqrt(pass_g * (1 - pass_g) / len(g)) + 2 * np.sqrt(pass_u * (1 - pass_u) / len(u)) + 1 / len(u)
    best = np.argmin((pass_u + error) / pass_g)
    return float(np.clip(pass_u[best] / pass_g[best], 0.02, 0.98))


def held_out(id_col: str, folds: int = 5, fold: int = 0):
    """Whether an id belongs to the fold that no model learns from; NULL ids do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> Network | None:
    """Fit the classifier on at most ``sample`` good and ``sample`` unlabelled rows outside the held-out fold.

    Good documents are those whose every label in ``labels`` (``doc_id, quality``) is 1.  Both samples
    take the ids with the smallest hash, so they are the same on every run.  None if either is empty.
    """
    def drawn(ids: DataFrame, good: bool) -> DataFrame:
        return (ids.where(~held_out("doc_id") & F.col("doc_id").isNotNull()).distinct()
                .orderBy(F.xxhash64("doc_id", F.lit(good)), "doc_id").limit(sample).withColumn("good", F.lit(good)))

    trusted = labels.groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("q")).where("q = 1").select("doc_id")
    ids = drawn(trusted, True).unionByName(drawn(docs.select(F.col(id_col).alias("doc_id")), False))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "doc_id")
    rows = map_batches(texts.select("good", "text"), lambda b: {"good": b["good"], "x": [features(t) for t in b["text"]]},
                       "good boolean, x array<float>").toArrow()
    good = np.array(rows["good"].to_pylist(), bool)
    if not good.any() or good.all():
        return None
    x = rows["x"].combine_chunks()
    x = np.concatenate([c.flatten().to_numpy() for c in getattr(x, "chunks", [x])]).reshape(-1, N_FEATURES)
    x = x[np.lexsort((*x.T[:4], *x.T[-6:], good))]
    good = np.sort(good)
    return fit(x[good], x[~good], estimate_prior(x[good], x[~good]))


def scorer(model: Network | None):
    """A column function from text to the probability of good text; 0.5 where no model could be learnt."""
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.score(np.stack([features(t) for t in texts])).astype(np.float64))

    return F.pandas_udf(score, "double")


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 8000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row; NULL texts score as empty ones, repeated rows stay."""
    score = scorer(learn(docs, labels, sample))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 8000) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with unchanged columns."""
    name = free_name(docs, "quality_score")
    score = scorer(learn(docs, labels, sample))
    return docs.withColumn(name, score("text")).where(F.col(name) >= threshold).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the ``labels`` table."""
    return score_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
