"""Language of a text, by sparse multinomial logistic regression on character n-grams.

Texts become hashed counts of their 1- to 3-character sequences, weighted by inverse document
frequency and scaled to unit length.  Follow-the-regularised-leader with an elastic-net penalty
keeps most weights at zero, and a temperature fitted on rows set aside turns the largest
probability into an honest confidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import map_batches, map_stream, read
from tickwise.llm.quality import held_out

DIMS = 1 << 14
UNKNOWN = "und"
_CHUNK = 1 << 20
_FOLD = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)
    return h ^ (h >> np.uint32(13))


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of all 1-, 2- and 3-character sequences of the lower-cased text, hashed to ``DIMS`` cells.

    ASCII characters that aren't letters count as spaces.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total = np.zeros(DIMS, np.int64)
    for i in range(0, len(codes), _CHUNK):
        part = codes[i:i + _CHUNK + 2]
        part = np.where(part < 128, _FOLD[part & np.uint32(127)], part) * np.uint32(0x9E3779B1)
        two = _mixed(part[:-1]) + part[1:]
        three = _mixed(two[:-1]) + part[2:]
        cells = np.concatenate((part[:_CHUNK], two[:_CHUNK], three[:_CHUNK]))
        total += np.bincount(_mixed(cells) & np.uint32(DIMS - 1), minlength=DIMS)
    return total


@dataclass
class Model:
    """Learnt languages, document-frequency weights and logistic weights."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        x = ngram_counts(text) * self.idf
        p = _softmax((x @ self.weights / np.sqrt(x @ x) + self.bias) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5,
        l1: float = 0.02, l2: float = 0.02, seed: int = 0) -> Model:
    """Learn from ``(language, cells, counts)`` rows; every fifth one is set aside for the temperature."""
    languages = sorted({r[0] for r in rows})
    data = []
    for lang, cells, counts in rows:
        x = counts * idf[cells]
        data.append((languages.index(lang), np.append(cells, DIMS), np.append(x / max(np.sqrt(x @ x), 1e-9), 1.0)))
    order = np.random.default_rng(seed).permutation(len(data))
    aside, used = [data[i] for i in order[::5]], [data[i] for k, i in enumerate(order) if k % 5]
    z, n = np.zeros((DIMS + 1, len(languages))), np.zeros((DIMS + 1, len(languages)))

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for label, cells, x in used or aside:
            w = weights(cells)
            slope = _softmax(x @ w)
            slope[label] -= 1
            g = np.outer(x, slope)
            z[cells] += g - (np.sqrt(n[cells] + g * g) - np.sqrt(n[cells])) / alpha * w
            n[cells] += g * g
    w = weights(slice(None))
    odds, truth = np.array([x @ w[cells] for _, cells, x in aside]), np.array([a[0] for a in aside])
    grid = np.exp(np.linspace(np.log(0.05), np.log(10), 60))
    loss = [-np.log(_softmax(odds / t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in grid]
    return Model(languages, idf, w[:-1], w[-1], float(grid[int(np.argmin(loss))]))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``text`` each cell occurs, over all rows, and the number of rows."""
    def count(batches):
        seen = np.zeros(DIMS + 1, np.int64)
        for b in batches:
            for t in b["text"]:
                seen[:-1] += ngram_counts(t) > 0
            seen[-1] += len(b["text"])
        cells = np.flatnonzero(seen)
        yield {"cell": cells, "n": seen[cells]}

    found = np.zeros(DIMS + 1)
    for cell, n in map_stream(texts.select("text"), count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        found[cell] = n
    return found[:-1], int(found[-1])


def learn(docs: DataFrame, per_language: int = 1000) -> Model:
    """Fit on about ``per_language`` rows of each language, drawn by the hash of their ids.

    ``docs`` needs ``doc_id, text, lang``.  Document frequencies cover every row with a language.
    """
    labelled = docs.where("lang is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    seen, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + seen)) + 1
    if not sizes:
        return Model([], idf, np.zeros((DIMS, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(v) for lang, c in sizes.items() for v in (lang, min(1.0, per_language / c))))
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def sparse(b):
        counts = [ngram_counts(t) for t in b["text"]]
        cells = [np.flatnonzero(c) for c in counts]
        return {"lang": b["lang"], "cells": cells, "counts": [c[i] for c, i in zip(counts, cells)]}

    rows = map_batches(labelled.where(drawn).select("lang", "text"), sparse, "lang string, cells array<int>, counts array<int>")
    columns = rows.toArrow().to_pydict()
    samples = sorted(zip(columns["lang"], map(tuple, columns["cells"]), map(tuple, columns["counts"])))
    return fit([(lang, np.array(c, int), np.array(k, float)) for lang, c, k in samples if c], idf)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` per row; NULL texts and texts without a letter are ``und`` with score 0."""
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = F.pandas_udf(predicted, "lang string, score double")
    return docs.select("doc_id", found("text").alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    aside = held_out("doc_id", folds=4, fold=2)
    found = identify(docs, learn(docs.where(~aside)))
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score")
