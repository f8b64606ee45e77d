"""Support-vector classifiers with curved borders, all settings trained side by side.

A kernel becomes a set of columns: a row's kernel values with a bounded number of training rows, the
landmarks, turned so that their products give the kernel back.  A border that is straight in these
columns is curved in the measures.  Borders are fitted by Newton's method on the squared hinge loss,
whose steps need only sums over rows.  One pass over the rows adds these up for every kernel, setting
and fold; rows never leave their tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.datasets import hash_fraction
from tickwise.operators.models import scaled_features, split_rows
from tickwise.session import cut_lineage

KERNELS: dict[str, Callable[[np.ndarray, np.ndarray, float], np.ndarray]] = {
    "poly": lambda a, b, gamma: (gamma * a @ b.T) ** 3,
    "rbf": lambda a, b, gamma: np.exp(-gamma * np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)),
    "sigmoid": lambda a, b, gamma: np.tanh(gamma * a @ b.T),
}
EVERY_ROW = -1
"""As the left-out fold: no row is left out."""


class Columns(NamedTuple):
    """A kernel's columns: its values with the landmarks times ``turn``, and a constant."""

    kernel: str
    gamma: float
    landmarks: np.ndarray
    turn: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([KERNELS[self.kernel](x, self.landmarks, self.gamma) @ self.turn, np.ones((len(x), 1))])


class Border(NamedTuple):
    """One classifier to fit: its columns' place in the list of columns, its cost of errors and the fold that it doesn't see."""

    columns: int
    c: float
    left_out: int


def kernel_columns(kernel: str, gamma: float, landmarks: np.ndarray) -> Columns:
    """Columns whose products are the kernel's values; a kernel's negative directions, which only sigmoid has, count by their size."""
    sizes, directions = np.linalg.eigh(KERNELS[kernel](landmarks, landmarks, gamma))
    used = np.abs(sizes) > 1e-10 * np.abs(sizes).max(initial=0)
    return Columns(kernel, gamma, landmarks, directions[:, used] / np.sqrt(np.abs(sizes[used])))


def fit_borders(points: DataFrame, columns: Sequence[Columns], borders: Sequence[Border], steps: int = 8) -> tuple[list[np.ndarray], np.ndarray]:
    """Coefficients of each border, and how many rows of its left-out fold the ones before the last step tell rightly.

    ``points`` have the array ``x``, ``side`` (1 or -1) and ``fold``.  A task sends one matrix per border, whatever its number of rows.
    """
    coefs = [np.zeros(columns[b.columns].turn.shape[1] + 1) for b in borders]
    correct = np.zeros(len(borders), int)
    for _ in range(steps):
        known = coefs  # the functions below carry this step's coefficients

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, right = [np.zeros((len(k), len(k) + 1)) for k in known], np.zeros(len(borders), int)
            for batch in batches:
                if batch.empty:
                    continue
                x, side, fold = np.stack(batch["x"]), batch["side"].to_numpy(float), batch["fold"].to_numpy()
                wide = {i: columns[i].of(x) for i in {b.columns for b in borders}}
                for i, border in enumerate(borders):
                    z = wide[border.columns]
                    margin = side * (z @ known[i])
                    right[i] += ((margin > 0) & (fold == border.left_out)).sum()
                    inside = (margin < 1) & (fold != border.left_out)
                    support = z[inside]
                    sums[i] += support.T @ np.column_stack([support, side[inside]])
            yield pd.DataFrame({"border": range(len(borders)), "sums": [s.tobytes() for s in sums], "correct": right})

        def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, right = 0.0, 0
            for part in parts:
                i = int(part["border"].iloc[0])
                total = total + sum(np.frombuffer(s).reshape(len(known[i]), -1) for s in part["sums"])
                right += int(part["correct"].sum())
            penalty = np.diag([1 / borders[i].c] * (len(total) - 1) + [1e-6])
            coef = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
            yield pd.DataFrame({"border": [i], "coef": [coef.tolist()], "correct": [right]})

        sums = points.mapInPandas(add_up, "border int, sums binary, correct bigint")
        found = sums.groupBy("border").applyInPandas(solve, "border int, coef array<double>, correct bigint")
        coefs = list(known)
        for row in found.collect():  # one row per border
            coefs[row.border], correct[row.border] = np.array(row.coef), row.correct
    return coefs, correct


def kernel_classify(rows: DataFrame, measures: Sequence[str], kernels: Sequence[str] = tuple(KERNELS), costs: Sequence[float] = (0.01, 0.5, 5.0, 20.0),
                    gammas: Sequence[float] = (0.001, 0.01, 0.1), folds: int = 5, landmarks: int = 128) -> DataFrame:
    """``kernel, sample_id, outcome, prediction, c, gamma, cv_accuracy``: one tuned classifier per kernel, applied to the held-out rows.

    Each kernel takes the cost and gamma with the best mean accuracy over the folds of the training rows; ties go
    to the smaller cost, then gamma.  All training rows are fitted; ``landmarks`` of them, chosen by a hash of
    their ids, span the kernels' columns.  Without training rows there are no predictions.
    """
    train, test = split_rows(rows)
    scale = Pipeline(stages=scaled_features(measures)).fit(train)
    place = lambda part: scale.transform(part).withColumn("x", vector_to_array("features"))
    points = cut_lineage(place(train).select(  # read by every step
        "sample_id", "x", (F.col("label") * 2 - 1).alias("side"), F.floor(hash_fraction("sample_id", 2) * folds).cast("int").alias("fold")))
    marks = np.array([r.x for r in points.orderBy(hash_fraction("sample_id", 3), "sample_id").limit(landmarks).collect()])
    sizes = {r.fold: r["count"] for r in points.groupBy("fold").count().collect()}

    columns = [kernel_columns(k, g, marks) for k, g in product(kernels, gammas)]
    settings = [(i, c) for i in range(len(columns)) for c in costs]
    _, correct = fit_borders(points, columns, [Border(i, c, fold) for i, c in settings for fold in sizes])
    accuracy = (correct.reshape(len(settings), -1) / np.array(list(sizes.values()))).mean(1)
    best = [min((-accuracy[s], c, columns[i].gamma, i) for s, (i, c) in enumerate(settings) if columns[i].kernel == kernel) for kernel in kernels]
    chosen = [columns[i] for *_, i in best]
    coefs, _ = fit_borders(points, chosen, [Border(n, c, EVERY_ROW) for n, (_, c, *_) in enumerate(best)])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                x = np.stack(batch["x"])
                for (share, c, gamma, _), cols, coef in zip(best, chosen, coefs):
                    yield pd.DataFrame({
                        "kernel": cols.kernel, "sample_id": batch["sample_id"], "outcome": batch["outcome"],
                        "prediction": np.where(cols.of(x) @ coef > 0, "W", "L"), "c": c, "gamma": gamma, "cv_accuracy": -share})

    return place(test).select("sample_id", "outcome", "x").mapInPandas(
        predict, "kernel string, sample_id bigint, outcome string, prediction string, c double, gamma double, cv_accuracy double")
