"""Model jobs checked against plain NumPy over rows the test builds, and by their laws."""

import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import models as ml
from tickwise.operators.datasets import hash_fraction
from tickwise.plans import learning

MEASURES = ("m1", "m2", "m3")
KS = (2, 5, 8)


def _rows(spark, n=120, seed=3):
    """Random measures with a label that leans on m1; one id repeats as an exact copy."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(MEASURES)))
    y = (x[:, 0] + 0.5 * rng.normal(size=n) > 0).astype(int)
    data = [(int(i), "W" if y[i] else "L", int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(data, ["sample_id", "outcome", "label", *MEASURES])


def _brute_force(spark, rows, seed=7):
    """The bagged vote with every test row compared with every weighted training row."""
    pdf = rows.withColumns({
        "test": hash_fraction("sample_id", ml.SPLIT_SEED) < 0.2,
        "w": F.array(*[ml.poisson_weight(hash_fraction("sample_id", seed * 1000 + b)) for b in range(len(KS))]),
    }).toPandas()
    tr, te = pdf[~pdf["test"]], pdf[pdf["test"]]
    xt = tr[list(MEASURES)].to_numpy(float)
    mu, sd = xt.mean(axis=0), xt.std(axis=0, ddof=1)
    xt = (xt - mu) / sd
    xq = (te[list(MEASURES)].to_numpy(float) - mu) / sd
    w = np.array(tr["w"].tolist())
    yt = tr["label"].to_numpy(float)
    out = {}
    for i, sid in enumerate(te["sample_id"]):
        d = ((xt - xq[i]) ** 2).sum(axis=1)
        votes = []
        for b, k in enumerate(KS):
            order = [j for j in np.lexsort((tr["sample_id"].to_numpy(), d)) if w[j, b] > 0]
            copies = [yt[j] for j in order for _ in range(w[j, b])][:k]
            votes.append(sum(copies) / len(copies))
        out[int(sid)] = float(np.mean(votes))
    return out


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_knn_equals_brute_force(spark, block_rows):
    rows = _rows(spark)
    want = _brute_force(spark, rows)
    got = ml.knn_classify(rows, MEASURES, ks=KS, block_rows=block_rows).toPandas()
    assert sorted(got["sample_id"]) == sorted(want)
    for r in got.itertuples():
        assert r.probability == pytest.approx(want[r.sample_id], abs=1e-9)
        assert r.prediction == ("W" if r.probability > 0.5 else "L")


def test_poisson_weights_have_unit_mean(spark):
    df = spark.range(20_000).select(ml.poisson_weight(hash_fraction("id", 5)).alias("w")).toPandas()
    assert df["w"].min() == 0
    assert df["w"].mean() == pytest.approx(1.0, abs=0.03)
    assert (df["w"] == 0).mean() == pytest.approx(np.exp(-1.0), abs=0.02)


def test_knn_classifier_laws(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = learning.knn_classifier(spark, d).toPandas()
    assert got["sample_id"].is_unique
    assert ((got["prediction"] == "W") == (got["probability"] > 0.5)).all()
    rows = learning._rows(spark, d)
    train, _ = ml.split_rows(rows)
    share = train.groupBy("label").count().toPandas()["count"]
    majority = share.max() / share.sum()
    assert (got["prediction"] == got["outcome"]).mean() >= majority - 0.02


def test_neighbour_grid_equals_a_plain_vote(spark):
    rows = _rows(spark, 40).unionByName(_rows(spark, 12).withColumn("sample_id", F.col("sample_id") + 100)).withColumn("m3", F.lit(2.5))
    got = {(r.metric, r.weights, r.k): (r.n, r.correct) for r in ml.neighbour_grid(rows, MEASURES, block_rows=15).collect()}
    pdf = rows.toPandas().sort_values("sample_id")
    x, y = pdf[["m1", "m2"]].to_numpy(), pdf["label"].to_numpy()
    x = (x - x.mean(0)) / x.std(0)
    assert len(got) == 52
    for metric in ("euclidean", "manhattan"):
        for k in range(2, 15):
            right = {"uniform": 0, "distance": 0}
            for i in range(len(x)):
                gap = np.abs(x - x[i])
                dist = np.round(gap.sum(1) if metric == "manhattan" else np.sqrt((gap ** 2).sum(1)), 9)
                near = [j for j in np.argsort(dist, kind="stable") if j != i][:k]
                right["uniform"] += (2 * y[near].sum() > k) == y[i]
                zero = [j for j in near if dist[j] == 0]
                weight = {j: 1.0 for j in zero} or {j: 1 / dist[j] for j in near}
                right["distance"] += (sum(w for j, w in weight.items() if y[j]) > sum(w for j, w in weight.items() if not y[j])) == y[i]
            for weights, correct in right.items():
                assert got[metric, weights, k] == (len(x), correct)


def test_leaderboard_fits_its_models_side_by_side(spark, monkeypatch):
    everyone = threading.Barrier(len(learning.CLASSIFIERS))

    def fit(spark, data_dir, name):
        everyone.wait(30)  # breaks unless all models are being fitted
        return spark.createDataFrame([("W", "W" if name == "svm_classifier" else "L")], "outcome string, prediction string")

    monkeypatch.setattr(learning, "_classify", fit)
    got = [tuple(r) for r in learning.model_leaderboard(spark, "").collect()]
    assert got[0] == ("svm_classifier", 1.0, 1) and sorted(r[0] for r in got) == sorted(learning.CLASSIFIERS)
