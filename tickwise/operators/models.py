"""Model training and evaluation on Spark ML.

Classifiers share one preparation: distinct setups with every measure
present, a hashed 80/20 split by id (the same rows for every model), features
assembled into a vector and z-scored with training statistics.  Fitted
pipelines are ``PipelineModel`` objects, so they save and load with Spark ML.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.datasets import hash_fraction, standard_fit, standard_transform
from tickwise.operators.neighbours import METRICS, NeighbourIndex

SPLIT_SEED = 39
PREDICTION_SCHEMA = "sample_id bigint, outcome string, prediction string, probability double"


def split_rows(df: DataFrame, id_col: str = "sample_id", test_fraction: float = 0.2, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Train and test rows by hashed id, independent of partitioning."""
    test = hash_fraction(id_col, seed) < test_fraction
    return df.filter(~test), df.filter(test)


def scaled_features(measures: Sequence[str]) -> list:
    """Stages that assemble the measures and z-score them with training statistics."""
    return [VectorAssembler(inputCols=list(measures), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)]


def classifier(name: str, n_train: int, n_features: int, seed: int = 0):
    """The estimator behind each classifier name."""
    if name == "logistic_classifier":
        return LogisticRegression(maxIter=100, regParam=0.0)
    if name == "svm_classifier":
        return LinearSVC(maxIter=100, regParam=1.0 / max(n_train, 1))
    if name == "gbt_classifier":
        return GBTClassifier(maxDepth=5, maxIter=50, stepSize=0.1, seed=seed)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, seed=seed)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", seed=seed)
    if name == "mlp_classifier":
        return MultilayerPerceptronClassifier(layers=[n_features, 16, 8, 2], maxIter=300, seed=seed)
    raise ValueError(f"unknown classifier {name!r}")


def _predictions(scored: DataFrame, with_probability: bool) -> DataFrame:
    prob = vector_to_array("probability")[1] if with_probability else F.lit(None).cast("double")
    return scored.select("sample_id", "outcome",
                         F.when(F.col("prediction") == 1.0, "W").otherwise("L").alias("prediction"),
                         prob.alias("probability"))


def fit_classifier(train: DataFrame, measures: Sequence[str], name: str, seed: int = 0) -> PipelineModel:
    """Fit the scaled pipeline of one classifier on rows with a 0/1 ``label``."""
    est = classifier(name, train.count(), len(measures), seed)
    return Pipeline(stages=[*scaled_features(measures), est]).fit(train)


def classify(rows: DataFrame, measures: Sequence[str], name: str, seed: int = 0) -> DataFrame:
    """Fit on the training part and score the test part: sample_id, outcome, prediction, probability."""
    if name == "ridge_classifier":
        return ridge_classify(rows, measures)
    if name == "knn_classifier":
        return knn_classify(rows, measures)
    train, test = split_rows(rows)
    model = fit_classifier(train.cache(), measures, name, seed)
    with_prob = name not in ("svm_classifier",)
    return _predictions(model.transform(test), with_prob)


def ridge_classify(rows: DataFrame, measures: Sequence[str], alpha: float = 1.0) -> DataFrame:
    """Sign of a ridge regression on +1/-1 labels; no probability."""
    train, test = split_rows(rows)
    n = train.count()
    lr = LinearRegression(featuresCol="features", labelCol="pm", regParam=alpha / max(n, 1), elasticNetParam=0.0,
                          standardization=False)
    pipe = Pipeline(stages=[*scaled_features(measures), lr])
    model = pipe.fit(train.withColumn("pm", F.col("label") * 2 - 1))
    scored = model.transform(test).withColumn("prediction", (F.col("prediction") > 0).cast("double"))
    return _predictions(scored, False)


def poisson_weight(u: Column, terms: int = 16) -> Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1) by its inverse distribution function.

    The cumulative probabilities P(X <= m) = exp(-1) * sum(1 / j!, j <= m)
    are built for m below ``terms``; the draw is the number of them below ``u``.
    """
    cdf, acc, fact = [], 0.0, 1.0
    for m in range(terms):
        fact = fact * m if m else 1.0
        acc += math.exp(-1.0) / fact
        cdf.append(acc)
    w = F.lit(0)
    for c in cdf:
        w = w + F.when(u >= F.lit(c), 1).otherwise(0)
    return w


def knn_classify(rows: DataFrame, measures: Sequence[str], ks: Sequence[int] = (2, 5, 8, 11, 14),
                 seed: int = 7, block_rows: int = 10_000) -> DataFrame:
    """Bagged k-nearest-neighbour vote; probability is the W share of all votes.

    Each bag resamples the training rows with replacement: a row enters bag
    ``b`` as many times as a Poisson(1) draw seeded by its id and ``b`` (the
    distributed form of a bootstrap), and each bag votes with its own k.

    The search is exact: ``NeighbourIndex`` compares a test row only with blocks
    of training rows that may hold a near one.
    """
    train, test = split_rows(rows)
    model = Pipeline(stages=scaled_features(measures)).fit(train)
    copies = F.array(*[poisson_weight(hash_fraction("sample_id", seed * 1000 + b)).cast("long") for b in range(len(ks))])
    points = lambda part, *columns: model.transform(part).select(F.col("sample_id").alias("id"), vector_to_array("features").alias("x"), *columns)
    found = NeighbourIndex(points(train, copies.alias("copies")), block_rows=block_rows).search(points(test), ks)
    labels = train.select(F.col("sample_id").alias("neighbour"), "label")
    votes = found.join(labels, "neighbour").groupBy("id", "bag").agg((F.sum(F.col("copies") * F.col("label")) / F.sum("copies")).alias("vote"))
    prob = votes.groupBy(F.col("id").alias("sample_id")).agg((F.sum("vote") / F.lit(len(ks))).alias("probability"))
    return (test.select("sample_id", "outcome").join(prob, "sample_id")
            .select("sample_id", "outcome", F.when(F.col("probability") > 0.5, "W").otherwise("L").alias("prediction"),
                    "probability"))


def neighbour_grid(rows: DataFrame, measures: Sequence[str], ks: Sequence[int] = range(2, 15), block_rows: int = 10_000) -> DataFrame:
    """How often a setup's nearest others vote for its own outcome, by ``metric``, ``weights`` and ``k``.

    A vote counts 1 (uniform) or 1 / distance; neighbours at distance 0 then outvote all others.  Ties give L.
    """
    most = max(ks)
    scaled = standard_transform(rows.select("sample_id", *measures), standard_fit(rows, measures), measures)
    points = scaled.select(F.col("sample_id").alias("id"), F.array(*[F.coalesce(F.col(m), F.lit(0.0)) for m in measures]).alias("x"), F.array(F.lit(1).cast("long")).alias("copies"))
    labels = rows.select(F.col("sample_id").alias("neighbour"), F.col("label").alias("vote"))
    own, parts = rows.select(F.col("sample_id").alias("id"), "label"), []
    for metric in METRICS:
        found = NeighbourIndex(points, metric, block_rows).search(points, [most + 1]).filter("id != neighbour").join(labels, "neighbour")
        near = Window.partitionBy("id").orderBy("dist", "neighbour")
        won, at_zero = F.col("vote") == 1, F.col("dist") == 0
        total = lambda value: F.sum(value).over(near)
        weight = F.when(at_zero, 0.0).otherwise(1 / F.when(~at_zero, F.col("dist")))
        sums = found.select(
            "id", F.row_number().over(near).alias("k"), F.lead("dist").over(near).isNull().alias("last"),
            (2 * total(won.cast("int")) > total(F.lit(1))).alias("uniform"),
            F.when(total(at_zero.cast("int")) > 0, 2 * total((won & at_zero).cast("int")) > total(at_zero.cast("int")))
            .otherwise(total(F.when(won, weight).otherwise(0.0)) > total(F.when(won, 0.0).otherwise(weight))).alias("distance"))
        # a setup with fewer others than k asks all of them
        serves = F.filter(F.array(*map(F.lit, ks)), lambda k: (k == F.col("k")) | (F.col("last") & (k > F.col("k"))))
        each = sums.filter(F.col("k") <= most).withColumn("k", F.explode(serves)).join(own, "id")
        parts += [each.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(weights) == (F.col("label") == 1)).alias("correct"))
                  .select(F.lit(metric).alias("metric"), F.lit(weights).alias("weights"), "k", "n", "correct") for weights in ("uniform", "distance")]
    return reduce(DataFrame.unionAll, parts).withColumn("accuracy", F.col("correct") / F.col("n"))


def confusion_matrix(pred: DataFrame, classes: Sequence[str] = ("W", "L")) -> DataFrame:
    """Counts by actual and predicted class, zero counts included."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    counts = pred.groupBy(F.col("outcome").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    return F.broadcast(grid).join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def classification_report(pred: DataFrame, classes: Sequence[str] = ("W", "L")) -> DataFrame:
    """Precision, recall, F1, support per class and the overall accuracy."""
    a, p = F.col("outcome"), F.col("prediction")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("correct")]
    for c in classes:
        aggs += [F.count_if((a == c) & (p == c)).alias(f"tp_{c}"), F.count_if(p == c).alias(f"pp_{c}"),
                 F.count_if(a == c).alias(f"ap_{c}")]
    s = pred.agg(*aggs)
    rows = []
    for c in classes:
        prec = F.try_divide(F.col(f"tp_{c}"), F.when(F.col(f"pp_{c}") > 0, F.col(f"pp_{c}")).cast("double"))
        rec = F.try_divide(F.col(f"tp_{c}"), F.when(F.col(f"ap_{c}") > 0, F.col(f"ap_{c}")).cast("double"))
        rows.append(F.struct(F.lit(c).alias("class"), prec.alias("precision"), rec.alias("recall"),
                             F.col(f"ap_{c}").cast("bigint").alias("support")))
    out = s.select(F.explode(F.array(*rows)).alias("r"),
                   F.try_divide(F.col("correct"), F.col("n").cast("double")).alias("accuracy")).select("r.*", "accuracy")
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"),
                      F.when(F.col("precision") + F.col("recall") > 0, F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select("class", "precision", "recall", "f1", "support", "accuracy")


def accuracy(pred: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the outcome."""
    return pred.agg(F.avg((F.col("prediction") == F.col("outcome")).cast("double")).alias("accuracy"))


def model_leaderboard(scores: dict[str, DataFrame]) -> DataFrame:
    """Models ranked by test accuracy rounded to two decimals; ties by name."""
    parts = [accuracy(df).select(F.lit(name).alias("model"), "accuracy") for name, df in scores.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("accuracy", F.round("accuracy", 2))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("accuracy").desc(), "model")))


def grid_search_cv(rows: DataFrame, measures: Sequence[str], reg_params=(0.0, 0.01, 0.1, 1.0),
                   elastic=(0.0,), folds: int = 5, seed: int = 1) -> DataFrame:
    """Five-fold cross-validated accuracy of a scaled logistic regression over a parameter grid.

    Folds come from a hash of the id, so they do not depend on partitioning.
    Up to four settings are fitted at once, each fit a distributed job.  The
    best setting is refitted on all training rows and scored on the test rows.
    """
    train, test = split_rows(rows)
    lr = LogisticRegression(maxIter=50)
    pipe = Pipeline(stages=[*scaled_features(measures), lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.elasticNetParam, list(elastic)).build()
    ev = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label")
    fold = (F.floor(hash_fraction("sample_id", seed + 1) * folds)).cast("int")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, foldCol="fold", seed=seed,
                        parallelism=min(len(grid), 4))
    model = cv.fit(train.withColumn("fold", fold).cache())
    best = int(np.argmax(model.avgMetrics))
    test_acc = ev.evaluate(model.bestModel.transform(test))
    rows_out = [(float(g[lr.regParam]), float(g[lr.elasticNetParam]), float(m), i == best, test_acc if i == best else None)
                for i, (g, m) in enumerate(zip(grid, model.avgMetrics))]
    return rows.sparkSession.createDataFrame(
        rows_out, "reg_param double, elastic_net double, cv_accuracy double, is_best boolean, test_accuracy double")


def backward_elimination(rows: DataFrame, measures: Sequence[str], label: str = "label", level: float = 0.05) -> DataFrame:
    """Refit least squares without intercept, removing the largest p-value while it exceeds ``level``.

    One row per measure: kept, the step at which it was removed and its last p-value.
    """
    cols = list(measures)
    removed: dict[str, tuple[int, float]] = {}
    last_p: dict[str, float] = {}
    step = 0
    while cols:
        data = VectorAssembler(inputCols=cols, outputCol="x").transform(rows)
        glr = GeneralizedLinearRegression(family="gaussian", link="identity", fitIntercept=False,
                                          featuresCol="x", labelCol=label, maxIter=1)
        pv = list(glr.fit(data).summary.pValues)
        last_p = dict(zip(cols, pv))
        worst = int(np.nanargmax(pv))
        if not pv[worst] > level:
            break
        step += 1
        removed[cols[worst]] = (step, pv[worst])
        cols.pop(worst)
    out = [(c, c not in removed, removed.get(c, (None, None))[0],
            float(removed[c][1]) if c in removed else float(last_p.get(c, float("nan"))))
           for c in measures]
    return rows.sparkSession.createDataFrame(out, "column_name string, kept boolean, removed_step int, p_value double")


def recursive_elimination(rows: DataFrame, measures: Sequence[str], keep: int = 3) -> DataFrame:
    """Rank measures by repeatedly dropping the one with the smallest absolute logistic coefficient.

    The measures are scaled once; each round fits on a slice of the scaled
    vector.  The last ``keep`` rank 1; earlier drops rank higher the earlier
    they left.
    """
    from pyspark.ml.feature import VectorSlicer
    scaled = Pipeline(stages=scaled_features(measures)).fit(rows).transform(rows).select("features", "label").cache()
    cols = list(range(len(measures)))
    dropped: list[int] = []
    while len(cols) > keep:
        sliced = VectorSlicer(inputCol="features", outputCol="sub", indices=cols).transform(scaled)
        model = LogisticRegression(featuresCol="sub", maxIter=100).fit(sliced)
        coef = np.abs(model.coefficients.toArray())
        dropped.append(cols.pop(int(np.argmin(coef))))
    ranking = {c: 1 for c in cols}
    for i, c in enumerate(reversed(dropped)):
        ranking[c] = i + 2
    scaled.unpersist()
    out = [(m, ranking[i], ranking[i] == 1) for i, m in enumerate(measures)]
    return rows.sparkSession.createDataFrame(out, "column_name string, ranking int, selected boolean")


def polynomial_features(rows: DataFrame, measures: Sequence[str], degree: int = 3) -> DataFrame:
    """Degree-``degree`` expansion of the measures (all products of up to three), as an array."""
    va = VectorAssembler(inputCols=list(measures), outputCol="raw")
    pe = PolynomialExpansion(degree=degree, inputCol="raw", outputCol="poly")
    out = pe.transform(va.transform(rows))
    return out.select("sample_id", "outcome", vector_to_array("poly").alias("features")).withColumn(
        "n_terms", F.size("features"))
