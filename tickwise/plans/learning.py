"""Model jobs: setup classifiers and their evaluation, feature selection, saved models,
walk-forward bar classifiers, sequence and seasonal forecasts."""

from __future__ import annotations

import re
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import datasets as ds
from tickwise.operators import curve_trading, estimators
from tickwise.operators import features as feats
from tickwise.operators import forecast as fc
from tickwise.operators import indicators as ind
from tickwise.operators import kernels, learners
from tickwise.operators import models as ml
from tickwise.operators import regression_tree as tree
from tickwise.operators import stats
from tickwise.operators import trades as tr
from tickwise.operators import walk_forward as wf
from tickwise.plans import prep
from tickwise.session import at_once, cut_lineage, table_path
from tickwise.sources.bars import bars
from tickwise.sources.labeled import complete_setups, read_setups
from tickwise.tables import MEASURES

CLASSIFIERS = ("logistic_classifier", "svm_classifier", "gbt_classifier", "decision_tree", "random_forest",
               "ridge_classifier", "knn_classifier", "mlp_classifier")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_setups(read_setups(spark, data_dir))


def _classify(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ml.classify(_rows(spark, data_dir), MEASURES, name)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised logistic regression of outcome, scored on the held-out setups."""
    return _classify(spark, data_dir, "logistic_classifier")


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised linear hinge-loss classifier (C = 1), scored on the held-out setups."""
    return _classify(spark, data_dir, "svm_classifier")


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees of depth at most 5."""
    return _classify(spark, data_dir, "gbt_classifier")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree; probability is the W share of the leaf."""
    return _classify(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees with square-root feature sampling."""
    return _classify(spark, data_dir, "random_forest")


def ridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of a ridge regression on +1/-1 labels."""
    return _classify(spark, data_dir, "ridge_classifier")


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bagged nearest-neighbour vote on standardised measures."""
    return _classify(spark, data_dir, "knn_classifier")


def neighbour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the 2 to 14 most similar setups tell a setup's outcome, by distance and weighting."""
    return ml.neighbour_grid(_rows(spark, data_dir), MEASURES)


def kernel_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-vector classifiers with polynomial, radial and sigmoid kernels, tuned by cross-validation, on the held-out setups."""
    return kernels.kernel_classify(_rows(spark, data_dir), MEASURES)


def regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and thresholds that best split the setups by their share of successes, as a tree of depth two."""
    return tree.regression_tree(_rows(spark, data_dir), MEASURES, "label", 2)


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network with sigmoid hidden layers."""
    return _classify(spark, data_dir, "mlp_classifier")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out setups by actual and predicted outcome for the logistic model."""
    return ml.confusion_matrix(logistic_classifier(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support of the logistic model."""
    return ml.classification_report(logistic_classifier(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight classifiers ranked by held-out accuracy."""
    return ml.model_leaderboard(at_once(spark, {n: partial(_classify, spark, data_dir, n) for n in CLASSIFIERS}))


def _study(spark: SparkSession, data_dir: str) -> tuple[list[str], DataFrame]:
    """The measures left out and the held-out predictions of each tuned model, on clipped setups."""
    clipped = stats.iqr_clip(read_setups(spark, data_dir), MEASURES)
    found = stats.vif(clipped, list(MEASURES), 2).filter("drop").collect()
    dropped = [m for m in MEASURES if m in {r.column_name for r in found}]
    rows = cut_lineage(complete_setups(clipped))  # read by every fit
    return dropped, estimators.tune(rows, [m for m in MEASURES if m not in dropped], estimators.study_models())


def setup_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six tuned classifiers ranked on held-out setups, after clipping outliers and dropping the two most collinear measures."""
    dropped, scored = _study(spark, data_dir)
    found = scored.groupBy("model", "cv_accuracy").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("prediction") == F.col("outcome")).cast("double")).alias("accuracy"))
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), "model"))  # one row per model
    return found.select("model", F.array(*map(F.lit, dropped)).cast("array<string>").alias("dropped"), "n_test", "cv_accuracy", "accuracy", rank.alias("rank"))


def setup_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen setting of each model of ``setup_study``, its confusion counts and its precision, recall and F-score per class."""
    _, scored = _study(spark, data_dir)
    each = scored.withColumn("class", F.explode(F.array(F.lit("W"), F.lit("L"))))
    actual, predicted = F.col("outcome") == F.col("class"), F.col("prediction") == F.col("class")
    counts = each.groupBy("model", "setting", "class").agg(
        F.count_if(actual & predicted).alias("hits"), F.count_if(actual & ~predicted).alias("missed"), F.count_if(~actual & predicted).alias("false_alarms"))
    hits = F.col("hits")
    return counts.withColumns({
        "precision": F.try_divide(hits, hits + F.col("false_alarms")), "recall": F.try_divide(hits, hits + F.col("missed")),
        "f1": F.try_divide(2 * hits, 2 * hits + F.col("missed") + F.col("false_alarms"))})


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of logistic regression over a grid, best refitted."""
    return ml.grid_search_cv(_rows(spark, data_dir), MEASURES)


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures removed by largest p-value from a no-intercept least-squares fit until all are <= 0.05."""
    return ml.backward_elimination(_rows(spark, data_dir).cache(), MEASURES)


def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures ranked by repeated removal of the weakest logistic coefficient, keeping three."""
    return ml.recursive_elimination(_rows(spark, data_dir).cache(), MEASURES, 3)


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-3 expansion of the 24 measures per setup."""
    return ml.polynomial_features(_rows(spark, data_dir), MEASURES, 3)


def model_name(kind: str, **params) -> str:
    """A file-safe model name built from its kind and parameters, e.g. ``logistic_maxiter200_reg0p0``."""
    parts = [kind] + [f"{k}{v}" for k, v in sorted(params.items())]
    return re.sub(r"[^A-Za-z0-9_]", "p", "_".join(str(p) for p in parts)).lower()


def model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic pipeline, save it under a parameter-built name, load it back and score
    the held-out setups with both; returns the reloaded model's rows and whether they agree."""
    rows = _rows(spark, data_dir)
    train, test = ml.split_rows(rows)
    model = ml.fit_classifier(train, MEASURES, "logistic_classifier")
    est = model.stages[-1]
    name = model_name("logistic", maxiter=est.getMaxIter(), reg=est.getRegParam())
    path = f"{table_path(spark, 'models', data_dir)}/{name}"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = ml._predictions(model.transform(test), True).select("sample_id", F.col("probability").alias("_p0"))
    b = ml._predictions(loaded.transform(test), True)
    return b.join(a, "sample_id").select(
        F.lit(name).alias("model_name"), "sample_id", "outcome", "prediction", "probability",
        (F.abs(F.col("probability") - F.col("_p0")) < 1e-12).alias("same_as_fitted"))


# ------------------------------------------------------------ bar models


def _wide_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = feats.features_wide(bars(spark, data_dir))
    return ind.shift_label(wide, "isUp_close", -1)


def walk_forward_models(spark: SparkSession, data_dir: str, history: int = 200) -> DataFrame:
    """Per bar, three classifiers trained on the previous 200 bars of the 36 wide flags
    predict the next bar's move; the support vectors have no probability."""
    label = "predict_isUp_close"
    models = {"logistic": learners.logistic, "svm": learners.support_vectors, "tree": learners.tree}
    scored = wf.predict_each_row(_wide_labelled(spark, data_dir), feats.WIDE_FLAGS, label, models, history, at_once=16)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in models])).alias("s")
    return scored.select("ticker", "ts", label, each).select(
        "ticker", "ts", "s.model", (F.col("s.score") > 0.5).cast("int").alias("prediction"),
        F.when(F.col("s.model") != "svm", F.col("s.score")).alias("probability"), F.col(label).alias("actual"))


def ensemble_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per walk-forward model and among the bars where logistic and SVM agree."""
    return fc.ensemble_agreement(walk_forward_models(spark, data_dir))


def model_signal_backtest(spark: SparkSession, data_dir: str, history: int = 200) -> DataFrame:
    """Trades on bars where two classifiers of a coming 5% rise agree, each with the outcome of a 3% bracket over five bars.

    Both learn from the 200 bars whose labels are known by then, so later bars never change a signal.
    """
    label = "5pctChange_high_5periods_forward"
    rows = wf.price_range_ahead(ind.forward_move_labels(bars(spark, data_dir)), 5)
    models = {"svm": learners.support_vectors, "gbt": learners.boosted_trees}
    scored = wf.predict_each_row(feats.features_wide(rows, drop_warmup=False), feats.WIDE_FLAGS, label, models, history, gap=4,
                                 keep=("close", "high_ahead", "low_ahead"))
    both = scored.withColumns({m: (F.col(m) > 0.5).cast("int") for m in models})
    trades = wf.bracket_trades(both, (F.col("svm") == 1) & (F.col("gbt") == 1), (F.col("svm") == 0) & (F.col("gbt") == 0), 3)
    return trades.select("ticker", "ts", F.col(label).alias("label"), "svm", "gbt", "direction", "best", "worst", "trade_pl")


def model_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker totals of the trades of ``model_signal_backtest`` whose outcome is known."""
    trades = model_signal_backtest(spark, data_dir).filter("trade_pl is not null")
    return tr.outcome_summary(trades).select("ticker", "profit", "best_sum", "worst_sum", "good", "bad", "total")


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    wins = ds.sequence_windows(prep._sequence_rows(spark, data_dir), prep.SEQ_COLUMNS, "close", 3, 1)
    wins = ds.time_split(wins, 0.2, name="wsplit")
    return fc.forecast_frame(wins)


def _sequence_scored(spark: SparkSession, data_dir: str):
    wins = _windows(spark, data_dir).cache()
    model = fc.fit_sequence_model(wins.filter(F.col("wsplit") == "train"))
    held = fc.apply_sequence_model(model, wins.filter(F.col("wsplit") == "test"))
    return model, held


def sequence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's next close forecast from its last three-bar window; NULL where the window can't be used."""
    model, _ = _sequence_scored(spark, data_dir)
    last = fc.forecast_frame(prep.last_sequence(spark, data_dir), keep_all=True)
    return fc.apply_sequence_model(model, last).select("ticker", "ts", "last_close", "forecast")


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out windows where forecast and actual move the same way from the last close."""
    _, held = _sequence_scored(spark, data_dir)
    same = F.signum(F.col("forecast") - F.col("last_close")) == F.signum(F.col("target") - F.col("last_close"))
    return held.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), F.avg(same.cast("double")).alias("accuracy"))


def regression_metrics(spark: SparkSession, data_dir: str, delta: float = 1.0) -> DataFrame:
    """Mean absolute error in price units, Huber loss and R squared on held-out windows, per ticker,
    beside the error of forecasting no change."""
    _, held = _sequence_scored(spark, data_dir)
    e = F.col("forecast") - F.col("target")
    huber = F.when(F.abs(e) <= delta, 0.5 * e * e).otherwise(delta * (F.abs(e) - 0.5 * delta))
    mean_t = F.avg("target").over(Window.partitionBy("ticker"))
    scored = held.withColumn("_dev", (F.col("target") - mean_t) ** 2)
    return scored.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(huber).alias("huber"),
        (1 - F.try_divide(F.sum(e * e), F.sum("_dev"))).alias("r2"),
        F.avg(F.abs(F.col("last_close") - F.col("target"))).alias("mae_no_change"))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly and yearly fit of close per ticker: next weekday's value and expected return."""
    return fc.seasonal_forecast(bars(spark, data_dir), "close")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar the change to the next session that a curve through the closes so far expects, and the result of trading on it."""
    return curve_trading.curve_backtest(bars(spark, data_dir).filter("close > 0"))
