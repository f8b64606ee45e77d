"""Study of the labelled setup table: profile, outliers, correlations and screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import datasets as ds
from tickwise.operators import stats
from tickwise.sources.labeled import LABEL, labeled_table as drop_ids, read_setups
from tickwise.tables import MEASURES, read_table


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The setups without id and empty trailing columns."""
    return drop_ids(read_setups(spark, data_dir)).select(LABEL, *MEASURES)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome and the mean of every measure, without errors and worst values."""
    return ds.select_features(labeled_table(spark, data_dir), [LABEL], [("gap_mean", "drawdown_mean")], drop="_(se|worst)$")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 39) -> DataFrame:
    """A few random setups for a first look."""
    return ds.sample_rows(labeled_table(spark, data_dir), n, seed)


def split_binary_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure classed as binary or continuous, with its distinct count."""
    return stats.split_binary_continuous(labeled_table(spark, data_dir), MEASURES)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per outcome."""
    return stats.class_counts(labeled_table(spark, data_dir), LABEL)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the labelled table."""
    return stats.profile_table(labeled_table(spark, data_dir), MEASURES, LABEL)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the setup table that repeat an earlier row."""
    return stats.duplicate_count(read_setups(spark, data_dir))


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, the 1.5-IQR fences and the values outside them."""
    return stats.iqr_outlier_counts(labeled_table(spark, data_dir), MEASURES)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure clipped to its 1.5-IQR fences."""
    return stats.iqr_clip(labeled_table(spark, data_dir), MEASURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures on pairwise-complete rows."""
    return stats.correlation_matrix(labeled_table(spark, data_dir), list(MEASURES))


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures kept after dropping those correlating 0.9 or more with an earlier one."""
    corr = stats.correlation_matrix(labeled_table(spark, data_dir), list(MEASURES))
    return stats.prune_correlated(corr, list(MEASURES), 0.9)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factors of the measures, the two largest marked for dropping."""
    return stats.vif(labeled_table(spark, data_dir), list(MEASURES), 2)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each measure per outcome in 20 equal bins."""
    return stats.class_histogram(labeled_table(spark, data_dir), MEASURES, LABEL, 20)


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of each measure per outcome."""
    return stats.class_box_stats(labeled_table(spark, data_dir), MEASURES, LABEL)


def class_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each setup id by divisibility, its one-hot vector and the class name read back from it."""
    ids = read_table(spark, data_dir, "setup_samples").select("sample_id").distinct()
    sid = F.col("sample_id")
    kind = F.when(sid % 15 == 0, 3).when(sid % 5 == 0, 2).when(sid % 3 == 0, 1).otherwise(0)
    vector = F.array(*(F.when(F.col("class") == k, 1).otherwise(0) for k in range(4)))
    names = F.array(sid.cast("string"), F.lit("fizz"), F.lit("buzz"), F.lit("fizzbuzz"))
    place = F.array_position("one_hot", 1).cast("int")
    return ids.withColumn("class", kind).withColumn("one_hot", vector).withColumn("name", F.element_at(names, place))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome codes in ascending text order."""
    return ds.encode_label(labeled_table(spark, data_dir).select(LABEL).distinct(), LABEL)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures z-scored with the population deviation."""
    t = labeled_table(spark, data_dir)
    return ds.standard_transform(t, ds.standard_fit(t, MEASURES), MEASURES).select(LABEL, *MEASURES)


def bit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each setup id's low ten bits, least significant first."""
    ids = read_setups(spark, data_dir).select("sample_id").distinct()
    return ds.bit_features(ids, "sample_id", 10)


def random_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 39) -> DataFrame:
    """Seeded 80/20 split of the distinct setups by hashed id."""
    ids = read_setups(spark, data_dir).select("sample_id", LABEL).dropDuplicates(["sample_id"])
    return ds.random_split(ids, "sample_id", test_fraction, seed)
