"""Profiles, outlier fences, correlations and feature screening of tables.

Per-column statistics are computed in one wide aggregation (Spark's partial
and final aggregation), then turned into one row per column with ``stack``.
Per-class statistics first unpivot the measures to (column, value) rows so a
single grouped aggregation covers every column.  Pairwise statistics add up
matrices of the column count, never pairs of rows.

Quartiles are exact (linear interpolation between order statistics, as
pandas and DuckDB do) and computed by ``quantiles`` without holding a group's
values in one task: distinct values are counted, range-partitioned by
(group, value) so a large group spans many tasks, and the order statistics
are found from per-partition counts.  ``exact=False`` switches to
``percentile_approx`` in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def quantiles(long: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
              exact: bool = True, name: str = "_q") -> DataFrame:
    """Per group, the ``probs`` quantiles of ``value`` (NULLs ignored) as one array column ``name``.

    Exact quantiles interpolate linearly between the order statistics at
    floor and ceil of (n - 1) * p.  The distinct (group, value) counts are
    range-partitioned on (group, value); each partition's count per group
    gives the rank where that partition starts, a running count inside the
    partition gives each value's ranks, and only the values at the wanted
    ranks are kept.  No task holds more than one range partition, however
    large a group is.  The ranged counts are checkpointed (an eager job).
    """
    groups = list(groups)
    rows = long.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    if not exact:
        arr = F.array(*[F.lit(float(p)) for p in probs])
        return rows.groupBy(*groups).agg(F.percentile_approx("_v", arr, 100000).alias(name))
    spark = long.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Range bounds come from a sample, so the partition ids are only stable
    # within one evaluation: materialise them once for both uses below.
    ranged = cut_lineage(counted.repartitionByRange(n_parts, *groups, "_v").withColumn("_pid", F.spark_partition_id()))
    blocks = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_bc"))
    by_group = Window.partitionBy(*groups)
    blocks = blocks.select(
        "_pid", *groups,
        (F.sum("_bc").over(by_group.orderBy("_pid")) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(by_group).alias("_n"))
    inside = Window.partitionBy("_pid", *groups).orderBy("_v")
    ranks = (ranged.join(blocks, ["_pid", *groups])
             .withColumn("_end", F.col("_before") + F.sum("_c").over(inside))
             .withColumn("_start", F.col("_end") - F.col("_c")))
    h = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    targets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"),
                                 (F.floor(x) if side == 0 else F.ceil(x)).cast("long").alias("rank"),
                                 (x - F.floor(x)).alias("frac"))
                        for i, x in enumerate(h) for side in (0, 1)])
    hit = F.filter(targets, lambda t: (t["rank"] >= F.col("_start")) & (t["rank"] < F.col("_end")))
    picked = ranks.select(*groups, "_v", F.explode(hit).alias("_t"))
    per_prob = picked.groupBy(*groups, "_t.i").agg(
        F.max(F.when(F.col("_t.side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_t.side") == 1, F.col("_v"))).alias("_hi"),
        F.max("_t.frac").alias("_f"))
    q = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f")
    return per_prob.groupBy(*groups).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", q.alias("q")))), lambda t: t["q"]).alias(name))


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), name: str = "column_name",
            value: str = "value") -> DataFrame:
    """One row per (input row, column) with the column's name and value as double."""
    return df.unpivot(list(keep), list(columns), name, value).withColumn(value, F.col(value).cast("double"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row (NULLs compare equal): rows minus distinct rows."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicates")))


def split_binary_continuous(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: binary if every non-null value is 0 or 1 (an all-null column counts), and its distinct count."""
    aggs = []
    for c in columns:
        aggs += [F.coalesce(F.bool_and(F.col(c).isin(0, 1)), F.lit(True)).alias(f"{c}__b"),
                 F.count_distinct(F.col(c)).alias(f"{c}__d")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__b").alias("is_binary"),
                 F.col(f"{c}__d").cast("bigint").alias("n_distinct")) for c in columns]))
    return wide.select(rows.alias("r")).select("r.*")


def profile_table(df: DataFrame, measures: Sequence[str], label: str | None = None, exact: bool = True) -> DataFrame:
    """Per column: type, count, nulls, mean, sample deviation, min, quartiles, max.

    For the label column instead: distinct values, the most frequent value
    (ties to the smaller) and its frequency; its numeric fields are NULL.
    """
    aggs = []
    for c in measures:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.count_if(x.isNull()).alias(f"{c}__nulls"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    dtypes = dict(df.dtypes)
    rows = [F.struct(
        F.lit(c).alias("column_name"), F.lit(dtypes[c]).alias("dtype"), F.col(f"{c}__n").cast("bigint").alias("n"),
        F.col(f"{c}__nulls").cast("bigint").alias("nulls"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").cast("double").alias("min"), F.col(f"{c}__max").cast("double").alias("max"),
        F.lit(None).cast("bigint").alias("n_distinct"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("top_freq")) for c in measures]
    q = quantiles(unpivot(df.select(*measures), measures), ["column_name"], "value", QUARTILES, exact)
    out = (wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
           .join(q, "column_name", "left")
           .select("column_name", "dtype", "n", "nulls", "mean", "std", "min", F.col("_q")[0].alias("q1"),
                   F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max", "n_distinct", "top", "top_freq"))
    if label is None:
        return out
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_f"))
    top = counts.filter(F.col(label).isNotNull()).agg(
        F.min_by(F.struct(F.col(label).cast("string").alias("v"), F.col("_f").alias("f")),
                 F.struct(-F.col("_f"), F.col(label))).alias("t"),
        F.count(F.lit(1)).alias("nd"))
    base = df.agg(F.count(label).alias("n"), F.count_if(F.col(label).isNull()).alias("nulls"))
    lab = base.withColumn("_k", F.lit(0)).join(top.withColumn("_k", F.lit(0)), "_k", "left").drop("_k")
    lab = lab.select(
        F.lit(label).alias("column_name"), F.lit(dtypes[label]).alias("dtype"), F.col("n").cast("bigint").alias("n"),
        F.col("nulls").cast("bigint").alias("nulls"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q1", "median", "q3", "max")],
        F.col("nd").cast("bigint").alias("n_distinct"), F.col("t.v").alias("top"), F.col("t.f").cast("bigint").alias("top_freq"))
    return lab.unionByName(out)


def iqr_fences(df: DataFrame, measures: Sequence[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """Per column: q1, q3 and the fences q1 - k * IQR and q3 + k * IQR (one small row per column)."""
    names = df.sparkSession.createDataFrame([(c,) for c in measures], "column_name string")
    q = quantiles(unpivot(df.select(*measures), measures), ["column_name"], "value", (0.25, 0.75), exact)
    return (names.join(q, "column_name", "left")
            .select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
            .withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1")))
            .withColumn("upper", F.col("q3") + k * (F.col("q3") - F.col("q1"))))


def iqr_outlier_counts(df: DataFrame, measures: Sequence[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """Per column: fences and the number of non-null values strictly outside them."""
    fences = iqr_fences(df, measures, k, exact)
    long = unpivot(df.select(*measures), measures).filter(F.col("value").isNotNull())
    counts = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outliers"))
    return fences.join(counts, "column_name", "left").select(
        "column_name", "lower", "upper", F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))


def iqr_clip(df: DataFrame, measures: Sequence[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """Every measure clipped into its fences; NULL stays NULL and other columns are untouched."""
    fences = iqr_fences(df, measures, k, exact)
    wide = fences.groupBy().pivot("column_name", list(measures)).agg(
        F.first("lower").alias("lo"), F.first("upper").alias("hi"))
    j = df.withColumn("_k", F.lit(0)).join(F.broadcast(wide.withColumn("_k", F.lit(0))), "_k")
    out = {}
    for c in measures:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        x = F.col(c)
        out[c] = F.when(x.isNull(), x).when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return j.withColumns(out).select(*df.columns)


def pair_sums(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row of ``sums`` per key: for every ordered pair of columns, over the rows that have both, how many
    there are, the first column's sum and sum of squares, and the sum of products, each column less its mean.

    Tasks add up masked matrix products and merge in two steps, so no step makes more rows than it reads.
    """
    k, keys = len(columns), list(keys)
    means = [m or 0.0 for m in df.agg(*[F.avg(c) for c in columns]).first()]
    fields = [df.schema[key] for key in keys]
    schema = T.StructType([*fields, T.StructField("part", T.IntegerType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])

    def add(batches):
        totals = {}
        for batch in batches:
            values = batch[list(columns)].to_numpy(float) - means
            groups = batch.groupby(keys, dropna=False).indices if keys else {(): np.arange(len(batch))}
            for key, rows in groups.items():
                known = ~np.isnan(values[rows])
                v, known = np.where(known, values[rows], 0.0), known.astype(float)
                sums = np.stack([known.T @ known, v.T @ known, (v * v).T @ known, v.T @ v]).ravel()
                key = key if isinstance(key, tuple) else (key,)
                totals[key] = totals.get(key, 0) + sums
        part = TaskContext.get().partitionId() % 64
        yield pd.DataFrame([(*key, part, sums) for key, sums in totals.items()], columns=schema.names)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.head(1).assign(part=0, sums=[np.sum(parts["sums"].tolist(), axis=0)])

    sums = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(add, schema)
    return sums.groupBy(*keys, "part").applyInPandas(merge, schema).groupBy(*keys).applyInPandas(merge, schema).drop("part")


def correlation_matrix(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), min_rows: int = 2) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows (per key group if given).

    NULL where fewer than ``min_rows`` rows have both values or either is
    constant on them.  NaN counts as missing.
    """
    k, keys = len(columns), list(keys)
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.lit(i * k + j).alias("ab"), F.lit(j * k + i).alias("ba"))
                                for i, a in enumerate(columns) for j, b in enumerate(columns)])).alias("p")
    at = lambda kind, pair: F.get("sums", F.col(f"p.{pair}") + kind * k * k)
    n = F.when(at(0, "ab") >= min_rows, at(0, "ab"))
    # what is left of a constant column's squares is rounding
    spread = [F.when(squares - total * total / n > 1e-12 * squares, squares - total * total / n)
              for total, squares in ((at(1, pair), at(2, pair)) for pair in ("ab", "ba"))]
    corr = (at(3, "ab") - at(1, "ab") * at(1, "ba") / n) / F.sqrt(spread[0] * spread[1])
    found = pair_sums(df, columns, keys).select(*keys, "sums", pairs).select(*keys, "p.col_a", "p.col_b", corr.alias("corr"))
    if keys:
        return found
    # an empty table still has its pairs, with NULL
    grid = df.sparkSession.createDataFrame([(a, b) for a in columns for b in columns], "col_a string, col_b string")
    return F.broadcast(grid).join(found, ["col_a", "col_b"], "left")


def prune_correlated(corr: DataFrame, columns: Sequence[str], threshold: float = 0.9, keys: Sequence[str] = ()) -> DataFrame:
    """Keep flag per column: dropped if any earlier column, dropped or not, has signed corr >= threshold."""
    spark = corr.sparkSession
    pos = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")
    pa = pos.withColumnRenamed("column_name", "col_a").withColumnRenamed("position", "pa")
    pb = pos.withColumnRenamed("column_name", "col_b").withColumnRenamed("position", "pb")
    hits = (corr.join(F.broadcast(pa), "col_a").join(F.broadcast(pb), "col_b")
            .filter((F.col("pa") < F.col("pb")) & (F.col("corr") >= threshold))
            .select(*keys, F.col("col_b").alias("column_name")).distinct().withColumn("_drop", F.lit(True)))
    if keys:
        base = corr.select(*keys, F.col("col_a").alias("column_name")).distinct().join(F.broadcast(pos), "column_name")
    else:
        base = pos
    return (base.join(hits, [*keys, "column_name"], "left")
            .select(*keys, "column_name", "position", F.col("_drop").isNull().alias("keep")))


def target_correlation(df: DataFrame, flags: Sequence[str], target: str = "close", threshold: float = 0.1,
                       keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Flags whose correlation with ``target`` is >= threshold (up) or <= -threshold (down), per group."""
    aggs = []
    for f in flags:
        both = F.col(f).isNotNull() & F.col(target).isNotNull()
        x, y = F.when(both, F.col(f).cast("double")), F.when(both, F.col(target).cast("double"))
        aggs.append(F.when((F.count_if(both) >= 2) & (F.stddev_samp(x) * F.stddev_samp(y) > 0),
                           F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))).alias(f))
    wide = df.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).alias("corr")) for f in flags])).alias("r")).select(*keys, "r.*")
    direction = F.when(F.col("corr") >= threshold, "up").when(F.col("corr") <= -threshold, "down")
    return long.withColumn("direction", direction).filter(F.col("direction").isNotNull())


def gram_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """X'X over rows with every column present, summed by Spark; returns the small k-by-k matrix."""
    complete = df.na.drop("any", subset=list(columns))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"g_{i}_{j}")
            for i, a in enumerate(columns) for j, b in enumerate(columns) if j >= i]
    row = complete.agg(*aggs).first()
    k = len(columns)
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = np.nan if v is None else v
    return g


def vif(df: DataFrame, columns: Sequence[str], n_drop: int = 2) -> DataFrame:
    """Variance inflation factors without centring or a constant: ``G_jj * inv(G)_jj`` with G = X'X.

    ``drop`` marks the ``n_drop`` largest, ties to the earlier column.  All NULL
    if G is singular.  Only the k-by-k Gram matrix reaches the driver.
    """
    g = gram_matrix(df, columns)
    values: list[float | None]
    try:
        if np.isnan(g).any() or np.linalg.matrix_rank(g) < len(columns):
            raise np.linalg.LinAlgError
        inv = np.linalg.inv(g)
        values = [float(g[j, j] * inv[j, j]) for j in range(len(columns))]
    except np.linalg.LinAlgError:
        values = [None] * len(columns)
    order = sorted([j for j, v in enumerate(values) if v is not None], key=lambda j: (-values[j], j))
    top = set(order[:n_drop])
    rows = [(c, values[j], j in top) for j, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, vif double, drop boolean")


def class_histogram(df: DataFrame, measures: Sequence[str], label: str, bins: int = 20) -> DataFrame:
    """Counts per (column, class, bin) over ``bins`` equal bins from the column's min to max.

    The maximum falls in the last bin; a constant column puts everything in bin 1.
    """
    long = unpivot(df.select(label, *measures), measures, keep=[label]).filter(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins).cast("int") + 1))
    counted = (long.join(F.broadcast(rng), "column_name").withColumn("bin", b.cast("int"))
               .groupBy("column_name", label, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("n")))
    return counted.select("column_name", label, "bin",
                          (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                          (F.col("_lo") + F.col("bin") * width).alias("hi"), "n")


def class_box_stats(df: DataFrame, measures: Sequence[str], label: str, k: float = 1.5, exact: bool = True) -> DataFrame:
    """Quartiles, whiskers (most extreme values within the fences) and outside counts per column and class."""
    long = unpivot(df.select(label, *measures), measures, keep=[label]).filter(F.col("value").isNotNull())
    q = quantiles(long, ["column_name", label], "value", QUARTILES, exact).select(
        "column_name", label, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    lo = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    return (long.join(q, ["column_name", label])
            .groupBy("column_name", label, "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("value"))).alias("whisker_lo"),
                 F.max(F.when(inside, F.col("value"))).alias("whisker_hi"),
                 F.count_if(~inside).alias("n_out")))
