"""Slicing, splitting, padding, alignment, windows of features and scaling.

These prepare bar series for study and for models: positional slices,
held-out tails, future padding, key-based alignment, sliding feature windows,
and per-series scalers whose statistics are fitted on training rows only and
kept as a table so values can be returned to their units.
"""

from __future__ import annotations

import re
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.series import KEYS, ORDER, series_window
from tickwise.sources.bars import normalize_symbol


def filter_bars(df: DataFrame, tickers: Iterable[str] | None = None, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Rows of the given tickers with ``start <= ts < end``; ticker matching ignores case and padding.

    Filter after any window that needs warm-up rows, or the warm-up is lost.
    """
    cond = F.lit(True)
    if tickers is not None:
        wanted = sorted({str(t).strip().upper().lstrip("^") for t in tickers})
        cond = cond & normalize_symbol("ticker").isin(wanted)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("date"))
    return df.filter(cond)


def slice_series(df: DataFrame, last: int | None = None, start: int | None = None, end: int | None = None,
                 keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """The last ``last`` rows of each series, or positions ``[start, end)``.

    Negative positions count from the end, as in Python slicing.
    """
    if last is not None:
        w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
        return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last).drop("_rn")
    w = series_window(keys, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(w) - 1

    def bound(b):
        return F.lit(b) if b >= 0 else n + F.lit(b)

    cond = F.lit(True)
    if start is not None:
        cond = cond & (pos >= bound(start))
    if end is not None:
        cond = cond & (pos < bound(end))
    return df.withColumn("_keep", cond).filter("_keep").drop("_keep")


def select_features(df: DataFrame, columns: Sequence[str] = (), ranges: Sequence[tuple[str, str]] = (),
                    drop: str | None = None) -> DataFrame:
    """Listed columns and name ranges (both ends included), without names that match the pattern ``drop``.

    Columns keep the table's order.  A listed column or range end that the table lacks raises an error.
    """
    names = df.columns
    missing = [c for c in (*columns, *(end for pair in ranges for end in pair)) if c not in names]
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
    kept = set(columns)
    for first, last in ranges:
        kept.update(names[names.index(first):names.index(last) + 1])
    return df.select(*(c for c in names if c in kept and not (drop and re.search(drop, c))))


def sample_rows(df: DataFrame, n: int = 5, seed: int = 39) -> DataFrame:
    """``n`` rows drawn without replacement, all if there are fewer; repeats count as rows of their own.

    The draw depends on the seed and the rows alone, not on their order or partitions.  Each row
    has an exponential waiting time and the shortest win.  Copies of a row are counted, not
    listed: the j-th shortest of m times is the (j-1)-th plus one more time over m - j + 1.
    """
    row = F.to_json(F.struct(*df.columns))
    wait, waits = F.lit(0.0), []
    for j in range(n):
        uniform = (F.xxhash64(F.lit(seed), F.lit(j), row).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
        wait = wait + F.when(F.col("_copies") > j, -F.log(uniform) / (F.col("_copies") - j))
        waits.append(wait)
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_wait", F.explode(F.array_compact(F.array(*waits))))
            .orderBy("_wait").limit(n).select(*df.columns))


def pad_future_rows(df: DataFrame, n: int = 10, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Append n copies of each series' last row dated 1..n calendar days later, flagged ``padded``."""
    value_cols = [c for c in df.columns if c not in keys]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_last"))
    pads = (
        last.select(*keys, "_last.*")
        .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn(order, F.date_add(F.col(order), F.col("_k")))
        .drop("_k")
        .withColumn("padded", F.lit(True))
    )
    return df.withColumn("padded", F.lit(False)).unionByName(pads.select(*df.columns, "padded"))


def align_series(left: DataFrame, right: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("ticker", "ts")) -> DataFrame:
    """Attach ``columns`` of ``right`` to every row of ``left`` by key; NULL where absent."""
    return left.join(right.select(*keys, *columns), list(keys), "left")


def time_split(df: DataFrame, test_fraction: float = 0.2, test_rows: int | None = None,
               max_train: int | None = None, keys: Sequence[str] = KEYS, order: str = ORDER,
               name: str = "split") -> DataFrame:
    """Mark each series' last ``ceil(test_fraction * N)`` rows (or ``test_rows``) as test, the rest train.

    ``max_train`` keeps only that many train rows before the test rows.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(series_window(keys, order))
    n_test = F.lit(test_rows) if test_rows is not None else F.ceil(n * F.lit(test_fraction))
    out = df.withColumn(name, F.when(pos > n - n_test, "test").otherwise("train"))
    if max_train is not None:
        out = out.filter((F.col(name) == "test") | (pos > n - n_test - max_train))
    return out


def hash_fraction(col: str | Column, seed: int) -> Column:
    """A number in [0, 1) from the MD5 of a value and a seed: independent of partitioning and order."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.conv(F.substring(F.md5(F.concat_ws(":", c.cast("string"), F.lit(str(seed)))), 1, 8), 16, 10)
    return h.cast("double") / float(16 ** 8)


def random_split(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 39, name: str = "split") -> DataFrame:
    """Seeded train/test split by hashed id; the same id always lands in the same part."""
    return df.withColumn(name, F.when(hash_fraction(id_col, seed) < test_fraction, "test").otherwise("train"))


def sequence_windows(df: DataFrame, features: Sequence[str], target: str = "close", n_steps: int = 3,
                     lookup_step: int = 1, keys: Sequence[str] = KEYS, order: str = ORDER,
                     keep_unlabelled: bool = False) -> DataFrame:
    """``seq``: the last ``n_steps`` rows' feature arrays, oldest first; ``target``: the value ``lookup_step`` rows ahead.

    Only full windows are kept, and only labelled ones unless ``keep_unlabelled``.
    """
    w = series_window(keys, order)
    span = w.rowsBetween(1 - n_steps, 0)
    row = F.array(*[F.col(c).cast("double") for c in features])
    out = df.withColumns({
        "seq": F.collect_list(row).over(span),
        "target": F.lead(F.col(target).cast("double"), lookup_step).over(w),
    }).filter(F.size("seq") == n_steps)
    if not keep_unlabelled:
        out = out.filter(F.col("target").isNotNull())
    return out


def last_sequence(df: DataFrame, features: Sequence[str], n_steps: int = 3, keys: Sequence[str] = KEYS,
                  order: str = ORDER) -> DataFrame:
    """Each series' newest full window of ``n_steps`` feature rows (the forecast input)."""
    wins = sequence_windows(df, features, features[0], n_steps, 1, keys, order, keep_unlabelled=True)
    return wins.groupBy(*keys).agg(F.max_by(F.struct(order, "seq"), F.col(order)).alias("_l")).select(
        *keys, F.col(f"_l.{order}").alias(order), F.col("_l.seq").alias("seq"))


def minmax_fit(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS, train: Column | None = None) -> DataFrame:
    """Per-series minimum and maximum of each column over the training rows."""
    cond = train if train is not None else F.lit(True)
    aggs = []
    for c in columns:
        aggs += [F.min(F.when(cond, F.col(c))).alias(f"{c}__min"), F.max(F.when(cond, F.col(c))).alias(f"{c}__max")]
    return df.groupBy(*keys).agg(*aggs)


def minmax_transform(df: DataFrame, stats: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Scale to 0-1 with fitted statistics; a constant column gives 0."""
    j = df.join(stats, list(keys), "left")
    out = {}
    for c in columns:
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        out[c] = F.when(hi == lo, F.lit(0.0)).otherwise(F.try_divide(F.col(c) - lo, hi - lo))
    return j.withColumns(out).drop(*[f"{c}__{s}" for c in columns for s in ("min", "max")])


def minmax_inverse(df: DataFrame, stats: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Return min-max scaled values to their units: ``scaled * (max - min) + min``."""
    j = df.join(stats, list(keys), "left")
    out = {}
    for c in columns:
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        out[c] = F.when(hi == lo, lo).otherwise(F.col(c) * (hi - lo) + lo)
    return j.withColumns(out).drop(*[f"{c}__{s}" for c in columns for s in ("min", "max")])


def standard_fit(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Mean and population deviation of each column (per group when ``keys`` are given)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return df.groupBy(*keys).agg(*aggs)


def _attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join statistics by key; table-wide statistics are one row and are broadcast."""
    if keys:
        return df.join(stats, list(keys), "left")
    one = F.lit(0)
    return df.withColumn("_one", one).join(F.broadcast(stats.withColumn("_one", one)), "_one").drop("_one")


def standard_transform(df: DataFrame, stats: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Z-score with fitted statistics; a constant column gives 0 and NULL stays NULL."""
    j = _attach(df, stats, keys)
    out = {}
    for c in columns:
        m, s = F.col(f"{c}__mean"), F.col(f"{c}__std")
        out[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise(
            (F.col(c) - m) / s)
    return j.withColumns(out).drop(*[f"{c}__{s}" for c in columns for s in ("mean", "std")])


def standard_inverse(df: DataFrame, stats: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Return z-scores to their units."""
    j = _attach(df, stats, keys)
    out = {c: F.col(c) * F.col(f"{c}__std") + F.col(f"{c}__mean") for c in columns}
    return j.withColumns(out).drop(*[f"{c}__{s}" for c in columns for s in ("mean", "std")])


def bit_features(df: DataFrame, col: str, n_bits: int = 10, name: str = "bits") -> DataFrame:
    """The low ``n_bits`` bits of an integer column, least significant first."""
    return df.withColumn(name, F.transform(
        F.sequence(F.lit(0), F.lit(n_bits - 1)),
        lambda k: F.call_function("shiftright", F.col(col), k).bitwiseAND(F.lit(1)).cast("int")))


def encode_label(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Integer codes of a category column in ascending text order (case matters)."""
    codes = df.select(col).distinct().withColumn(name, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int"))
    return df.join(codes, col, "left")
