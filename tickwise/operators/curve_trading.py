"""Trading on a seasonal curve that is refitted at every bar to the closes known by then.

The sums behind a least-squares fit only grow from bar to bar, so each bar adds one row to them and
solves a small system.  A series' bars, bounded by the calendar, are followed in order by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import KEYS, ORDER

SOLVED_AT_ONCE = 1000
YEAR = 365.25


def curve_terms(days: np.ndarray, start: float, harmonics: int) -> np.ndarray:
    """One column per weekday from Monday to Friday, a line, and yearly sines and cosines, for days since 1970."""
    weekday = (days[:, None] + 3) % 7 == np.arange(5)
    turns = 2 * np.pi * days[:, None] / YEAR * np.arange(1, harmonics + 1)
    return np.hstack([weekday, (days[:, None] - start) / YEAR, np.sin(turns), np.cos(turns)])


def expected_changes(days: np.ndarray, values: np.ndarray, warmup: int = 500, harmonics: int = 10) -> np.ndarray:
    """Percent change of the fitted curve from each day to the next weekday; NaN before ``warmup`` rows and where no unique fit exists."""
    out = np.full(len(days), np.nan)
    if len(days) < warmup:
        return out
    terms = curve_terms(days, days[0], harmonics)
    weekday = (days + 3) % 7
    following = curve_terms(days + np.where(weekday >= 4, 7 - weekday, 1), days[0], harmonics)
    squares, products, unique = np.zeros((terms.shape[1],) * 2), np.zeros(terms.shape[1]), False
    for i in range(0, len(days), SOLVED_AT_ONCE):
        x = terms[i:i + SOLVED_AT_ONCE]
        gram = squares + np.cumsum(x[:, :, None] * x[:, None, :], axis=0)
        right = products + np.cumsum(x * values[i:i + len(x), None], axis=0)
        squares, products = gram[-1], right[-1]
        first = max(warmup - 1 - i, 0)
        while not unique and first < len(x):  # more rows never make a unique fit ambiguous
            size = np.sqrt(np.diag(gram[first]))
            unique = size.all() and np.linalg.eigvalsh(gram[first] / np.outer(size, size))[0] > 1e-10
            first += not unique
        if first < len(x):
            fit = np.linalg.solve(gram[first:], right[first:, :, None])[..., 0]
            here, ahead = ((t[i + first:i + len(x)] * fit).sum(1) for t in (terms, following))
            out[i + first:i + len(x)] = np.where(here > 0, (ahead / np.where(here > 0, here, 1) - 1) * 100, np.nan)
    return out


def curve_backtest(df: DataFrame, price: str = "close", warmup: int = 500, harmonics: int = 10, move: float = 1.5, start: float = 100_000.0,
                   keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Keys, order, ``expected, position, value, buy_hold``: hold a series after an expected rise of over ``move`` percent, leave it after such a fall.

    ``value`` follows ``start`` through the positions and ``buy_hold`` through holding throughout.  Prices must
    be above 0.  Later rows never change earlier ones.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order).reset_index(drop=True)
        days = (pd.to_datetime(part[order]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(float)
        price_of = part[price].to_numpy(float)
        expected = expected_changes(days, price_of, warmup, harmonics)
        position = pd.Series(np.select([expected > move, expected < -move], [1.0, 0.0], np.nan)).ffill().fillna(0).to_numpy()
        growth = np.ones(len(part))
        growth[1:] += position[:-1] * (price_of[1:] / price_of[:-1] - 1)
        return part[[*keys, order]].assign(expected=expected, position=position.astype("int32"), value=start * growth.cumprod(),
                                           buy_hold=start * price_of / price_of[0])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in (*keys, order))
    found = df.select(*keys, order, price).groupBy(*keys).applyInPandas(run, f"{schema}, expected double, position int, value double, buy_hold double")
    return found.withColumn("expected", F.when(~F.isnan("expected"), F.col("expected")))
