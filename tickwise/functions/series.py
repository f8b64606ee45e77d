"""Column expressions over ordered series.

A series is the rows of one key (by default ``ticker``) in ``ts`` order.  An
n-row frame is a row and the n-1 rows before it; a value computed over an
incomplete frame is NULL.  All windows share one partitioning and ordering, so
Spark plans a single shuffle and sort for any number of derived columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

KEYS = ("ticker",)
ORDER = "ts"


def series_window(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    """``Window.partitionBy(keys).orderBy(order)``: the one spec every operator uses."""
    return Window.partitionBy(*keys).orderBy(order)


def frame(w: WindowSpec, n: int) -> WindowSpec:
    """The n-row trailing frame of ``w``."""
    return w.rowsBetween(1 - n, 0)


def position(w: WindowSpec) -> Column:
    """Zero-based row position within the series."""
    return F.row_number().over(w) - 1


def full(w: WindowSpec, n: int) -> Column:
    """True where the n-row frame is complete."""
    return F.row_number().over(w) >= n


def roll(agg, col: str | Column, n: int, w: WindowSpec) -> Column:
    """``agg(col)`` over the n-row frame, NULL until the frame is complete."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(full(w, n), agg(c).over(frame(w, n)))


def pct_change_expr(col: str | Column, w: WindowSpec, periods: int = 1) -> Column:
    """``(x / x[periods back] - 1) * 100``; NULL without a previous value or from a zero base."""
    c = F.col(col) if isinstance(col, str) else col
    prev = F.lag(c, periods).over(w)
    return (F.try_divide(c, F.when(prev != 0, prev)) - 1) * 100


def is_up_expr(col: str | Column, w: WindowSpec) -> Column:
    """1 where the percent change from the previous row is positive, else 0 (never NULL).

    A zero previous value counts as a rise when the value is positive.
    """
    c = F.col(col) if isinstance(col, str) else col
    prev = F.lag(c, 1).over(w)
    up = ((prev > 0) & (c > prev)) | ((prev == 0) & (c > 0))
    return F.when(up, 1).otherwise(0)


def is_up_diff_expr(col: str | Column, w: WindowSpec) -> Column:
    """1 where the value minus the previous value is positive, else 0 (never NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > F.lag(c, 1).over(w), 1).otherwise(0)


def mean_rose_expr(col: str | Column, n: int, w: WindowSpec) -> Column:
    """1 where the n-row mean of ``col`` is larger than on the previous row, else 0 (never NULL).

    Two consecutive full n-row frames differ by one row entering and one
    leaving, so the mean rose exactly when the entering value exceeds the one
    n rows back.  Comparing those two values is exact, where comparing two
    floating-point means can flip on a tie depending on summation order.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when((F.row_number().over(w) > n) & (c > F.lag(c, n).over(w)), 1).otherwise(0)


def signed_return(from_col: str | Column, to_col: str | Column, side: str = "long") -> Column:
    """Percent return of a move for a holder on ``side``, measured from the smaller price.

    A favourable move is ``(larger / smaller - 1) * 100``; an adverse one is the
    negative of the same ratio, so 100 to 80 held long is -25.  NULL if either
    price is 0 or NULL.
    """
    a = F.col(from_col) if isinstance(from_col, str) else from_col
    b = F.col(to_col) if isinstance(to_col, str) else to_col
    valid = (a != 0) & (b != 0)
    up = (F.try_divide(b, a) - 1) * 100
    down = (F.try_divide(a, b) - 1) * 100
    if side == "long":
        expr = F.when(b >= a, up).otherwise(-down)
    elif side == "short":
        expr = F.when(b <= a, down).otherwise(-up)
    else:
        raise ValueError(f"side must be long or short, not {side!r}")
    return F.when(valid, expr)


def flag(cond: Column) -> Column:
    """A 0/1 integer flag that is 0 where the condition is false or NULL."""
    return F.when(cond, 1).otherwise(0)


def nullable_flag(cond: Column) -> Column:
    """A 0/1 integer flag that stays NULL where the condition is NULL."""
    return cond.cast("int")
