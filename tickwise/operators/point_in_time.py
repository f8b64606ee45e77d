"""What was known of a company at each bar: dated facts joined to bars without looking ahead.

Bars and facts of a company are put in one order of time and read by window functions, so one shuffle
serves every kind of fact and no bar is paired with facts that it doesn't need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_facts(bars: DataFrame, events: DataFrame, fetches: DataFrame, counts: Sequence[str], latest: Sequence[str], days: int = 90,
                key: str = "ticker", cut: str = "cut", at: str = "at", version: str = "fetch_id") -> DataFrame:
    """``bars`` with the sums of ``counts`` over the events of the ``days`` before each bar's ``cut``, and the last of each ``latest``.

    ``events`` have ``key, at`` and the counts; ``fetches`` have ``key, at, version`` and a struct per name in
    ``latest``, NULL in fetches of another kind.  A fact counts from the moment after its own time.  Of equal
    times the larger ``version`` is later.  Without events a sum is 0, without a fetch a struct is NULL.
    """
    own = bars.withColumns({"_at": F.col(cut), "_is_bar": F.lit(True)})
    dated = events.groupBy(key, F.col(at).alias("_at")).agg(*[F.sum(c).alias(c) for c in counts])
    given = fetches.withColumnsRenamed({at: "_at", version: "_version"})
    rows = own.unionByName(dated, allowMissingColumns=True).unionByName(given, allowMissingColumns=True)
    recent = f"PARTITION BY `{key}` ORDER BY _at RANGE BETWEEN INTERVAL '{days} 00:00:00' DAY TO SECOND PRECEDING AND INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING"
    # bars come before facts of the same moment, as a missing version sorts first
    past = f"PARTITION BY `{key}` ORDER BY _at, _version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    found = {c: F.expr(f"coalesce(sum(`{c}`) OVER ({recent}), 0L)") for c in counts}
    found |= {c: F.expr(f"last_value(`{c}`) IGNORE NULLS OVER ({past})") for c in latest}
    return rows.withColumns(found).filter("_is_bar").select(*bars.columns, *counts, *latest)
