"""The single-window exploration of rules on made-up bars."""

import datetime as dt
import random

from tickwise.plans import mining
from tickwise.tables import BAR_LINES


def test_recipe_flags_are_computed_once_and_stored(spark, tmp_path):
    rng, rows = random.Random(4), []
    for ticker in ("AAA", "BBB"):  # prices made up for the test
        for i in range(160):
            low, close = rng.uniform(90, 95), rng.uniform(95, 100)
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(i), close - 1, close + 1, low, close, close, 1e3, ticker, "f", dt.datetime(2021, 1, 1), 1))
    spark.createDataFrame(rows, BAR_LINES).write.parquet(f"{tmp_path}/bar_lines.parquet")
    got = mining.single_window_exploration(spark, str(tmp_path))
    assert got.inputFiles() and all("/recipe_flags/" in f for f in got.inputFiles())
    found = got.collect()
    assert {r.ticker for r in found} == {"AAA", "BBB"}
    assert all(len(r.predicted_trade_dates) == r.total_comb for r in found)
