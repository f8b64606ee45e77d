"""The stored bar table through late extracts, stops and reordered batches; revised features; report ranges."""

import pytest
from pyspark.sql import functions as F

from tickwise.plans import landing
from tickwise.sources import bars, snapshots, store


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return bars.read_bar_lines(spark, odd_dir).cache()


def rows(df):
    return sorted(map(str, df.select(*bars.CLEAN_BAR_COLUMNS).collect()))


def test_later_extract_of_a_merged_day(spark, lines, tmp_path):
    path = f"{tmp_path}/store"
    first = lines.where("file_id % 2 = 0")
    assert rows(store.upsert_lines(spark, first, path)) == rows(bars.resolve_bars(first))
    assert rows(store.upsert_lines(spark, lines, path)) == rows(bars.resolve_bars(lines))
    parts = store.stored_parts(spark, path)
    assert rows(store.upsert_lines(spark, lines, path)) == rows(bars.resolve_bars(lines))
    assert store.stored_parts(spark, path) == parts


def test_stop_at_any_point_loses_nothing(spark, lines, tmp_path, monkeypatch):
    path = f"{tmp_path}/store"
    first = lines.where("file_id % 3 = 0")
    store.upsert_lines(spark, first, path)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for name in ("commit_part", "_fold"):
        with monkeypatch.context() as m:
            m.setattr(store, "MAX_PARTS", 1)
            m.setattr(store, name, stop)
            with pytest.raises(RuntimeError):
                store.upsert_lines(spark, lines, path)
        want = first if name == "commit_part" else lines
        assert rows(store.read_store(spark, path)) == rows(bars.resolve_bars(want))
    assert rows(store.upsert_lines(spark, lines, path)) == rows(bars.resolve_bars(lines))


def test_batches_in_reverse_order_and_folded(spark, lines, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    for k in (3, 2, 1, 0, 2):
        store.merge_bar_batch(spark, lines.where(F.pmod(F.xxhash64("landed_at"), F.lit(4)) == k), f"{tmp_path}/store")
    assert rows(store.read_store(spark, f"{tmp_path}/store")) == rows(bars.resolve_bars(lines))
    assert len(store.stored_parts(spark, f"{tmp_path}/store")) <= 3


def test_upsert_replaces_changed_rows_and_keeps_others(spark, tmp_path):
    table = f"{tmp_path}/t"
    make = lambda *r: spark.createDataFrame(r, "k int, v int")
    store.upsert_rows(spark, make((1, 1), (2, 2)), table, ["k"])
    assert sorted(map(tuple, store.upsert_rows(spark, make((2, 5), (3, 3)), table, ["k"]).collect())) == [(1, 1), (2, 5), (3, 3)]


def test_updates_write_only_changed_keys(spark, tmp_path, monkeypatch):
    table, have = f"{tmp_path}/t", {}
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    updates = [{1: (1, 1), 2: (2,), None: (0,)}, {2: (2,), 1: (1, 1)}, {1: (1,), 2: (2,), 3: (None,)}, {None: (4,)}, {3: (7,)}, {3: (None, 7)}]
    written = []
    for update in updates:
        have |= update
        rows = spark.createDataFrame([(k, v) for k, vs in update.items() for v in vs], "k int, v int")
        before = store.stored_parts(spark, table)
        got = store.upsert_rows(spark, rows, table, ["k"])
        assert sorted(map(tuple, got.collect()), key=str) == sorted(((k, v) for k, vs in have.items() for v in vs), key=str)
        new = [p for p in store.stored_parts(spark, table) if p not in before]
        written.append(spark.read.parquet(*new).count() if new else 0)
    assert written[:4] == [4, 0, 2, 1] and len(store.stored_parts(spark, table)) <= 3


def test_report_returns_this_runs_rows_after_the_range_grew(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/bar_lines.parquet")
    for step, part in enumerate((raw.where("ts < '2015-01-01'"), raw)):
        part.write.mode("overwrite").parquet(f"{tmp_path}/bar_lines.parquet")
        got = landing.append_report(spark, str(tmp_path))
        assert got.count() == got.select("ticker", "kind").distinct().count() > 0, step
        flags = landing.feature_table_append(spark, str(tmp_path)).collect()
        assert len(flags) == bars.bars(spark, str(tmp_path)).count()


def test_snapshot_header(spark, lines, tmp_path):
    snapshots.write_snapshots(bars.resolve_bars(lines), f"{tmp_path}/csv")
    heads = {f.read_text().split("\n")[0] for f in (tmp_path / "csv").rglob("*.csv")}
    assert heads == {",open,high,low,close,adjclose,volume,ticker"}
    assert snapshots.read_snapshots(spark, f"{tmp_path}/csv").where("ts is null").isEmpty()
