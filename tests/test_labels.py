"""Forward labels and one-hot classes against plain loops."""

from tickwise.plans import series, study
from tickwise.sources import bars


def test_forward_move_labels(spark, odd_dir):
    history = {}
    for r in sorted(bars.bars(spark, odd_dir).collect(), key=lambda r: (r.ticker, r.ts)):
        history.setdefault(r.ticker, []).append(r)
    want = set()
    for ticker, rows in history.items():
        for i, r in enumerate(rows):
            frame, up, down = rows[i:i + 6], None, None
            if len(frame) == 6 and r.close:
                up = int((max(x.high for x in frame) / r.close - 1) * 100 >= 5)
                down = int((1 - min(x.low for x in frame) / r.close) * 100 >= 5)
            want.add((ticker, r.ts, up, down))
    got = [tuple(r) for r in series.forward_move_labels(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_class_one_hot(spark, odd_dir):
    rows = study.class_one_hot(spark, odd_dir).collect()
    assert len(rows) == len({r.sample_id for r in rows}) > 0
    for r in rows:
        i = r.sample_id
        k = next(k for k, d in ((3, 15), (2, 5), (1, 3), (0, 1)) if i % d == 0)
        assert (r["class"], r.one_hot, r.name) == (k, [int(j == k) for j in range(4)], [str(i), "fizz", "buzz", "fizzbuzz"][k])
