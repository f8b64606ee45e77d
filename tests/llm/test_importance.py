"""Importance resampling against a plain count over all words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tickwise.llm import importance


def plain_draw(docs, target, longest, buckets, percent, min_words):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([text for _, text in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        f = features(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    order = sorted((r for r, (_, text) in zip(rows, docs) if len(words(text)) >= min_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(order[:len(order) * percent // 100], 1):
        row[4] = place
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 500)])
def test_equals_plain_count(spark, longest, buckets):
    rng = random.Random(8)
    # fragments made up for the test
    bits = ["Stone ", "river ", "l'été ", "ÀB ", "x_y ", "7up ", "\n", "\n\n", ". ", "漢字 ", "one line of licence text\n", "\t", "A\x00b ", " "]
    docs = [(i, "".join(rng.choices(bits, k=rng.randint(1, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n"), (303, "stone " * 5000), *((i, "the same text\n" * 9) for i in range(304, 340))]
    target = ["stone river\nstone", None, "x y 7up"]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id int, text string, Score string").repartition(5)
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, percent=40, min_words=12)
    assert sorted(map(tuple, got.select("doc_id", "n_features", "weight", "score", "rank").collect())) == plain_draw(docs, target, longest, buckets, 40, 12)


def test_repeated_ids_share_no_rank_and_empty_tables_draw_none(spark):
    docs = spark.createDataFrame([(i, "one two three") for i in (None, None, 4, 4, 5)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    drawn = importance.resample(docs, none, percent=100, min_words=3).collect()
    assert sorted(r.rank for r in drawn) == [1, 2, 3, 4, 5]
    assert importance.resample(docs.limit(0), none).count() == 0
