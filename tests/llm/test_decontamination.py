"""Benchmark passages found by the index against a plain comparison of every window with every item."""

import random
import re
from collections import Counter

import pytest

from tickwise.llm import decontamination as dc

DOCS = "doc_id long, text string, Found_ID int"


def plain_similarity(a, b, n=5):
    x, y = (Counter(" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) for w in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = [a + b for a in "blau rot gelb grün weiß".split() for b in "stein fluss weg dach".split()]
    items = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice((20, 30, 45)))) for _ in range(12)]
    items += ["two words", None, "", "the same again " * 12]
    docs = [(0, None), (1, ""), (2, "two words"), (3, "here are two words more"), (4, "The same again, " * 300)]
    for i in range(5, 50):
        body = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        item = plain_words(rng.choice(items[:12]))
        for _ in range(rng.choice((0, 0, 0, 1, 4))):
            item[rng.randrange(len(item))] = "changed"
        if i % 3:
            at = rng.randint(0, len(body))
            body[at:at] = item[rng.choice((0, 0, 3)):]
        docs.append((i, ", ".join(body).title()))
    docs += [docs[8], (None, items[0])]
    return (docs, items, spark.createDataFrame([(*d, None) for d in docs], DOCS),
            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))


def test_matches_equal_plain_comparison(tables):
    docs, items, docs_df, items_df = tables
    want, whole = {}, set()
    for doc_id, text in docs:
        words = plain_words(text)
        for item_id, item in enumerate(map(plain_words, items)):
            if words and item:
                windows = {tuple(words[max(s, 0):s + len(item)]) for s in range(1 - len(item), len(words))}
                best = max((plain_similarity(w, item) for w in windows if len(w) >= 5), default=0)
                if min(len(item), len(words)) < 5:
                    best = float(words == item)
                if best >= 0.8:
                    want[doc_id, item_id] = best
                if any(len(w) == len(item) >= 5 and plain_similarity(w, item) >= 0.8 for w in windows):
                    whole.add((doc_id, item_id))
    got = {(r.doc_id, r.item_id): r.similarity for r in dc.benchmark_matches(docs_df, items_df).collect()}
    exact = {k for k, v in want.items() if v > 0.9}
    assert exact | whole <= got.keys() <= want.keys()
    assert len(got) >= len(want) - 1 and len(exact) > 7
    # a passage cut off by the document's end may have a slightly better window than the aligned one
    assert all(want[k] - 0.1 < got[k] < want[k] + 1e-9 for k in exact)


def test_one_changed_word_hides_no_passage(spark):
    rng = random.Random(11)
    items = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(49, 59))] for _ in range(40)]
    docs = []
    for i in range(1200):
        words = list(items[i % 40])
        words[rng.randrange(5, len(words) - 5)] = f"changed{i}"
        docs.append((i, " ".join(words), None))
    found = dc.benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert found.select("doc_id").distinct().count() >= 1198


def test_contaminated_documents_go(tables):
    docs, _, docs_df, items_df = tables
    found = {r.doc_id for r in dc.benchmark_matches(docs_df, items_df).collect()}
    kept = dc.drop_contaminated(docs_df, items_df)
    assert kept.columns == docs_df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in found)


def test_shuffled_anchors_and_empty_tables(tables, monkeypatch):
    _, _, docs_df, items_df = tables
    want = sorted(map(str, dc.benchmark_matches(docs_df, items_df).collect()))
    monkeypatch.setattr(dc, "BROADCAST_SHINGLES", 0)
    assert sorted(map(str, dc.benchmark_matches(docs_df, items_df).collect())) == want
    assert dc.benchmark_matches(docs_df.limit(0), items_df).count() == 0
    assert dc.drop_contaminated(docs_df, items_df.limit(0)).count() == docs_df.count()


def test_long_text_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(dc, "BROADCAST_SHINGLES", 0)
    monkeypatch.setattr(dc, "BROADCAST_IDS", 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rng = random.Random(2)
        words = [f"w{rng.randrange(30_000)}" for _ in range(100_000)]
        items = [(i, " ".join(words[at:at + 40])) for i, at in enumerate((0, 50_000, 99_960))] + [(9, "not in the text at all")]
        got = dc.benchmark_matches(spark.createDataFrame([(1, " ".join(words), None)], DOCS), spark.createDataFrame(items, "item_id long, text string"))
        assert sorted((r.item_id, r.start_word, r.similarity) for r in got.collect()) == [(0, 0, 1.0), (1, 50_000, 1.0), (2, 99_960, 1.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
