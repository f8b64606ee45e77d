"""Quality and language models: held-out accuracy on made-up text, odd rows and empty tables."""

import random

import pytest

from tickwise.llm import language, quality

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "schn ung ei kt ze".split(), "cc": "eau ç oi è que".split()}


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(3), []
    for i in range(900):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        good = rng.random() < 0.7
        out.append((i, " ".join(words) + "." if good else " ".join(f"{w.upper()}!!" for w in words), lang, int(good)))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    odd = [(5000, None, None, None), (5001, "", None, None), (5002, "12 + 34 !", None, None), (None, "ka lo mi", None, None), (5003, "lomi " * 40_000, None, None)]
    return spark.createDataFrame([(i, t, lang, None) for i, t, lang, _ in rows] + odd, "doc_id long, text string, lang string, Quality_Score int")


def test_quality_on_the_held_out_fold(spark, rows, docs):
    labels = spark.createDataFrame([(i, good) for i, _, _, good in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    held = [(got[i].predicted, good) for i, _, _, good in rows if got[i].held_out]
    assert len(held) > 100 and sum(p == g for p, g in held) > 0.93 * len(held)
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got.values())
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_quality_without_labels_keeps_everything(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(docs, none).count() == docs.count()
    assert quality.score_documents(docs.limit(0), none).count() == 0


def test_language_on_held_out_rows(rows, docs):
    model = language.learn(docs.where("doc_id % 3 <> 0"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held = [(got[i].lang_pred, lang) for i, _, lang, _ in rows if i % 3 == 0]
    assert sum(p == want for p, want in held) > 0.97 * len(held)
    assert {got[i].lang_pred for i in (5000, 5001, 5002)} == {"und"} and got[5003].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_of_an_empty_table(docs):
    model = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}
