"""Pattern spans against plain regular expressions, the tagger's gradients, and its finds on held-out text.

All addresses and numbers are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from tickwise.llm import personal_data as pd_
from tickwise.llm.tagger import Tagger

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    digits = lambda t: re.sub("[^0-9]", "", t)
    good = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
            "card": lambda t: 16 <= len(digits(t)) <= 19 and pd_.luhn(digits(t)), "phone": lambda t: 8 <= len(digits(t)) <= 15}
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if good[k](m.group())]


def made_up(rng):
    number = "".join(rng.choice("0123456789") for _ in range(15))
    card = next(number + c for c in "0123456789" if pd_.luhn(number + c))
    return rng.choice([("email", f"{rng.choice(['ana', 'bo.li', 'c_d'])}{rng.randint(1, 99)}@mail.example.org"),
                       ("ip", ".".join(str(rng.randint(0, 255)) for _ in range(4))), ("card", card),
                       ("phone", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}")])


def sentences(rng, n):
    words = "the river über stone came with a lamp and went on".split()
    out = []
    for _ in range(n):
        kind, value = made_up(rng)
        left, right = (" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(2))
        out.append((left, kind, value, right))
    return out


def test_luhn():
    assert pd_.luhn("4111111111111111") and not pd_.luhn("4111111111111112")


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    parts = ["a@b.c", "a@b.c@d.e", "@@", "x@y", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111111111111111",
             "+1 (269) 555-3296", "+", "++49", " ", "..", "-", "é", "9" * 30, "a.b%c", "\n", "0001.02.3.4", "1 2 3"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert pd_.pattern_spans(text) == plain_spans(text), text


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(3, hidden=4)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    codes, tags = rng.integers(0, 20, (5, 7)), rng.integers(0, 3, (5, 7))
    _, grads = tagger.gradients(codes, tags)
    for name, value in tagger.p.items():
        for at in [tuple(rng.integers(0, s) for s in value.shape) for _ in range(6)]:
            losses = []
            for d in (1e-2, -1e-2):
                value[at] += d
                losses.append(tagger.gradients(codes, tags)[0])
                value[at] -= d
            assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][at]) < 2e-3, (name, at)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"{a} {v} {b}" for a, _, v, b in sentences(random.Random(0), 1500)] + [None, "", "no signs here " * 3000]
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, Spans int")


@pytest.fixture(scope="module")
def tagger(docs):
    return pd_.learn(docs)


def test_tagger_finds_other_spellings_and_leaves_other_numbers(tagger):
    rng = random.Random(9)
    held = [(a, k, pd_._respelled(k, v, rng), b) for a, k, v, b in sentences(rng, 400)]
    texts = [f"{a} {v} {b}" for a, _, v, b in held]
    known = [pd_.pattern_spans(t) for t in texts]
    found = [k + a for k, a in zip(known, pd_.tagged_spans(texts, known, tagger))]
    hits = sum(any(s <= len(a) + 1 and e >= len(a) + 1 + len(v) for _, s, e in f) for f, (a, _, v, _) in zip(found, held))
    assert hits > 0.85 * len(held)
    plain = [f"{a} {pd_._other_number(rng)} {b}" for a, _, _, b in held]
    assert sum(map(bool, pd_.tagged_spans(plain, [[]] * len(plain), tagger))) < 0.02 * len(plain)


def test_skipped_windows_hold_no_spans(tagger):
    rng = random.Random(4)
    texts = [" ".join(f"{a} {pd_._respelled(k, v, rng)} {b}" for a, k, v, b in sentences(rng, 5)) for _ in range(60)]
    known = [[] for _ in texts]
    assert pd_.tagged_spans(texts, known, tagger) == pd_.tagged_spans(texts, known, tagger, every_window=True)


def test_rows_and_redaction(docs, tagger):
    rows = {r.doc_id: r for r in pd_.find_personal_data(docs, tagger).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(pd_.pattern_spans(texts[i] or "")) <= len(r.spans.split(","))
    clean = pd_.redact(docs, tagger)
    assert clean.columns == docs.columns
    for r in clean.collect():
        assert not pd_.pattern_spans(r.text or "")
        assert r.doc_id < 1500 or r.text == texts[r.doc_id]


def test_empty_table(docs):
    empty = docs.limit(0)
    tagger = pd_.learn(empty)
    assert pd_.find_personal_data(empty, tagger).count() == 0
    assert pd_.tagged_spans(["call 269-555-3296 now"], [[]], tagger) == [[]]
