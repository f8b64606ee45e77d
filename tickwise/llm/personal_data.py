"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Plain patterns find the usual spellings.  A character-level tagger, trained on those finds and on
respelled copies of them (``name[@]host[.]org``, a phone number without its plus sign), adds others.
It reads overlapping windows over the whole text; a span is taken from a window that holds all of
it, and of overlapping spans from different windows the longest stays.

Each kind of personal data holds a digit or an at sign, and an added span must too.  A window with
neither cannot contribute, so the tagger doesn't read it.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import map_batches, read
from tickwise.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STRIDE = WINDOW // 2
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match that starts within a run of digits would start at the run's first digit
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a digit string passes the payment-card checksum."""
    total = sum(int(d) for d in number[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def pattern_spans(text: str) -> list[Span]:
    """Spans found by the patterns, by kind and then start; each kind's matches don't overlap."""
    if not _SIGN.search(text):
        return []
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _HOST.match(text, at)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m.group())]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def _respelled(kind: str, text: str, rng: random.Random) -> str:
    """The same personal data in a spelling that the patterns don't know."""
    if kind == "email":
        return text.replace("@", rng.choice((" @ ", "[@]", "(@)"))).replace(".", rng.choice((".", "[.]")))
    if kind == "ip":
        return text.replace(".", rng.choice(("[.]", " . ", "(.)")))
    digits = _digits(text)
    if kind == "card":
        return rng.choice((".", "/", "_", " - ")).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"({a}){b}{c}"))


def _other_number(rng: random.Random) -> str:
    """A date, time, version, price or identifier: digits that aren't personal data."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    return rng.choice((f"{n(4)}-{n(2)}-{n(2)}", f"{n(2)}.{n(2)}.{n(4)}", f"{n(2)}:{n(2)}:{n(2)}", f"{n(1)}.{n(1)}.{n(2)}", f"{n(1)},{n(3)}.{n(2)}",
                       f"#{n(6)}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", n(rng.randint(1, 15)), f"{n(4)}-{n(4)}", "@" + "".join(rng.choices("abcdefgh", k=6))))


def training_windows(examples: list[tuple[str, str, int, int]], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows and character tags from ``(text, kind, start, end)`` examples; kind ``none`` marks plain digits.

    Each example gives one window as found, one respelled and one with another number in its place.
    """
    rng, codes, tags = random.Random(seed), [], []
    for text, kind, start, end in examples:
        inner = text[start:end]
        choices = [(kind, inner), ("none", _other_number(rng))] + ([(kind, _respelled(kind, inner, rng))] * 2 if kind != "none" else [])
        for k, new in choices:
            left, right = text[:start][-rng.randint(0, WINDOW // 2):], text[end:]
            line = np.zeros(WINDOW, np.int64)
            if k != "none":
                first = 2 * KINDS.index(k) + 1
                line[len(left):len(left) + len(new)] = first + 1
                line[len(left):len(left) + 1] = first
            codes.append(encode(left + new + right, WINDOW))
            tags.append(line)
    return np.array(codes), np.array(tags)


def learn(docs: DataFrame, sample: int = 40_000, examples: int = 2_000, text_col: str = "text") -> Tagger:
    """Train the tagger on pattern matches, and on digits outside them, from about ``sample`` documents.

    At most ``examples`` of them are used, so that training takes a fixed time.  Without any, the
    tagger tags nothing.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    drawn = docs.select(F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def contexts(b):
        out = {"near": [], "kind": [], "start": [], "end": []}
        for text in b["text"]:
            spans = pattern_spans(text or "")
            free = [m.span() for m in re.finditer(r"[^\s]*[0-9@][^\s]*", text or "") if not any(s < m.end() and m.start() < e for _, s, e in spans)]
            for kind, s, e in spans + [("none", s, e) for s, e in free if e - s < STRIDE][:3]:
                if e - s <= STRIDE:
                    low = max(0, s - STRIDE)
                    for key, value in zip(out, (text[low:e + WINDOW], kind, s - low, e - low)):
                        out[key].append(value)
        return out

    rows = map_batches(drawn, contexts, "near string, kind string, start int, end int")
    rows = rows.orderBy(F.xxhash64("near", "start"), "near", "kind").limit(examples).collect()
    tagger = Tagger(2 * len(KINDS) + 1)
    if rows:
        tagger.train(*training_windows([tuple(r) for r in rows]))
    else:
        tagger.p["bias"][:] = [1e3] + [0] * (2 * len(KINDS))
    return tagger


def _is_personal(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "email":
        return "@" in text.strip("@") and "." in text.partition("@")[2]
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and _is_ip(".".join(parts))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 and len(text) > len(digits)


def _window_spans(tags: np.ndarray) -> Iterable[tuple[int, int, int]]:
    """``kind, start, end`` of the tagged runs that don't touch the window's borders."""
    kinds = (tags + 1) // 2
    cuts = np.flatnonzero((np.diff(kinds) != 0) | ((tags[1:] % 2 == 1) & (tags[1:] != tags[:-1]))) + 1
    for s, e in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if kinds[s]:
            yield int(kinds[s]) - 1, s, e


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: Tagger, every_window: bool = False) -> list[list[Span]]:
    """Spans that the tagger adds to the ``known`` ones of each text."""
    at = []
    for i, text in enumerate(texts):
        signs = [0] if every_window else [m.start() for m in _SIGN.finditer(text)]
        # windows start one character early, so that a span at the text's start has a border
        starts = range(0, len(text) + 1, STRIDE) if every_window else sorted(
            {w for p in signs for w in ((p + 1) // STRIDE * STRIDE, (p + 1) // STRIDE * STRIDE - STRIDE) if w >= 0})
        at += [(i, s - 1) for s in starts]
    found: list[list[Span]] = [[] for _ in texts]
    for k in range(0, len(at), 2048):
        part = at[k:k + 2048]
        codes = np.stack([encode(("\n" if s < 0 else "") + texts[i][max(s, 0):s + WINDOW], WINDOW) for i, s in part])
        tags = tagger.decode(codes)
        for row in np.flatnonzero(tags.any(1)).tolist():
            i, s = part[row]
            found[i] += [(KINDS[kind], s + a, s + b) for kind, a, b in _window_spans(tags[row])]
    return [_reconciled(t, f, b) for t, f, b in zip(texts, found, known)]


def _reconciled(text: str, found: list[Span], known: list[Span]) -> list[Span]:
    """The longest of overlapping spans, where they hold personal data, stand alone and cross no known span."""
    taken, added = [(s, e) for _, s, e in known], []
    for kind, s, e in sorted(set(found), key=lambda x: (x[1] - x[2], x[1], x[0])):
        while s < e and text[e - 1] in " .,;:\n":
            e -= 1
        while s < e and text[s].isspace():
            s += 1
        alone = not text[max(s - 1, 0):s].isalnum() and not text[e:e + 1].isalnum()
        if alone and _is_personal(kind, text[s:e]) and not any(a < e and s < b for a, b in taken):
            taken.append((s, e))
            added.append((kind, s, e))
    return added


def _told(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, pattern matches by kind, their digest and all spans as text.

    ``n_email, n_ip, n_card, n_phone`` count the pattern matches; ``base_sha256`` is the SHA-256 of their
    ``kind:start:end`` list and ``spans`` the same list with the tagger's finds.  Offsets count code
    points.  NULL and empty texts have no spans; repeated rows stay.
    """
    def step(b):
        texts = [t or "" for t in b["text"]]
        known = [pattern_spans(t) for t in texts]
        added = tagged_spans(texts, known, tagger)
        counts = {f"n_{k}": [sum(s[0] == k for s in spans) for spans in known] for k in KINDS}
        return {"doc_id": b["doc_id"], **counts, "base_sha256": [hashlib.sha256(_told(k).encode()).hexdigest() for k in known],
                "spans": [_told(k + a) for k, a in zip(known, added)]}

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), step,
                       "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def redact(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``[EMAIL]``; NULL texts stay NULL."""
    def masked(column: pd.Series) -> pd.Series:
        texts = [t or "" for t in column]
        known = [pattern_spans(t) for t in texts]
        out = []
        for text, old, spans in zip(texts, column, map(list.__add__, known, tagged_spans(texts, known, tagger))):
            parts, end = [], 0
            for kind, s, e in sorted(spans, key=lambda x: (x[1], -x[2])):
                if s >= end:
                    parts += [text[end:s], f"[{kind.upper()}]"]
                end = max(end, e)
            out.append(old if not spans else "".join(parts) + text[end:])
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(masked, "string")(F.col(text_col)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, data_dir, "documents")
    return find_personal_data(docs, learn(docs))
