"""SimHash fingerprints, exhaustive links and components against plain loops over small rows."""

import random

import pytest
import xxhash

from tickwise.llm import simhash_dedup as sd
from tickwise.llm.components import connected_components

SCHEMA = "doc_id long, text string, Fingerprint string"


def plain_simhash(text, words=3):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["stone", "river", "Été", "cloud", "a", "tree", "wind", "ROAD", "x1", "lamp"]
    out = [None, "", " \t\n", "one", "One", "two words", "two words", "long " * 5000]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 400))]
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            other = list(base)
            other[rng.randrange(len(other))] = "changed"
            out.append("\n".join(other))
    return out


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_groups_equal_plain_loops(spark, texts, radius):
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in sd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), radius=radius).collect()}
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, radius)


def test_every_threshold_plan_finds_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(6)}
    prints = [p - 2 ** 64 if p >> 63 else p for p in prints]
    want = {(a, b) for a in prints for b in prints if a < b and bin((a ^ b) % 2 ** 64).count("1") <= 3}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for plan in (None, [(list(range(0, 32)), 1), (list(range(32, 64)), 1)], [(list(range(20)), 2), (list(range(20, 64)), 0)]):
        if plan:
            monkeypatch.setattr(sd, "plan_parts", lambda *a, plan=plan: plan)
        assert {tuple(r) for r in sd.close_pairs(df).collect()} == want


def test_plan_covers_the_radius():
    import numpy as np
    rng = np.random.default_rng(0)
    bits = (rng.random((500, 64)) < np.linspace(0.05, 0.95, 64)).astype(float)
    for n in (500, 10 ** 6, 10 ** 10):
        for radius in (1, 3, 6):
            plan = sd.plan_parts(bits.T @ bits * (n / 500), n, radius)
            assert sum(t + 1 for _, t in plan) == radius + 1
            used = [b for part, _ in plan for b in part]
            assert len(used) == len(set(used))


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "same words here again", "a"), (1, "Same words here again", "b"), (1, "same words  here again", "c"),
            (None, "quite another text of some length", "d"), (7, None, None), (8, "", "e"), (1, "third text under a used id", "f")]
    kept = sd.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "Fingerprint"]
    got = sorted((r.doc_id or 0, (r.text or "").lower().replace("  ", " ")) for r in kept.collect())
    assert got == [(0, rows[3][1]), (1, rows[1][1].lower()), (1, rows[6][1]), (7, "")]


@pytest.mark.parametrize("low, used", [(0, 1), (5, None)])
def test_id_of_one_group_on_a_copy_in_another(spark, low, used):
    rows = [(used, "a text that only this id has", "a"), (low, "quite another text of some length", "b"), (used, "quite another text of some length", "c")]
    kept = sd.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in kept} == set(rows[:2]) and len(kept) == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sd.near_duplicate_groups(empty).count() == 0
    assert sd.keep_one_per_group(empty).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
