"""Ids and decoded texts against the tokenizers library itself."""

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwise.llm import bpe

BITS = ["a", "aa", " ", "  ", "\n", "\t", "\r\n", "'s", "'S", "é", "é", "ß", "漢字", "🙂", " ", " ", "\x85", "​", "١٢", "½", "²",
        "123", "!!", "...", "<|endoftext|>", "<|endof", "the", "The", "ing", "http://", "--", "=====", "\0", "न", "ि", "ha" * 20, " the", " stone", " river,"]


@pytest.fixture(scope="module")
def path():
    return bpe.vocabulary_path()


@pytest.fixture(scope="module")
def library(path):
    t = Tokenizer.from_file(path)
    t.no_padding()
    t.no_truncation()
    return t


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    long = ["a" * 5000, "abcabcabd" * 700, "-" * 3000, "word and more, " * 4000]
    return ["", *long] + ["".join(rng.choices(BITS, k=rng.randint(0, 14))) for _ in range(8000)]


def test_ids_and_text_equal_the_library(path, library, texts):
    encoder = bpe.Encoder(path)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = list(encoder.encode_batch(texts))
    assert [(t, w, g.tolist()) for t, w, g in zip(texts, want, got) if g.tolist() != w][:3] == []
    assert list(map(encoder.decode, got)) == library.decode_batch(want, skip_special_tokens=False)


def test_neighbour_check_equals_merging(path):
    import numpy as np
    encoder = bpe.Encoder(path)
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 50000, (4000, 2))
    whole = [encoder.merge(encoder.bytes_of[a] + encoder.bytes_of[b]) == [a, b] for a, b in ids.tolist()]
    assert encoder.compatible(ids[:, 0], ids[:, 1]).tolist() == whole


def test_rows(spark, path, library, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts[:200])] + [(3, None, None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Token_IDs string")
    got = sorted((r.doc_id, r.ids, r.decoded) for r in bpe.encode_documents(docs, path).collect())
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert got == sorted((i, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want)
    wide = bpe.with_token_ids(docs, path)
    assert wide.columns == ["doc_id", "text", "Token_IDs", "token_ids_"] and wide.count() == len(rows)
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_digests(spark, path, tmp_path):
    spark.createDataFrame([(1, "The river\nstone")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = bpe.document_round_trips(spark, str(tmp_path)).first()
    ids = Tokenizer.from_file(path).encode("The river\nstone").ids
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(row) == (1, len(ids), sha(",".join(map(str, ids))), sha("The river\nstone"))


def test_token_ids_leave_the_worker_in_short_arrays(spark, path, library):
    texts = ["The river, " * 60_000, None, "", "stone", "a new word " * 60_000] * 2
    assert [len(p) for p in bpe._id_arrays(iter([pa.array(texts), pa.array(["ha"])]), path)] == [5, 5, 1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    got = {r.doc_id: r.token_ids for r in bpe.with_token_ids(docs, path).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
