"""Packed sequences hold every id once and never cross documents."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import packing
from tickwise.llm.bpe import vocabulary_path

PATH = vocabulary_path("word_bpe_49k.json")


@pytest.mark.parametrize("n", [1, 2, 3, 63, 64, 65, 1000])
def test_piece_lengths_are_the_binary_digits(n):
    lengths = packing.piece_lengths(n, 64)
    assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
    assert all(x & (x - 1) == 0 and x <= 64 for x in lengths)
    assert all(c == 1 for x, c in Counter(lengths).items() if x < 64)


def test_pieces_give_back_each_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_IDS", 100)
    texts = ["one stone", None, "", "long words here " * 700, "Un été, l'eau!", "one stone"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")], "doc_id int, text string, Length string")
    packing.write_buckets(packing.pack(docs, PATH, longest=64, end_id=7), f"{tmp_path}/buckets")
    rows = spark.read.parquet(f"{tmp_path}/buckets").collect()
    assert (tmp_path / "buckets" / "length=64").is_dir()
    assert all(len(r.ids) == r.length and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    library = Tokenizer.from_file(PATH)
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for r in pieces for i in r.ids]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [7]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}


def test_report_and_odd_input(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a stone")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = np.array(Tokenizer.from_file(PATH).encode("a stone", add_special_tokens=False).ids + [2], "<u4")
    got = packing.document_sequences(spark, str(tmp_path)).drop("sequence_id").collect()
    assert sorted(map(tuple, got)) == [(5, 0, 2, zlib.crc32(ids[:2].tobytes()), 3, 0), (5, 2, 1, zlib.crc32(ids[2:].tobytes()), 3, 0)]
    assert packing.pack(docs.limit(0), PATH).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, PATH, longest=100)
