"""Round trips of the token coder and files, against the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import token_files as tf
from tickwise.llm.bpe import vocabulary_path
from tickwise.llm.token_coder import LANES, _Model, decode_block, encode_block


@pytest.mark.parametrize("n", [0, 1, 2, 63, 65, 5000, 300_000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 49_000)
    ids[n // 2:n // 2 + n // 4] = ids[:n // 4]
    coded = encode_block(ids, 49_409)
    assert np.array_equal(decode_block(coded), ids)
    assert n < 5000 or len(coded) < 1.5 * n


def test_predictable_ids_take_little_room_and_damage_is_noticed():
    ids = np.tile(np.arange(50), 20_000)  # the lanes have a fixed cost of some 50 kB
    coded = encode_block(ids)
    assert np.array_equal(decode_block(coded), ids) and len(coded) < len(ids) / 8
    with pytest.raises(ValueError):
        decode_block(coded[:100] + bytes([coded[100] ^ 1]) + coded[101:])


def test_files_hold_the_librarys_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 500)
    rng = random.Random(6)
    bits = ["River", "stone's", " ", "  ", "\n", "\t", "été", "É", "12", "!?", "<|endoftext|>", "é", " ", "漢字", "🙂"]
    texts = [None, "", " ", "long words " * 3000] + ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(300)]
    ids = rng.sample(range(10_000), len(texts))
    rows = [*zip(ids, texts, texts), (ids[5], texts[5], None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Start string").repartition(3)
    path = vocabulary_path("word_bpe_49k.json")
    tf.write_token_files(docs, path, f"{tmp_path}/files")
    library, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        coded = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, coded))
        start += len(coded)
    got = sorted((tuple(r) for r in tf.read_token_files(spark, f"{tmp_path}/files").collect()), key=lambda r: r[1])
    assert got == want


def test_report_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a stone"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")).encode("a stone", add_special_tokens=False).ids + [1]
    crc = lambda i: zlib.crc32(np.array(i, "<u4").tobytes())
    assert sorted(map(tuple, tf.document_token_files(spark, str(tmp_path)).collect())) == [(2, 0, 1, crc([1])), (5, 1, len(ids), crc(ids))]
    tf.write_token_files(docs.limit(0), vocabulary_path("word_bpe_49k.json"), f"{tmp_path}/none")
    assert tf.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_the_coders_tables_fit_a_cache():
    model = _Model(50_000, LANES)
    assert sum(t.nbytes for t in (model.next1, model.next2, model.sure1, model.sure2, model.start, model.width)) < 1 << 20
