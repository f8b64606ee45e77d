"""Token alignment against a plain search over all pairs of tokens."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickwise.llm import alignment
from tickwise.llm.bpe import byte_letters, vocabulary_path

A, B = vocabulary_path(), vocabulary_path("piece_bpe_32k.model")


def plain_alignment(texts):
    """For each text its tokens, groups and links, by comparing every token of one with every token of the other."""
    library = Tokenizer.from_file(A)
    library.encode_special_tokens = True
    pieces, letters = sentencepiece.SentencePieceProcessor(model_file=B), byte_letters()
    for text in texts:
        raw = (" " + (text or "")).encode()
        ids = (library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or ""))
        spelled = ([bytes(letters[c] for c in library.id_to_token(i)) for i in ids[0]],
                   [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids[1], map(pieces.id_to_piece, ids[1]))])
        if not text or any(b"".join(s) != raw for s in spelled):
            yield [], [], [], []
            continue
        spans = []
        for side in spelled:
            ends = [sum(map(len, side[:i + 1])) for i in range(len(side))]
            spans.append([(e - len(s), e) for s, e in zip(side, ends)])
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids[k], spans[k]) if start < e <= end) for k in (0, 1)) for start, end in zip([0, *ends], ends)]
        links = [(a, b) for a, (x, y) in zip(ids[0], spans[0]) for b, (u, v) in zip(ids[1], spans[1]) if x < v and u < y]
        yield *ids, groups, links


@pytest.mark.parametrize("block_chars", [200, 1 << 23])
def test_equals_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    rng = random.Random(3)
    # fragments made up for the test
    bits = ["river", " river", "Stone", "ing", " ", "  ", "\n", "\t", "é", "é", "漢字", "🙂", "▁", "<s>", "</s>", "<|endoftext|>", "<0x41>", "12", "'s", "!!", " ", "\0"]
    texts = [None, "", " ", "▁", "word " * 400, "one two", "one two", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0)], "doc_id int, text string, BLOCK int").repartition(3)
    found = list(plain_alignment([*texts, "one"]))
    counts = Counter(link for *_, links in found for link in links)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    want = [(i if i < len(texts) else None, len(a), len(b), len(groups), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
            for i, (a, b, groups, links) in enumerate(found)]
    got = [tuple(r) for r in alignment.align(docs, A, B).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_report_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a stone"), (6, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (a, b, groups, links), _ = plain_alignment(["a stone", None])
    got = sorted(map(tuple, alignment.document_alignments(spark, str(tmp_path)).collect()))
    assert got == [(5, len(a), len(b), len(groups), len(links), len(links), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()), (6, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.align(docs.limit(0), A, B).count() == 0


def test_each_block_has_its_own_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 10)
    docs = spark.createDataFrame([(i, "one river stone") for i in range(12)], "doc_id long, text string").coalesce(1)
    docs.write.parquet(f"{tmp_path}/docs")
    alignment.write_blocks(spark.read.parquet(f"{tmp_path}/docs"), A, B, f"{tmp_path}/blocks")
    per_file = spark.read.parquet(f"{tmp_path}/blocks").groupBy("_metadata.file_path").count().collect()
    assert [r["count"] for r in per_file] == [1] * len(per_file) and per_file


def test_documents_without_any_token(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "▁")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align(docs, A, B).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 1, 2)]
