"""Which tokens of two tokenizers stand for the same text, in each document and over the whole corpus.

Both tokenizers read whole texts.  Where the two share an end of a token right before tokens that start
with a space, the document is cut into windows of token ids.  Most windows are words seen before, so a
window is aligned once and then known by its ids.

Documents travel in blocks.  Only a block's distinct links meet those of other blocks, to be counted over
the corpus; its documents are scored where the block's counts come back together.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import WORDS, byte_letters, vocabulary_path
from tickwise.llm.common import map_stream, portions, read
from tickwise.session import shared_dir

BLOCK_CHARS = 1 << 22
_BLOCK = ("doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups array<string>, "
          "sizes binary, windows binary, link_sizes binary, links binary, pairs array<bigint>, pair_counts array<bigint>")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class TokenizerPair:
    """A byte-level vocabulary (a) and a sentencepiece model (b), which puts a space before each text."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        self.spaced_a, self.spaced_b = (np.array([w.startswith(b" ") for w in t]) for t in (self.bytes_a, self.bytes_b))

        # what a token adds to the text of its groups, by whether it is the last of its tokenizer in a group
        self.marks_a = [[f"{i}{sign}" for i in range(len(self.bytes_a))] for sign in ",|"]
        self.marks_b = [[f"{i}{sign}" for i in range(len(self.bytes_b))] for sign in ",;"]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text by both; none where the tokens don't spell a space and the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = " " + text
            a = self.a.encode_ordinary(spaced) if text and b"".join(map(self.bytes_b.__getitem__, b)) == spaced.encode() else []
            yield np.array(a, np.int32), np.array(b if a else [], np.int32)

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first tokens of each window: both start with a space, at the same byte."""
        starts_a, starts_b = (np.cumsum(s) - s for s in (self.size_a[a], self.size_b[b]))
        anchors = np.zeros(max(starts_a[-1], starts_b[-1]) + 1, bool)
        anchors[starts_a[self.spaced_a[a]]] = True
        cut_b = np.flatnonzero(self.spaced_b[b] & anchors[starts_b])
        return np.searchsorted(starts_a, starts_b[cut_b]), cut_b

    def align(self, windows: list[tuple[bytes, bytes]]) -> Iterator[tuple[str, np.ndarray]]:
        """For each window the text of its groups and the pairs of tokens that overlap, ``a``'s id in the upper 32 bits."""
        a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in zip(*windows))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        # every stretch between two ends belongs to one token of each
        links = a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, ends)]
        groups = [np.searchsorted(shared, e) for e in (ends_a, ends_b)]
        last = [(shared[g] == e).tolist() for g, e in zip(groups, (ends_a, ends_b))]
        marks = [m[x][i] for m, ids, ends in ((self.marks_a, a, last[0]), (self.marks_b, b, last[1])) for i, x in zip(ids.tolist(), ends)]
        ordered = list(map(marks.__getitem__, np.argsort(np.concatenate(groups), kind="stable").tolist()))
        tokens = np.cumsum([(len(x) + len(y)) // 4 for x, y in windows])
        until = np.searchsorted(ends, ends_a[np.cumsum([len(x) // 4 for x, _ in windows]) - 1]) + 1
        for i, j, k, m in zip([0, *tokens.tolist()], tokens.tolist(), [0, *until.tolist()], until.tolist()):
            yield "".join(ordered[i:j]), links[k:m]


@lru_cache(maxsize=2)
def tokenizer_pair(byte_vocabulary: str, piece_model: str) -> TokenizerPair:
    """One pair for each two vocabulary files and process."""
    return TokenizerPair(byte_vocabulary, piece_model)


class _Windows(dict):
    """Numbers a block's distinct windows, keyed by the ids of both tokenizers."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers, self.groups, self.links = tokenizers, [], []

    def __missing__(self, ids: tuple[bytes, bytes]) -> int:
        self[ids] = number = len(self)
        return number

    def of(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        """The windows of a document."""
        if not len(a):
            return []
        (cut_a, cut_b), ids_a, ids_b = self.tokenizers.cuts(a, b), a.tobytes(), b.tobytes()
        at_a, at_b = [*(4 * cut_a).tolist(), len(ids_a)], [*(4 * cut_b).tolist(), len(ids_b)]
        return [self[ids_a[i:j], ids_b[k:m]] for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:])]

    def align_new(self) -> None:
        """Align the windows that have come since the last call, all at once."""
        if new := list(islice(self, len(self.groups), None)):
            groups, links = zip(*self.tokenizers.align(new))
            self.groups += groups
            self.links += links


def write_blocks(docs: DataFrame, byte_vocabulary: str, piece_model: str, folder: str, digests: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Align the tokens of every document and write the result to a new ``folder``, many documents a row."""
    def blocks(batches):
        tokenizers = tokenizer_pair(byte_vocabulary, piece_model)
        windows, out, chars = _Windows(tokenizers), [], 0
        for batch in batches:
            ids, texts = iter(batch["doc_id"]), [t or "" for t in batch["text"]]
            for part in portions(texts):
                tokens = list(tokenizers.encode(part))
                found = list(starmap(windows.of, tokens))
                windows.align_new()
                for text, (a, b), numbers in zip(part, tokens, found):
                    groups = "".join(map(windows.groups.__getitem__, numbers))[:-1]
                    n_links = sum(map(len, map(windows.links.__getitem__, numbers)))
                    digest = hashlib.sha256(groups.encode()).hexdigest() if digests and groups else groups
                    out.append((next(ids), len(a), len(b), groups.count("|"), n_links, digest, np.array(numbers, np.int32)))
                chars += sum(map(len, part))
                if chars >= BLOCK_CHARS:
                    yield _block(out, windows)
                    windows, out, chars = _Windows(tokenizers), [], 0
        if out:
            yield _block(out, windows)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Parquet is buffered by the file when written and by thousands of rows when read; a block is large for a row, so it has its own file
    map_stream(rows, blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id()).write.option("maxRecordsPerFile", 1).parquet(folder)


def _block(out: list[tuple], windows: _Windows) -> dict[str, list]:
    *columns, found = zip(*out)
    flat = np.concatenate(found)
    link_sizes = np.array(list(map(len, windows.links)), np.int32)
    pairs, links = np.unique(np.concatenate([np.empty(0, np.int64), *windows.links]), return_inverse=True)
    uses = np.repeat(np.bincount(flat, minlength=len(link_sizes)), link_sizes)
    counts = np.bincount(links, uses, len(pairs)).astype(np.int64)
    packed = [np.array(list(map(len, found)), np.int32), flat, link_sizes, links.astype(np.int32)]
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    return dict(zip(names, [[list(c)] for c in columns] + [[p.tobytes()] for p in packed] + [[pairs], [counts]]))


def _block_pairs(blocks: DataFrame) -> DataFrame:
    both = F.explode(F.arrays_zip("pairs", "pair_counts")).alias("x")
    return blocks.select("block", both).select("block", F.col("x.pairs").alias("pair"), F.col("x.pair_counts").alias("n"))


def link_counts(blocks: DataFrame) -> DataFrame:
    """``pair, a, b, count, best`` of every two ids that are linked anywhere in ``blocks``.

    ``best`` tells that no other id is linked to ``b`` more often; ties are all best.
    """
    counts = _block_pairs(blocks).groupBy("pair").agg(F.sum("n").alias("count"))
    counts = counts.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "count")
    # a window holds one id of b, so at most as many rows as a has tokens
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_documents(blocks: DataFrame) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every document in ``blocks``."""
    def finish(key, block: pa.Table, links: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0] for name in block.column_names}
        sizes, windows, link_sizes, places = (np.frombuffer(row[c].as_py(), np.int32) for c in ("sizes", "windows", "link_sizes", "links"))
        pairs = links.column("pair").to_numpy()
        order = np.argsort(pairs)
        owners, out = np.repeat(np.arange(len(link_sizes)), link_sizes), {}
        for name in ("best", "count"):
            values = links.column(name).to_numpy()[order]
            in_window = np.zeros(len(link_sizes), np.int64)
            np.add.at(in_window, owners, values[places])
            out[name] = np.diff(np.concatenate([[0], np.cumsum(in_window[windows])])[np.concatenate([[0], np.cumsum(sizes)])])
        return pa.table([row["doc_ids"].values, *(row[c].values for c in _COUNTS), pa.array(out["best"]), pa.array(out["count"]), row["groups"].values], schema=schema)

    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", *_COUNTS, "n_best", "count_sum")] + [("groups", pa.string())])
    counted = _block_pairs(blocks).join(link_counts(blocks), "pair").select("block", "pair", "count", F.col("best").cast("long").alias("best"))
    documents = blocks.drop("pairs", "pair_counts").withColumnRenamed("block", "of_block")
    return (documents.groupBy("of_block").cogroup(counted.groupBy("block"))
            .applyInArrow(finish, ", ".join(f"{c} bigint" for c in ("doc_id", *_COUNTS, "n_best", "count_sum")) + ", groups string"))


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, digests: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens in every text of ``docs``.

    ``groups`` lists the shortest runs of tokens with a shared end, as in ``a1,a2|b1;a3|b2,b3``, or with
    ``digests`` their SHA-256.  A link is a token of each whose bytes overlap: ``n_links`` counts a
    document's, ``count_sum`` adds how often each one's two ids are linked in the whole corpus, and
    ``n_best`` counts links to the id most often linked to that piece.

    Strings of special tokens are plain text.  NULL and empty texts, and texts that either tokenizer
    can't spell back, have no tokens.  Repeated rows and NULL document ids count like any other.
    """
    folder = f"{shared_dir(docs.sparkSession)}/token_alignment/{uuid.uuid4().hex}"
    write_blocks(docs, byte_vocabulary, piece_model, folder, digests, id_col, text_col)
    return score_documents(docs.sparkSession.read.parquet(folder))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a sentencepiece model match in every document."""
    aligned = align(read(spark, data_dir, "documents"), vocabulary_path(), vocabulary_path("piece_bpe_32k.model"), digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
