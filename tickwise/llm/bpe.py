"""Byte-pair encoding and decoding of whole texts, equal to the vocabulary's own tokenizer.

Merging a word pair by pair is slow, so tokens are guessed first: the longest token that fits, again
and again.  A guess is right exactly if every two neighbours in it are what the merge rules make of
the two together, which array operations check for all new words of a batch at once.  Only words
with a neighbour that fails are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import free_name, map_batches, portions, read

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""How byte-level vocabularies of this family cut a text before merging."""
CACHED_WORDS = 1_000_000
"""Encoded words that a worker remembers before it starts afresh; it bounds memory, not results."""
_NEVER = 1 << 40
_SINGLE = re.compile(r"(?<=\S)(?= \S)")
_WIDE = re.compile(r" \s|\s | $")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable bytes for themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes with a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        self.id_of = {b: i for i, b in enumerate(self.bytes_of) if b}
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.longest: dict[bytes, int] = {}
        for b in self.id_of:
            if len(b) > 2:
                self.longest[b[:3]] = max(self.longest.get(b[:3], 0), len(b))
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.merges = {(a, b): (rank, made) for rank, (a, b, made) in reversed(list(enumerate(pairs)))}
        self._spines(size)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # ids as little-endian 32-bit integers, which joins without unpacking
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _spines(self, size: int) -> None:
        """For each token its outermost parts at either end, from whole to byte, and when each stops standing alone."""
        self.made_at = np.full(size, -1)
        parts = {}
        for (a, b), (rank, made) in self.merges.items():
            if made not in parts or rank < self.made_at[made]:
                parts[made], self.made_at[made] = (a, b), rank
        keys = np.array([a * size + b for a, b in self.merges])
        order = np.argsort(keys)
        self.keys, self.ranks, self.size = keys[order], np.array([r for r, _ in self.merges.values()])[order], size
        self.spines = []
        for side in (1, 0):  # right ends, left ends
            levels = [(np.arange(size), np.full(size, _NEVER))]
            inner = np.full(size, -1)
            for token, halves in parts.items():
                inner[token] = halves[side]
            while (levels[-1][0] >= 0).any():
                at = levels[-1][0]
                levels.append((np.where(at >= 0, inner[at], -1), np.where(at >= 0, self.made_at[at], -1)))
            self.spines.append(levels[:-1])

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merge rules leave each ``left`` token and the ``right`` one after it apart."""
        good = np.ones(len(left), bool)
        for ends, ends_until in self.spines[0]:
            x, x_until = ends[left], ends_until[left]
            if not (x >= 0).any():
                break
            for starts, starts_until in self.spines[1]:
                y, y_until = starts[right], starts_until[right]
                both = np.flatnonzero((x >= 0) & (y >= 0) & good)
                if not len(both):
                    break
                key = x[both] * self.size + y[both]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                when = np.maximum(self.ranks[at], np.maximum(self.made_at[x[both]], self.made_at[y[both]]))
                # among equal merges the leftmost comes first
                good[both[(self.keys[at] == key) & (when < x_until[both]) & (when <= y_until[both])]] = False
        return good

    def _guess(self, word: bytes) -> list[int]:
        ids, at, end, id_of = [], 0, len(word), self.id_of
        while at < end:
            size = min(self.longest.get(word[at:at + 3], 2), end - at)
            while (found := id_of.get(word[at:at + size])) is None:
                size -= 1
            ids.append(found)
            at += size
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Encode one word by applying the merge rules in order."""
        ids: list[int | None] = [self.id_of[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (p := (ids[a], ids[b])) in self.merges:
                    heapq.heappush(heap, (self.merges[p][0], a, p))
        return [i for i in ids if i is not None]

    def _learn_words(self, words: set[str]) -> None:
        """Encode words that aren't known yet."""
        new = [w for w in words if w not in self.words]
        if not new:
            return
        coded = [w.encode("utf-8", "surrogatepass") for w in new]
        guesses = list(map(self._guess, coded))
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(new)), sizes)
        near = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[near] * self.size + flat[near + 1], return_inverse=True)
        failed = np.unique(owner[near[~self.compatible(pairs // self.size, pairs % self.size)[where]]])
        for i in failed.tolist():
            guesses[i] = self.merge(coded[i])
        self.words.update(zip(new, (np.array(g, "<u4").tobytes() for g in guesses)))

    def _learn_chunks(self, chunks: set[str]) -> None:
        """Encode chunks that aren't known yet; special tokens' strings in them give those tokens."""
        if len(self.chunks) + len(self.words) > CACHED_WORDS:
            self.chunks.clear()
            self.words.clear()
        split = {}
        for chunk in [c for c in chunks if c not in self.chunks]:
            parts = self._cut.split(chunk) if self._cut else [chunk]
            split[chunk] = [w for p in parts for w in ([p] if p in self.special else WORDS.findall(p))]
        self._learn_words({w for words in split.values() for w in words if w not in self.special})
        for chunk, words in split.items():
            self.chunks[chunk] = b"".join([self.special[w].to_bytes(4, "little") if w in self.special else self.words[w] for w in words])

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text.

        A text is cut before every space that stands alone between other characters.  No word of the
        vocabulary's pattern crosses such a cut, and most of the chunks have been seen before.
        """
        for part in portions(texts):
            cut = list(map(text_chunks, part))
            self._learn_chunks(set(chain.from_iterable(cut)))
            for chunks in cut:
                yield np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def text_chunks(text: str) -> list[str]:
    """Pieces of ``text`` that encode on their own; joined, they give it back."""
    if "\0" in text or _WIDE.search(text):
        return _SINGLE.split(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary file and process."""
    return Encoder(path)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` per row: the whole text's ids and the text that they give back.

    NULL texts encode as empty ones; repeated rows stay.
    """
    def step(b):
        ids = list(encoder(path).encode_batch([t or "" for t in b["text"]]))
        return {"doc_id": b["doc_id"], "ids": [i.astype(np.int32) for i in ids], "decoded": list(map(encoder(path).decode, ids))}

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), step,
                       "doc_id bigint, ids array<int>, decoded string")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    coded = encode_documents(read(spark, data_dir, "documents"), vocabulary_path())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _id_arrays(batches: Iterator[pa.Array], path: str) -> Iterator[pa.Array]:
    """The ids of all texts in many short arrays, so that a worker never holds the ids of a whole batch."""
    for batch in batches:
        for part in portions(t.as_py() or "" for t in batch):
            ids = list(encoder(path).encode_batch(part))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids).view(np.int32))


def with_token_ids(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the ids of each text in a column ``token_ids`` (``token_ids_`` if that name is taken)."""
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _id_arrays(texts, path)

    return docs.withColumn(free_name(docs, "token_ids"), F.arrow_udf(encode, "array<int>")(F.col(text_col)))
