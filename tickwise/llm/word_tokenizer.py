"""Fast encoding with vocabularies of lower-cased words, equal to the ``tokenizers`` library.

Such a vocabulary cuts a text into runs of letters, single digits and runs of signs, which encode on
their own.  In texts of ASCII and Western European letters a plain pattern finds the same runs, so the
library's model is asked only once for each distinct run.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tickwise.llm.bpe import byte_letters

CACHED_RUNS = 1_000_000
"""Encoded runs that a worker remembers before it starts afresh; it bounds memory, not results."""
_RUNS = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^ \na-z0-9ß-öø-ÿ]+")
_PLAIN = re.compile(r"[ \n!-~À-ÖØ-öø-ÿ]*")


class _Runs(dict):
    """The ids of each run as little-endian 32-bit integers, learnt when first asked for."""

    def __init__(self, model):
        self.model = model
        self.letters = {b: letter for letter, b in byte_letters().items() if letter != chr(b)}

    def __missing__(self, run: str) -> bytes:
        letters = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
        self[run] = ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids


class WordTokenizer:
    """Encodes whole texts; special tokens' strings in them give those tokens, as in the library."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.size = self.library.get_vocab_size()
        self.known = _Runs(self.library.model)

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for text in texts:
            if len(self.known) > CACHED_RUNS:
                self.known.clear()
            yield np.frombuffer(self._plain(text) if _is_plain(text) else self._mixed(text), "<u4")

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, _RUNS.findall(text.lower())))

    def _mixed(self, text: str) -> bytes:
        """Words apart, so that the library itself reads those with other letters or special tokens."""
        return b"".join([self._plain(w) if _is_plain(w) else array("I", self.library.encode(w, add_special_tokens=False).ids).tobytes()
                         for w in text.replace("\n", " ").split(" ")])


def _is_plain(text: str) -> bool:
    return "<|" not in text and _PLAIN.fullmatch(text) is not None


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each vocabulary file and process."""
    return WordTokenizer(path)
