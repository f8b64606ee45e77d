"""The fast word tokenizer against the tokenizers library."""

import random

from tokenizers import Tokenizer

from tickwise.llm.bpe import vocabulary_path
from tickwise.llm.word_tokenizer import WordTokenizer


def test_ids_equal_the_librarys():
    path = vocabulary_path("word_bpe_49k.json")
    own, library = WordTokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    # fragments made up for the test: contractions, signs, special tokens, composed and decomposed letters
    bits = ["River", "stone", "'s", "'S", "'ll", "'", "\"", "...", "12", "3", " ", "  ", "\n", "\t", "é", "É", "ß", "ÿ", "×", "²", "é", "́",
            "Σ", "ς", "İ", "漢字", "🙂", "<|endoftext|>", "<|", "|>", "<|EndOfText|>", " ", " ", "\x1f", "\x7f", "_", "Ÿ", "µ", "ﬁ"]
    texts = ["", "Œuvre d'été", *("".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(20_000))]
    texts += [chr(i) + "a" + chr(i) + " " + chr(i) for i in range(1, 0x3000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in own.encode_batch(texts)] == want
