"""Training sequences of power-of-two length, none of which crosses documents.

A document's ids are cut into as many pieces of the longest length as fit, and the rest into the
powers of two that add up to it.  Every piece is a sequence of its own, without padding.  Pieces of
equal length form a bucket, from which a trainer draws batches of one shape.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.bpe import vocabulary_path
from tickwise.llm.common import map_stream, read
from tickwise.llm.word_tokenizer import word_tokenizer

BATCH_IDS = 1 << 20


def piece_lengths(n: int, longest: int) -> list[int]:
    """The lengths that ``n`` ids are cut into, longest first."""
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length() - 1)) if n >> b & 1]


def pack(docs: DataFrame, vocabulary: str, longest: int = 4096, end_id: int = 2, digests: bool = False, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all of them, ``end_id``
    included.  ``sequence_id`` is unique, with gaps, and ``offset`` is 0, as a sequence holds one piece.
    With ``digests``, ``ids_crc32`` takes the place of ``ids``: their CRC-32 as little-endian 32-bit integers.

    A NULL text holds the end id alone.  Repeated rows and NULL document ids give sequences of their own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest length must be a power of two, not {longest}")

    def cut(batches):
        out, held = [], 0
        for b in batches:
            for doc_id, ids in zip(b["doc_id"], word_tokenizer(vocabulary).encode_batch([t or "" for t in b["text"]])):
                ids = np.append(ids, np.uint32(end_id)).astype("<i4")
                at = 0
                for length in piece_lengths(len(ids), longest):
                    piece = ids[at:at + length]
                    out.append((doc_id, at, length, len(ids), zlib.crc32(piece) if digests else piece))
                    at += length
                held += len(ids)
                if held >= BATCH_IDS:
                    yield dict(zip(columns, zip(*out)))
                    out, held = [], 0
        if out:
            yield dict(zip(columns, zip(*out)))

    columns = ["doc_id", "start", "length", "doc_tokens", "ids_crc32" if digests else "ids"]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = map_stream(rows, cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, " + ("ids_crc32 bigint" if digests else "ids array<int>"))
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences to a new ``folder`` with one sub-folder per length, which a trainer reads on its own."""
    sequences.write.partitionBy("length").parquet(folder)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sequence of the documents, with a digest of its ids."""
    packed = pack(read(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"), digests=True)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
