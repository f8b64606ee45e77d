"""Token files: the ids of whole texts, range-coded in checksummed blocks.

A file set is a Parquet folder.  Each row is one block of whole documents in id order: its file's
number and place, the documents' ids and lengths, and the coded ids.  Blocks decode on their own, so
a lost task repeats only its own.
"""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate, chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.bpe import vocabulary_path
from tickwise.llm.common import map_stream, read
from tickwise.llm.token_coder import decode_block, encode_block
from tickwise.llm.word_tokenizer import word_tokenizer
from tickwise.session import shared_dir

BLOCK_TOKENS = 1 << 20

_ROW = ("part int, block int, start bigint, n_tokens bigint, doc_ids array<bigint>, sizes array<bigint>, coded binary")


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to a new ``folder`` in ascending id order.

    NULL texts hold the end id alone.  NULL document ids come first; rows that share an id follow
    each other in the order of their texts.  ``start`` counts the file's ids before a block.
    """
    def code(batches):
        part, block, start = TaskContext.get().partitionId(), 0, 0
        tokenizer = word_tokenizer(vocabulary)
        ids, held, n = [], [], 0
        for b in chain(batches, [None]):
            for doc_id, tokens in zip(b["doc_id"], tokenizer.encode_batch([t or "" for t in b["text"]])) if b else [(None, None)]:
                if tokens is not None:
                    ids.append(doc_id)
                    held.append(np.append(tokens, np.uint32(end_id)))
                    n += len(held[-1])
                if held and (tokens is None or n >= BLOCK_TOKENS):
                    yield {"part": [part], "block": [block], "start": [start], "n_tokens": [n], "doc_ids": [ids], "sizes": [list(map(len, held))],
                           "coded": [encode_block(np.concatenate(held), max(tokenizer.size, end_id + 1))]}
                    block, start, ids, held, n = block + 1, start + n, [], [], 0

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_stream(ordered, code, _ROW).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, digests: bool = False) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``folder``; ``start`` counts the ids of all documents before it.

    With ``digests`` the ids stay in the tasks that decode them, and ``n_tokens, ids_crc32`` come in
    their place: the CRC-32 of the ids as little-endian 32-bit integers.  A damaged block raises an error.
    """
    blocks = spark.read.schema(_ROW).parquet(folder)
    files = sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row for each file
    before = spark.createDataFrame([(p, s) for (p, _), s in zip(files, accumulate((n for _, n in files), initial=0))], "part int, before bigint")

    def decode(batches):
        word_tokenizer.cache_clear()  # a reused worker may still hold the words it encoded
        for b in batches:
            for first, doc_ids, sizes, coded in zip(b["first"], b["doc_ids"], b["sizes"], b["coded"]):
                ends = np.cumsum(sizes)
                ids = np.split(decode_block(coded).astype("<i4"), ends[:-1])
                out = {"doc_id": doc_ids, "start": first + ends - sizes}
                yield out | ({"n_tokens": sizes, "ids_crc32": [zlib.crc32(i.tobytes()) for i in ids]} if digests else {"ids": ids})

    placed = blocks.join(F.broadcast(before), "part").select((F.col("before") + F.col("start")).alias("first"), "doc_ids", "sizes", "coded")
    return map_stream(placed, decode, "doc_id bigint, start bigint, " + ("n_tokens bigint, ids_crc32 bigint" if digests else "ids array<int>"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' ids to a new folder of token files and report what reading them back gives."""
    folder = f"{shared_dir(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(read(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder, digests=True)
