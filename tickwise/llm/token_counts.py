"""Document lengths in flat token files, found by their end-of-document ids.

A flat file is a row of fixed-width little-endian ids without header or index.  It is cut into
blocks, and each task reads only the bytes of its own; an array search finds the end ids in each, and a running maximum over the blocks' last ends
tells where the document that a block begins in had started.
"""

from __future__ import annotations

import re

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import map_stream


WHOLE_FILE = (1 << 31) - 1
"""Bytes up to which Spark itself reads a file that isn't in a mounted folder; larger ones are read by Arrow."""
TASK_BYTES = 1 << 26


def _read_range(path: str, start: int, size: int) -> bytes:
    if path.startswith("file:"):
        with open(path.removeprefix("file:"), "rb") as file:
            file.seek(start)
            return file.read(size)
    store, name = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """``path, doc_no, start, n_tokens, ended`` of every document in the flat files of ``folder``.

    ``doc_no`` counts a file's documents from 0, ``start`` the ids before it; ``n_tokens`` includes
    the end id.  Ids after the last end are a document with ``ended`` false.  Empty files have no
    documents.  ``width`` is 2 or 4 bytes.  Files may have any size; outside mounted folders, those
    over ``WHOLE_FILE`` bytes must be in a store that Arrow reads (HDFS, S3, Google or Azure storage).
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    size = block_tokens * width
    numbers = F.explode(F.expr(f"sequence(0L, (length - 1) div {size})"))

    def scan(batches):
        for b in batches:
            for i, (path, length, block) in enumerate(zip(b["path"], b["length"], b["block"])):
                content = b["content"][i] if "content" in b else _read_range(path, block * size, size)
                ids = np.frombuffer(content, f"<u{width}", len(content) // width)
                ends = np.flatnonzero(ids == end_id) + (block * block_tokens + 1)
                yield {"path": [path], "length": [length // width], "block": [block], "ends": [ends]}

    schema = "path string, length bigint, block bigint, ends array<bigint>"
    mounted = files.where(~F.col("path").startswith("file:")).select("path").isEmpty()
    ranged = files if mounted else files.where(F.col("length") > WHOLE_FILE)
    total = ranged.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    scanned = map_stream(ranged.select("path", "length", numbers.alias("block")).repartition(tasks), scan, schema)
    if not mounted:
        whole = files.where(F.col("length") <= WHOLE_FILE).select("path", "length", "content", numbers.alias("block")).select(
            "path", "length", "block", F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("content"))
        scanned = scanned.unionByName(map_stream(whole, scan, schema))
    last = (F.col("block") + 1) * block_tokens >= F.col("length")
    # a file's last block also closes the document that has no end id
    whole = scanned.withColumn("open", last & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(-1)) != F.col("length"))).withColumn(
        "ends", F.when(F.col("open"), F.concat("ends", F.array("length"))).otherwise(F.col("ends")))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = whole.withColumn("from", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(0))).withColumn(
        "first", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    docs = placed.select("path", "from", "first", "ends", "open", F.posexplode("ends").alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("from")).otherwise(F.get("ends", F.col("at") - 1))
    return docs.select("path", (F.col("first") + F.col("at")).alias("doc_no"), start.alias("start"), (F.col("end") - start).alias("n_tokens"),
                       (~F.col("open") | (F.col("at") < F.size("ends") - 1)).alias("ended"))
