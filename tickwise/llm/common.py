"""Helpers shared by the text operators: Arrow map steps, unused names and a table reader."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, step: Callable[[dict[str, list]], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``step`` to Arrow batches on the executors.

    ``step`` takes the batch as a dict of Python lists and returns the new columns
    as a dict of lists or NumPy arrays in the order of ``schema``.
    """
    return map_stream(df, lambda batches: (step(b) for b in batches), schema)


def map_stream(df: DataFrame, step: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, object]]],
               schema: str) -> DataFrame:
    """Like ``map_batches`` for steps that carry state from one batch of a partition to the next."""
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in step(b.to_pydict() for b in batches):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
        "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
    }[kind.simpleString()]


def portions(texts: Iterable[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters, so that a step's own copies stay small."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= chars:
            yield part
            part, held = [], 0
    if part:
        yield part


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores added until no column of ``df`` has it, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
