"""The labelled table of trade setups.

Each row is one setup with an outcome label (``W`` worked, ``L`` did not) and
24 measures.  The landed CSV has an id and an empty trailing column; study
reads drop both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.tables import MEASURES, read_table

LABEL = "outcome"


def read_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed setups with their declared schema."""
    return read_table(spark, data_dir, "setup_samples")


def labeled_table(df: DataFrame, id_col: str = "sample_id") -> DataFrame:
    """Drop the id and every ``unnamed_*`` column; every row is kept, repeats included."""
    return df.drop(id_col, *[c for c in df.columns if c.lower().startswith("unnamed")])


def distinct_setups(df: DataFrame, id_col: str = "sample_id") -> DataFrame:
    """One row per setup id: repeated rows of an id are copies."""
    return df.dropDuplicates([id_col])


def complete_setups(df: DataFrame, measures=MEASURES, id_col: str = "sample_id") -> DataFrame:
    """Distinct setups with every measure present and a numeric label (W = 1)."""
    return (distinct_setups(df, id_col).na.drop("any", subset=list(measures))
            .withColumn("label", (F.col(LABEL) == "W").cast("double")))
