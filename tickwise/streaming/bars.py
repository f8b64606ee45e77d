"""Keeping the bar table current from extracts that arrive as a stream.

Extract files land in a folder; a Structured Streaming query reads them in
arrival order and merges each micro-batch into the bar store by (ticker, ts)
with the same rule as batch landing (the latest ``landed_at``, then the larger
``file_id``, wins).  Lateness never drops a line: an extract that lands long
after its last bar still replaces older extracts' bars, because the merge
compares landing times, not event times, and keeps no time-bounded state.

The merge is idempotent and the query checkpoints its progress, so a stop and
restart from the checkpoint -- even one that replays a micro-batch -- ends in
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.bars import normalize_symbol
from tickwise.sources.store import merge_bar_batch, read_store
from tickwise.tables import BAR_LINES


def start_bar_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming merge of extract files under ``source_dir`` into ``store``.

    Returns the running ``StreamingQuery``.  With ``available_now`` the query
    processes every file present and stops; otherwise it keeps running.
    """
    lines = (spark.readStream.schema(BAR_LINES).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir).withColumn("ticker", normalize_symbol("ticker")))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_bar_batch(batch.sparkSession, batch, store)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_bar_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Process every extract file present, then return the bar store."""
    q = start_bar_stream(spark, source_dir, store, checkpoint, files_per_batch, available_now=True)
    q.awaitTermination()
    return read_store(spark, store)
