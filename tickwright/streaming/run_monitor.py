"""Per extraction run seen on the landing stream: rows, files and tickers.

Runs are keyed by their extraction instant.  Distinct counts are kept
exactly as sets in the aggregation state (bounded by the files and symbols
of one run) and emitted in update mode to a table keyed by the instant.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickwright.functions import clean_ticker
from tickwright.streaming.landing_stream import read_landing_stream, run_to_completion
from tickwright.streaming.staging_dedup import upsert_by_key
from tickwright.workspace import VersionedTable

RUN_MONITOR_DDL = "extracted_at TIMESTAMP, rows BIGINT, files BIGINT, tickers BIGINT"


def run_stats(stream):
    ticker = clean_ticker(F.col("ticker"))
    usable = F.when(ticker.isNotNull() & (ticker != F.lit("")), ticker)
    return stream.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("file_key")).cast("bigint").alias("files"),
        F.size(F.collect_set(usable)).cast("bigint").alias("tickers"))


def stream_run_monitor(spark: SparkSession, source_dir: str, table: VersionedTable,
                       checkpoint: str, max_files_per_trigger: int = 1000):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(RUN_MONITOR_DDL)
    stats = run_stats(read_landing_stream(spark, source_dir, max_files_per_trigger))
    writer = stats.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_by_key(table, batch, batch_id, ["extracted_at"], schema))
    return run_to_completion(writer, checkpoint)
