"""Continuous raw load: landing files streamed into the raw table, each file
key loaded once (by key alone), resumable from the stream checkpoint.

A file key names one landing object, i.e. one file of the source folder; the
first micro-batch that sees a key loads it and later files under the same
key are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.sources.raw_store import RawStore
from tickwright.streaming.landing_stream import evaluated_once, read_landing_stream, run_to_completion


def load_batch(store: RawStore, batch: DataFrame, batch_id: int, load_day: str) -> None:
    """Append the rows of file keys not seen before; a replayed batch id is skipped."""
    if batch_id in store.committed_batches():
        return
    seen = store.ledger().where(F.col("status") == "LOADED").select("file_key").distinct()
    fresh = batch.join(seen, "file_key", "left_anti")
    with evaluated_once(fresh):
        # A batch load compares these with the listing, and skips what was streamed.
        keys = fresh.groupBy("file_key").agg(F.max("file_size").alias("file_size"),
                                             F.max("file_modified_at").alias("file_modified_at"))
        pending = store.stage(fresh.drop("file_size", "file_modified_at"), None, load_day, new_files=keys, batch_id=batch_id)
        if pending.files:
            store.commit(pending)


def stream_raw_load(spark: SparkSession, source_dir: str, store: RawStore, load_day: str,
                    checkpoint: str, max_files_per_trigger: int = 1000):
    """Run the stream over every file available now."""
    stream = read_landing_stream(spark, source_dir, max_files_per_trigger, file_info=True)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(store, batch, batch_id, load_day))
    return run_to_completion(writer, checkpoint)
