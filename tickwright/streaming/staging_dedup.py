"""Streaming deduplication of landing rows into a keyed staging table.

The stored table is the only memory of past rows: the rows of each micro-batch
compete with the stored row of their (ticker, trading day), so a late delivery
is never dropped, no key is kept twice, and the stream itself has no state.  A
batch reads and rewrites only the trading months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas as S
from tickwright.operators.merge import merge_staging
from tickwright.operators.staging import dedup_latest, staged_rows
from tickwright.sources.landing import typed_landing
from tickwright.streaming.landing_stream import evaluated_once, read_landing_stream, run_to_completion
from tickwright.workspace import PartitionedStore, VersionedTable


def upsert_by_key(table: VersionedTable, updates: DataFrame, batch_id: int, keys: list[str],
                  schema) -> None:
    """Replace the rows of ``keys`` present in ``updates``; a replayed batch is skipped."""
    last = table.latest()
    if last is not None and last["meta"].get("batch_id", -1) >= batch_id:
        return
    current = table.read(schema)
    if current is None:
        merged = updates
    else:
        merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    table.commit(merged, meta={"batch_id": batch_id})


def merge_batch(store: PartitionedStore, batch: DataFrame, batch_id: int, load_day: str) -> None:
    """Merges the cleaned rows of a micro-batch into the stored table; a
    replayed batch is skipped."""
    if store.meta().get("batch_id", -1) >= batch_id:
        return
    # One row for each key is kept while the batch is used.
    rows = dedup_latest(staged_rows(typed_landing(batch, load_day)))
    with evaluated_once(rows):
        months = store.values_of(rows)
        if months:
            merged = merge_staging(store.read("staging", S.struct(S.STAGING_DDL), months), rows)
            store.commit({"staging": (merged, months)}, meta={"batch_id": batch_id}, in_place=True)


def stream_staging(spark: SparkSession, source_dir: str, store: PartitionedStore, load_day: str,
                   checkpoint: str, max_files_per_trigger: int = 1000):
    """Stream landing files into a staging table stored per trading month."""
    stream = read_landing_stream(spark, source_dir, max_files_per_trigger)
    return run_to_completion(stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch(store, batch, batch_id, load_day)), checkpoint)
