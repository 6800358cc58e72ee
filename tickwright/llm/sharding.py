"""Sharding by weighted rendezvous hashing.

Every shard bids for a record with a number drawn from a hash of the record's
key and the shard; the highest bid wins.  A new shard can only win records, so
the others keep what it does not take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running_totals import bucket_of, bucket_starts, uniform


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0 to ``len(weights) - 1``) of a key; shard i wins a share of keys
    in proportion to ``weights[i]``.  All null keys go to one shard."""
    bids = [F.struct((F.lit(float(w)) / -F.log(uniform(key, F.lit(i)) + F.lit(2.0 ** -60))).alias("bid"), F.lit(i).alias("shard"))
            for i, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*bids))["shard"]


def assign_shards(rows: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Each row of ``rows`` as struct ``row``, with its ``shard`` and its ``slot``
    there, gapless from 0.

    The shard depends on the key and the weights alone.  Rows with equal keys
    share a shard and have slots of their own.
    """
    n = rows.count()
    placed = rows.select(F.struct("*").alias("row"), rendezvous_shard(F.col(key), weights).alias("shard"),
                         uniform(F.xxhash64(F.struct("*")), F.lit(len(weights))).alias("place"))
    placed = placed.withColumn("bucket", bucket_of(F.col("place"), n))
    starts = bucket_starts(placed, "shard", "bucket", F.lit(1)).select("shard", "bucket", "before")
    return placed.join(starts, ["shard", "bucket"]).select("row", "shard", F.expr(
        "before + row_number() over (partition by shard, bucket order by place) - 1").alias("slot"))
