"""Mixing sources to target weights, in DataFrame operations only.

Sources get a share of the mix by weight, none more than a fixed multiple of
its own size.  A source's target is cut into blocks of its documents in random
order.  A splitting tree then deals the blocks to output shards: at each node
the blocks are drawn without replacement into two halves of exact size, so the
numbers per source follow a multivariate hypergeometric law.  Shards hold
disjoint blocks and are shuffled on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running_totals import bucket_of, bucket_starts, uniform

#: Words of a text: runs of anything but space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn.  What a
    source cannot take below ``most_repeats`` times its size is shared out
    among the others by weight: in order of the level at which sources fill
    up, all before the first that stays below its limit are full.
    """
    turn = F.expr("row_number() over (order by source asc nulls last)")
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((turn - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * float(most_repeats))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", F.expr(
                f"({share} * sum(source_size) over () - coalesce(sum(most) over (order by full_at, source"
                " rows between unbounded preceding and 1 preceding), 0))"
                " / sum(weight) over (order by full_at, source rows between current row and unbounded following)"))
            .withColumn("common", F.expr("max(case when full_at > level then level end) over ()"))
            .select("source", "source_size", F.when(F.col("full_at") <= F.col("level"), F.col("most"))
                    .otherwise(F.col("common") * F.col("weight")).alias("target")))


def dealt_blocks(targets: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """(source, source_size, target, dealt): the shard of each of its blocks."""
    block = F.expr(f"sum(target) over () / {shards * blocks_per_shard}")
    counted = targets.withColumn("blocks", F.when(F.col("target") > 0, F.greatest(
        F.round(F.col("target") / block), F.lit(1))).otherwise(0).cast("int"))
    tree = (counted.where("blocks > 0").select("source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
            .withColumn("low", F.lit(0)).withColumn("high", F.lit(shards)))
    for _ in range((shards - 1).bit_length()):
        drawn = f"row_number() over (partition by low, high order by xxhash64(source, block, low, high, {seed}), source, block)"
        tree = (tree.withColumn("middle", F.expr("low + (high - low) div 2").cast("int"))
                .withColumn("left", F.expr(f"{drawn} * (high - low) <= count(*) over (partition by low, high) * (middle - low)"))
                .select("source", "block",
                        F.expr("case when high - low < 2 or left then low else middle end").alias("low"),
                        F.expr("case when high - low < 2 or not left then high else middle end").alias("high")))
    dealt = tree.groupBy("source").agg(F.expr("transform(array_sort(collect_list(struct(block, low))), x -> x.low)").alias("dealt"))
    return (counted.join(dealt.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
            .select("source", "source_size", "target", F.coalesce("dealt", F.expr("cast(array() as array<int>)")).alias("dealt")))


def mix_plan(rows: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
             weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
             shards: int = 8, blocks_per_shard: int = 128, seed: int = 1) -> DataFrame:
    """Each row of ``rows`` as struct ``row``, with its ``size``, its source's
    ``source_size`` and ``target``, and ``shards``: the output shard of each
    copy that the mix takes (none, or up to ``most_repeats``).

    The mix holds ``share`` times the summed size.  A source's copies miss its
    target by a few words where it has many documents, else by less than one.  Null sources form a source of their
    own; rows of size 0 are taken like others of their source unless every row
    is empty.  Repeated rows are separate documents.  The result depends only
    on the rows and ``seed``.
    """
    n = rows.count()
    placed = rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"),
                         uniform(F.col(key), F.lit(seed)).alias("key_place"))
    placed = placed.withColumn("place", uniform(F.col("key_place"), F.col("size"))).drop("key_place")
    placed = placed.withColumn("bucket", bucket_of(F.col("place"), n))
    starts = bucket_starts(placed, "source", "bucket", F.col("size"))
    targets = source_targets(starts.groupBy("source").agg(F.sum("in_bucket").alias("source_size")), weights, share, most_repeats)
    blocks = dealt_blocks(targets, shards, blocks_per_shard, seed)

    # Where a point of a source's order falls among its blocks, on each pass over the source.
    at = lambda words, turn: (f"cast(floor(({turn} * source_size + {words}) / target * size(dealt)) as int)")
    slices = [F.expr(f"slice(dealt, least({at('before', t)}, size(dealt) - 1) + 1,"
                     f" {at('before + in_bucket', t)} - {at('before', t)} + 1)") for t in range(most_repeats)]
    starts = starts.withColumnsRenamed({"source": "of_source", "bucket": "of_bucket"}).join(
        blocks, F.col("of_source").eqNullSafe(F.col("source"))).select(
        "of_source", "of_bucket", "before", "in_bucket", "source_size", "target", F.size("dealt").alias("blocks"),
        F.when(F.col("target") > 0, F.array(*slices)).alias("slices"))
    joined = placed.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    ordered = joined.withColumn("start", F.expr(
        "before + sum(size) over (partition by source, bucket order by place rows between unbounded preceding and current row) - size"))
    # The whole passes over the source, then those rows of the last pass that start before the target is full.
    last = (ordered.withColumn("passes", F.when(F.col("target") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumn("more", F.col("start") + F.col("size") / 2 < F.col("left"))
            .withColumn("short", F.when((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("in_bucket")),
                                        F.expr("left - before - sum(if(more, size, 0)) over (partition by source, bucket)"))))
    # Where the last pass ends, the one row whose size makes up best for what is missing or too much changes sides.
    swapped = last.withColumn("swap", F.expr(
        "short is not null and more = (short < 0) and abs(abs(short) - size) < abs(short) and row_number() over"
        " (partition by source, bucket order by more = (short < 0) desc, abs(abs(short) - size), place) = 1"))
    start = swapped.withColumn("copies", F.expr("cast(passes + if(more <> swap, 1, 0) as int)"))
    copies = F.expr("""
        transform(slice(sequence(0, copies), 1, copies),
                  t -> element_at(slices[t], cast(least(floor((t * source_size + start) / target * blocks), blocks - 1)
                                     - least(floor((t * source_size + before) / target * blocks), blocks - 1) as int) + 1))""")
    return start.select("row", "size", "source_size", "target", F.coalesce(
        F.when(F.col("target") > 0, copies), F.expr("cast(array() as array<int>)")).alias("shards"))


def mixed(plan: DataFrame, spread: int = 64, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of the planned rows, one row per copy, each
    shard's copies together in random order.  ``spread`` bounds the tasks over
    which one shard's rows are dealt."""
    copies = plan.select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.to_json(F.struct("row.doc_id")), F.col("copy"), F.col("shard"), F.lit(seed))
    return (copies.withColumn("order", order).repartition("shard", F.pmod("order", F.lit(spread)))
            .sortWithinPartitions("shard", "order").select("row.*"))
