"""Keep one row per key: the greatest by an ordered list of columns.

Rank columns compare descending with nulls ranking above every value; the
remaining columns break exact ties (descending, nulls last), so the result
never depends on input order or exact repeats.

``keep_greatest`` is the batch form: a ``row_number() = 1`` filter that Spark
plans as a window group limit on both sides of the shuffle, so a key
delivered thousands of times (a hot symbol, exact repeats) ships at most one
row per map task.  ``keep_greatest_agg`` is the same selection as a grouped
``max`` over a struct; it also runs as a streaming aggregation, where window
ranking is not available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(df: DataFrame, keys: list[str], order_desc: list[str]):
    rest = [c for c in df.columns if c not in keys and c not in order_desc]
    return ([F.col(c).desc_nulls_first() for c in order_desc]
            + [F.col(c).desc_nulls_last() for c in rest])


def keep_greatest(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_order(df, keys, order_desc))
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def keep_greatest_agg(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    rest = [c for c in payload if c not in order_desc]
    rank_fields = []
    for c in order_desc:
        rank_fields += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c).alias(c)]
    best = F.max(F.struct(*rank_fields, *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c)
                        for c in df.columns])
