"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one bucket of a group holds on average.
BUCKET_ROWS = 20_000


def uniform(*columns: Column) -> Column:
    """A repeatable pseudo-random number from 0 up to 1 for each row."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2 ** 53))


def bucket_of(place: Column, rows: int) -> Column:
    """Bucket number that rises with ``place`` (0 to 1), for a table of ``rows``."""
    return F.floor(place * F.lit(max(1, -(-rows // BUCKET_ROWS)))).cast("int")


def bucket_starts(rows: DataFrame, group: str, bucket: str, size: Column) -> DataFrame:
    """(group, bucket, in_bucket, before) with the sum of ``size`` in each bucket
    and in the earlier buckets of its group.  Only these sums are gathered by
    group; the rows themselves are summed before the shuffle."""
    sums = rows.groupBy(group, bucket).agg(F.sum(size).alias("in_bucket"))
    return sums.withColumn("before", F.expr(
        f"sum(in_bucket) over (partition by `{group}` order by `{bucket}`) - in_bucket"))
