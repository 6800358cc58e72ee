"""Point-in-time (interval) joins of dated rows to versioned attributes.

A row matches the version of the same key whose interval contains its date.
``grain='date'`` compares calendar dates (``date(valid_from) <= d <
date(valid_to)``), so a change at 22:00 gives that whole day the new version;
``grain='timestamp'`` compares the day's midnight with the raw instants, so
the change day keeps the old version.

The equality on the key lets Spark use a hash join with the range as a
residual condition: the version table is small and is broadcast when the
adaptive planner measures it under the broadcast threshold, otherwise both
sides shuffle on the key.  Rows per key are bounded by the number of trading
days, so no key can grow a partition without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import date_at_midnight
from tickwright.operators.scd2 import OPEN_END_SENTINEL


def pit_join(rows: DataFrame, versions: DataFrame, how: str = "left", grain: str = "date",
             key: str = "ticker", date_col: str = "price_date",
             carry: list[str] | tuple[str, ...] = ("sector", "valid_from")) -> DataFrame:
    """``rows`` joined to the version valid on each row's ``date_col``."""
    if grain not in ("date", "timestamp"):
        raise ValueError("grain must be 'date' or 'timestamp'")
    end = F.coalesce(F.col("valid_to"), F.lit(OPEN_END_SENTINEL).cast("timestamp_ntz"))
    if grain == "date":
        lo, hi, point = F.to_date(F.col("valid_from")), F.to_date(end), F.col(date_col)
    else:
        lo, hi, point = F.col("valid_from"), end, date_at_midnight(F.col(date_col))
    v = versions.select(F.col(key).alias("__v_key"), lo.alias("__lo"), hi.alias("__hi"),
                        *[F.col(c).alias(f"__v_{c}") for c in carry])
    cond = (F.col(key) == F.col("__v_key")) & (F.col("__lo") <= point) & (point < F.col("__hi"))
    joined = rows.join(v, cond, how)
    return joined.select(*rows.columns, *[F.col(f"__v_{c}").alias(c) for c in carry])
