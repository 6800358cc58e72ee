"""Type-2 slowly changing dimension history (check strategy).

A history row is one version of a key: tracked attributes valid over
``[valid_from, valid_to)``, ``valid_to`` null while the version is open.

``apply_snapshot`` applies one run of current rows at an instant ``as_of``:

=============  ==============  ==================  =================================
open version?  in current?     tracked columns     result
=============  ==============  ==================  =================================
no             yes             n/a                 insert ``[as_of, null)``
yes            yes             equal (null-safe)   unchanged
yes            yes             different           close at ``as_of``; insert new
yes            no              n/a                 close at ``as_of`` (hard delete)
=============  ==============  ==================  =================================

Closed versions never change.  ``derive_history`` computes the result of
applying a whole sequence of runs in one pass (windows per key over the run
sequence) and equals replaying ``apply_snapshot`` run by run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright import schemas as S

OPEN_END_SENTINEL = "9999-12-31 00:00:00"


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.struct(S.HISTORY_DDL))


def version_id(key: Column, valid_from: Column) -> Column:
    """Opaque id of a version: MD5 of key and start instant."""
    return F.md5(F.concat_ws("|", key.cast("string"),
                             F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def wall_clock(value) -> Column:
    """A zone-less instant, the same in every session time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def validated_current(current: DataFrame, key: str = "ticker",
                      tracked: list[str] | tuple[str, ...] = ("sector",),
                      run_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Distinct current rows per key; fails on a null key or on two different
    tracked values for one key (exact repeats count once)."""
    tracked = list(tracked)
    group = [*run_cols, key]
    state = F.struct(*[F.col(c) for c in tracked])
    agg = current.groupBy(*group).agg(F.min(state).alias("__lo"), F.max(state).alias("__hi"))
    checked = agg.where(
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null {key} in current rows")))
        .when(~F.col("__lo").eqNullSafe(F.col("__hi")),
              F.raise_error(F.concat(F.lit(f"conflicting values for {key} "),
                                     F.col(key).cast("string"))))
        .otherwise(F.lit(True)))
    return checked.select(*group, *[F.col(f"__lo.{c}").alias(c) for c in tracked])


def latest_bound(history: DataFrame):
    """Greatest recorded instant (start or end) of a history, or None."""
    return history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]


def apply_snapshot(history: DataFrame, current: DataFrame, as_of,
                   key: str = "ticker", tracked: list[str] | tuple[str, ...] = ("sector",),
                   invalidate_hard_deletes: bool = True, check_as_of: bool = True) -> DataFrame:
    """New history after one snapshot run at ``as_of``."""
    tracked = list(tracked)
    if check_as_of:
        bound = latest_bound(history)
        as_of_value = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
        if bound is not None and as_of_value < bound:
            raise ValueError(f"as_of {as_of_value} is earlier than the recorded bound {bound}")
    closed = history.where(F.col("valid_to").isNotNull()).select(*S.HISTORY_COLUMNS)
    return closed.unionByName(run_versions(history.where(F.col("valid_to").isNull()), current, as_of, key, tracked, invalidate_hard_deletes))


def run_versions(open_versions: DataFrame, current: DataFrame, as_of, key: str = "ticker",
                 tracked: list[str] | tuple[str, ...] = ("sector",), invalidate_hard_deletes: bool = True) -> DataFrame:
    """What one run at ``as_of`` makes of the open versions: those it closes,
    those it leaves open and those it starts."""
    at = wall_clock(as_of)
    cur = validated_current(current, key, tracked).select(
        key, *[F.col(c).alias(f"__c_{c}") for c in tracked], F.lit(True).alias("__in_cur"))
    before = open_versions.select(
        key, *[F.col(c).alias(f"__h_{c}") for c in tracked],
        F.col("valid_from").alias("__h_from"), F.col("scd_id").alias("__h_id"))
    j = before.join(cur, key, "full_outer")
    has_open = F.col("__h_from").isNotNull()
    in_cur = F.col("__in_cur").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"__h_{c}").eqNullSafe(F.col(f"__c_{c}"))
    close_open = (in_cur & ~same) | (~in_cur & F.lit(invalidate_hard_deletes))
    old = F.when(has_open, F.struct(
        F.col(key).alias(key), *[F.col(f"__h_{c}").alias(c) for c in tracked],
        F.col("__h_from").alias("valid_from"),
        F.when(close_open, at).alias("valid_to"),
        F.col("__h_id").alias("scd_id")))
    new = F.when(in_cur & (~has_open | ~same), F.struct(
        F.col(key).alias(key), *[F.col(f"__c_{c}").alias(c) for c in tracked],
        at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        version_id(F.col(key), at).alias("scd_id")))
    touched = j.select(F.inline(F.filter(F.array(old, new), lambda x: x.isNotNull())))
    return touched.select(*S.HISTORY_COLUMNS)


def derive_history(snapshots: DataFrame, run_col: str = "snapshot_at", key: str = "ticker",
                   tracked: list[str] | tuple[str, ...] = ("sector",)) -> DataFrame:
    """History after applying every run of ``snapshots`` in ``run_col`` order,
    each at its own instant, starting from an empty history (hard deletes
    close versions).  A key's run sequence is bounded by the number of runs,
    so the per-key windows stay small however many keys there are."""
    tracked = list(tracked)
    present = validated_current(snapshots.select(run_col, key, *tracked), key, tracked, [run_col])
    by_run = Window.orderBy(run_col)
    # Run instants come from the validated rows, so the snapshot table is
    # scanned once; there is one row per run, a set bounded by the schedule.
    runs = (present.select(run_col).distinct()
            .select(run_col, F.row_number().over(by_run).alias("__run"),
                    F.lead(run_col).over(by_run).alias("__next_at")))
    p = present.join(runs, run_col)
    w = Window.partitionBy(key).orderBy("__run")
    state = F.struct(*[F.col(c) for c in tracked])
    starts = (F.lag("__run").over(w).isNull()
              | (F.lag("__run").over(w) != F.col("__run") - F.lit(1))
              | ~state.eqNullSafe(F.lag(state).over(w)))
    numbered = p.withColumn("__starts", starts.cast("int")).withColumn(
        "__version", F.sum("__starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy(key, "__version", *tracked).agg(
        F.min(run_col).alias("valid_from"),
        F.max(F.struct("__run", "__next_at")).alias("__last"))
    return versions.select(
        key, *tracked, F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.col("__last.__next_at").cast("timestamp_ntz").alias("valid_to"),
        version_id(F.col(key), F.col("valid_from")).alias("scd_id"))


def backdate_first_versions(history: DataFrame, initial_valid_from, key: str = "ticker") -> DataFrame:
    """Move each key's earliest version start back to ``initial_valid_from``
    so prices before the first snapshot still find a version."""
    first = F.min("valid_from").over(Window.partitionBy(key))
    start = F.when(F.col("valid_from") == first, wall_clock(initial_valid_from)).otherwise(F.col("valid_from"))
    out = history.withColumn("valid_from", start)
    return out.withColumn("scd_id", version_id(F.col(key), F.col("valid_from"))).select(*history.columns)


def sector_changes(history: DataFrame, key: str = "ticker", tracked: str = "sector") -> DataFrame:
    """Pairs of consecutive versions where one ends exactly when the next
    starts: a recorded change of the tracked attribute."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev_to = F.lag("valid_to").over(w)
    prev_val = F.lag(tracked).over(w)
    return (history.select(key, tracked, "valid_from",
                           prev_to.alias("__prev_to"), prev_val.alias("__prev_val"))
            .where(F.col("__prev_to") == F.col("valid_from"))
            .select(key, F.col("valid_from").alias("changed_at"),
                    F.col("__prev_val").alias(f"old_{tracked}"), F.col(tracked).alias(f"new_{tracked}")))


# Oracle: company history from every snapshot run, over company_snapshots (DuckDB).
COMPANY_HISTORY_SQL = """
WITH present AS (
  SELECT DISTINCT snapshot_at, ticker, sector FROM company_snapshots
), runs AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS run_no,
         lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
  FROM (SELECT DISTINCT snapshot_at FROM company_snapshots)
), seq AS (
  SELECT p.ticker, p.sector, p.snapshot_at, r.run_no, r.next_at,
         lag(r.run_no) OVER (PARTITION BY p.ticker ORDER BY r.run_no) AS prev_no,
         lag(p.sector) OVER (PARTITION BY p.ticker ORDER BY r.run_no) AS prev_sector
  FROM present p JOIN runs r USING (snapshot_at)
), flagged AS (
  SELECT *, sum(CASE WHEN prev_no IS NULL OR prev_no <> run_no - 1
                      OR prev_sector IS DISTINCT FROM sector THEN 1 ELSE 0 END)
            OVER (PARTITION BY ticker ORDER BY run_no ROWS UNBOUNDED PRECEDING) AS version_no
  FROM seq
), versions AS (
  SELECT ticker, sector, version_no, min(snapshot_at) AS valid_from, max(run_no) AS last_run
  FROM flagged GROUP BY ticker, version_no, sector
)
SELECT v.ticker, v.sector, v.valid_from, r.next_at AS valid_to
FROM versions v JOIN runs r ON r.run_no = v.last_run
"""
