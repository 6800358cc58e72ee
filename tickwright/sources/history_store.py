"""Stored type-2 history with closed versions written once.

A run writes the versions it closed and the versions that are open after it,
each under a folder of its own.  The history is every closed version of the
committed runs and the open ones of the last, so runs do not rewrite what can
no longer change.  A run becomes visible by one record of the commit log; one
that dies before leaves files that no reader looks at.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas as S
from tickwright.operators import scd2
from tickwright.workspace import VersionedTable


class HistoryStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = VersionedTable(spark, path)
        self.runs = f"{self.log.path}/runs"

    def last_run(self) -> _dt.datetime | None:
        """Instant of the last committed run."""
        last = self.log.latest()
        return _dt.datetime.fromisoformat(last["meta"]["as_of"]) if last else None

    def open_versions(self) -> DataFrame:
        """Only the folder of the last run is listed and read."""
        last = self.log.latest()
        try:
            return scd2.empty_history(self.spark) if last is None else self.spark.read.schema(
                S.struct(S.HISTORY_DDL)).parquet(f"{self.runs}/run={last['meta']['run']}/open=true")
        except AnalysisException:  # the run left no version open
            return scd2.empty_history(self.spark)

    def history(self) -> DataFrame:
        last = self.log.latest()
        if last is None:
            return scd2.empty_history(self.spark)
        rows = self.spark.read.schema(S.struct(f"{S.HISTORY_DDL}, run STRING, open BOOLEAN")).parquet(self.runs)
        # Both are folder names, so only the folders in use are read.
        current = F.col("open") & (F.col("run") == last["meta"]["run"])
        closed = ~F.col("open") & F.col("run").isin(last["meta"]["closed_in"])
        return rows.where(current | closed).select(*S.HISTORY_COLUMNS)

    def _commit(self, versions: DataFrame, as_of: _dt.datetime, closed_in: list[str]) -> None:
        run = uuid.uuid4().hex
        versions.withColumn("open", F.col("valid_to").isNull()).write.partitionBy("open").parquet(f"{self.runs}/run={run}")
        self.log.commit_path(self.runs, {"as_of": as_of.isoformat(sep=" "), "run": run, "closed_in": [*closed_in, run]})

    def seed(self, history: DataFrame) -> None:
        """Replaces the stored history with ``history``."""
        self._commit(history.select(*S.HISTORY_COLUMNS), scd2.latest_bound(history) or _dt.datetime.min, [])

    def apply(self, current: DataFrame, as_of) -> None:
        """Applies one run of current rows at ``as_of`` and stores the result."""
        as_of = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
        last = self.last_run()
        if last is not None and as_of < last:
            raise ValueError(f"as_of {as_of} is earlier than the last run {last}")
        closed_in = self.log.latest()["meta"]["closed_in"] if last is not None else []
        self._commit(scd2.run_versions(self.open_versions(), current, as_of), as_of, closed_in)
