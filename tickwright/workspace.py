"""Shared storage for tables the jobs write.

Jobs that persist tables (staging versions, company history, marts, raw loads)
write under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so lost executors never lose committed
output.  Nothing here deletes files: every write goes to a fresh directory and
becomes visible through an append-only commit log (see ``VersionedTable``).
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How stored tables are encoded.  Keys in hexadecimal take half the space under
# zstd.  A day has each company key once, so pages hold the rows of several days
# and the dictionary all of their keys; with Parquet's usual sizes a table of many
# tickers would repeat the whole key in every row.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 << 20,
                   "parquet.page.size": 16 << 20, "parquet.page.row.count.limit": 1 << 18}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used directory path under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return "/".join([shared_root(spark), "tickwright", *parts, f"{stamp}-{uuid.uuid4().hex[:12]}"])


def append_record(spark: SparkSession, log_dir: str, record: dict, schema: T.StructType) -> None:
    """Append one JSON-lines record file to a commit-log folder.

    The record is written under a hidden temporary name and renamed into
    place, so readers (which skip names starting with '.') never see a
    partial record.  File systems pyarrow cannot reach fall back to a small
    Spark write.
    """
    name = f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex}.json"
    line = json.dumps(record, default=str) + "\n"
    try:
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(log_dir)
    except Exception:
        fs = None
    if fs is not None:
        fs.create_dir(base, recursive=True)
        tmp = f"{base}/.{name}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(line.encode("utf-8"))
        fs.move(tmp, f"{base}/{name}")
        return
    (spark.createDataFrame([tuple(record[f.name] for f in schema.fields)], schema)
     .coalesce(1).write.mode("append").json(log_dir))


def _move(fs, source: str, target: str) -> None:
    fs.move(source, target)


def _moves_folders(fs) -> bool:
    """Whether a folder moves at once; object stores copy every file of it."""
    return fs.type_name in ("local", "hdfs")


def _swap_moves(fs, folder: str, written: str, replaced: str) -> list[tuple[str, str]]:
    """Moves that put ``written`` in the place of ``folder``: two folders where
    the file system can move one at once, else every file."""
    import pyarrow.fs as pafs
    if _moves_folders(fs):
        old = [(folder, replaced)] if fs.get_file_info(folder).type == pafs.FileType.Directory else []
        return [*old, (written, folder)]
    files = lambda path: [f.base_name for f in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)) if f.is_file]
    return [(f"{a}/{name}", f"{b}/{name}") for a, b in ((folder, replaced), (written, folder)) for name in files(a)]


def finish_swaps(folder: str) -> int:
    """Completes the replacements of ``folder`` that were cut short; returns
    how many.

    A replacement is recorded, with every move it takes, once its new rows are
    all written.  From then on it can be completed from any point: a move whose
    source is still there is made again.
    """
    import pyarrow.fs as pafs
    fs, base = pafs.FileSystem.from_uri(folder)
    parent, name = base.rstrip("/").rsplit("/", 1)
    records = {f.base_name: f.path for f in fs.get_file_info(pafs.FileSelector(f"{parent}/_swaps/{name}", allow_not_found=True))}
    open_swaps = sorted(x for x in records if x.endswith(".json") and x.replace(".json", ".done") not in records)
    for record in open_swaps:
        with fs.open_input_stream(records[record]) as source:
            moves = json.loads(source.read())
        for source, target in moves:
            if fs.get_file_info(source).type != pafs.FileType.NotFound:
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                _move(fs, source, target)
        _put(fs, records[record].replace(".json", ".done"), b"")
    return len(open_swaps)


def _put(fs, path: str, content: bytes) -> None:
    """Writes a small file that appears whole or not at all."""
    folder, name = path.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    with fs.open_output_stream(f"{folder}/.{name}.tmp") as out:
        out.write(content)
    fs.move(f"{folder}/.{name}.tmp", path)


def replace_files(df: DataFrame, folder: str) -> int:
    """Makes the Parquet files of ``folder`` those of ``df``; returns the rows.

    A plain read of ``folder`` finds each current row once.  New rows are
    written beside it and then take its place; what was there stays in a hidden
    folder.  Without rows nothing changes.  A run that dies before the new rows
    are complete leaves the old ones; one that dies later is completed by the
    next call or by ``finish_swaps``.
    """
    import pyarrow.fs as pafs
    finish_swaps(folder)
    spark = df.sparkSession
    run = f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:12]}"
    parent, name = folder.rstrip("/").rsplit("/", 1)
    df.write.parquet(f"{parent}/_swaps/{name}/{run}/written")
    rows = spark.read.schema(df.schema).parquet(f"{parent}/_swaps/{name}/{run}/written").count()
    if rows:
        fs, base = pafs.FileSystem.from_uri(folder)
        log = f"{base.rstrip('/').rsplit('/', 1)[0]}/_swaps/{name}"
        moves = _swap_moves(fs, base.rstrip("/"), f"{log}/{run}/written", f"{log}/{run}/replaced")
        _put(fs, f"{log}/{run}.json", json.dumps(moves).encode())
        finish_swaps(folder)
    return rows


_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("data_path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("meta", T.StringType()),
])


class VersionedTable:
    """A table stored as immutable versions plus an append-only commit log.

    ``commit(df)`` writes the data to a new directory, then appends one log
    record naming it.  Readers resolve the newest logged version, so a writer
    that dies mid-write leaves only an unreferenced directory and the previous
    version stays readable until the new one commits.  One writer at a time
    is assumed, as for a scheduled nightly job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"
        self._latest: dict | None = None

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def latest(self) -> dict | None:
        if self._latest is not None:
            return self._latest
        row = self.log().orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        rec = row[0].asDict()
        rec["meta"] = json.loads(rec["meta"] or "{}")
        self._latest = rec
        return rec

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        rec = self.latest()
        if rec is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(rec["data_path"])

    def write_data(self, df: DataFrame, sort_by: list[str] | None = None,
                   partitions: int | None = None) -> str:
        """Write a not-yet-committed version; returns its directory."""
        data_path = f"{self.path}/data/v-{uuid.uuid4().hex}"
        out = df
        if sort_by and partitions == 1:
            out = out.coalesce(1).sortWithinPartitions(*sort_by)
        elif sort_by:
            out = (out.repartitionByRange(partitions, *sort_by) if partitions
                   else out.repartitionByRange(*sort_by))
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(data_path)
        return data_path

    def commit_path(self, data_path: str, meta: dict | None = None) -> int:
        current = self.latest()
        version = 1 if current is None else int(current["version"]) + 1
        committed_at = _dt.datetime.now(_dt.timezone.utc).isoformat()
        append_record(self.spark, self.log_path,
                      {"version": version, "data_path": data_path, "committed_at": committed_at,
                       "meta": json.dumps(meta or {}, sort_keys=True, default=str)}, _LOG_SCHEMA)
        self._latest = {"version": version, "data_path": data_path,
                        "committed_at": committed_at, "meta": meta or {}}
        return version

    def commit(self, df: DataFrame, meta: dict | None = None,
               sort_by: list[str] | None = None, partitions: int | None = None) -> int:
        """Replace the table in full with ``df`` as a new version."""
        return self.commit_path(self.write_data(df, sort_by, partitions), meta)


class PartitionedStore:
    """Versioned tables stored as one folder per partition value, where a
    commit rewrites only the partitions it touches.

    Each log record maps, per table, every partition value to its current
    folder.  A commit writes the touched partitions of one or more tables
    into fresh folders and carries every other entry over unchanged, so a
    daily merge that touches the last few months rewrites those months only,
    and tables committed together (staging and fact) always advance
    together.  Readers see the newest committed mapping, never a half-written
    one.
    """

    def __init__(self, spark: SparkSession, path: str, part_expr: Column, part_name: str = "part",
                 cluster_by: list[str] | None = None):
        self.log = VersionedTable(spark, path)
        self.spark = spark
        self.part_expr = part_expr
        self.part_name = part_name
        # Columns that order rows inside a partition; they also let a large
        # partition value spread over several tasks and files.
        self.cluster_by = cluster_by or []

    def meta(self) -> dict:
        rec = self.log.latest()
        return {} if rec is None else rec["meta"]

    def parts(self, table: str) -> dict[str, str]:
        return dict(self.meta().get("tables", {}).get(table, {}))

    def read(self, table: str, schema: T.StructType, values: list[str] | None = None) -> DataFrame:
        """The table, or only the folders of the given partition values."""
        parts = self.parts(table)
        paths = sorted(parts[v] for v in (parts if values is None else parts.keys() & set(values)))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def values_of(self, df: DataFrame) -> list[str]:
        """Distinct partition values of ``df`` (a short list, e.g. one per month)."""
        return sorted(r[0] for r in df.select(self.part_expr.alias("v")).distinct().collect())

    def commit(self, updates: dict[str, tuple[DataFrame | Callable[[DataFrame], DataFrame], list[str] | None]],
               sort_by: dict[str, list[str]] | None = None, meta: dict | None = None, in_place: bool = False) -> None:
        """For each table, replace the partitions listed (every partition
        when None) with the partitions present in the given rows; keep the
        rest.  A listed partition absent from the rows is dropped.

        Instead of rows, a table can have a function that makes them from the
        rows just written for the table before it.  With ``in_place`` the rows
        are already dealt out by the ordering columns and are not shuffled.
        """
        tables = {name: dict(parts) for name, parts in self.meta().get("tables", {}).items()}
        root = f"{self.log.path}/data/v-{uuid.uuid4().hex}"
        col = f"__{self.part_name}"
        before = None
        for name, (rows, touched) in updates.items():
            rows = rows(before) if callable(rows) else rows
            out = rows.withColumn(col, self.part_expr)
            keys = (sort_by or {}).get(name) or self.cluster_by
            if in_place:
                out = out.sortWithinPartitions(col, *keys)
            else:
                out = (out.repartitionByRange(col, *keys).sortWithinPartitions(*keys) if keys
                       else out.repartition(col))
            folder = f"{root}/{name}"
            out.write.partitionBy(col).options(**PARQUET_OPTIONS).parquet(folder)
            before = self.spark.read.schema(rows.schema).parquet(folder).drop(col)
            try:
                written = [r[0] for r in self.spark.read.parquet(folder)
                           .select(F.col(col).cast("string")).distinct().collect()]
            except AnalysisException:
                written = []
            old = tables.get(name, {})
            parts = {} if touched is None else {k: v for k, v in old.items() if k not in set(touched)}
            for value in written:
                parts[value] = f"{folder}/{col}={value}"
            tables[name] = parts
        self.log.commit_path(root, {**(meta or {}), "tables": tables})
