"""Object-store listings: run partitions, manifests, reconciliation, publish.

A listing is a DataFrame ``(object_key, size_bytes, modified_at)``; it can
come from a stored inventory table or from ``list_objects`` over any Hadoop
file system URI.  Price files live under ``raw/date=<run_date>/...``; the
partition name is a string so that ``test_...`` runs fit beside dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import size_mb
from tickwright.workspace import new_dir

RUN_PREFIX = "raw/date="
# Object keys of price files: the whole key matches, '.' being any character.
PRICE_FILE_PATTERN = ".*prices.parquet"


def partition_name(key):
    """Text between the first 'raw/date=' and the next '/', null when absent."""
    return F.when(key.contains(RUN_PREFIX), F.regexp_extract(key, r"raw/date=([^/]*)", 1))


def latest_partition(objects: DataFrame) -> DataFrame:
    """One row: the greatest run partition name not containing 'test';
    evaluating it fails when there is none."""
    names = objects.select(partition_name(F.col("object_key")).alias("run_date"))
    best = names.where(F.col("run_date").isNotNull() & ~F.col("run_date").contains("test")).agg(
        F.max("run_date").alias("run_date"))
    return best.select(F.when(F.col("run_date").isNull(),
                              F.raise_error(F.lit("no run partition found")))
                       .otherwise(F.col("run_date")).alias("run_date"))


def partition_manifest(objects: DataFrame, run_date: str) -> DataFrame:
    """Objects under one run partition with their size in MiB and
    ``exists``; a single all-null row with ``exists = false`` when empty."""
    prefix = f"{RUN_PREFIX}{run_date}/"
    found = objects.where(F.col("object_key").startswith(prefix)).select(
        "object_key", size_mb(F.col("size_bytes")).alias("size_mb"), F.lit(True).alias("exists"))
    missing = (found.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
               .select(F.lit(None).cast("string").alias("object_key"),
                       F.lit(None).cast("double").alias("size_mb"), F.lit(False).alias("exists")))
    return found.unionByName(missing)


def price_objects(objects: DataFrame, pattern: str = PRICE_FILE_PATTERN) -> DataFrame:
    """Objects whose whole key matches ``pattern`` (markers, checksums and
    manifests excluded)."""
    return objects.where(F.col("object_key").rlike(f"^(?:{pattern})$"))


def _listing(batches):
    """mapInPandas function listing what lies in each folder."""
    import pandas as pd
    import pyarrow.fs as pafs
    for pdf in batches:
        for path in pdf["path"]:
            fs, base = pafs.FileSystem.from_uri(path)
            found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
            if not found:
                continue
            yield pd.DataFrame({
                "path": [path.rstrip("/") + f.path[len(base.rstrip("/")):] for f in found],
                "folder": [f.type == pafs.FileType.Directory for f in found],
                "size_bytes": [f.size or 0 for f in found],
                "modified_at": pd.to_datetime([f.mtime_ns for f in found], utc=True).floor("ms")})


def spread(rows: DataFrame, column: str) -> DataFrame:
    """Deals small rows that stand for much work over as many tasks as a
    shuffle has; without a number they would be merged into one."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file under ``root/prefix``, markers and side files included, with
    keys relative to ``root``.

    Folders are listed level by level, those of a level in parallel; contents
    are not read.  The listing of each level is stored, so it is made once.
    """
    ddl = "path STRING, folder BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP"
    record, level = new_dir(spark, "listings"), 0
    folders = spark.createDataFrame([(f"{root.rstrip('/')}/{prefix}".rstrip("/"),)], "path STRING")
    while level == 0 or not folders.isEmpty():
        (spread(folders, "path") if level else folders).mapInPandas(_listing, ddl).write.parquet(f"{record}/level={level}")
        folders = spark.read.schema(ddl).parquet(f"{record}/level={level}").where("folder").select("path")
        level += 1
    return spark.read.schema(ddl).parquet(*[f"{record}/level={k}" for k in range(level)]).where("not folder").select(
        F.substring("path", F.lit(len(root.rstrip("/")) + 2), F.length("path")).alias("object_key"), "size_bytes", "modified_at")


def _copy_files(dst_root: str):
    """mapInPandas function copying each src_path to its key under dst_root."""
    def copy(batches):
        import os
        import shutil

        import pandas as pd
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(dst_root)
        for pdf in batches:
            sizes = []
            for path, key in zip(pdf["src_path"], pdf["object_key"]):
                source, name = pafs.FileSystem.from_uri(path)
                target = f"{base.rstrip('/')}/{key}"
                fs.create_dir(os.path.dirname(target), recursive=True)
                with source.open_input_stream(name) as src, fs.open_output_stream(target) as out:
                    shutil.copyfileobj(src, out, 8 << 20)
                    sizes.append(out.tell())
            yield pd.DataFrame({"object_key": pdf["object_key"], "bytes": sizes})
    return copy


def copy_objects(spark: SparkSession, sources: DataFrame, dst_root: str) -> DataFrame:
    """Distributed copy of files ``(src_path, object_key)`` to
    ``dst_root/object_key`` on any file system pyarrow reaches (local, S3,
    HDFS, GCS), a few megabytes at a time.  Returns (object_key, bytes) per
    copied file; evaluating it copies."""
    return spread(sources.select("src_path", "object_key"), "object_key").mapInPandas(
        _copy_files(dst_root), "object_key STRING, bytes BIGINT")


def publish_partition(spark: SparkSession, store_root: str, destination: str | None,
                      run_date: str | None = None) -> DataFrame:
    """Copy the newest non-test run partition (or ``run_date``) of the store
    under ``destination``, confirm every copy exists with the same size, and
    return the copied price objects with their size in MiB."""
    if not destination:
        raise ValueError("no destination is configured for publishing")
    objects = list_objects(spark, store_root)
    if run_date is None:
        run_date = latest_partition(objects).first()[0]
    prefix = f"{RUN_PREFIX}{run_date}/"
    part = objects.where(F.col("object_key").startswith(prefix))
    base = store_root.rstrip("/")
    sources = part.select(F.concat(F.lit(base + "/"), F.col("object_key")).alias("src_path"), "object_key")
    record = new_dir(spark, "published")
    copy_objects(spark, sources, destination).write.parquet(record)
    copied = spark.read.schema("object_key STRING, bytes BIGINT").parquet(record)
    verified = list_objects(spark, destination, prefix)
    missing = copied.join(verified, (copied.object_key == verified.object_key)
                          & (copied.bytes == verified.size_bytes), "left_anti").count()
    if missing:
        raise RuntimeError(f"{missing} copied objects could not be confirmed under {destination}")
    return (verified.where(F.col("object_key").endswith("prices.parquet"))
            .select("object_key", size_mb(F.col("size_bytes")).alias("size_mb")))


def reconcile(objects: DataFrame, ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Per price file: in the lake, loaded, changed since load, raw rows and
    a status ('unloaded', 'stale', 'orphan' or 'ok').

    Ledger and raw table are reduced to one row per file before the full
    outer joins, so the hot files of the raw table cost one partial row each.
    """
    lake = price_objects(objects).select(
        F.col("object_key").alias("file_key"), "size_bytes", "modified_at", F.lit(True).alias("in_lake"))
    loaded = (ledger.where(F.col("status") == "LOADED")
              .select("file_key", "file_size", "file_modified_at"))
    lake_loaded = (lake.join(loaded, "file_key", "left")
                   .groupBy("file_key").agg(
                       F.max(F.col("file_size").isNotNull()).alias("loaded"),
                       F.max((F.col("file_size") == F.col("size_bytes"))
                             & (F.col("file_modified_at") == F.col("modified_at"))).alias("match")))
    ledger_files = ledger.groupBy("file_key").agg(
        F.max(F.col("status") == "LOADED").alias("ledger_loaded"))
    raw_files = raw.groupBy(F.col("source_file").alias("file_key")).agg(
        F.count(F.lit(1)).alias("raw_rows"))
    files = (lake.select("file_key", "in_lake")
             .join(ledger_files, "file_key", "full_outer")
             .join(raw_files, "file_key", "full_outer")
             .join(lake_loaded, "file_key", "left"))
    in_lake = F.coalesce(F.col("in_lake"), F.lit(False))
    loaded_flag = F.coalesce(F.col("ledger_loaded"), F.lit(False))
    changed = in_lake & loaded_flag & ~F.coalesce(F.col("match"), F.lit(False))
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    out = files.select("file_key", in_lake.alias("in_lake"), loaded_flag.alias("loaded"),
                       changed.alias("changed_since_load"), raw_rows.alias("raw_rows"))
    status = (F.when(F.col("in_lake") & ~F.col("loaded"), "unloaded")
              .when(F.col("changed_since_load"), "stale")
              .when((F.col("raw_rows") > 0) & ~F.col("loaded"), "orphan").otherwise("ok"))
    return out.withColumn("status", status)


def file_load_lag(ledger: DataFrame) -> DataFrame:
    """Per file: attempts, failures, first successful load and the whole
    minutes from file write to that load."""
    ok = F.col("status") == "LOADED"
    first_ok = F.min(F.when(ok, F.struct("loaded_at", "file_modified_at")))
    g = ledger.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "LOAD_FAILED").alias("failed"),
        first_ok.alias("first"))
    lag_us = F.unix_micros(F.col("first.loaded_at")) - F.unix_micros(F.col("first.file_modified_at"))
    minutes = F.floor(lag_us / F.lit(60_000_000))
    return g.select("file_key", "attempts", "failed", F.col("first.loaded_at").alias("loaded_at"),
                    minutes.cast("bigint").alias("lag_minutes"))
