"""Vendor batches: Parquet files whose columns differ, put together by name.

A vendor answers a long request in batches, and a batch names and types its
columns as it likes: ``Adj Close`` or ``adj_close``, whole or fractional
volumes, a column left out where the vendor has no value for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickwright.operators.reshape import normalize_name
from tickwright.sources import lake


def by_name(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The columns of ``schema`` by normalized name; a missing one is null, and
    others are left out.  Fails on a value that does not fit its type."""
    found = {normalize_name(name): column for name, column in zip(batch.schema.names, batch.columns)}
    return pa.RecordBatch.from_arrays(
        [found[f.name].cast(f.type) if f.name in found else pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema)


def read_batches(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Rows of all Parquet files below ``folder`` with the columns of ``ddl``.

    Files are read by tasks of their own and never compared with each other, so
    any number of batches with any mix of columns can be read together.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(ddl))

    def read(paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        for path in (p for some in paths for p in some.column("path").to_pylist()):
            fs, name = pafs.FileSystem.from_uri(path)
            with fs.open_input_file(name) as source:
                for batch in pq.ParquetFile(source).iter_batches():
                    yield by_name(batch, schema)

    files = lake.list_objects(spark, folder).where(F.col("object_key").endswith(".parquet"))
    return lake.spread(files.select(F.concat(F.lit(f"{folder.rstrip('/')}/"), "object_key").alias("path")), "path").mapInArrow(read, ddl)
