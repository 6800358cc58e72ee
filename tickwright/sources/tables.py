"""Read the warehouse's Parquet tables with their declared schemas.

A warehouse folder holds one ``<name>.parquet`` per table.  Declaring the
schema avoids inference and pins the types (DECIMAL(20,0) volume,
zone-less extraction clock); the scan still prunes to the columns a plan uses
and receives its pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas as S

TABLE_DDL = {
    "price_bars": S.RAW_DDL,
    "landing_bars": S.LANDING_DDL,
    "load_ledger": S.LEDGER_DDL,
    "lake_objects": S.LAKE_OBJECTS_DDL,
    "company_snapshots": S.SNAPSHOTS_DDL,
    "constituent_pages": S.PAGES_DDL,
    "sector_rules": S.SECTOR_RULES_DDL,
    "symbol_assignments": S.ASSIGNMENTS_DDL,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ddl = TABLE_DDL.get(name)
    reader = spark.read if ddl is None else spark.read.schema(ddl)
    return reader.parquet(table_path(root, name))
