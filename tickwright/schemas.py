"""Typed schemas of every layer, as Spark DDL strings and StructTypes."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DDL = ("date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
           "volume DECIMAL(20,0), ticker STRING, extracted_at TIMESTAMP_NTZ, load_date DATE, "
           "source_file STRING")
LANDING_DDL = ("date BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
               "volume DOUBLE, ticker STRING, extracted_at TIMESTAMP, file_key STRING")
STAGING_DDL = ("price_date DATE, ticker STRING, open_price DOUBLE, high_price DOUBLE, "
               "low_price DOUBLE, close_price DOUBLE, adj_close_price DOUBLE, volume DECIMAL(20,0), "
               "source_extracted_at TIMESTAMP_NTZ, warehouse_loaded_date DATE, source_file_path STRING")
HISTORY_DDL = ("ticker STRING, sector STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
               "scd_id STRING")
DIM_COMPANY_DDL = ("company_key STRING, ticker STRING, sector STRING, valid_from TIMESTAMP_NTZ, "
                   "valid_to TIMESTAMP_NTZ, is_current BOOLEAN, scd_id STRING, loaded_at TIMESTAMP_NTZ")
DIM_DATE_DDL = ("date_key DATE, year INT, quarter INT, month INT, month_name STRING, "
                "week_of_year INT, day_of_month INT, day_of_week INT, day_name STRING, "
                "is_weekday BOOLEAN, is_weekend BOOLEAN")
FACT_DDL = ("price_key STRING, company_key STRING, price_date DATE, ticker STRING, "
            "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, "
            "adj_close_price DOUBLE, volume DECIMAL(20,0), daily_change DOUBLE, "
            "daily_pct_change DOUBLE, daily_range DOUBLE, dollar_volume DOUBLE, "
            "source_extracted_at TIMESTAMP_NTZ, warehouse_loaded_date DATE")
LEDGER_DDL = ("load_id BIGINT, file_key STRING, file_size BIGINT, file_modified_at TIMESTAMP, "
              "loaded_at TIMESTAMP, status STRING")
LAKE_OBJECTS_DDL = "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP"
SNAPSHOTS_DDL = ("snapshot_id BIGINT, snapshot_at TIMESTAMP_NTZ, ticker STRING, sector STRING, "
                 "company_name STRING")
PAGES_DDL = "page_id BIGINT, fetched_at TIMESTAMP, url STRING, html STRING"
SECTOR_RULES_DDL = "symbol STRING, sector STRING"
ASSIGNMENTS_DDL = "assignment_id BIGINT, security_id BIGINT, symbol STRING, assigned_on DATE"

# Column length limits of the raw table.
TICKER_MAX_LEN = 10
SOURCE_FILE_MAX_LEN = 500


def struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL string (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


RAW_COLUMNS = columns(RAW_DDL)
STAGING_COLUMNS = columns(STAGING_DDL)
FACT_COLUMNS = columns(FACT_DDL)
HISTORY_COLUMNS = columns(HISTORY_DDL)
DIM_COMPANY_COLUMNS = columns(DIM_COMPANY_DDL)
LANDING_COLUMNS = columns(LANDING_DDL)
