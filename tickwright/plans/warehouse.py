"""Lazy access to every layer of the warehouse from its raw tables.

Each property is a DataFrame plan, not data: a job touching only the fact's
dates and measures lets Catalyst prune every other column down to the raw
scan and push its date filters into Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import marts, scd2, staging
from tickwright.operators.sectors import classify_sector
from tickwright.sources.tables import read_table

# Build instant of the dimensions and the default snapshot run time.
DEFAULT_AS_OF = "2026-01-02 22:00:00"


class Warehouse:
    """Every layer of one warehouse.  With ``marts`` (a folder written by
    ``build_marts``) the company history, dimension and fact are read from
    their stored versions instead of being recomputed from the raw tables."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 marts: str | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.marts = marts.rstrip("/") if marts else None

    def _stored(self, name: str, ddl: str) -> DataFrame | None:
        if self.marts is None:
            return None
        from tickwright import schemas as S
        from tickwright.workspace import VersionedTable
        table = VersionedTable(self.spark, f"{self.marts}/{name}").read(S.struct(ddl))
        if table is None:
            raise ValueError(f"no committed {name} under {self.marts}")
        return table

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("price_bars")

    @cached_property
    def staged_rows(self) -> DataFrame:
        return staging.staged_rows(self.raw)

    @cached_property
    def staging(self) -> DataFrame:
        return staging.dedup_latest(self.staged_rows)

    @cached_property
    def staged_days(self) -> DataFrame:
        """The (ticker, price_date) keys of staging, without its prices."""
        return self.staged_rows.select("ticker", "price_date").distinct()

    @cached_property
    def history(self) -> DataFrame:
        from tickwright.schemas import HISTORY_DDL
        stored = self._stored("dim_company_snapshot", HISTORY_DDL)
        return stored if stored is not None else scd2.derive_history(self.table("company_snapshots"))

    @cached_property
    def dim_company(self) -> DataFrame:
        from tickwright.schemas import DIM_COMPANY_DDL
        stored = self._stored("dim_company", DIM_COMPANY_DDL)
        return stored if stored is not None else marts.dim_company(self.history, self.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        from tickwright.schemas import FACT_DDL
        stored = self._stored("fct_daily_prices", FACT_DDL)
        return stored if stored is not None else marts.fact_daily_prices(self.staging, self.dim_company)

    @cached_property
    def priced(self) -> DataFrame:
        """The fact's rows and measures without the company key; analyses
        that do not need the key skip the date-grain dimension join."""
        if self.marts is not None:
            return self.fact.drop("company_key")
        return marts.priced_bars(self.staging)

    @cached_property
    def sector_rules(self) -> DataFrame:
        return self.table("sector_rules")

    @cached_property
    def classified_tickers(self) -> DataFrame:
        return classify_sector(staging.distinct_tickers(self.raw), self.sector_rules)


def _warehouse_ctes() -> str:
    from tickwright.operators.marts import DIM_COMPANY_SQL, FACT_SQL
    from tickwright.operators.scd2 import COMPANY_HISTORY_SQL
    from tickwright.operators.staging import DEDUP_SQL, STAGED_ROWS_SQL
    return (f"staged_rows AS ({STAGED_ROWS_SQL}), staging AS ({DEDUP_SQL}), "
            f"history AS ({COMPANY_HISTORY_SQL}), dim_company AS ({DIM_COMPANY_SQL}), "
            f"fact AS ({FACT_SQL})")


# Oracle (DuckDB): common table expressions for every layer, over the raw
# tables registered as views under their names.
WAREHOUSE_CTES = _warehouse_ctes()
