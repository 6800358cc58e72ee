"""Declarative data-quality checks.

Each ``*_violations`` function returns the violating rows: no rows means the
check passes.  ``quality_report`` runs the warehouse's sixteen checks and
returns one row of failure counts per check.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Checks reported but not failing a run: the dimension keeps one row per
# version, so any ticker with history repeats.
WARNING_CHECKS = {("unique", "dim_company", "ticker")}


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1))


def relationship_violations(child: DataFrame, parent: DataFrame, column: str,
                            parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-null value has no parent row (anti join)."""
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias("__parent"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent"), "left_anti"))


def one_current_violations(dim: DataFrame, key: str = "ticker") -> DataFrame:
    """Keys with more than one current row (keys with none are not seen)."""
    return (dim.where(F.col("is_current")).groupBy(key)
            .agg(F.count(F.lit(1)).alias("current_count"))
            .where(F.col("current_count") != 1))


def raw_not_null_rows(raw: DataFrame, columns: tuple[str, ...] = ("date", "ticker", "close")) -> DataFrame:
    """One row per raw row and per rule it breaks, named in ``column_name``."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    broken = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                      lambda x: x.isNotNull())
    return (raw.where(any_null)
            .select(F.explode(broken).alias("column_name"), *raw.columns))


def _row(check: str, table: str, column: str, failures) -> DataFrame:
    return failures.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                           F.lit(column).alias("column_name"),
                           F.col("failures").cast("bigint").alias("failures"))


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Not-null failure counts of several columns: one scan, whose single row
    unfolds into a row per column."""
    counts = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("failures"))
                              for c in columns]).alias("counts"))
    return counts.select(F.inline("counts")).select(
        F.lit("not_null").alias("check"), F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def quality_report(raw: DataFrame, dim_company: DataFrame, dim_date: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """Failure counts of the sixteen checks; passed = no failures."""
    parts = [
        _null_counts(raw, "price_bars", ["date", "ticker", "close"]),
        _row("unique", "dim_company", "company_key", _count(unique_violations(dim_company, "company_key"))),
        _null_counts(dim_company, "dim_company", ["company_key", "ticker"]),
        _row("unique", "dim_company", "ticker", _count(unique_violations(dim_company, "ticker"))),
        _row("unique", "dim_date", "date_key", _count(unique_violations(dim_date, "date_key"))),
        _null_counts(dim_date, "dim_date", ["date_key"]),
        _row("unique", "fct_daily_prices", "price_key", _count(unique_violations(fact, "price_key"))),
        _null_counts(fact, "fct_daily_prices", ["price_key", "ticker", "price_date", "close_price"]),
        _row("relationships", "fct_daily_prices", "ticker",
             _count(relationship_violations(fact, dim_company, "ticker"))),
        _row("one_current_per_ticker", "dim_company", "ticker", _count(one_current_violations(dim_company))),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> DataFrame:
    """Checks that fail the run: failures outside the warning checks."""
    cond = F.lit(True)
    for check, table, column in WARNING_CHECKS:
        cond = cond & ~((F.col("check") == check) & (F.col("table_name") == table)
                        & (F.col("column_name") == column))
    return report.where(~F.col("passed") & cond)


def reported(report: DataFrame, gate: bool = False) -> DataFrame:
    """The report, evaluated once: it has a row per check, so it is small.
    Warning checks that found something are logged; with ``gate`` the run fails
    if any other check does."""
    rows = report.collect()
    failed = {(r["check"], r["table_name"], r["column_name"]): r["failures"] for r in rows if not r["passed"]}
    for name in failed.keys() & WARNING_CHECKS:
        log.warning("check %s: %d failures", " ".join(name), failed[name])
    errors = {name: n for name, n in failed.items() if name not in WARNING_CHECKS}
    if gate and errors:
        raise ValueError("data checks failed: " + "; ".join(f"{' '.join(name)}: {n}" for name, n in sorted(errors.items())))
    return report.sparkSession.createDataFrame(rows, report.schema)
