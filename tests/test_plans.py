"""Physical plans: no Python on the main path, no nested-loop joins,
filters and column pruning reach the Parquet scans."""

import contextlib
import datetime as dt
import io

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tickwright import schemas as S
from tickwright.operators import marts as mart_tables
from tickwright.plans import analytics, marts
from tickwright.plans.warehouse import Warehouse


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark):
    plan = _plan(analytics.sector_volatility_top10(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan
    assert "TakeOrderedAndProject" in plan


def test_dedup_limits_each_key_before_the_shuffle(spark):
    plan = _plan(Warehouse(spark, data_dir("sf0.01")).staging)
    tree = plan.split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    names = [line.split(" (")[0] for line in lines]
    exchange = names.index("Exchange")
    assert "WindowGroupLimit" in names[:exchange] and "WindowGroupLimit" in names[exchange:]


def test_fact_slice_pushes_date_bounds(spark):
    plan = _plan(analytics.fact_slice(spark, data_dir("sf0.01"), "2024-01-01", "2024-02-01"))
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan and "LessThan(date,2024-02-01)" in plan


def test_point_in_time_joins_are_hash_joins(spark):
    plan = _plan(marts.Warehouse(spark, data_dir("sf0.01")).fact)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flagship_over_stored_marts_reads_few_fact_columns(spark):
    import tempfile
    root = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="marts-")
    marts.build_marts(spark, root, target=target).collect()
    stored = analytics.sector_volatility_top10(spark, root, marts=target)
    fresh = analytics.sector_volatility_top10(spark, root)
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in fresh.collect()], ordered=True)
    plan = _plan(stored)
    fact_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "daily_pct_change" in line]
    assert fact_scan and "open_price" not in fact_scan[0] and "volume" not in fact_scan[0]
    assert "GreaterThanOrEqual(price_date,2025-01-01)" in plan


def test_stored_fact_takes_one_shuffle_of_the_bars(spark):
    """Deliveries are shuffled once, into the order that the fact is stored in."""
    wh = Warehouse(spark, data_dir("sf0.001"))
    fact = mart_tables.fact_in_day_order(wh.staged_rows, spark.createDataFrame([], S.struct(S.DIM_COMPANY_DDL)))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
