"""Forecasts from earlier days only, and small cases of symbol changes and bar
versions (values invented for the tests)."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import d, raw_df, raw_row, t
from tickwright import schemas as S
from tickwright.operators import staging, timelines
from tickwright.plans.timelines import volatility_forecast
from tickwright.plans.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_a_constant(spark, scale):
    root = data_dir(scale)
    constant = Warehouse(spark, root).priced.where("price_date < '2025-01-01' and not isnan(daily_pct_change)").agg(
        F.avg(F.abs("daily_pct_change"))).first()[0]
    square = lambda forecast: F.avg((F.col("actual_move") - forecast) ** 2)
    own, flat, bad = volatility_forecast(spark, root).agg(
        square(F.col("expected_move")), square(F.lit(constant)),
        F.count_if(F.col("expected_move").isNull() | F.isnan("expected_move") | (F.col("expected_move") < 0))).first()
    assert own < 0.95 * flat and bad == 0


def test_forecast_ignores_the_same_and_later_days(spark):
    rows = [("A", d(1), 1.0), ("A", d(2), -3.0), ("A", d(3), 50.0), ("B", d(3), 7.0), ("C", d(1), None)]
    forecast = lambda rows: {(r.ticker, r.price_date): r.expected_move for r in timelines.expected_moves(
        spark.createDataFrame(rows, "ticker STRING, price_date DATE, daily_pct_change DOUBLE"), "2024-01-01").collect()}
    got = forecast(rows)
    assert got["A", d(1)] == got["C", d(1)] == 0.0 and got["B", d(3)] == got["A", d(3)] == 2.0
    changed = forecast([(x, day, 99.0 if day == d(3) else v) for x, day, v in rows])
    assert changed == got


def test_return_spans_a_symbol_change(spark):
    bars = staging.build_staging(raw_df(spark, [
        raw_row(d(1), "OLD-A", 1.0, 10.0, t(5), d(6)), raw_row(d(2), "OLD-A", 1.0, 11.0, t(5), d(6)),
        raw_row(d(2), "NEW", 1.0, 99.0, t(5), d(6)), raw_row(d(3), "NEW", 1.0, 22.0, t(5), d(6)),
        raw_row(d(4), "NEW", 1.0, 33.0, t(5), d(6)), raw_row(d(5), "NEW", 1.0, 44.0, t(5), d(6))]))
    notices = spark.createDataFrame([(1, 7, "OLD.A", d(1)), (2, 7, "NEW", d(3)), (3, 7, "NEW", d(4)), (4, 7, None, d(5))],
                                    S.struct(S.ASSIGNMENTS_DDL))
    rows = timelines.security_prices(bars, notices).orderBy("price_date").collect()
    assert [(r.ticker, r.latest_ticker, r.close_price) for r in rows] == [
        ("OLD-A", "NEW", 10.0), ("OLD-A", "NEW", 11.0), ("NEW", "NEW", 22.0), ("NEW", "NEW", 33.0)]
    assert rows[0].return_pct is None and [round(r.return_pct, 6) for r in rows[1:]] == [10.0, 100.0, 50.0]


def test_a_return_to_earlier_values_is_a_version(spark):
    rows = [raw_row(d(1), "A", 1.0, close, t(day), d(9)) for day, close in ((1, 5.0), (2, 5.0), (3, 6.0), (4, 5.0))]
    got = timelines.price_versions(staging.staged_rows(raw_df(spark, rows + rows))).orderBy("version").collect()
    assert [(r.version, r.close_price, r.known_from, r.known_to) for r in got] == [
        (1, 5.0, t(1), t(3)), (2, 6.0, t(3), t(4)), (3, 5.0, t(4), None)]
