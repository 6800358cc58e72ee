import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright import functions as TF


def _one(spark, col, schema="x DOUBLE", rows=((1.0,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(col).collect()]


def test_price_measures(spark):
    rows = [(100.0, 106.0, 99.0, 104.0, 1100), (300.0, 303.0, 297.0, 298.0, 50),
            (0.0, 5.0, 0.0, 4.0, 10), (None, 5.0, 3.0, 4.0, None)]
    df = spark.createDataFrame(rows, "o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v BIGINT").select(
        TF.daily_change(F.col("o"), F.col("c")).alias("chg"),
        TF.daily_pct_change(F.col("o"), F.col("c")).alias("pct"),
        TF.daily_range(F.col("h"), F.col("l")).alias("rng"),
        TF.dollar_volume(F.col("c"), F.col("v").cast("decimal(20,0)")).alias("dv"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(4.0, 4.0, 7.0, 114400.0), (-2.0, -0.6667, 6.0, 14900.0),
                   (4.0, None, 5.0, 40.0), (None, None, 2.0, None)]


def test_rounding_is_half_away_from_zero_and_clears_negative_zero(spark):
    halves = _one(spark, TF.round_half_away(F.col("x"), 0), rows=[(0.5,), (-0.5,), (2.5,), (-2.5,)])
    assert halves == [1.0, -1.0, 3.0, -3.0]
    # 0.00015 is stored just below the half, so the double formula rounds it down.
    vals = [(0.00015,), (-0.00015,), (-0.00001,), (float("nan"),), (None,)]
    got = _one(spark, TF.round_half_away(F.col("x"), 4), rows=vals)
    assert got[:3] == [0.0001, -0.0001, 0.0]
    assert str(got[2]) == "0.0"
    assert got[3] != got[3] and got[4] is None


def test_epoch_ms_to_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = _one(spark, TF.epoch_ms_to_date(F.col("x")), "x BIGINT",
                       [(1704153600000,), (-1,), (86_399_999,), (None,)])
            assert got == [dt.date(2024, 1, 2), dt.date(1969, 12, 31), dt.date(1970, 1, 1), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_utc_wall_clock_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    instant = dt.datetime(2025, 12, 31, 22, 4, 43, 639458, tzinfo=dt.timezone.utc)
    try:
        for tz in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(instant,)], "x TIMESTAMP")
            got = df.select(TF.utc_wall_clock(F.col("x")).alias("y")).collect()[0][0]
            assert got == dt.datetime(2025, 12, 31, 22, 4, 43, 639458)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lookback_start_ignores_leap_days(spark):
    got = _one(spark, TF.lookback_start(F.lit("2026-01-01").cast("date"), 5))
    assert got == [dt.date(2021, 1, 2)]


def test_surrogate_key_text_forms(spark):
    df = spark.createDataFrame([("AAPL", dt.date(2024, 1, 2), None)], "t STRING, d DATE, n STRING")
    row = df.select(
        TF.surrogate_key((F.col("t"), T.StringType()), (F.col("d"), T.DateType())).alias("k"),
        TF.surrogate_key((F.col("n"), T.StringType()), (F.col("t"), T.StringType())).alias("nk"),
        TF.surrogate_key((F.lit(""), T.StringType()), (F.col("t"), T.StringType())).alias("ek")).collect()[0]
    assert row.k == "5be4e3ee7160bf98186ea8af4608581e"
    assert len(row.nk) == 32 and row.nk != row.ek


def test_clean_ticker_and_vendor_symbol(spark):
    df = spark.createDataFrame([(" brk.b ",), ("\tx ",)], "s STRING")
    got = [tuple(r) for r in df.select(TF.clean_ticker(F.col("s")), TF.vendor_symbol(F.col("s"))).collect()]
    assert got == [("BRK.B", " brk-b "), ("\tX", "\tx ")]


def test_size_mb(spark):
    assert _one(spark, TF.size_mb(F.col("x")), "x BIGINT", [(1048576,), (5242,), (5243,)]) == [1.0, 0.0, 0.01]
