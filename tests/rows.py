"""Small hand-built inputs for unit tests (all values invented for the tests)."""

import datetime as dt
from decimal import Decimal

from tickwright import schemas as S


def d(day: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, day)


def t(day: int, hour: int = 22, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def raw_row(date, ticker, open_, close, extracted, load, source="f1", high=None, low=None,
            adj=None, volume=100):
    return (date, open_, high, low, close, adj, None if volume is None else Decimal(volume), ticker,
            extracted, load, source)


# The staging cases: rows 2, 4, 6, 8 and 11 survive.
STAGING_CASES = [
    raw_row(d(2), "AAPL", 100.0, 105.0, t(3), d(3)),        # 1 loses to 2
    raw_row(d(2), " aapl ", 100.0, 104.0, t(4), d(4)),      # 2 kept as AAPL
    raw_row(d(2), "AAPL", 100.0, None, t(5), d(5)),         # 3 filtered, does not displace 2
    raw_row(d(3), "AAPL", 0.0, 4.0, t(4), d(4)),            # 4 kept
    raw_row(d(2), "BRK-B", 300.0, 301.0, t(4), d(4)),       # 5 loses to 6 on load date
    raw_row(d(2), "BRK-B", 300.0, 302.0, t(4), d(5)),       # 6 kept
    raw_row(d(2), "", 1.0, 1.0, t(4), d(4)),                # 7 filtered
    raw_row(d(2), " ", 1.0, 1.0, t(4), d(4)),               # 8 kept as ''
    raw_row(None, "XOM", 1.0, 1.0, t(4), d(4)),             # 9 filtered
    raw_row(d(2), None, 1.0, 1.0, t(4), d(4)),              # 10 filtered
    raw_row(d(2), "XOM", 50.0, 51.0, None, d(3)),           # 11 kept: null extraction ranks first
    raw_row(d(2), "XOM", 50.0, 52.0, t(4), d(4)),           # 12 loses to 11
]


def raw_df(spark, rows):
    return spark.createDataFrame(rows, S.struct(S.RAW_DDL))
