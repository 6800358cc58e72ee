"""Random run sequences: replaying runs equals the one-pass derivation,
versions never overlap and repeating the last run changes nothing."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.operators import scd2

TICKERS = ["A", "B", "C", "D"]
SECTORS = ["Tech", "Energy", None]

runs_strategy = st.lists(
    st.dictionaries(st.sampled_from(TICKERS), st.sampled_from(SECTORS), max_size=4),
    min_size=1, max_size=5)


def _at(i):
    return dt.datetime(2024, 1, 1, 22) + dt.timedelta(days=30 * i, milliseconds=i)


def _versions(df):
    return sorted(((r.ticker, r.sector or "", r.valid_from, r.valid_to or dt.datetime.max)
                   for r in df.collect()))


@settings(max_examples=4, deadline=None)
@given(runs_strategy)
def test_replay_equals_derivation(spark, runs):
    runs = [r for r in runs if r] or [{"A": "Tech"}]
    history = scd2.empty_history(spark)
    for i, current in enumerate(runs):
        cur = spark.createDataFrame(list(current.items()), "ticker STRING, sector STRING")
        history = spark.createDataFrame(scd2.apply_snapshot(history, cur, _at(i)).collect(), history.schema)
    snaps = spark.createDataFrame(
        [(i, _at(i), t, s, "n") for i, current in enumerate(runs) for t, s in current.items()],
        "snapshot_id BIGINT, snapshot_at TIMESTAMP_NTZ, ticker STRING, sector STRING, company_name STRING")
    derived = scd2.derive_history(snaps)
    assert _versions(history) == _versions(derived)
    rows = _versions(history)
    spans = sorted((t, start, end) for t, _, start, end in rows)
    for (a, _, end), (b, start, _) in zip(spans, spans[1:]):
        if a == b:
            assert end <= start
    last = spark.createDataFrame(list(runs[-1].items()), "ticker STRING, sector STRING")
    again = scd2.apply_snapshot(history, last, _at(len(runs) - 1))
    assert _versions(again) == rows
