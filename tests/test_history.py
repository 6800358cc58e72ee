import datetime as dt

import pytest

from tests.rows import d
from tickwright.operators import marts, scd2
from tickwright.operators.pit import pit_join
from tickwright.sources.history_store import HistoryStore

T1, T2, T3 = dt.datetime(2024, 1, 3, 22), dt.datetime(2024, 2, 1, 22), dt.datetime(2024, 3, 1, 22)
RUNS = [
    (T1, [("AAA", "Technology"), ("BBB", "Energy"), ("CCC", "Other")]),
    (T2, [("AAA", "Technology"), ("BBB", "Consumer"), ("DDD", "Other")]),
    (T3, [("AAA", "Technology"), ("BBB", "Consumer"), ("CCC", "Other"), ("DDD", "Other")]),
]
FINAL = {("AAA", T1, None, "Technology"), ("BBB", T1, T2, "Energy"), ("BBB", T2, None, "Consumer"),
         ("CCC", T1, T2, "Other"), ("CCC", T3, None, "Other"), ("DDD", T2, None, "Other")}


def _current(spark, rows):
    return spark.createDataFrame(rows, "ticker STRING, sector STRING")


def _replay(spark, runs):
    h = scd2.empty_history(spark)
    for at, rows in runs:
        h = spark.createDataFrame(scd2.apply_snapshot(h, _current(spark, rows), at).collect(), h.schema)
    return h


def _versions(h):
    return {(r.ticker, r.valid_from, r.valid_to, r.sector) for r in h.collect()}


def test_three_runs(spark):
    h = _replay(spark, RUNS)
    assert _versions(h) == FINAL
    again = scd2.apply_snapshot(h, _current(spark, RUNS[-1][1]), T3)
    assert _versions(again) == FINAL


def test_one_pass_history_equals_replay(spark):
    snaps = spark.createDataFrame(
        [(i, at, tk, sec, "n") for i, (at, rows) in enumerate(RUNS) for tk, sec in rows + rows[:1]],
        "snapshot_id BIGINT, snapshot_at TIMESTAMP_NTZ, ticker STRING, sector STRING, company_name STRING")
    assert _versions(scd2.derive_history(snaps)) == FINAL


def test_versions_never_overlap(spark):
    rows = sorted((r.ticker, r.valid_from, r.valid_to) for r in _replay(spark, RUNS).collect())
    for (a, _, end), (b, start, _) in zip(rows, rows[1:]):
        if a == b:
            assert end is not None and end <= start


def test_rejects_conflicting_and_null_keys_and_old_as_of(spark):
    h = scd2.empty_history(spark)
    with pytest.raises(Exception):
        scd2.apply_snapshot(h, _current(spark, [("AAA", "X"), ("AAA", "Y")]), T1).collect()
    with pytest.raises(Exception):
        scd2.apply_snapshot(h, _current(spark, [(None, "X")]), T1).collect()
    h1 = _replay(spark, RUNS[:2])
    with pytest.raises(ValueError):
        scd2.apply_snapshot(h1, _current(spark, RUNS[0][1]), T1)


def test_point_in_time_joins(spark):
    dim = marts.dim_company(_replay(spark, RUNS), "2024-03-02 00:00:00")
    prices = spark.createDataFrame(
        [("BBB", d(2)), ("BBB", d(3)), ("BBB", d(4)), ("BBB", d(1, 2)), ("BBB", d(2, 2)), ("CCC", d(15, 2))],
        "ticker STRING, price_date DATE")
    j1 = {(r.ticker, r.price_date): r.sector for r in pit_join(prices, dim, "left", "date").collect()}
    j2 = {(r.ticker, r.price_date): r.sector for r in pit_join(prices, dim, "inner", "timestamp").collect()}
    assert j1 == {("BBB", d(2)): None, ("BBB", d(3)): "Energy", ("BBB", d(4)): "Energy",
                  ("BBB", d(1, 2)): "Consumer", ("BBB", d(2, 2)): "Consumer", ("CCC", d(15, 2)): None}
    assert j2 == {("BBB", d(4)): "Energy", ("BBB", d(1, 2)): "Energy", ("BBB", d(2, 2)): "Consumer"}


def test_dim_company_and_checks(spark):
    from tickwright.operators import quality
    dim = marts.dim_company(_replay(spark, RUNS[:2]), "2024-03-02 00:00:00")
    assert {r.ticker for r in quality.unique_violations(dim, "ticker").collect()} == {"BBB"}
    assert quality.one_current_violations(dim).count() == 0
    rows = dim.collect()
    assert all(len(r.company_key) == 32 for r in rows)
    assert {r.valid_to for r in rows if r.is_current} == {dt.datetime(9999, 12, 31)}


def test_backdating_moves_first_versions_only(spark):
    h = scd2.backdate_first_versions(_replay(spark, RUNS), "2020-01-01 00:00:00")
    starts = {(r.ticker, r.sector): r.valid_from for r in h.collect()}
    assert starts[("BBB", "Energy")] == dt.datetime(2020, 1, 1)
    assert starts[("BBB", "Consumer")] == T2


def test_calendar(spark):
    cal = {r.date_key: r for r in marts.dim_date(spark).collect()}
    assert len(cal) == 4017 and sum(r.is_weekend for r in cal.values()) == 1148
    assert max(cal) == dt.date(2030, 12, 30)
    cases = {dt.date(2020, 1, 1): (2020, 1, 3, "Jan", "Wed", False),
             dt.date(2020, 2, 29): (2020, 9, 6, "Feb", "Sat", True),
             dt.date(2021, 1, 3): (2021, 53, 0, "Jan", "Sun", True),
             dt.date(2024, 12, 30): (2024, 1, 1, "Dec", "Mon", False)}
    for day, want in cases.items():
        r = cal[day]
        assert (r.year, r.week_of_year, r.day_of_week, r.month_name, r.day_name, r.is_weekend) == want
        assert r.is_weekday != r.is_weekend


def test_sector_changes_skip_gaps(spark):
    changes = scd2.sector_changes(_replay(spark, RUNS)).collect()
    assert [(r.ticker, r.changed_at, r.old_sector, r.new_sector) for r in changes] == [
        ("BBB", T2, "Energy", "Consumer")]


def test_sectors_follow_the_rules_and_need_their_table(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from tickwright.operators.sectors import classify_sector
    from tickwright.plans.warehouse import Warehouse
    rules = spark.createDataFrame([("AAA", "Energy")], "symbol STRING, sector STRING")
    tickers = spark.createDataFrame([("AAA",), ("BRK-B",)], "ticker STRING")
    assert {r.ticker: r.sector for r in classify_sector(tickers, rules).collect()} == {"AAA": "Energy", "BRK-B": "Other"}
    with pytest.raises(AnalysisException):
        Warehouse(spark, str(tmp_path)).sector_rules.count()


def test_store_writes_closed_versions_once(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    assert store.history().collect() == [] and store.last_run() is None
    written = []
    for at, rows in RUNS:
        store.apply(_current(spark, rows), at)
        run = store.log.latest()["meta"]["run"]
        written.append(spark.read.parquet(f"{store.runs}/run={run}").count())
    assert _versions(store.history()) == FINAL
    # Three open versions; then two closed and three open ones; then only the four open ones.
    assert written == [3, 5, 4]
    assert _versions(store.open_versions()) == {v for v in FINAL if v[2] is None}
    # A run that never commits is not read.
    spark.createDataFrame([("ZZZ", "Other", T1, T2, "x", False)], "ticker STRING, sector STRING, valid_from TIMESTAMP_NTZ, "
                          "valid_to TIMESTAMP_NTZ, scd_id STRING, open BOOLEAN").write.partitionBy("open").parquet(f"{store.runs}/run=lost")
    again = HistoryStore(spark, str(tmp_path))
    assert _versions(again.history()) == FINAL and again.last_run() == T3
    with pytest.raises(ValueError):
        again.apply(_current(spark, RUNS[0][1]), T2)
    again.apply(_current(spark, []), T3 + dt.timedelta(days=1))
    assert again.open_versions().isEmpty() and again.history().count() == len(FINAL)
    again.seed(store.history())
    again.apply(_current(spark, RUNS[-1][1]), T3)
    assert _versions(again.history()) == FINAL
