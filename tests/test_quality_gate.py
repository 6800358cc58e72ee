import pytest

from tickwright.operators import quality
from tickwright.session import cluster_conf


def test_failed_checks_ignore_the_ticker_uniqueness_warning(spark):
    report = spark.createDataFrame(
        [("unique", "dim_company", "ticker", 3, False), ("not_null", "price_bars", "close", 0, True),
         ("not_null", "fct_daily_prices", "ticker", 2, False)],
        "check STRING, table_name STRING, column_name STRING, failures BIGINT, passed BOOLEAN")
    got = [(r.check, r.table_name, r.column_name) for r in quality.failed_checks(report).collect()]
    assert got == [("not_null", "fct_daily_prices", "ticker")]


def test_not_null_and_unique_violations_on_dirty_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",), (None,)], "k STRING")
    assert quality.not_null_violations(df, "k").count() == 2
    assert [tuple(r) for r in quality.unique_violations(df, "k").collect()] == [("a", 2)]


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 << 30, executors=10, cores_per_executor=4)
    big = cluster_conf(100 << 40, executors=1000, cores_per_executor=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_report_logs_warnings_and_fails_only_as_a_gate(spark, caplog):
    ddl = "check STRING, table_name STRING, column_name STRING, failures BIGINT, passed BOOLEAN"
    warning, error = ("unique", "dim_company", "ticker", 3, False), ("not_null", "price_bars", "close", 2, False)
    assert quality.reported(spark.createDataFrame([warning], ddl), gate=True).count() == 1
    assert "unique dim_company ticker: 3 failures" in caplog.text
    report = spark.createDataFrame([warning, error], ddl)
    assert quality.reported(report).exceptAll(report).isEmpty()
    with pytest.raises(ValueError, match="price_bars close: 2"):
        quality.reported(report, gate=True)
