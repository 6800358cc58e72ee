"""Stored effects of jobs: namespaces and typed tables, versions that stay
readable until commit, publishing and extraction failures, resumable refresh."""

import datetime as dt
import tempfile

import pytest
from tickwright.plans.warehouse import Warehouse
from tickwright.sources import lake
from tickwright.workspace import VersionedTable


def test_uncommitted_version_is_invisible(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    table.commit(spark.range(3))
    table.write_data(spark.range(10))
    fresh = VersionedTable(spark, table.path)
    assert fresh.read().count() == 3
    table.commit(spark.range(5))
    assert VersionedTable(spark, table.path).read().count() == 5
    assert VersionedTable(spark, table.path).latest()["version"] == 2


def test_publish_requires_a_destination(spark):
    with pytest.raises(ValueError):
        lake.publish_partition(spark, tempfile.mkdtemp(), None)
