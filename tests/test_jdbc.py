import pytest

from changemart.sources.jdbc import read_jdbc_snapshot


def test_partitioned_snapshot_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_snapshot(spark, "jdbc:none://unused", "SELECT 1 AS id", partition_column="id")
