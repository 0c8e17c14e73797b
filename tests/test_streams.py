import tempfile

import pytest
from changemart.plans.sql import load


def test_monitor_counts_a_position_once_across_batches_and_replays(spark):
    import datetime as dt
    import json

    from changemart.plans.jobs import open_store
    from changemart.streaming import monitor

    def rec(offset, op, hour):
        # Made-up change records; offsets 1 and 2 are delivered twice.
        value = json.dumps({"op": op, "after": {"CustomerID": "A"}, "source": {"table": "Customers"}}).encode()
        ts = dt.datetime(2025, 1, 6, hour, 30, tzinfo=dt.timezone.utc)
        return ("topic.Customers", 0, offset, ts, b'{"CustomerID": "A"}', value)

    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    store = open_store(spark, "/nonexistent", tempfile.mkdtemp(prefix="monitor-"), "test")
    first = spark.createDataFrame([rec(1, "c", 1), rec(2, "u", 1), rec(2, "u", 1)], schema)
    second = spark.createDataFrame([rec(2, "u", 1), rec(3, "u", 2), rec(1, "c", 1)], schema)
    monitor.count_batch(store, first)
    monitor.count_batch(store, second)
    monitor.count_batch(store, second)
    got = sorted((r.operation, r.window_start.hour, r.changes) for r in monitor.change_counts(store).collect())
    assert got == [("c", 1, 1), ("u", 1, 1), ("u", 2, 1)]
