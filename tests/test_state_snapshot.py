"""The stored events that current state rests on; the added events are made up for the test."""

import pytest
from pyspark.sql import functions as F

from changemart.operators import state
from changemart.plans import jobs
from tests.oracle import normalized, spark_rows
from tests.test_convergence import log_events, newest, store  # noqa: F401

REBUILDS = [state.customers_current, state.products_current, state.orders_current, state.order_details_current]


def rows(df):
    return normalized(spark_rows(df)[1])


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_snapshot_plus_newer_events_rebuild_the_same_state(spark, small_dir, share):
    log = spark.read.parquet(f"{small_dir}/change_log.parquet")
    cut = int(log.agg(F.max("event_id")).first()[0] * share)
    mixed = state.surviving_events(log.where(F.col("event_id") <= cut)).unionByName(log.where(F.col("event_id") > cut))
    for rebuild in REBUILDS:
        assert rows(rebuild(mixed)) == rows(rebuild(log))


def test_later_run_folds_in_newer_events_only(store):  # noqa: F811
    jobs.compact_history(store)
    line = newest(store, "Order Details")
    log_events(store, [(line, "d", line.after_data, None)])
    assert rows(state.order_details_current(jobs.state_events(store))) == rows(
        state.order_details_current(store.change_log()))
    jobs.compact_history(store)
    snapshot = store.table(jobs.STATE_SNAPSHOT)
    assert snapshot.where(F.col("event_id") == line.event_id).isEmpty()
    assert rows(snapshot) == rows(state.surviving_events(store.change_log()))
