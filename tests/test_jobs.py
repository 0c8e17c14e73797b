import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changemart.operators import incremental
from changemart.operators.state import active_rows, latest_versions
from changemart.plans import jobs, loading
from changemart.plans.loading import LoadInputs
from changemart.specs import FACT_ORDERS, VERSIONED_TABLES
from tests.oracle import data_dir

RUN_AT = datetime(2025, 6, 1, 12, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tiny_dir():
    return data_dir("sf0.001")


def fresh(spark, folder):
    return jobs.open_store(spark, folder, tempfile.mkdtemp(prefix="store-"), "test")


def test_bootstrap_keeps_an_existing_watermark(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    row = jobs.bootstrap(store, "warehouse_incremental").collect()[0]
    expected = store.seed("load_watermarks").where("pipeline_name = 'warehouse_incremental'").collect()[0]
    assert (row.last_event_id, row.created) == (expected.last_event_id, False)
    assert store.commits() == []


def test_bootstrap_new_pipeline_starts_at_log_end_and_marks_events(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    first = jobs.bootstrap(store, "new_loader").collect()[0]
    end = store.seed("change_log").agg(F.max("event_id")).collect()[0][0]
    assert (first.last_event_id, first.created) == (end, True)
    again = jobs.bootstrap(store, "new_loader").collect()[0]
    assert (again.last_event_id, again.created) == (end, False)
    assert store.change_log().where(~F.col("processed")).count() == 0


def test_advance_marks_exactly_the_batch(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    log = store.change_log()
    w = incremental.watermark_value(store.watermarks(), "warehouse_incremental")
    pending_ids = sorted(r[0] for r in incremental.pending_events(log, w).select("event_id").collect())
    high = pending_ids[min(len(pending_ids), 1000) - 1]
    stranded_before = log.where((F.col("event_id") <= w) & ~F.col("processed")).count()
    result = jobs.advance(store, "warehouse_incremental")
    assert (result.previous_event_id, result.last_event_id) == (w, high)
    assert result.marked == len([i for i in pending_ids if i <= high])
    after = store.change_log()
    marked = after.where((F.col("event_id") > w) & (F.col("event_id") <= high))
    assert marked.where(~F.col("processed")).count() == 0
    assert marked.where(F.col("processed_at").isNull()).count() == 0
    assert after.where((F.col("event_id") <= w) & ~F.col("processed")).count() == stranded_before
    assert incremental.watermark_value(store.watermarks(), "warehouse_incremental") == high


def test_incremental_load_makes_active_facts_equal_desired_facts(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    before = LoadInputs(store.table, run_at=RUN_AT, log=store.change_log(), watermarks=store.watermarks())
    desired = before.desired(before.affected_lines).select("order_id", "product_key", "quantity", "unit_price")
    affected = before.affected
    expected = sorted(tuple(r) for r in desired.collect())
    summary = jobs.load_batch(store, run_at=RUN_AT)
    assert summary is not None and summary["marked"] == summary["events"]
    live = active_rows(store.table("fact_orders").join(affected, "order_id", "left_semi"), FACT_ORDERS)
    got = sorted(tuple(r) for r in live.select("order_id", "product_key", "quantity", "unit_price").collect())
    assert got == expected
    assert jobs.load_batch(store, run_at=RUN_AT) is None


def test_compaction_changes_no_latest_version(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    before = {s.name: sorted(map(tuple, latest_versions(store.table(s.name), s).collect()), key=repr)
              for s in VERSIONED_TABLES}
    jobs.compact(store)
    for s in VERSIONED_TABLES:
        table = store.table(s.name)
        assert table.count() == table.select(*s.key).distinct().count()
        assert sorted(map(tuple, latest_versions(table, s).collect()), key=repr) == before[s.name]


def test_monthly_layout_keeps_every_version(spark, tiny_dir):
    out = jobs.write_monthly_fact_partitions(spark, tiny_dir)
    stored = spark.read.parquet(f"{tiny_dir}/fact_orders.parquet")
    assert out.count() == stored.count()
    bad = out.where(
        F.coalesce(F.year("order_date") * 100 + F.month("order_date"), F.lit(197001)) != F.col("order_month"))
    assert bad.count() == 0


def test_export_writes_one_json_object_per_active_fact(spark, tiny_dir):
    out = jobs.export_active_facts_json(spark, tiny_dir).collect()
    live = active_rows(spark.read.parquet(f"{tiny_dir}/fact_orders.parquet"), FACT_ORDERS)
    assert len(out) == live.count()
    sample = json.loads(out[0].line)
    assert set(sample) == set(FACT_ORDERS.columns)
    assert sample["freight"] is None or sample["freight"].count(".") == 1 and len(sample["freight"].split(".")[1]) == 4
    assert sample["updated_at"].endswith("+00:00") and len(sample["updated_at"]) == 29


def test_drain_applies_every_pending_event_in_bounded_batches(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    w = incremental.watermark_value(store.watermarks(), "warehouse_incremental")
    pending = incremental.pending_events(store.change_log(), w).count()
    rows = jobs.drain(store, batch_size=100, run_at=RUN_AT)
    assert sum(r["events"] for r in rows) == pending
    assert all(r["events"] <= 100 and r["marked"] == r["events"] for r in rows)
    assert [r["batch_number"] for r in rows] == list(range(1, len(rows) + 1))
    for a, b in zip(rows, rows[1:]):
        assert b["low_event_id"] == a["high_event_id"]
    assert incremental.pending_events(store.change_log(), incremental.watermark_value(
        store.watermarks(), "warehouse_incremental")).count() == 0


def test_refresh_replaces_tables_with_equal_counts(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    report = jobs.refresh(store, run_at=RUN_AT).collect()
    assert all(r.matches for r in report) and len(report) == 8
    for r in report:
        assert store.table(r.table_name).count() == r.source_rows


def test_refresh_from_a_source_snapshot_moves_the_loader_past_it(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    # A made-up source table with its own column names and types.
    source = spark.createDataFrame([("1", "Swift"), ("2", "Slow")], "ShipperID string, CompanyName string")
    end = store.change_log().agg(F.max("event_id")).first()[0]
    report = jobs.refresh(store, {"dim_shippers": source}, covers_event_id=end - 5, run_at=RUN_AT, columns={
        "dim_shippers": {"shipper_key": "ShipperID", "shipper_alternate_key": "ShipperID", "company_name": "CompanyName"}})
    assert [tuple(r) for r in report.collect()] == [("dim_shippers", 2, 2, True)]
    rows = store.table("dim_shippers").select("shipper_key", "shipper_alternate_key", "company_name", "is_deleted")
    assert sorted(map(tuple, rows.collect())) == [(1, 1, "Swift", 0), (2, 2, "Slow", 0)]
    assert store.table("dim_customer").count() == store.seed("dim_customer").count()
    pending = store.change_log().where(~F.col("processed"))
    assert pending.agg(F.min("event_id")).first()[0] > end - 5
    assert jobs.advance(store).previous_event_id == end - 5
    with pytest.raises(ValueError):
        jobs.refresh(store, {"shippers": source})


def test_report_mode_holds_back_orders_with_unresolved_lines(spark):
    folder = data_dir("sf0.1")
    store = fresh(spark, folder)
    inputs = LoadInputs(store.table, run_at=RUN_AT, log=store.change_log(), watermarks=store.watermarks())
    from changemart.operators import facts

    held = {r.order_id for r in facts.unresolved_references(
        inputs.resolved(inputs.affected_lines, scoped=True)).select("order_id").distinct().collect()}
    assert held, "the tables hold unresolved lines"
    with pytest.raises(loading.UnresolvedReferences):
        jobs.load_batch(fresh(spark, folder), run_at=RUN_AT)
    before = store.table("fact_orders").where(F.col("order_id").isin(list(held))).count()
    summary = jobs.load_batch(store, run_at=RUN_AT, on_missing="report")
    assert summary["held_orders"] == len(held)
    assert store.table("fact_orders").where(F.col("order_id").isin(list(held))).count() == before


def test_rebuild_replays_supported_tables_even_with_junk_events(spark, odd_dir):
    store = fresh(spark, odd_dir)
    summary = jobs.load_batch(store, run_at=RUN_AT, on_missing="report", validate=False, everything=True,
                              unsupported="skip")
    assert summary["facts"] > 0 and summary["customers"] > 0
    assert len(store.commits()) == 1 and store.commits()[0].pipeline_name is None


def test_log_compaction_keeps_rows_and_flags(spark, tiny_dir):
    store = fresh(spark, tiny_dir)
    jobs.advance(store, "warehouse_incremental")
    jobs.bootstrap(store, "new_loader")
    before = sorted(map(tuple, store.change_log().select("event_id", "processed", "processed_at").collect()))
    jobs.compact_log(store)
    after = store.change_log()
    assert "Join" not in after._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, after.select("event_id", "processed", "processed_at").collect())) == before
    jobs.advance(store, "warehouse_incremental")
    assert store.change_log().count() == len(before)
