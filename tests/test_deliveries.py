"""What a serving store holds after each delivery of changed order lines.  Added events are made up."""

import pytest
from pyspark.errors import AnalysisException

from changemart.operators.incremental import MissingWatermark, watermark_value
from changemart.plans import jobs
from changemart.plans.sql import load
from changemart.sources import sinks
from tests.oracle import assert_same
from tests.test_convergence import log_events, newest, store  # noqa: F401


def full_export(store, folder):  # noqa: F811
    sinks.write_json_lines(jobs.live_facts(store), folder)
    return {(r.order_id, r.product_key): r.line for r in sinks.read_json_lines(store.spark, folder).collect()}


def test_deliveries_keep_a_full_export_current(store, tmp_path):  # noqa: F811
    jobs.load_batch(store, on_missing="report")
    jobs.export_changes(store, f"{tmp_path}/first")
    held = full_export(store, f"{tmp_path}/before")
    line, header = newest(store, "Order Details"), newest(store, "Orders")
    log_events(store, [(line, "d", line.after_data, None), (header, "u", header.after_data, header.after_data)])
    jobs.load_batch(store, on_missing="report")

    mark = watermark_value(store.watermarks(), jobs.EXPORT_PIPELINE)
    (tmp_path / "taken").mkdir()
    with pytest.raises(AnalysisException):
        jobs.export_changes(store, f"{tmp_path}/taken")
    assert watermark_value(store.watermarks(), jobs.EXPORT_PIPELINE) == mark

    changes = jobs.export_changes(store, f"{tmp_path}/second").collect()
    assert {r.change for r in changes} == {"upsert", "delete"}
    for row in changes:
        if row.change == "upsert":
            held[row.order_id, row.product_key] = row.line
        else:
            held.pop((row.order_id, row.product_key), None)
    assert held == full_export(store, f"{tmp_path}/after")
    assert jobs.export_changes(store, f"{tmp_path}/third").collect() == []
    with pytest.raises(MissingWatermark):
        jobs.export_changes(store, f"{tmp_path}/none", pipeline="unknown")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_touched_lines_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(jobs.export_warehouse_changes(spark, path).drop("line"), path, load("_export_warehouse_changes"))
