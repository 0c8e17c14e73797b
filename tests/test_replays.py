"""Batches that come again, and runs that commit while others write; all records are made up for the tests."""

import json
import random
import tempfile

import pytest

from changemart.operators.state import latest_versions
from changemart.plans import jobs
from changemart.sources.store import Commit, ReplacedMeanwhile, Store
from changemart.specs import DIM_SHIPPERS
from tests.oracle import data_dir

RAW = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def records(spark, offsets_and_values, topic="shop.Customers"):
    return spark.createDataFrame([(topic, 0, k, None, b'{"CustomerID": "A"}', value) for k, value in offsets_and_values], RAW)


def change(number):
    return json.dumps({"op": "c", "after": {"CustomerID": str(number)}, "source": {"table": "Customers"}}).encode()


@pytest.fixture
def store(spark):
    return Store(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="store-"))


def sizes(store):
    return [store.table(name).count() for name in ("change_log", "pipeline_errors", "pipeline_runs")]


def test_second_replacement_of_a_table_fails(spark, store):
    other = Store(spark, store.seed_dir, store.work_dir)
    batch = store.next_batch_id()
    version = store.stage("dim_shippers", latest_versions(store.table("dim_shippers"), DIM_SHIPPERS), batch)
    jobs.refresh(other, {"dim_shippers": other.seed("dim_shippers")})
    with pytest.raises(ReplacedMeanwhile):
        store.commit(Commit(batch, replaced={"dim_shippers": version}))
