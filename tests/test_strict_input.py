"""Records that look almost right, tables in parts, and commits that meet."""

import os
import tempfile

import pytest
from changemart.sources.store import Commit, Store

RAW = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"

# Made up for the test: value, then the operation decoded or the reason for quarantine.
VALUES = [
    ("{'op':'c'}", None, "malformed_json"),
    ('{"op":"c"} trailing', None, "malformed_json"),
    ('{"op":"c","x":NaN}', None, "malformed_json"),
    ('{"op":"c"}]', None, "malformed_json"),
    ('{"op":"c"}],[1', None, "malformed_json"),
    ('{"op":"c"}] junk [', None, "malformed_json"),
    ('{"op":"c"}}', None, "malformed_json"),
    ('{"op":"c"},"more":{"op":"c"}', None, "malformed_json"),
    ("", None, "malformed_json"),
    ("5", None, "unsupported_operation"),
    ('{"payload":"text","op":"c"}', None, "unsupported_operation"),
    ('{"payload":{"op":"u"},"op":"c"}', "u", None),
    ('{"payload":null,"op":"d"}', "d", None),
    ('{"op":"c","after":{"name":"O\'Hara"}}', "c", None),
]


def test_commits_of_two_pipelines_both_succeed(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="changemart-store-")
    first, second = Store(spark, small_dir, folder), Store(spark, small_dir, folder)
    assert first.next_batch_id() == second.next_batch_id() == 1
    first.commit(Commit(batch_id=1, pipeline_name="ingest"))
    assert second.commit(Commit(batch_id=1, pipeline_name="load")).batch_id == 2
    with pytest.raises(Exception, match="already exists"):
        first.commit(Commit(batch_id=1, pipeline_name="ingest"))
