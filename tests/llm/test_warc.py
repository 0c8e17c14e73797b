"""Archives written and read back, on pages made up for the tests."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql.datasource import EqualTo

from changemart.llm import warc

PAGES = [(5, "http://a.example/\nx", "<p>same</p>"), (3, None, "<p>same</p>"), (9, "http://b.example", "<p>same</p>"), (4, "http://c.example", None),
         (6, "", ""), (7, "http://d.example", "é WARC/1.1\r\n\r\n" * 9), (None, "http://e.example", "<p>same</p>"), (8, "http://f.example", "x" * 700_000)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, sha1 string")


def test_pages_survive_archiving(spark, pages, tmp_path):
    warc.archive_pages(pages, str(tmp_path / "a"))
    rows = {row.page_id: row for row in warc.archived_pages(spark, str(tmp_path / "a")).collect()}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = min(k for k, _, other in PAGES if k is not None and (other or "") == (html or ""))
        refers_to = None if page_id in (None, first) else first
        assert tuple(rows[page_id])[1:] == (len(data), digest, "revisit" if refers_to else "response", refers_to)
    whole = warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'response'").collect()
    assert {row.record_id: bytes(row.payload).decode() for row in whole} == {
        f"urn:page:{'' if k is None else k}": html or "" for k, _, html in PAGES if k not in (5, 9, 6)}
    assert {row.target_uri for row in whole} >= {"http://e.example", "http://f.example"}


def test_small_payloads_are_not_shared(spark, pages, tmp_path):
    warc.archive_pages(pages, str(tmp_path / "a"), least_bytes=1)
    assert {row.page_id for row in warc.archived_pages(spark, str(tmp_path / "a")).where("record_type = 'revisit'").collect()} == {5, 9}
    warc.archive_pages(pages.limit(0), str(tmp_path / "b"))
    assert warc.archived_pages(spark, str(tmp_path / "b")).collect() == []


def test_filters_reach_the_archives(spark, pages, tmp_path):
    warc.archive_pages(pages, str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'revisit' AND target_uri LIKE 'http://b%'")
    assert [row.record_id for row in found.collect()] == ["urn:page:9"]
    assert "LIKE" not in found._jdf.queryExecution().executedPlan().toString() and not list(Path(tmp_path / "a").glob("_*"))


def archive():
    blocks = [b"x" * 300_000, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody", b"last"]
    kinds = [{"Content-Type": "text/plain"}, {"Content-Type": "application/http;msgtype=response"}, {}]
    return [warc.record("response", f"urn:{k}", fields, block) for k, (fields, block) in enumerate(zip(kinds, blocks))]


@pytest.mark.parametrize("payloads", [True, False])
@pytest.mark.parametrize("form", ["plain", "stated", "unstated", "whole"])
def test_unwanted_records_are_stepped_over(form, payloads):
    records = archive()
    data = {"plain": b"".join(records), "stated": b"".join(map(warc.member, records)), "unstated": b"".join(map(gzip.compress, records)),
            "whole": gzip.compress(b"".join(records))}[form]

    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            part = super().read(size)
            self.taken += len(part)
            return part

    source = (warc.Plain if form == "plain" else warc.Compressed)(Counted(data))
    rows = list(warc.read_records(source, [], payloads))
    assert [row[0] for row in rows] == ["urn:0", "urn:1", "urn:2"] and [row[-2] for row in rows] == [300_000, 4, 4]
    assert [row[-1] for row in rows[1:]] == ([b"body", b"last"] if payloads else [None, None])
    source = (warc.Plain if form == "plain" else warc.Compressed)(file := Counted(data))
    assert [row[0] for row in warc.read_records(source, [EqualTo(("record_id",), "urn:2")], payloads)] == ["urn:2"]
    if form == "plain":
        assert file.taken < 1000


def test_broken_archives_fail(tmp_path):
    with pytest.raises(EOFError):
        list(warc.read_records(warc.Compressed(io.BytesIO(warc.member(archive()[0])[:-20])), []))
    with pytest.raises(ValueError):
        list(warc.read_records(warc.Plain(io.BytesIO(b"no archive\n")), []))
