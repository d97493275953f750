"""Streaming jobs on small folders, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from folio.streaming.book_state import compact, current_state, start_upsert_stream
from folio.streaming.crawl_cards import _ready_pages
from folio.streaming.web_quality import read_batches, running_counts, start_web_quality_stream

D1, D2, D3 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 3)


def test_ready_pages_waits_for_every_page_up_to_the_cutoff():
    def pages(spec):
        return {str(i): {"page_no": no, "loaded": loaded, "cards": cards} for i, (no, loaded, cards) in enumerate(spec)}

    full, empty = [{"title": "x"}], []
    assert _ready_pages(pages([(1, True, full), (3, True, empty)])) is None
    assert _ready_pages(pages([(1, True, full), (2, False, empty), (3, True, empty)])) == {1, 2}
    assert _ready_pages(pages([(1, True, full), (2, False, empty), (3, True, empty), (4, True, full)])) == {1, 2}
    assert _ready_pages(pages([(p, True, full) for p in range(1, 50)])) is None
    assert _ready_pages(pages([(p, True, full) for p in range(1, 51)])) == set(range(1, 51))
    # A refetched page: both rows are kept.
    assert _ready_pages(pages([(1, False, empty), (1, True, full), (2, True, empty)])) == {1}


WEB_SCHEMA = "title string, price string, availability string, rating string, product_page_url string, scraped_at string"


def test_web_quality_stream_resumes(spark, scratch):
    incoming = os.path.join(scratch, "in")
    # Records made up for the test; one valid and one invalid per arrival.
    arrivals = [
        [("A", "£1.00", "In stock", "One", "a", "2025-06-01T00:00:00"), ("B", "n/a", "x", "Two", "b", "2025-06-01")],
        [("C", "£2.00", "", "Five", "c", "2025-06-02T01:00:00Z"), (None, "£2.00", "x", "Two", "d", "bad")],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, WEB_SCHEMA).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(WEB_SCHEMA).parquet(incoming)
        start_web_quality_stream(
            stream, *(os.path.join(scratch, n) for n in ("valid", "invalid", "counts", "chk"))
        ).awaitTermination()
    valid = sorted(r.title for r in read_batches(spark, os.path.join(scratch, "valid")).collect())
    assert valid == ["A", "C"]
    assert read_batches(spark, os.path.join(scratch, "invalid")).count() == 2
    assert tuple(running_counts(spark, os.path.join(scratch, "counts")).first()) == (2, 2)


def test_book_upsert_stream(spark, scratch):
    schema = "book_id bigint, title string, ingest_date date"
    incoming = os.path.join(scratch, "in")
    target, chk = os.path.join(scratch, "target"), os.path.join(scratch, "chk")
    for rows in ([(1, "a", D1), (2, "b", D1)], [(1, "a2", D2)], [(3, "c", D3), (1, "a2", D2)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(incoming)
        start_upsert_stream(spark.readStream.schema(schema).parquet(incoming), target, chk).awaitTermination()
    got = sorted(tuple(r) for r in current_state(spark, target).collect())
    assert got == [(1, "a2", D2), (2, "b", D1), (3, "c", D3)]


def test_book_state_compaction(spark, scratch):
    schema = "book_id bigint, title string, ingest_date date"
    incoming = os.path.join(scratch, "in")
    target, chk = os.path.join(scratch, "target"), os.path.join(scratch, "chk")
    expected = []
    for i, rows in enumerate(([(1, "a", D1), (2, "b", D1)], [(1, "a2", D2)], [(3, "c", D3)])):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(incoming)
        start_upsert_stream(spark.readStream.schema(schema).parquet(incoming), target, chk).awaitTermination()
        before = sorted(tuple(r) for r in current_state(spark, target).collect())
        covered = compact(spark, target)
        assert covered is not None
        after = sorted(tuple(r) for r in current_state(spark, target).collect())
        assert before == after
        expected = after
    assert expected == [(1, "a2", D2), (2, "b", D1), (3, "c", D3)]
    # A stopped compaction (no commit marker) is ignored.
    os.makedirs(os.path.join(target, "base", "covered=99"))
    assert sorted(tuple(r) for r in current_state(spark, target).collect()) == expected


def test_book_upsert_stream_compacts_on_its_own(spark, scratch):
    schema = "book_id bigint, title string, ingest_date date"
    incoming = os.path.join(scratch, "in")
    target, chk = os.path.join(scratch, "target"), os.path.join(scratch, "chk")
    for rows in ([(1, "a", D1)], [(1, "a2", D2), (2, "b", D2)], [(3, "c", D3)], [(2, "b3", D3)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(incoming)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
    start_upsert_stream(stream, target, chk, compact_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(target, "base"))) == ["covered=1", "covered=3"]
    got = sorted(tuple(r) for r in current_state(spark, target).collect())
    assert got == [(1, "a2", D2), (2, "b3", D3), (3, "c", D3)]
