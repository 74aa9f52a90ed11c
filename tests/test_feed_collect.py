"""A feed collection that is stopped goes on at the next page, without loss or repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from quarry.session import fresh_run_dir
from quarry.sources.tables import read_landed
from quarry.streaming.feed_collect import COLLECTED_ITEMS_SQL, collected_items, follow_feeds, recorded_service
from tests.oracle import assert_same, duck

REPLY = "reply_id BIGINT, feed STRING, page BIGINT, per_page BIGINT, attempt BIGINT, status BIGINT, body STRING"


@pytest.mark.parametrize("stops_after_asking", [False, True])
def test_stopped_collection_goes_on(spark, data_root, monkeypatch, stops_after_asking):
    folder = os.path.join(data_root, "sf0.01")
    replies, run = read_landed(spark, folder, "feed_replies"), fresh_run_dir(spark, "feed-stop")
    service, asked = recorded_service(replies), []

    def failing(requests):
        asked.append({(r.feed, r.first_page) for r in requests.collect()})
        if len(asked) == 3 and not stops_after_asking:
            raise RuntimeError("the service is gone")
        return service(requests)

    if stops_after_asking:  # the pages and the next requests are stored, but not how far the feeds got
        from quarry.streaming import feed_collect
        store = feed_collect.merge_batch

        def stop(path, rows, number):
            if len(asked) == 3 and path.endswith("positions"):
                raise RuntimeError("stopped")
            store(path, rows, number)
        monkeypatch.setattr(feed_collect, "merge_batch", stop)

    with pytest.raises(StreamingQueryException):
        follow_feeds(replies.select("feed"), run, failing, first_pages=2)
    follow_feeds(replies.select("feed"), run, failing, first_pages=2)
    assert asked[2] == asked[3]
    later = [request for wave in asked[3:] for request in wave]
    assert len(later) == len(set(later)) and not set(later) & (asked[0] | asked[1])
    assert_same(collected_items(spark, run), duck(folder), COLLECTED_ITEMS_SQL)


def test_ends_of_feeds(spark):
    """Made-up replies: a full last page, a page that never answers, an error object with status 200, no items at all."""
    full, short = '[{"id": 1, "title": "a"}, {"id": "x"}]', '[{"id": 2.5}]'
    rows = [("full", 1, 200, full), ("full", 2, 200, "[]"), ("full", 3, 200, full),
            ("gap", 1, 200, full), ("gap", 2, 503, "busy"), ("gap", 3, 200, full),
            ("error", 1, 200, '{"message": "no"}'), ("short", 1, 200, short), ("short", 2, 200, full)]
    replies = spark.createDataFrame([(n, feed, page, 2, 1, status, body) for n, (feed, page, status, body) in enumerate(rows)], REPLY)
    run = fresh_run_dir(spark, "feed-ends")
    follow_feeds(replies.select("feed"), run, recorded_service(replies), first_pages=1)
    found = {(r.feed, r.page, r.position, r.item_id, r.title) for r in collected_items(spark, run).collect()}
    assert found == {("full", 1, 0, "1", "a"), ("full", 1, 1, "x", None), ("gap", 1, 0, "1", "a"), ("gap", 1, 1, "x", None),
                     ("short", 1, 0, "2.5", None)}


def test_no_feeds(spark):
    replies, run = spark.createDataFrame([], REPLY), fresh_run_dir(spark, "feed-none")
    follow_feeds(replies.select("feed"), run, recorded_service(replies))
    assert collected_items(spark, run).count() == 0
