"""Executor-side paging with a made-up transport: waves, retries, stop page, page limit."""

import json

from brewlake.plans.medallion import live_medallion_run
from brewlake.sources import api
from brewlake.sources.fetch import PageFetcher, fetch_feeds, no_wait
from brewlake.sources.lake import Lake


class FlakyDirectory:
    """A made-up API: feed 'a' has 2 full pages then empties; page 2 fails twice first."""

    def __call__(self, request, attempt):
        page = request["page"]
        if request["feed"] == "endless":
            return 200, json.dumps([{"id": f"e{page}"}]), None
        if page == 2 and attempt < 3:
            return 503, "<html>busy</html>", "503 Service Unavailable"
        if page <= 2:
            return 200, json.dumps([{"id": f"{page}-{i}"} for i in range(2)]), None
        return 200, "[]", None


def test_fetch_in_waves_with_retries(spark, scratch):
    feeds = spark.createDataFrame([("20260105T060000Z", "a", 2)], "run_id string, feed string, per_page int")
    log = fetch_feeds(feeds, f"{scratch}/staging", PageFetcher(FlakyDirectory(), no_wait), wave_pages=2)
    pages = {r.page: r for r in api.resolve_pages(log).collect()}
    assert pages[2].attempts == 3 and pages[2].succeeded and pages[2].backoff_seconds == 6
    records = api.paged_records(api.paginate(api.resolve_pages(log))).collect()
    assert sorted(json.loads(r.payload)["id"] for r in records) == ["1-0", "1-1", "2-0", "2-1"]


def test_a_feed_without_end_fails_only_its_own_run(spark, scratch):
    feeds = spark.createDataFrame(
        [("20260105T060000Z", "endless", 1), ("20260112T060000Z", "a", 2)], "run_id string, feed string, per_page int")
    outcomes = live_medallion_run(feeds, f"{scratch}/staging", PageFetcher(FlakyDirectory(), no_wait), Lake(f"{scratch}/lake"),
                                  wave_pages=2, max_pages=4)
    assert {(r.run_id, r.status, r.failed_rule) for r in outcomes.collect()} == {
        ("20260105T060000Z", "FAILED", "no_end"), ("20260112T060000Z", "SUCCESS", None)}
