"""Paging rules over response logs built by the test (made-up responses)."""

import datetime as dt
import json

from brewlake.operators import quality
from brewlake.sources import api

DDL = ("response_id long, run_id string, feed string, page int, per_page int, attempt int, requested_at timestamp, "
       "logged_at timestamp, status_code int, elapsed_ms int, body string, error string")
T0 = dt.datetime(2026, 1, 5, 6, 0, 0)


def _log(spark, responses):
    """responses: (feed, page, attempt, body or None, error or None)."""
    rows = []
    for i, (feed, page, attempt, body, error) in enumerate(responses):
        ts = T0 + dt.timedelta(seconds=i)
        rows.append((i + 1, "20260105T060000Z", feed, page, attempt, attempt, ts, ts, 200 if error is None else 500, 10, body, error))
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], 2, r[5], r[6], r[7], r[8], r[9], r[10], r[11]) for r in rows], DDL)


def _page(*ids):
    return json.dumps([{"id": i} for i in ids])


def _feed(spark, responses):
    paged = api.paginate(api.resolve_pages(_log(spark, responses)))
    status = api.feed_statuses(paged).collect()[0].status
    ids = [json.loads(r.payload)["id"] for r in api.paged_records(paged).orderBy("page", "pos").collect()]
    return status, ids


def test_short_page_does_not_stop(spark):
    assert _feed(spark, [("f", 1, 1, _page("1"), None), ("f", 2, 1, _page("2", "3"), None), ("f", 3, 1, "[]", None)]) == ("ok", ["1", "2", "3"])


def test_first_page_empty(spark):
    assert _feed(spark, [("f", 1, 1, "[]", None)]) == ("ok", [])


def test_pages_after_stop_ignored(spark):
    got = _feed(spark, [("f", 1, 1, _page("1"), None), ("f", 2, 1, "[]", None), ("f", 3, 1, _page("9"), None), ("f", 4, 1, None, "503")])
    assert got == ("ok", ["1"])


def test_retries_and_backoff(spark):
    log = _log(spark, [("f", 1, 1, None, "500"), ("f", 1, 2, None, "timeout"), ("f", 1, 3, _page("1"), None), ("f", 2, 1, "[]", None)])
    page1 = api.resolve_pages(log).where("page = 1").collect()[0]
    assert page1.succeeded and page1.attempts == 3 and page1.backoff_seconds == 6 and page1.error is None


def test_page_failing_three_times_fails_feed(spark):
    got = _feed(spark, [("f", 1, 1, _page("1"), None), ("f", 2, 1, None, "500"), ("f", 2, 2, None, "500"), ("f", 2, 3, None, "503"), ("f", 3, 1, "[]", None)])
    assert got == ("failed_page", [])


def test_object_body_and_no_end(spark):
    assert _feed(spark, [("f", 1, 1, '{"message": "no"}', None), ("f", 2, 1, "[]", None)]) == ("bad_body", [])
    assert _feed(spark, [("f", 1, 1, _page("1"), None)]) == ("no_end", [])


def test_payload_gate(spark):
    log = _log(spark, [("f", 1, 1, json.dumps([{"id": "1"}, {"name": "x"}, {"id": None}, {"id": "\t"}]), None), ("f", 2, 1, "[]", None)])
    paged = api.paginate(api.resolve_pages(log))
    runs = api.run_fetch_status(paged).select("run_id")
    rules = {r.seq: r for r in quality.check_payload(api.paged_records(paged), runs).collect()}
    assert rules[1].observed == 4 and rules[1].passed
    assert rules[2].observed == 2 and not rules[2].passed
