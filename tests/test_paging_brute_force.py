"""Paging jobs against a plain-Python reading of the paging rules over the whole response log."""

import json
from collections import defaultdict

import pytest

from brewlake import jobs
from brewlake.sources.tables import read_table


def _python_paging(rows):
    """{(run, feed): (status, [(page, pos, record)])} by the retry and stop-page rules."""
    seen, pages = set(), defaultdict(list)
    for r in rows:
        if r.response_id in seen or not 1 <= r.attempt <= 3:
            continue
        seen.add(r.response_id)
        pages[(r.run_id, r.feed, r.page)].append(r)
    feeds = defaultdict(dict)
    for (run, feed, page), attempts in pages.items():
        ok = sorted((a for a in attempts if a.error is None), key=lambda a: a.attempt)
        body = None
        if ok:
            try:
                body = json.loads(ok[0].body)
            except (TypeError, ValueError):
                body = "bad"
        feeds[(run, feed)][page] = (bool(ok), body)
    out = {}
    for key, pmap in feeds.items():
        stops = [p for p, (ok, b) in pmap.items() if ok and b == []]
        stop = min(stops) if stops else None
        bad = sorted(p for p, (ok, b) in pmap.items() if (stop is None or p < stop) and not (ok and isinstance(b, list)))
        if bad:
            status = "bad_body" if pmap[bad[0]][0] else "failed_page"
        elif stop is None:
            status = "no_end"
        else:
            status = "ok"
        recs = [(p, i, rec) for p, (ok, b) in sorted(pmap.items()) if status == "ok" and p < stop for i, rec in enumerate(b)]
        out[key] = (status, recs)
    return out


def _blank(s):
    return all(c.isspace() for c in s)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_paging_jobs_match_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = _python_paging(read_table(spark, folder, "api_pages").collect())
    got_status = {(r.run_id, r.feed): r.status for r in jobs.page_fetch_summary(spark, folder).collect()}
    assert got_status == {k: v[0] for k, v in want.items()}
    got = sorted((r.run_id, r.feed, r.page, r.pos, json.loads(r.payload)) for r in jobs.source_paginated(spark, folder).collect())
    exp = sorted((run, feed, p, i, rec) for (run, feed), (_, recs) in want.items() for p, i, rec in recs)
    assert got == exp
    runs_ok = defaultdict(lambda: True)
    for (run, _), (status, _) in want.items():
        runs_ok[run] &= status == "ok"
    gates = {}
    for r in jobs.check_payload(spark, folder).collect():
        gates.setdefault(r.run_id, {})[r.rule] = (r.observed, r.passed)
    assert set(gates) == {run for run, ok in runs_ok.items() if ok}
    landed = set()
    for run in gates:
        recs = [rec for (rr, _), (_, rs) in want.items() if rr == run for _, _, rec in rs]
        missing = sum(1 for rec in recs if not isinstance(rec, dict) or "id" not in rec
                      or (isinstance(rec["id"], str) and _blank(rec["id"])))
        assert gates[run]["has_records"] == (len(recs), len(recs) > 0)
        assert gates[run]["ids_present"] == (missing, missing == 0)
        if len(recs) > 0 and missing == 0:
            landed.add(run)
    bronze = sorted((r.run_id, r.ingestion_date, json.dumps(json.loads(r.payload), sort_keys=True)) for r in jobs.sink_bronze_jsonl(spark, folder).collect())
    exp_bronze = sorted((run, run[:8], json.dumps(rec, sort_keys=True)) for (run, _), (_, recs) in want.items() if run in landed for _, _, rec in recs)
    assert bronze == exp_bronze
