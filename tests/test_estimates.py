"""Approximate queries stay within their error bounds against exact counts computed here."""

import math
from collections import Counter, defaultdict

from brewlake import jobs
from brewlake.sources.tables import read_table


def test_distinct_ids_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = defaultdict(set)
    for r in jobs.scan_bronze_json(spark, folder).select("run_id", "id").collect():
        if r.id is not None:
            exact[r.run_id].add(r.id)
    for r in jobs.approx_distinct_ids_by_run(spark, folder).collect():
        n = len(exact.get(r.run_id, ()))
        assert abs(r.distinct_ids - n) <= 0.05 * n


def test_locations_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    exact = defaultdict(set)
    for r in jobs.silver_transform(spark, folder).select("run_id", "country", "state", "city").collect():
        exact[r.run_id].add((r.country, r.state, r.city))
    for r in jobs.approx_location_count_by_run(spark, folder).collect():
        n = len(exact.get(r.run_id, ()))
        assert abs(r.locations - n) <= 0.05 * n


def test_heavy_hitter_states(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = defaultdict(Counter)
    for r in jobs.silver_transform(spark, folder).select("run_id", "state").collect():
        counts[r.run_id][r.state if r.state not in (None, "") else "unknown"] += 1
    got = defaultdict(dict)
    for r in jobs.approx_top_states(spark, folder).collect():
        got[r.run_id][r.bucket] = r.estimated_rows
    for run, c in counts.items():
        n = sum(c.values())
        for bucket, k in c.items():
            if k >= 0.05 * n:
                assert bucket in got[run]
            if k < 0.01 * n:
                assert bucket not in got[run]
        for bucket, est in got[run].items():
            assert abs(est - c[bucket]) <= 0.01 * n


def _exact_quantile(values, r):
    """Smallest value with at least a fraction r of the values at or below it."""
    values = sorted(values)
    return values[max(0, math.ceil(r * len(values)) - 1)]


def test_latency_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    seen, per_feed = set(), defaultdict(list)
    for r in read_table(spark, folder, "api_pages").collect():
        if r.response_id in seen:
            continue
        seen.add(r.response_id)
        if r.error is None and r.elapsed_ms is not None:
            per_feed[r.feed].append(r.elapsed_ms)
    for r in jobs.page_latency_quantiles(spark, folder).collect():
        vals = per_feed[r.feed]
        assert r.successes == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _exact_quantile(vals, max(q - 0.01, 0)) <= est <= _exact_quantile(vals, min(q + 0.01, 1))
