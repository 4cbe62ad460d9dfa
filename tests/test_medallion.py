"""Full runs: gates decide what is written, every run is recorded, restarts touch only unfinished runs."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from brewlake.plans.medallion import medallion_run, reprocess_runs
from brewlake.plans.recovery import restart_unfinished, scheduled_runs
from brewlake.sources.lake import Lake, read_bronze, read_gold, read_run_records, read_silver
from tests.rows import LINES_DDL, edge_payloads

API_DDL = ("response_id long, run_id string, feed string, page int, per_page int, attempt int, requested_at timestamp, "
           "logged_at timestamp, status_code int, elapsed_ms int, body string, error string")


def _api(spark, runs):
    """runs: {run_id: [(page, body, error)]} on one feed; all responses made up for the test."""
    rows, n = [], 0
    for rid, pages in runs.items():
        for page, body, error in pages:
            n += 1
            ts = dt.datetime(2026, 1, 5, 6, 0, n)
            rows.append((n, rid, "feed-0", page, 2, 1, ts, ts, 200 if error is None else 500, 5, body, error))
    return spark.createDataFrame(rows, API_DDL)


def test_failures_leave_only_what_was_written_before(spark, scratch):
    good = json.dumps([{"id": "1", "name": "A", "country": "X"}, {"id": "2", "name": "B", "country": "Y"}])
    api_log = _api(spark, {
        "20260105T060000Z": [(1, good, None), (2, "[]", None)],
        "20260106T060000Z": [(1, None, "500")],
        "20260107T060000Z": [(1, json.dumps([{"name": "no id"}]), None), (2, "[]", None)],
        "20260108T060000Z": [(1, json.dumps([{"id": None}]), None), (2, "[]", None)],
    })
    lake = Lake(scratch)
    out = {r.run_id: r for r in medallion_run(api_log, lake).collect()}
    assert out["20260105T060000Z"].status == "SUCCESS" and out["20260105T060000Z"].gold_row_count == 2
    assert (out["20260106T060000Z"].failed_stage, out["20260106T060000Z"].raw_record_count) == ("fetch", None)
    assert (out["20260107T060000Z"].failed_stage, out["20260107T060000Z"].failed_rule) == ("payload", "ids_present")
    assert (out["20260108T060000Z"].failed_stage, out["20260108T060000Z"].failed_rule) == ("silver", "no_blank_ids")
    assert os.path.isdir(lake.silver_path("20260105T060000Z"))
    assert not os.path.exists(lake.silver_path("20260108T060000Z"))
    assert os.path.isdir(lake.bronze_path("20260108T060000Z", "20260108"))
    assert not os.path.exists(lake.bronze_path("20260107T060000Z", "20260107"))
    records = {r.run_id: r for r in read_run_records(spark, lake).collect()}
    assert set(records) == set(out)
    assert records["20260107T060000Z"].error.type == "ids_present"
    assert records["20260105T060000Z"].quality.silver["row_count"] == 2


def test_a_run_that_fails_later_keeps_nothing_of_its_success(spark, scratch):
    good = json.dumps([{"id": "1", "name": "A", "country": "X"}])
    lake, first, other = Lake(scratch), "20260105T060000Z", "20260106T060000Z"
    medallion_run(_api(spark, {r: [(1, good, None), (2, "[]", None)] for r in (first, other)}), lake)
    again = medallion_run(_api(spark, {first: [(1, json.dumps([{"id": None}]), None), (2, "[]", None)]}), lake).collect()
    assert [(r.run_id, r.failed_stage) for r in again] == [(first, "silver")]
    assert [r.run_id for r in read_silver(spark, lake).collect()] == [r.run_id for r in read_gold(spark, lake).collect()] == [other]
    assert {r.run_id: r.payload for r in read_bronze(spark, lake).collect()}[first] == '{"id":null}'
    medallion_run(_api(spark, {first: [(1, None, "500")]}), lake)
    assert [r.run_id for r in read_bronze(spark, lake).collect()] == [other]
    assert {r.run_id: r.status for r in read_run_records(spark, lake).collect()} == {first: "FAILED", other: "SUCCESS"}


def test_restart_finishes_unfinished_runs_once(spark, scratch):
    ok = [("ok", *r[1:]) for r in edge_payloads()]
    bad = [("bad", "20260101", "part-0.json", 1, json.dumps({"id": " ", "name": "x"}))]
    fine = [("done", *r[1:]) for r in edge_payloads()]
    bronze = spark.createDataFrame(ok + bad + fine, LINES_DDL)
    log = spark.createDataFrame(
        [("done", "SUCCESS", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 1), 60.0, {}, ("b", "s", "g"), None),
         ("ok", "FAILED", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 1), 60.0, {}, ("b", "s", "g"), ("E", "m"))],
        "run_id string, status string, started_at timestamp, finished_at timestamp, duration_seconds double, "
        "stage_timings_seconds map<string,double>, artifacts struct<bronze_path:string,silver_path:string,gold_path:string>, "
        "error struct<type:string,message:string>")
    lake = Lake(scratch)
    first = {r.run_id: r.status for r in restart_unfinished(bronze, log, lake).collect()}
    assert first == {"ok": "SUCCESS", "bad": "FAILED"}
    again = [tuple(r) for r in restart_unfinished(bronze, log, lake).collect()]
    assert [r[0] for r in again] == ["bad"]
    assert not os.path.exists(lake.silver_path("done"))


def test_reprocess_counts(spark, scratch):
    out = reprocess_runs(spark.createDataFrame(edge_payloads(), LINES_DDL), Lake(scratch)).collect()[0]
    assert (out.status, out.raw_record_count, out.silver_row_count, out.gold_row_count, out.warning_count) == ("SUCCESS", 9, 8, 6, 4)


def test_reprocess_outcomes_agree_with_gate_jobs(spark, data_dir):
    from brewlake import jobs

    folder = f"{data_dir}/odd"
    out = {r.run_id: r for r in jobs.bronze_reprocess_runs(spark, folder).collect()}
    silver_rules = jobs.check_silver(spark, folder).collect()
    gold_rules = jobs.reconcile_gold(spark, folder).collect()
    warns = {r.run_id: r for r in jobs.warn_silver(spark, folder).collect()}
    profile = {r.run_id: r for r in jobs.profile_silver(spark, folder).collect()}
    assert set(out) == set(warns)
    for rid, o in out.items():
        s_fail = sorted((r.seq, r.rule) for r in silver_rules if r.run_id == rid and not r.passed)
        g_fail = sorted((r.seq, r.rule) for r in gold_rules if r.run_id == rid and not r.passed and r.severity == "error")
        g_warn = [r for r in gold_rules if r.run_id == rid and r.severity == "warning" and not r.passed]
        if s_fail:
            assert (o.status, o.failed_stage, o.failed_rule) == ("FAILED", "silver", s_fail[0][1])
        elif g_fail:
            assert (o.status, o.failed_stage, o.failed_rule) == ("FAILED", "gold", g_fail[0][1])
        else:
            assert o.status == "SUCCESS" and o.warning_count == warns[rid].warning_count + len(g_warn)
        assert o.raw_record_count == warns[rid].duplicate_ids_removed + profile[rid].row_count
        assert o.silver_row_count == profile[rid].row_count


def test_run_audit_records_every_run_once(spark, data_dir):
    from brewlake import jobs
    from brewlake.plans.runs import last_records

    folder = f"{data_dir}/sf0.001"
    table = {r.run_id: r for r in jobs.sink_run_audit(spark, folder).collect()}
    outcomes = {r.run_id: r for r in jobs.bronze_reprocess_runs(spark, folder).collect()}
    logged = {r.run_id: r for r in last_records(jobs._run_log(spark, folder)).collect()}
    assert set(table) == set(outcomes) | set(logged)
    for rid, o in outcomes.items():
        rec = table[rid]
        assert rec.status == o.status
        if o.status == "SUCCESS":
            assert rec.raw_record_count == o.raw_record_count and rec.error is None
            assert rec.quality.silver["row_count"] == o.silver_row_count
            assert rec.quality.gold["row_count"] == o.gold_row_count
            assert len(rec.quality.warnings) == o.warning_count
        else:
            assert rec.raw_record_count is None and rec.quality is None and rec.error.type == o.failed_rule
    for rid in set(logged) - set(outcomes):
        assert table[rid].status == logged[rid].status and table[rid].finished_at == logged[rid].finished_at
        assert table[rid].quality is None


def test_scheduled_runs_retry_failures_and_mark_completions(spark, scratch):
    good = json.dumps([{"id": "1", "name": "A", "country": "X"}])
    api_log = _api(spark, {
        "20260105T060000Z": [(1, good, None), (2, "[]", None)],
        "20260106T060000Z": [(1, json.dumps([{"name": "no id"}]), None), (2, "[]", None)],
    })
    lake = Lake(scratch)
    out = {r.run_id: tuple(r)[1:] for r in scheduled_runs(api_log, lake).collect()}
    assert out == {
        "20260105T060000Z": (1, "SUCCESS", None, None), "20260106T060000Z": (3, "FAILED", "payload", "ids_present"),
    }
    markers = spark.read.json(lake.markers).collect()
    assert [m.run_id for m in markers] == ["20260105T060000Z"] and os.path.isdir(markers[0].gold_path)
    notes = spark.read.text(lake.failures).collect()
    assert sorted((n.run_id, n.attempt) for n in notes) == [("20260106T060000Z", a) for a in (1, 2, 3)]
    assert all("ids_present" in n.value for n in notes)


def test_a_schedule_of_failing_runs_ends_with_their_failures(spark, scratch):
    run = "20260105T060000Z"
    out = scheduled_runs(_api(spark, {run: [(1, None, "500")]}), Lake(scratch)).collect()
    assert [tuple(r) for r in out] == [(run, 3, "FAILED", "fetch", "failed_page")]
    assert read_bronze(spark, Lake(scratch)).collect() == []
