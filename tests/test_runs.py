"""Run-table rules: current record, well-formed ids, latest snapshot and lineage."""

import datetime as dt

from brewlake.functions.runs import is_well_formed_run_id
from brewlake.plans import runs

LOG_DDL = ("run_id string, status string, started_at timestamp, finished_at timestamp, duration_seconds double, "
           "stage_timings_seconds map<string,double>, artifacts struct<bronze_path:string,silver_path:string,gold_path:string>, "
           "error struct<type:string,message:string>")


def _log(spark, rows):
    full = [(rid, st, fin - dt.timedelta(seconds=30), fin, 30.0, {"api_fetch_seconds": 1.0}, ("b", "s", "g"),
             None if st == "SUCCESS" else ("E", "m")) for rid, st, fin in rows]
    return spark.createDataFrame(full, LOG_DDL)


def test_success_wins_a_tie_and_latest_wins(spark):
    t = dt.datetime(2026, 1, 5, 6, 1)
    log = _log(spark, [("a", "FAILED", t), ("a", "SUCCESS", t), ("b", "SUCCESS", t), ("b", "FAILED", t + dt.timedelta(hours=1))])
    got = {r.run_id: (r.status, r.records) for r in runs.last_records(log).collect()}
    assert got == {"a": ("SUCCESS", 2), "b": ("FAILED", 2)}


def test_well_formed_ids(spark):
    ids = ["20260105T060000Z", "20260230T060000Z", "20260105T250000Z", "manual", "20251110T060000Z-retry", " 20260105T060000Z", None]
    df = spark.createDataFrame([(i,) for i in ids], "run_id string")
    got = [r[0] for r in df.select(is_well_formed_run_id("run_id")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_latest_snapshot_skips_failed_and_free_text(spark):
    t = dt.datetime(2026, 1, 5, 6, 1)
    log = _log(spark, [("20260105T060000Z", "SUCCESS", t), ("20260112T060000Z", "FAILED", t), ("manual", "SUCCESS", t)])
    gold = spark.createDataFrame([(r, "c", None, None, None, 1) for r in ["20260105T060000Z", "20260112T060000Z", "manual", "20260119T060000Z"]],
                                 "run_id string, country string, state string, city string, brewery_type string, brewery_count long")
    assert {r.run_id for r in runs.scan_latest_run(gold, log).collect()} == {"20260105T060000Z"}


def test_lineage_of_start_time(spark):
    log = _log(spark, [("20260321T123045Z", "SUCCESS", dt.datetime(2026, 3, 21, 12, 31, 15, 999000))])
    r = runs.run_lineage(log).collect()[0]
    assert (r.lineage_run_id, r.lineage_date, r.id_matches) == ("20260321T123045Z", "20260321", True)
