"""Run ids in any session time zone, and gates that tell a good run from a bad one."""

import pytest
from pyspark.sql import functions as F

from brewlake.functions.runs import is_well_formed_run_id, run_id_at, utc_day
from brewlake.operators import quality


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_run_ids_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The second hour of 1 a.m. on the day New York leaves summer time, and an instant before 1970.
        at = spark.createDataFrame([(1762065000,), (-1,)], "s long").select(F.timestamp_seconds("s").alias("at"))
        assert [tuple(r) for r in at.select(run_id_at("at"), utc_day("at")).collect()] == [
            ("20251102T063000Z", "2025-11-02"), ("19691231T235959Z", "1969-12-31"),
        ]
        ids = ["20251102T063000Z", "20250309T023000Z", "20250230T000000Z", "20250101T240000Z", "20250101T000000", "manual"]
        good = spark.createDataFrame([(i,) for i in ids], "run_id string").select(is_well_formed_run_id("run_id")).collect()
        assert [r[0] for r in good] == [True, True, False, False, False, False]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_run_without_records_is_stopped_and_one_with_records_is_not(spark):
    runs = spark.createDataFrame([("full",), ("bare",)], "run_id string")
    records = spark.createDataFrame([("full", '{"id": "k7"}')], "run_id string, payload string")
    gates = {r.run_id: r for r in quality.gate_outcome(quality.check_payload(records, runs)).collect()}
    assert gates["full"].gate_passed
    assert not gates["bare"].gate_passed and gates["bare"].failed_rule == "has_records"
