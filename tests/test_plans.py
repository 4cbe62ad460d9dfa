"""Plan checks: pruning reaches the scan and the hot path stays inside the JVM."""

import os
import re

import pytest

from brewlake import jobs
from brewlake.sources.lake import Lake, read_silver, write_silver


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_plan_has_no_python(spark, data_dir):
    plan = _plan(jobs.gold_counts(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_silver_read_prunes_partitions(spark, data_dir, scratch):
    lake = Lake(scratch)
    write_silver(jobs.silver_transform(spark, f"{data_dir}/sf0.001"), lake)
    df = read_silver(spark, lake).where("run_id = '20260601T060000Z' AND country_partition = 'united_states' AND state_partition = 'california'")
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[.*\(run_id#\d+ = 20260601T060000Z\).*\(state_partition#\d+ = california\)", plan)
    rows = df.collect()
    assert rows and all(r.state_partition == "california" for r in rows)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    files_read = scan.metrics().apply("numFiles").value()
    folder = f"{scratch}/silver/run_id=20260601T060000Z/country_partition=united_states/state_partition=california"
    assert files_read == len([f for f in os.listdir(folder) if f.endswith(".parquet")])


def test_latest_directory_filter_reaches_scan(spark, data_dir):
    plan = _plan(jobs.silver_latest_directory(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[IsNotNull\(run_id\), EqualTo\(run_id,", plan)


def test_type_check_parses_each_line_once(spark, data_dir):
    plan = jobs.bronze_type_mismatches(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"parse_?json", plan, re.IGNORECASE)) == 1


@pytest.mark.parametrize("job", [jobs.sink_bronze_jsonl, jobs.sink_silver_partitioned, jobs.bronze_bad_lines])
def test_rows_of_a_run_never_meet_in_one_task(spark, data_dir, job):
    """Rows read back are not dealt out by run, even where Spark would not send the list of runs to every task by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(job(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
