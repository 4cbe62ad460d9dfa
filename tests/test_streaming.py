"""Streams fed in shuffled batches end in the same state as the batch jobs, and resume cleanly."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brewlake import jobs
from brewlake.sources.lake import Lake
from brewlake.sql import reference_sql
from brewlake.streaming.outages import STRETCHES, join_stretches, outages, run_outage_stream
from brewlake.streaming.pages import run_page_failures_stream, run_pages_to_bronze_stream
from tests import oracle


def _chunks(spark, table_path, parts=3, order=None):
    """Split a table into files fed one per batch: random order (later lines first), or
    in order of ``order`` when given."""
    src = tempfile.mkdtemp(prefix="brewlake-chunks-")
    df = spark.read.parquet(table_path)
    if order is None:
        df = df.withColumn("_k", F.rand(11))
    else:
        df = df.withColumn("_k", F.percent_rank().over(Window.orderBy(order)) * 0.999999)
    for i in range(parts):
        name = parts - i if order is None else i
        df.where((F.col("_k") >= i / parts) & (F.col("_k") < (i + 1) / parts)).drop("_k").coalesce(1).write.parquet(f"{src}/c{name}")
    flat = tempfile.mkdtemp(prefix="brewlake-stream-src-")
    for n, f in enumerate(sorted(glob.glob(f"{src}/c*/*.parquet"))):
        target = f"{flat}/part-{n:03d}.parquet"
        shutil.copy(f, target)
        # the file source takes files in modification-time order
        os.utime(target, (1_700_000_000 + 60 * n, 1_700_000_000 + 60 * n))
    return flat


def test_page_streams_equal_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    source = _chunks(spark, f"{folder}/api_pages.parquet")
    lake = Lake(scratch)
    failures = run_page_failures_stream(spark, source, lake, tempfile.mkdtemp(prefix="brewlake-cp-"), max_files_per_trigger=1)
    from brewlake.sql import reference_sql
    assert not oracle.diff(failures.collect(), oracle.duck_rows(folder, reference_sql("stream_page_failures")))
    batch = sorted(jobs.sink_bronze_jsonl(spark, folder).collect())
    landed = run_pages_to_bronze_stream(spark, source, Lake(scratch + "/any"), tempfile.mkdtemp(prefix="brewlake-cp-"),
                                        max_files_per_trigger=1)
    assert sorted(landed.collect()) == batch


def test_landing_goes_on_after_a_stop_with_more_responses(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    files = sorted(glob.glob(_chunks(spark, f"{folder}/api_pages.parquet") + "/*.parquet"))
    live, cp = tempfile.mkdtemp(prefix="brewlake-live-"), tempfile.mkdtemp(prefix="brewlake-cp-")
    shutil.copy2(files[0], live)
    run_pages_to_bronze_stream(spark, live, Lake(scratch), cp)
    for f in files[1:]:
        shutil.copy2(f, live)
    landed = run_pages_to_bronze_stream(spark, live, Lake(scratch), cp)
    assert sorted(landed.collect()) == sorted(jobs.sink_bronze_jsonl(spark, folder).collect())


def test_outages_are_the_same_in_any_order_and_after_a_stop(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    want = oracle.duck_rows(folder, reference_sql("api_outage_sessions"))
    files = sorted(glob.glob(_chunks(spark, f"{folder}/api_pages.parquet") + "/*.parquet"), reverse=True)
    live, cp = tempfile.mkdtemp(prefix="brewlake-live-"), tempfile.mkdtemp(prefix="brewlake-cp-")
    shutil.copy2(files[0], live)
    early = run_outage_stream(spark, live, Lake(scratch), cp).collect()
    assert early and oracle.diff(early, want)
    for f in files[1:]:
        shutil.copy2(f, live)
    assert not oracle.diff(run_outage_stream(spark, live, Lake(scratch), cp, max_files_per_trigger=2).collect(), want)
    assert not oracle.diff(run_outage_stream(spark, live, Lake(scratch), cp).collect(), want)


def test_a_late_attempt_extends_joins_or_splits_an_outage(spark):
    at = lambda n: (dt.datetime(2026, 1, 1 + n // 4, 6 * (n % 4)), n)  # four made-up attempts a day

    def found(attempts):
        rows = [("f", failed, at(n), at(n), 1, at(n)[0].strftime("%d")) for n, failed in attempts.items()]
        df = spark.createDataFrame(rows, STRETCHES)
        return sorted((r.first_response_id, r.failed_attempts, r.recovered_at and (r.recovered_at - at(0)[0]).total_seconds() // 21600)
                      for r in outages(join_stretches(df, ["feed", "day"])).collect())

    log = {0: True, 1: False, 3: True, 4: True, 12: True, 13: False}
    assert found(log) == [(0, 1, 1), (3, 3, 13)]
    assert found(log | {5: True, 14: True}) == [(0, 1, 1), (3, 4, 13), (14, 1, None)]
    assert found(log | {8: False}) == [(0, 1, 1), (3, 2, 8), (12, 1, 13)]
    assert found(log | {1: True}) == [(0, 5, 13)]


def test_page_stream_without_a_complete_run_lands_nothing(spark, data_dir, scratch):
    source = f"{tempfile.mkdtemp(prefix='brewlake-stream-src-')}/log"
    spark.read.parquet(f"{data_dir}/sf0.001/api_pages.parquet").where("page = 1").write.parquet(source)
    out = run_pages_to_bronze_stream(spark, source, Lake(scratch), tempfile.mkdtemp(prefix="brewlake-cp-"))
    assert out.columns == ["run_id", "ingestion_date", "payload"] and out.collect() == []
