"""Recovery and scheduling around full runs: restart unfinished runs, retry, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.runs import ingestion_date_of
from brewlake.plans.medallion import medallion_run, reprocess_runs
from brewlake.plans.runs import last_records
from brewlake.schema import RUN_RECORD_COLUMNS
from brewlake.sources.lake import (
    Lake, ensure_checkpoint_dir, of_runs, read_run_records, seed_run_records, write_run_records,
)

MAX_ATTEMPTS = 3


def current_records(run_log: DataFrame, lake: Lake) -> DataFrame:
    """Each run's current record over the historic log and the lake's own run table."""
    spark = run_log.sparkSession
    ours = read_run_records(spark, lake).select(*RUN_RECORD_COLUMNS)
    theirs = seed_run_records(run_log).select(*RUN_RECORD_COLUMNS)
    return last_records(theirs.unionByName(ours))


def restart_unfinished(bronze_lines: DataFrame, run_log: DataFrame, lake: Lake) -> DataFrame:
    """Reprocess landed runs whose current record failed or that have no record at all.

    Runs whose current record is a success are neither read nor rewritten, so running the
    job again right away only touches the runs that failed again.
    """
    done = current_records(run_log, lake).where(F.col("status") == "SUCCESS").select("run_id")
    # Fixed before reprocessing, which rewrites the run table that this list is read from.
    ensure_checkpoint_dir(done.sparkSession)
    unfinished = bronze_lines.join(done.checkpoint(), "run_id", "left_anti")
    return reprocess_runs(unfinished, lake)


def audit_reprocessed(bronze_lines: DataFrame, run_log: DataFrame, lake: Lake) -> DataFrame:
    """Seed the run table with the log's current records, reprocess every landed run (which
    replaces those runs' records), and return the run table read back, one row per run."""
    seed = seed_run_records(last_records(run_log).drop("records"))
    write_run_records(seed, lake)
    reprocess_runs(bronze_lines, lake)
    table = read_run_records(run_log.sparkSession, lake)
    return last_records(table).drop("records").select(*RUN_RECORD_COLUMNS)


def scheduled_runs(api_pages: DataFrame, lake: Lake) -> DataFrame:
    """Run every fetched run, retrying failures up to ``MAX_ATTEMPTS`` attempts in all.

    Each attempt is a full ``medallion_run`` over the runs still failing; a success writes
    a completion marker listing the run's paths, a failure a note holding the error.
    """
    spark = api_pages.sparkSession
    ensure_checkpoint_dir(spark)
    pending = api_pages
    attempts = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        out = medallion_run(pending, lake).withColumn("attempts", F.lit(attempt))
        attempts.append(out)
        run = F.col("run_id")
        done = out.where(F.col("status") == "SUCCESS").select(
            "run_id",
            F.concat(F.lit(lake.bronze + "/ingestion_date="), ingestion_date_of(run), F.lit("/run_id="), run).alias("bronze_path"),
            F.concat(F.lit(lake.silver + "/run_id="), run).alias("silver_path"),
            F.concat(F.lit(lake.gold + "/run_id="), run).alias("gold_path"),
            F.concat(F.lit(lake.runs + "/run_id="), run).alias("record_path"),
        )
        done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").json(lake.markers)
        failed = out.where(F.col("status") == "FAILED")
        notes = failed.select(
            "run_id", F.lit(attempt).alias("attempt"),
            F.format_string("run %s attempt %d failed at stage %s: %s", run, F.lit(attempt), F.col("failed_stage"), F.col("failed_rule")).alias("value"),
        )
        notes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "attempt").text(lake.failures)
        if failed.count() == 0:
            break
        pending = of_runs(api_pages, failed)
    every = attempts[0]
    for a in attempts[1:]:
        every = every.unionByName(a)
    last = every.groupBy("run_id").agg(F.max_by(F.struct("attempts", "status", "failed_stage", "failed_rule"), F.col("attempts")).alias("_l"))
    return last.select("run_id", F.col("_l.attempts").cast("int").alias("attempts"), "_l.status", "_l.failed_stage", "_l.failed_rule")
