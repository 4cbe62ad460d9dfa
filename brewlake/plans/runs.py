"""Run bookkeeping: a run's current record, the latest good snapshot, audits and lineage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.runs import ingestion_date_of, is_well_formed_run_id, run_id_at


def last_records(run_log: DataFrame) -> DataFrame:
    """Each run id's current record: greatest ``finished_at``, SUCCESS winning a tie.

    Adds ``records``, the number of records the id has (rows written twice count twice).
    A ``max_by`` aggregate keeps this a partial-aggregating groupBy.
    """
    rank = F.struct(F.col("finished_at"), (F.col("status") == F.lit("SUCCESS")).alias("_ok"))
    record = F.struct(*[F.col(c) for c in run_log.columns if c != "run_id"])
    latest = run_log.groupBy("run_id").agg(F.max_by(record, rank).alias("_last"), F.count(F.lit(1)).alias("records"))
    return latest.select(
        "run_id", *[F.col("_last")[c].alias(c) for c in run_log.columns if c != "run_id"], "records"
    )


def run_states(run_log: DataFrame) -> DataFrame:
    """``(run_id, status)`` of each run's current record."""
    return last_records(run_log).select("run_id", "status")


def latest_successful_run(run_ids: DataFrame, run_log: DataFrame) -> DataFrame:
    """One row ``(run_id)``: the greatest well-formed id among ``run_ids`` whose current
    record is SUCCESS; no row when there is none."""
    ok = run_states(run_log).where(F.col("status") == "SUCCESS").select("run_id")
    cands = run_ids.select("run_id").distinct().where(is_well_formed_run_id("run_id")).join(ok, "run_id", "left_semi")
    return cands.agg(F.max("run_id").alias("run_id")).where(F.col("run_id").isNotNull())


def scan_latest_run(gold_history: DataFrame, run_log: DataFrame) -> DataFrame:
    """Rows of the newest successful published snapshot with a well-formed id, as stored.

    The one-row choice is joined back by run id; on a run-partitioned gold layer the
    join prunes to that run's directory (dynamic partition pruning).
    """
    latest = latest_successful_run(gold_history, run_log)
    return gold_history.join(F.broadcast(latest), "run_id", "left_semi")


def run_audit_latest(run_log: DataFrame) -> DataFrame:
    """One current record per run id, with its error and how many records the id has."""
    last = last_records(run_log)
    return last.select(
        "run_id", "status", "started_at", "finished_at", "duration_seconds",
        F.col("error.type").alias("error_type"), F.col("error.message").alias("error_message"),
        F.col("records").cast("bigint").alias("records"),
    )


def failed_runs_report(run_log: DataFrame, bronze_lines: DataFrame, gold_history: DataFrame) -> DataFrame:
    """Runs whose current record failed: the error, stages reached and data left behind."""
    failed = last_records(run_log).where(F.col("status") == "FAILED")
    bronze_ids = bronze_lines.select("run_id").distinct().withColumn("has_bronze", F.lit(True))
    gold_ids = gold_history.select("run_id").distinct().withColumn("has_gold", F.lit(True))
    out = failed.join(bronze_ids, "run_id", "left").join(gold_ids, "run_id", "left")
    return out.select(
        "run_id", F.col("error.type").alias("error_type"), F.col("error.message").alias("error_message"),
        F.coalesce(F.size("stage_timings_seconds"), F.lit(0)).cast("int").alias("stages_reached"),
        F.col("records").cast("bigint").alias("records"),
        F.coalesce("has_bronze", F.lit(False)).alias("has_bronze"),
        F.coalesce("has_gold", F.lit(False)).alias("has_gold"),
    )


def run_stage_timings(run_log: DataFrame) -> DataFrame:
    """Per stage over current successful records: runs, total, mean and max seconds."""
    ok = last_records(run_log).where(F.col("status") == "SUCCESS")
    stages = ok.select(F.explode("stage_timings_seconds").alias("stage", "seconds"))
    return stages.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("seconds").alias("total_seconds"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"),
    )


def run_lineage(run_log: DataFrame) -> DataFrame:
    """The id and ingestion date a run started at ``started_at`` carries, against its id."""
    lineage = run_id_at("started_at")
    return run_log.select(
        "run_id", "started_at", lineage.alias("lineage_run_id"),
        ingestion_date_of(lineage).alias("lineage_date"),
        F.coalesce(lineage == F.col("run_id"), F.lit(False)).alias("id_matches"),
    )


def invalid_run_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ids that are not well formed, per table, with the table's rows carrying them."""
    parts = [
        df.select("run_id").where(~is_well_formed_run_id("run_id")).groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "run_id", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
