"""Full runs: fetch or reprocess, gate, write silver and gold, and record every run.

All runs of a batch go through one plan keyed by ``run_id``: silver is built once and
persisted, the gates of every run are computed together, and only runs whose gates
passed are written (a semi join on the passing run ids).  Each run then gets one record
in the run table, on success and on failure, so a failure leaves only what was written
before it: a run that succeeded earlier and fails now loses its earlier bronze, silver and
gold.  Writes replace the processed runs only.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.runs import ingestion_date_of
from brewlake.operators import aggregates as agg
from brewlake.operators import quality
from brewlake.plans.silver import BRONZE_ARRIVAL, silver_transform
from brewlake.schema import RUN_OUTCOME_COLUMNS, RUN_RECORD_COLUMNS, STAGE_TIMING_KEYS
from brewlake.sources import api
from brewlake.sources.bronze import parse_records, scan_bronze_json
from brewlake.sources.fetch import PageFetcher, fetch_feeds
from brewlake.sources.lake import Lake, ensure_checkpoint_dir, of_runs, write_bronze, write_gold, write_run_records, write_silver
from brewlake.sources.published import PublishedLake

API_ARRIVAL = ("feed", "page", "pos")
GOLD_NO_LOCATION = "Gold layer does not contain any distinct location."


@dataclass
class _Timer:
    marks: dict

    def run(self, stage: str, fn):
        start = time.perf_counter()
        out = fn()
        self.marks[stage] = round(time.perf_counter() - start, 3)
        return out


def _lit_path(root: str, leaf: str, run: Column) -> Column:
    return F.concat(F.lit(f"{root.rstrip('/')}/{leaf}/"), run)


def _stage_map(timings: dict, reached: Sequence[tuple[str, Column]]) -> Column:
    """Timing map holding only the stages each run reached."""
    keys = F.array(*[F.lit(k) for k, _ in reached])
    values = F.array(*[F.when(cond, F.lit(float(timings.get(k, 0.0)))) for k, cond in reached])
    return F.map_filter(F.map_from_arrays(keys, values), lambda k, v: v.isNotNull())


def _gate_silver_gold(records: DataFrame, arrival: Sequence[str], runs: DataFrame):
    """Silver and gold of ``records`` with every run's gate outcome and metric columns.

    Silver is built once and persisted; the raw, silver and gold metrics of all runs
    come from one aggregation of it (see ``layer_metrics``).
    """
    with_copies = silver_transform(records, arrival=arrival, copies="copies").persist(StorageLevel.MEMORY_AND_DISK)
    silver = with_copies.drop("copies")
    gold = agg.gold_counts(silver).persist(StorageLevel.MEMORY_AND_DISK)
    m = agg.layer_metrics(with_copies, runs)
    silver_gate = quality.gate_outcome(quality.silver_rules(m)).select(
        "run_id", F.col("gate_passed").alias("silver_ok"), F.col("failed_rule").alias("silver_rule"))
    gold_gate = quality.gate_outcome(quality.gold_rules(m)).select(
        "run_id", F.col("gate_passed").alias("gold_ok"), F.col("failed_rule").alias("gold_rule"),
        F.col("warnings_failed").alias("gold_warnings"))
    warns = quality.silver_warnings(m)
    quality_cols = warns.select(
        "run_id", F.col("warning_count").alias("silver_warnings"),
        quality.silver_warning_texts(warns).alias("silver_texts"), "duplicate_ids_removed",
    )
    metrics = m.join(silver_gate, "run_id").join(gold_gate, "run_id").join(quality_cols, "run_id")
    gold_metric = {"gold_" + c for c in agg.GOLD_METRICS}
    metrics = metrics.select(*[F.col(c).alias("gm_" + c[5:]) if c in gold_metric else F.col(c) for c in metrics.columns])
    return with_copies, gold, metrics


def _outcome_columns(m: DataFrame, fetch_checked: bool) -> DataFrame:
    fetch_ok = F.col("fetch_ok") if fetch_checked else F.lit(True)
    payload_ok = F.col("payload_ok") if fetch_checked else F.lit(True)
    silver_reached = fetch_ok & payload_ok
    gold_reached = silver_reached & F.col("silver_ok")
    success = gold_reached & F.col("gold_ok")
    stage = (
        F.when(~fetch_ok, F.lit("fetch")).when(~payload_ok, F.lit("payload"))
        .when(~F.col("silver_ok"), F.lit("silver")).when(~F.col("gold_ok"), F.lit("gold"))
    )
    rule = (
        F.when(~fetch_ok, F.col("fetch_failure") if fetch_checked else F.lit(None))
        .when(~payload_ok, F.col("payload_rule") if fetch_checked else F.lit(None))
        .when(~F.col("silver_ok"), F.col("silver_rule")).when(~F.col("gold_ok"), F.col("gold_rule"))
    )
    raw = F.col("fetched_records") if fetch_checked else F.col("source_rows")
    return m.select(
        "*",
        F.when(success, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        stage.alias("failed_stage"), rule.cast("string").alias("failed_rule"),
        F.when(fetch_ok, raw).cast("bigint").alias("raw_record_count"),
        F.when(silver_reached, F.col("row_count")).cast("bigint").alias("silver_row_count"),
        F.when(gold_reached, F.col("gm_row_count")).cast("bigint").alias("gold_row_count"),
        F.when(success, F.col("silver_warnings") + F.col("gold_warnings")).cast("int").alias("warning_count"),
        silver_reached.alias("_silver_reached"), success.alias("_success"),
    )


def _run_records(outcomes: DataFrame, lake: Lake, started: dt.datetime, timings: dict, fetch_checked: bool) -> DataFrame:
    run = F.col("run_id")
    silver_metrics = F.create_map(*[e for c in [*agg.SILVER_METRICS, "duplicate_ids_removed"] for e in (F.lit(c), F.col(c).cast("bigint"))])
    gold_metrics = F.create_map(*[e for c in agg.GOLD_METRICS for e in (F.lit(c), F.col("gm_" + c).cast("bigint"))])
    gold_texts = F.when(F.col("gold_warnings") > 0, F.array(F.lit(GOLD_NO_LOCATION))).otherwise(F.array().cast("array<string>"))
    ok = F.col("_success")
    reached = []
    if fetch_checked:
        reached.append(("api_fetch_seconds", F.lit(True)))
        reached.append(("bronze_write_seconds", F.col("fetch_ok") & F.col("payload_ok")))
    reached += [
        ("transform_and_quality_seconds", F.col("_silver_reached")),
        ("silver_write_seconds", ok), ("gold_write_seconds", ok),
    ]
    finished = dt.datetime.now(dt.timezone.utc)
    bronze_path = F.concat(F.lit(lake.bronze + "/ingestion_date="), ingestion_date_of(run), F.lit("/run_id="), run)
    return outcomes.select(
        run.alias("run_id"), "status",
        F.lit(started).cast("timestamp").alias("started_at"), F.lit(finished).cast("timestamp").alias("finished_at"),
        F.lit(round((finished - started).total_seconds(), 3)).alias("duration_seconds"),
        _stage_map(timings, reached).alias("stage_timings_seconds"),
        F.struct(bronze_path.alias("bronze_path"), _lit_path(lake.root, "silver/run_id=", run).alias("silver_path"),
                 _lit_path(lake.root, "gold/run_id=", run).alias("gold_path")).alias("artifacts"),
        F.when(ok, F.col("raw_record_count")).alias("raw_record_count"),
        F.when(ok, F.struct(silver_metrics.alias("silver"), gold_metrics.alias("gold"),
                            F.concat(F.col("silver_texts"), gold_texts).alias("warnings"))).alias("quality"),
        F.when(~ok, F.struct(F.col("failed_rule").alias("type"),
                             F.format_string("rule %s failed at stage %s", F.col("failed_rule"), F.col("failed_stage")).alias("message"))).alias("error"),
    ).select(*RUN_RECORD_COLUMNS)


def _finish(silver, gold, outcomes: DataFrame, lake: Lake, timer: _Timer, started, fetch_checked: bool) -> DataFrame:
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        timer.run("transform_and_quality_seconds", outcomes.count)
        passed, every = outcomes.where("_success").select("run_id"), outcomes.select("run_id")
        # A run that fails now loses what it wrote when it succeeded before, so that data and record agree.
        timer.run("silver_write_seconds", lambda: write_silver(of_runs(silver, passed), lake, every))
        timer.run("gold_write_seconds", lambda: write_gold(of_runs(gold, passed), lake, every))
        write_run_records(_run_records(outcomes, lake, started, timer.marks, fetch_checked), lake)
        # One row per run, kept in the shared checkpoint folder so the caller's result no
        # longer depends on the persisted silver and gold released below.
        ensure_checkpoint_dir(outcomes.sparkSession)
        return outcomes.select(*RUN_OUTCOME_COLUMNS).checkpoint(eager=True)
    finally:
        outcomes.unpersist()
        silver.unpersist()
        gold.unpersist()


def reprocess_runs(bronze_lines: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild silver, gold and the run record of every run in ``bronze_lines``."""
    started = dt.datetime.now(dt.timezone.utc)
    timer = _Timer({})
    records = scan_bronze_json(bronze_lines)
    runs = bronze_lines.select("run_id").distinct()
    silver, gold, metrics = _gate_silver_gold(records, BRONZE_ARRIVAL, runs)
    return _finish(silver, gold, _outcome_columns(metrics, fetch_checked=False), lake, timer, started, False)


def publish_runs(bronze_lines: DataFrame, published: PublishedLake) -> None:
    """Build every run of ``bronze_lines`` and publish its silver, gold and record as one unit.

    Gates and records are those of ``reprocess_runs``.  All runs of the call appear in the same moment.
    """
    started = dt.datetime.now(dt.timezone.utc)
    timer = _Timer({})
    silver, gold, metrics = _gate_silver_gold(scan_bronze_json(bronze_lines), BRONZE_ARRIVAL, bronze_lines.select("run_id").distinct())
    outcomes = _outcome_columns(metrics, fetch_checked=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        timer.run("transform_and_quality_seconds", outcomes.count)
        passed = outcomes.where("_success").select("run_id")
        version = timer.run("silver_write_seconds", lambda: published.write_data(
            of_runs(silver, passed), of_runs(gold, passed)))
        published.commit(_run_records(outcomes, Lake(published.root), started, timer.marks, False), version)
    finally:
        for kept in (outcomes, silver, gold):
            kept.unpersist()


def published_totals(published: PublishedLake) -> DataFrame:
    """What readers of a published lake find of each run: its status, its rows in silver and gold, and its breweries."""
    silver = published.read("silver").groupBy("run_id").agg(F.count("*").alias("silver_rows"))
    gold = published.read("gold").groupBy("run_id").agg(F.count("*").alias("gold_rows"), F.sum("brewery_count").alias("brewery_total"))
    every = published.records().select("run_id", "status").join(silver, "run_id", "left").join(gold, "run_id", "left")
    return every.fillna(0, ["silver_rows", "gold_rows", "brewery_total"])


def medallion_run(api_pages: DataFrame, lake: Lake) -> DataFrame:
    """Page every run of the response log, gate it, land bronze, build, gate and write."""
    started = dt.datetime.now(dt.timezone.utc)
    timer = _Timer({})
    paged = api.paginate(api.resolve_pages(api_pages)).persist(StorageLevel.MEMORY_AND_DISK)
    records = None
    try:
        runs = api_pages.select("run_id").distinct()
        fetch = api.run_fetch_status(paged)
        records = of_runs(api.paged_records(paged), fetch.where("fetch_ok"))
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        timer.run("api_fetch_seconds", records.count)
        ok_runs = fetch.where("fetch_ok").select("run_id")
        payload = quality.gate_outcome(quality.check_payload(records, ok_runs)).select(
            "run_id", F.col("gate_passed").alias("payload_ok"), F.col("failed_rule").alias("payload_rule"))
        fetched = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("fetched_records"))
        landed_runs = payload.where("payload_ok").select("run_id")
        landed = of_runs(records, landed_runs)
        timer.run("bronze_write_seconds", lambda: write_bronze(landed.withColumn("ingestion_date", ingestion_date_of("run_id")), lake, runs=runs))
        raw = parse_records(landed.select("run_id", *API_ARRIVAL, "payload"))
        silver, gold, metrics = _gate_silver_gold(raw, API_ARRIVAL, runs)
        m = (runs.join(fetch, "run_id", "left").join(payload, "run_id", "left").join(fetched, "run_id", "left")
             .join(metrics, "run_id", "left"))
        m = m.fillna({"fetch_ok": False, "payload_ok": False, "silver_ok": False, "gold_ok": False, "fetched_records": 0})
        return _finish(silver, gold, _outcome_columns(m, fetch_checked=True), lake, timer, started, True)
    finally:
        paged.unpersist()
        if records is not None:
            records.unpersist()


def live_medallion_run(feeds: DataFrame, staging: str, fetcher: PageFetcher, lake: Lake, **limits) -> DataFrame:
    """From the live API to finished runs: fetch every page of ``feeds``, then all of ``medallion_run``.

    ``staging`` is a new folder for the responses and ``limits`` go to ``fetch_feeds``.
    """
    return medallion_run(fetch_feeds(feeds, staging, fetcher, **limits), lake)
