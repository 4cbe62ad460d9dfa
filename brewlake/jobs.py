"""Ready-made jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder that holds the lake's tables
(``bronze_lines``, ``api_pages``, ``run_log``, ``gold_history`` as Parquet) and returns
a DataFrame.  Jobs that write (sinks, full runs) write under the session's lake folder
(``brewlake.lake.dir``, else the shared checkpoint folder) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators import aggregates as agg
from brewlake.operators import cleaning, quality
from brewlake.plans import changes, crosswalk, dashboard, diagnostics, estimates, history, names, periods, places, runs
from brewlake.plans.silver import silver_transform as build_silver
from brewlake.schema import LINE_KEY, RAW_FIELDS
from brewlake.sources import api
from brewlake.sources.bronze import scan_bronze_json as parse_bronze
from brewlake.sources.lake import of_runs
from brewlake.sources.tables import read_table


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return parse_bronze(_bronze(spark, folder))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return build_silver(_records(spark, folder))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return agg.gold_counts(_silver(spark, folder))


def _run_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder).select("run_id").distinct()


# Bronze records and cleaning -------------------------------------------------------------

def scan_bronze_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line read as one raw record with the fixed 17-field schema."""
    return _records(spark, folder)


def project_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records reduced to line identity and the 11 curated fields."""
    return cleaning.project_curated(_records(spark, folder), keep=LINE_KEY)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Type, city, state (no fallback) and country trimmed of spaces and lower-cased."""
    cols = ["brewery_type", "city", "state", "country"]
    return cleaning.normalize_text(_records(spark, folder).select(*LINE_KEY, *cols), cols)


def coalesce_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """State, falling back to the province when the raw state is null."""
    rec = _records(spark, folder)
    return cleaning.coalesce_fallback(rec).select(*LINE_KEY, "state")


def partition_slug(spark: SparkSession, folder: str) -> DataFrame:
    """The never-null city, state and country directory keys of each raw record."""
    rec = cleaning.partition_slugs(cleaning.clean_location(_records(spark, folder)))
    return rec.select(*LINE_KEY, "city_partition", "state_partition", "country_partition")


def blank_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Blank flags per raw record, and whether it has no location at all."""
    return cleaning.blank_flags(_records(spark, folder), keep=LINE_KEY)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One raw record per (run, id): the first to arrive by (date, file, line)."""
    rec = _records(spark, folder)
    return cleaning.dedup_first(rec, ["run_id", "id"], ["ingestion_date", "file_name", "line_no"]).select(
        *LINE_KEY, *RAW_FIELDS
    )


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of every landed run."""
    return _silver(spark, folder)


def gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts of every landed run."""
    return _gold(spark, folder)


def sort_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's gold in dimension order with its position."""
    return agg.sort_gold(_gold(spark, folder))


def location_type_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Brewery counts of each run at every level from all countries to the city, in total and per type."""
    return agg.location_type_cube(_gold(spark, folder))


# Layer metrics and gates ------------------------------------------------------------------

def profile_silver(spark: SparkSession, folder: str) -> DataFrame:
    return agg.profile_silver(_silver(spark, folder), groups=_run_ids(spark, folder))


def profile_gold(spark: SparkSession, folder: str) -> DataFrame:
    return agg.profile_gold(_gold(spark, folder), groups=_run_ids(spark, folder))


def _layer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, silver and gold metrics of every landed run, from one pass over bronze."""
    silver = build_silver(_records(spark, folder), copies="copies")
    return agg.layer_metrics(silver, _run_ids(spark, folder))


def check_silver(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_rules(_layer_metrics(spark, folder))


def warn_silver(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_warnings(_layer_metrics(spark, folder))


def reconcile_gold(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gold_rules(_layer_metrics(spark, folder))


# Published snapshots ----------------------------------------------------------------------

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gold_history")


def _run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def filter_dimension(spark: SparkSession, folder: str, value: str | None = "ireland", column: str = "country") -> DataFrame:
    """Snapshot rows whose ``column`` equals ``value`` exactly; ``None`` keeps every row."""
    g = _history(spark, folder)
    return g if value is None else g.where(F.col(column) == F.lit(value))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return agg.distinct_values(_history(spark, folder), "country").select("run_id", "pos", "country")


def count_locations(spark: SparkSession, folder: str) -> DataFrame:
    return agg.count_locations(_history(spark, folder))


def total_measure(spark: SparkSession, folder: str) -> DataFrame:
    return agg.total_measure(_history(spark, folder))


def count_types(spark: SparkSession, folder: str) -> DataFrame:
    return agg.count_types(_history(spark, folder))


def totals_by_dimension(spark: SparkSession, folder: str, dimension: str = "brewery_type") -> DataFrame:
    return agg.totals_by_dimension(_history(spark, folder), dimension)


def top_k_dimension(spark: SparkSession, folder: str, dimension: str = "state", k: int | None = 15) -> DataFrame:
    return agg.top_k_dimension(_history(spark, folder), dimension, k)


def sort_detail(spark: SparkSession, folder: str) -> DataFrame:
    return agg.sort_detail(_history(spark, folder))


def scan_gold_parquet(spark: SparkSession, folder: str, run_id: str = "20251222T060000Z") -> DataFrame:
    """One published snapshot exactly as stored."""
    return _history(spark, folder).where(F.col("run_id") == F.lit(run_id))


def scan_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.scan_latest_run(_history(spark, folder), _run_log(spark, folder))


def dashboard_countries(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_countries(_history(spark, folder), _run_log(spark, folder))


def dashboard_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_type_totals(_history(spark, folder), _run_log(spark, folder))


def dashboard_top_states(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_top_states(_history(spark, folder), _run_log(spark, folder))


def dashboard_detail(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_detail(_history(spark, folder), _run_log(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_kpis(_history(spark, folder), _run_log(spark, folder))


# Run table --------------------------------------------------------------------------------

def run_audit_latest(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_audit_latest(_run_log(spark, folder))


def failed_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    return runs.failed_runs_report(_run_log(spark, folder), _bronze(spark, folder), _history(spark, folder))


def run_stage_timings(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_stage_timings(_run_log(spark, folder))


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_lineage(_run_log(spark, folder))


def invalid_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    names = ["bronze_lines", "api_pages", "run_log", "gold_history"]
    return runs.invalid_run_ids({n: read_table(spark, folder, n) for n in names})


# History across runs ----------------------------------------------------------------------

def silver_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.silver_partition_counts(_silver(spark, folder))


def slug_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return history.slug_collisions(_silver(spark, folder))


def silver_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return history.silver_snapshot_diff(_silver(spark, folder), _run_ids(spark, folder))


def brewery_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned directory: each brewery's name, type and location with the runs they held for."""
    return history.brewery_history(_silver(spark, folder), _run_ids(spark, folder))


def brewery_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Each id of any run with the one id that stands for its brewery."""
    return crosswalk.brewery_id_crosswalk(_silver(spark, folder))


def gold_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Brewery counts per location and type over all runs, landed and older ones."""
    return history.gold_timeline(_history(spark, folder), _gold(spark, folder), _run_ids(spark, folder))


def reconcile_published_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Where the published gold of landed runs differs from gold rebuilt from bronze."""
    published = read_table(spark, folder, "published_gold")
    return history.reconcile_published_gold(published, _gold(spark, folder), _run_ids(spark, folder))


def gold_run_delta(spark: SparkSession, folder: str) -> DataFrame:
    return history.gold_run_delta(_gold(spark, folder), _run_ids(spark, folder))


def brewery_presence_span(spark: SparkSession, folder: str) -> DataFrame:
    return history.brewery_presence_span(_silver(spark, folder))


def brewery_total_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return history.brewery_total_by_run(_history(spark, folder), _silver(spark, folder), _run_ids(spark, folder))


def silver_latest_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the newest well-formed landed run whose current record succeeded.

    The run id is resolved first (one value) so the bronze scan is filtered by a literal
    that reaches the Parquet reader.
    """
    bronze = _bronze(spark, folder)
    latest = runs.latest_successful_run(bronze, _run_log(spark, folder)).collect()
    if not latest:
        return build_silver(parse_bronze(bronze.limit(0)))
    rid = latest[0]["run_id"]
    return build_silver(parse_bronze(bronze.where(F.col("run_id") == F.lit(rid))))


def nearest_breweries(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The nearest other breweries of each brewery in the current directory."""
    return places.nearest_breweries(silver_latest_directory(spark, folder), k)


def similar_brewery_names(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Pairs of brewery names of any run that are written almost alike."""
    return names.similar_brewery_names(_silver(spark, folder), least)


def snapshot_as_of(spark: SparkSession, folder: str, instant: dt.datetime | None = None) -> DataFrame:
    """Store silver of all runs as changes, and rebuild the run in force at ``instant``, or every run, from these."""
    from brewlake.sources.lake import fresh_folder

    store = changes.ChangeStore(spark, fresh_folder(spark, "silver-changes"))
    store.land(_silver(spark, folder), _run_ids(spark, folder))
    return store.as_of(None if instant is None else F.lit(instant))


def distinct_ids_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of the ids of each run, and estimate from these how many ids each period had."""
    lake = _lake(spark, "distinct_ids_any_period", folder)
    periods.store_id_summaries(_records(spark, folder), _run_ids(spark, folder), f"{lake.root}/summaries")
    return periods.distinct_ids_of_periods(spark, f"{lake.root}/summaries")


# Bronze diagnostics and estimates ---------------------------------------------------------

def bronze_run_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.bronze_run_inventory(_bronze(spark, folder))


def bronze_unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.bronze_unknown_fields(_bronze(spark, folder))


def bronze_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.bronze_type_mismatches(_bronze(spark, folder))


def duplicate_ids_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_ids_by_run(_records(spark, folder))


def approx_distinct_ids_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_ids_by_run(_records(spark, folder), _bronze(spark, folder))


def approx_location_count_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_location_count_by_run(_silver(spark, folder), _bronze(spark, folder))


def approx_top_states(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_states(_silver(spark, folder))


def page_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.page_latency_quantiles(read_table(spark, folder, "api_pages"))


# API response log -------------------------------------------------------------------------

def _api(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def source_page_retry(spark: SparkSession, folder: str) -> DataFrame:
    return api.resolve_pages(_api(spark, folder))


def source_paginated(spark: SparkSession, folder: str) -> DataFrame:
    return api.paged_records(api.paginate(api.resolve_pages(_api(spark, folder))))


def page_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return api.page_fetch_summary(_api(spark, folder))


def _fetched(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Records of runs whose feeds are all ok, and those runs."""
    paged = api.paginate(api.resolve_pages(_api(spark, folder)))
    ok_runs = api.run_fetch_status(paged).where("fetch_ok").select("run_id")
    return of_runs(api.paged_records(paged), ok_runs), ok_runs


def check_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each run whose feeds are all ok has records, and every record an id."""
    missing = F.size(F.filter("records", quality.missing_id))
    pages = api.measure_pages(api.resolve_pages(_api(spark, folder)), missing=missing)
    kept = F.col("page") < F.col("stop_page")
    runs = pages.groupBy("run_id").agg(
        F.bool_and(F.col("feed_status") == "ok").alias("fetch_ok"),
        *[F.coalesce(F.sum(F.when(kept, F.col(c))), F.lit(0)).alias(n) for c, n in (("elements", "n"), ("missing", "missing"))],
    )
    return quality.payload_rules(runs.where("fetch_ok"))


# Writing jobs -----------------------------------------------------------------------------

def _lake_name(name: str, folder: str) -> str:
    """A job's lake is kept per input folder, so jobs over different tables never share one."""
    import hashlib

    return f"{name}/{hashlib.sha1(folder.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def _lake(spark: SparkSession, name: str, folder: str):
    from brewlake.sources.lake import Lake, default_lake_root

    return Lake(default_lake_root(spark, _lake_name(name, folder)))


def sink_bronze_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Land every run that passes fetch and payload checks as JSON lines, then read it back."""
    from brewlake.functions.runs import ingestion_date_of
    from brewlake.sources.lake import computed_once, read_bronze, write_bronze

    records, ok_runs = _fetched(spark, folder)
    # One row per run, kept so that the records are checked once for writing and reading.
    gate = quality.gate_outcome(quality.check_payload(records, ok_runs)).where("gate_passed").select("run_id").checkpoint()
    landed = of_runs(records, gate).withColumn("ingestion_date", ingestion_date_of("run_id"))
    lake = _lake(spark, "sink_bronze_jsonl", folder)
    with computed_once(landed) as kept:
        write_bronze(kept, lake, runs=_api(spark, folder))
    return of_runs(read_bronze(spark, lake), gate)


def sink_silver_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver of every landed run partitioned by country and state slug; read it back."""
    from brewlake.sources.lake import computed_once, read_silver, write_silver

    lake = _lake(spark, "sink_silver_partitioned", folder)
    with computed_once(_silver(spark, folder)) as rows:
        write_silver(rows, lake, _run_ids(spark, folder))
    return of_runs(read_silver(spark, lake), _run_ids(spark, folder))


def sink_gold_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold of every landed run under its run id; read it back."""
    from brewlake.sources.lake import computed_once, read_gold, write_gold

    lake = _lake(spark, "sink_gold_parquet", folder)
    with computed_once(_gold(spark, folder)) as rows:
        write_gold(rows, lake, _run_ids(spark, folder))
    return of_runs(read_gold(spark, lake), _run_ids(spark, folder))


def scan_silver_partition(
    spark: SparkSession, folder: str, run_id: str = "20260601T060000Z",
    country_partition: str = "united_states", state_partition: str = "california",
) -> DataFrame:
    """Read one run's silver for one country and state slug; the filters prune directories."""
    from brewlake.sources.lake import read_silver, write_silver

    lake = _lake(spark, "scan_silver_partition", folder)
    chosen = _bronze(spark, folder).where(F.col("run_id") == run_id)
    write_silver(build_silver(parse_bronze(chosen)), lake)
    return read_silver(spark, lake).where(
        (F.col("run_id") == F.lit(run_id)) & (F.col("country_partition") == F.lit(country_partition))
        & (F.col("state_partition") == F.lit(state_partition))
    )


def bronze_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable landed lines into their own table (bronze is untouched); read back."""
    from brewlake.sources.lake import QUARANTINE_SCHEMA, replace_runs, spread_for_write

    lake = _lake(spark, "bronze_bad_lines", folder)
    bad = diagnostics.bronze_bad_lines(_bronze(spark, folder))
    bad = spread_for_write(bad.select(*QUARANTINE_SCHEMA.fieldNames()), ["run_id"], ["file_name", "line_no"])
    replace_runs(bad, lake.quarantine, ["run_id"], QUARANTINE_SCHEMA, runs=_run_ids(spark, folder))
    back = spark.read.schema(QUARANTINE_SCHEMA).parquet(lake.quarantine)
    return of_runs(back, _run_ids(spark, folder)).select(
        "run_id", "ingestion_date", "file_name", "line_no", "reason", "payload"
    )


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """The full flow for every run of the API response log."""
    from brewlake.plans.medallion import medallion_run as run_all

    return run_all(_api(spark, folder), _lake(spark, "medallion_run", folder))


def bronze_reprocess_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, gold and the record of every landed run from bronze."""
    from brewlake.plans.medallion import reprocess_runs

    return reprocess_runs(_bronze(spark, folder), _lake(spark, "bronze_reprocess_runs", folder))


def atomic_run_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every landed run in a new lake, silver, gold and record at once; what its readers find."""
    from brewlake.plans.medallion import publish_runs, published_totals
    from brewlake.sources.lake import fresh_folder
    from brewlake.sources.published import PublishedLake

    published = PublishedLake(spark, fresh_folder(spark, "published"))
    publish_runs(_bronze(spark, folder), published)
    return published_totals(published)


def restart_unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Finish landed runs whose current record is not a success (or that left none)."""
    from brewlake.plans.recovery import restart_unfinished

    return restart_unfinished(_bronze(spark, folder), _run_log(spark, folder), _lake(spark, "restart_unfinished_runs", folder))


def scheduled_medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled entry point: each fetched run with up to two retries, marking completions."""
    from brewlake.plans.recovery import scheduled_runs

    return scheduled_runs(_api(spark, folder), _lake(spark, "scheduled_medallion_run", folder))


def sink_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Record every reprocessed run in the run table over the existing records; read it back."""
    from brewlake.plans.recovery import audit_reprocessed

    return audit_reprocessed(_bronze(spark, folder), _run_log(spark, folder), _lake(spark, "sink_run_audit", folder))


# Streams ----------------------------------------------------------------------------------

def _stream_checkpoint(spark: SparkSession, name: str, folder: str) -> str:
    from brewlake.sources.lake import default_lake_root

    return default_lake_root(spark, _lake_name(name, folder)) + "/_checkpoint"


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver maintained from bronze lines read as a stream; the end state equals batch silver."""
    from brewlake.streaming.bronze import run_bronze_stream

    lake = _lake(spark, "stream_bronze", folder)
    tables = run_bronze_stream(spark, f"{folder.rstrip('/')}/bronze_lines.parquet", lake, _stream_checkpoint(spark, "stream_bronze", folder))
    return tables.read_silver(spark)


def stream_bronze_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts maintained from bronze lines read as a stream."""
    from brewlake.streaming.bronze import run_bronze_stream

    lake = _lake(spark, "stream_bronze", folder)
    tables = run_bronze_stream(spark, f"{folder.rstrip('/')}/bronze_lines.parquet", lake, _stream_checkpoint(spark, "stream_bronze", folder))
    return tables.read_gold(spark)


def stream_page_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly attempts and failures per feed from the response log read as a stream."""
    from brewlake.streaming.pages import run_page_failures_stream

    lake = _lake(spark, "stream_page_failures", folder)
    return run_page_failures_stream(spark, f"{folder.rstrip('/')}/api_pages.parquet", lake, _stream_checkpoint(spark, "stream_page_failures", folder))


def api_outage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of each feed, from its first failed attempt to the recovery."""
    from brewlake.streaming.outages import run_outage_stream

    lake = _lake(spark, "api_outage_sessions", folder)
    return run_outage_stream(spark, f"{folder.rstrip('/')}/api_pages.parquet", lake, _stream_checkpoint(spark, "api_outage_sessions", folder))


def stream_pages_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze landed from the response log read as a stream; equals the batch landing."""
    from brewlake.streaming.pages import run_pages_to_bronze_stream

    lake = _lake(spark, "stream_pages_to_bronze", folder)
    return run_pages_to_bronze_stream(spark, f"{folder.rstrip('/')}/api_pages.parquet", lake, _stream_checkpoint(spark, "stream_pages_to_bronze", folder))


# Monitoring across runs -------------------------------------------------------------------

def directory_churn_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries added, removed and changed between consecutive well-formed landed runs."""
    return history.directory_churn_by_run(silver_snapshot_diff(spark, folder))


def run_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every well-formed landed run, in run order, with the change in size."""
    return history.run_quality_trend(_layer_metrics(spark, folder))


def run_warning_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings and quality figures of each successful run, with what changed since the one before."""
    return history.run_warning_trend(read_table(spark, folder, "run_reports"))
