"""Streams over the API response log: hourly failure counts and run landing.

Both keep the log rows they have seen in a staging table (partitioned so a batch touches
few partitions) and recompute only what a batch can change: the hourly windows its rows
fall into, or the runs they belong to.  Rows logged twice (same
``response_id``) are counted once when staged rows are read, so replaying a batch after a
restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.runs import ingestion_date_of, utc_day
from brewlake.operators import quality
from brewlake.sources import api
from brewlake.sources.lake import Lake, ensure_checkpoint_dir, of_runs, read_bronze, write_bronze
from brewlake.streaming.tables import read_or_empty, replace_partitions, stream_parquet

API_PAGES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])

FAILURES_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("attempts", T.LongType()),
    T.StructField("failed_attempts", T.LongType()), T.StructField("failed_pages", T.LongType()),
    T.StructField("window_day", T.StringType()),
])


def _root(lake: Lake, leaf: str) -> str:
    return f"{lake.root.rstrip('/')}/stream/{leaf}"


# Hourly failures ---------------------------------------------------------------------------

def _hour(ts) -> F.Column:
    return F.date_trunc("hour", ts)


def _failure_windows(rows: DataFrame) -> DataFrame:
    """Per feed and UTC hour of request time: attempts, failed attempts, failed pages."""
    w = F.window("requested_at", "1 hour")
    failed = F.col("error").isNotNull()
    return rows.groupBy("feed", w.alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failed_attempts"),
        F.count_distinct(F.when(failed, F.struct("run_id", "page"))).alias("failed_pages"),
    ).select(
        "feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "attempts", "failed_attempts", "failed_pages",
    )


def _apply_failures(lake: Lake, batch: DataFrame, epoch: int) -> None:
    spark = batch.sparkSession
    staged_path = _root(lake, "failures/_log")
    day = utc_day("requested_at")
    batch.withColumn("window_day", day).write.mode("append").partitionBy("window_day").parquet(staged_path)
    days = batch.select(day.alias("window_day")).distinct()
    staged = read_or_empty(spark, staged_path, T.StructType(API_PAGES_SCHEMA.fields + [T.StructField("window_day", T.StringType())]))
    rows = staged.join(days, "window_day", "left_semi").dropDuplicates(["response_id"])
    fresh = _failure_windows(rows).withColumn("window_day", utc_day("window_start"))
    replace_partitions(fresh, _root(lake, "failures/windows"), _root(lake, f"failures/_staging/epoch={epoch}"), ["window_day"])


def run_page_failures_stream(spark: SparkSession, source: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count attempts and failures per feed and hour from the response log as a stream.

    A batch rewrites the days its rows fall into from every staged row of those days, so
    a row logged hours late is still counted in its own window.
    """
    log = stream_parquet(spark, source, API_PAGES_SCHEMA, max_files_per_trigger)
    q = (log.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, epoch: _apply_failures(lake, df, epoch)).trigger(availableNow=True).start())
    q.awaitTermination()
    out = read_or_empty(spark, _root(lake, "failures/windows"), FAILURES_SCHEMA)
    return out.select(*[f.name for f in FAILURES_SCHEMA.fields if f.name != "window_day"])


# Landing runs -----------------------------------------------------------------------------

def _apply_pages(lake: Lake, batch: DataFrame) -> None:
    """Stage the batch's responses, then decide every run they belong to from all its responses."""
    spark = batch.sparkSession
    batch.write.mode("append").partitionBy("run_id").parquet(_root(lake, "pages/_log"))
    runs = batch.select("run_id").distinct()
    staged = read_or_empty(spark, _root(lake, "pages/_log"), API_PAGES_SCHEMA)
    pages = of_runs(staged, runs)
    paged = api.paginate(api.resolve_pages(pages)).persist()
    try:
        ok_runs = api.run_fetch_status(paged).where("fetch_ok").select("run_id")
        records = of_runs(api.paged_records(paged), ok_runs)
        gate = quality.gate_outcome(quality.check_payload(records, ok_runs)).where("gate_passed")
        landed = of_runs(records, gate).withColumn("ingestion_date", ingestion_date_of("run_id"))
        write_bronze(landed, lake, runs=runs)
    finally:
        paged.unpersist()


def run_pages_to_bronze_stream(
    spark: SparkSession, source: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land runs from the response log as it streams in; returns the landed bronze lines.

    A run is decided anew whenever responses for it arrive, however late and in whatever order.  It is
    landed once its feeds are complete, and landed again if later responses change what it holds.
    """
    ensure_checkpoint_dir(spark)
    log = stream_parquet(spark, source, API_PAGES_SCHEMA, max_files_per_trigger)
    q = (log.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, epoch: _apply_pages(lake, df)).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_bronze(spark, lake)
