"""Outages of the directory API, followed as its response log streams in.

An outage is a longest stretch of failed attempts of a feed.  Attempts arrive late and in any order, so one may
extend, join or split what was found before.  Of each attempt only a few small columns are kept, by feed and day of the
request.  A batch looks anew at the days it has attempts for and stores each day's stretches of failures and
of successes; a reader joins the stretches of neighbouring days.  So no task meets all attempts of a feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.runs import utc_day
from brewlake.sources.lake import Lake, ensure_checkpoint_dir
from brewlake.streaming.pages import API_PAGES_SCHEMA
from brewlake.streaming.tables import read_or_empty, replace_partitions, stream_parquet

ATTEMPT_AT = T.StructType([T.StructField("requested_at", T.TimestampType()), T.StructField("response_id", T.LongType())])
ATTEMPTS = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("requested_at", T.TimestampType()), T.StructField("response_id", T.LongType()),
    T.StructField("failed", T.BooleanType()), T.StructField("day", T.StringType()), T.StructField("batch", T.LongType()),
])
STRETCHES = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("failed", T.BooleanType()), T.StructField("first", ATTEMPT_AT),
    T.StructField("last", ATTEMPT_AT), T.StructField("attempts", T.LongType()), T.StructField("day", T.StringType()),
])


def join_stretches(stretches: DataFrame, within: Sequence[str]) -> DataFrame:
    """Join neighbouring stretches that all failed or all succeeded.

    ``stretches`` has ``failed``, ``first``, ``last`` (instant and response) and ``attempts``; a single attempt is one too.
    """
    in_order = Window.partitionBy(*within).orderBy("first")
    begins = ~F.col("failed").eqNullSafe(F.lag("failed").over(in_order))
    numbered = stretches.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(in_order))
    return numbered.groupBy(*within, "number", "failed").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("attempts").alias("attempts")).drop("number")


def outages(stretches: DataFrame) -> DataFrame:
    """One row per outage of each feed, from the stretches of all days."""
    whole = join_stretches(stretches, ["feed"])
    after = F.lead("first").over(Window.partitionBy("feed").orderBy("first"))
    return whole.withColumn("next", after).where("failed").select(
        "feed", F.col("first.response_id").alias("first_response_id"), F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("last_failed_at"), F.col("next.requested_at").alias("recovered_at"), F.col("attempts").alias("failed_attempts"),
    )


def _apply(root: str, batch: DataFrame, number: int) -> None:
    spark = batch.sparkSession
    attempts = batch.select(
        "feed", "requested_at", "response_id", F.col("error").isNotNull().alias("failed"),
        utc_day("requested_at").alias("day"), F.lit(number).cast("long").alias("batch"))
    # A batch that is done again after a stop replaces what it stored.
    writer = attempts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch")
    writer.parquet(f"{root}/attempts")
    days = attempts.select("day").distinct()
    seen = read_or_empty(spark, f"{root}/attempts", ATTEMPTS).join(days, "day", "left_semi").dropDuplicates(["day", "response_id"])
    at = F.struct("requested_at", "response_id")
    single = seen.select("feed", "day", "failed", at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("attempts"))
    found = join_stretches(single, ["feed", "day"]).select(*STRETCHES.fieldNames())
    replace_partitions(found, f"{root}/stretches", f"{root}/staged/batch={number}", ["day"])


def run_outage_stream(
    spark: SparkSession, source: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read all of the response log that is new, then return the outages known by now.

    ``checkpoint`` keeps the progress, so that a later call goes on from there.
    """
    ensure_checkpoint_dir(spark)
    root = f"{lake.root.rstrip('/')}/stream/outages"
    log = stream_parquet(spark, source, API_PAGES_SCHEMA, max_files_per_trigger)
    query = (
        log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, number: _apply(root, batch, number))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return outages(read_or_empty(spark, f"{root}/stretches", STRETCHES))
