"""Approximate distinct counts, heavy hitters and latency quantiles (sketch-based, bounded error)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.text import bucket_unknown

# Relative standard deviation of the HyperLogLog++ sketches: 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def _per_run(values: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    return runs.select("run_id").distinct().join(values, "run_id", "left").select(
        "run_id", F.coalesce(F.col(name), F.lit(0)).cast("double").alias(name)
    )


def approx_distinct_ids_by_run(records: DataFrame, bronze_lines: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per landed run."""
    est = records.groupBy("run_id").agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_ids"))
    return _per_run(est, bronze_lines, "distinct_ids")


def approx_location_count_by_run(silver: DataFrame, bronze_lines: DataFrame) -> DataFrame:
    """Estimate of distinct (country, state, city) per run, null a value unlike ''.

    Null markers are hashed alongside the values, so (a, null, b) and (a, b, null) differ.
    """
    key = F.struct(*[e for c in ("country", "state", "city") for e in (F.col(c).isNull(), F.coalesce(F.col(c), F.lit("")))])
    est = silver.groupBy("run_id").agg(F.approx_count_distinct(key, DISTINCT_RSD).alias("locations"))
    return _per_run(est, bronze_lines, "locations")


def approx_top_states(silver: DataFrame, share: float = 0.05) -> DataFrame:
    """States holding at least ``share`` of a run's silver rows.

    State counts are combined map-side into one small row per (run, state), so counts are
    exact and the share test needs no second pass over the data.
    """
    counts = silver.groupBy("run_id", bucket_unknown("state").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("run_id").agg(F.sum("n").alias("_total"))
    j = counts.join(totals, "run_id")
    return j.where(F.col("n") >= F.col("_total") * F.lit(share)).select(
        "run_id", "bucket", F.col("n").cast("double").alias("estimated_rows")
    )


def page_latency_quantiles(api_pages: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of successful response times per feed."""
    ok = api_pages.dropDuplicates(["response_id"]).where(F.col("error").isNull() & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx(F.col("elapsed_ms"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ok.groupBy("feed").agg(F.count(F.lit(1)).alias("successes"), q.alias("_q")).select(
        "feed", "successes", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )
