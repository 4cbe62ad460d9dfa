"""Paging the directory API from its response log.

Each logged attempt is one row ``(run_id, feed, page, attempt, status_code, body, error, ...)``.
``resolve_pages`` applies the retry rule per page, ``paginate`` finds each feed's stop page
and status, and ``paged_records`` explodes the kept pages into one row per record.

Bodies move once, to be partitioned by page, so a feed of any length is spread over many
tasks.  What decides a feed is only the number and state of its pages: that small table is
aggregated by feed and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.json import once, strict_value
from brewlake.sources.lake import ensure_checkpoint_dir

MAX_ATTEMPTS = 3
# Seconds waited after the first and after the second failed attempt.
BACKOFF_AFTER_FAILURE = (2, 4)

FEED_KEY = ["run_id", "feed"]
PAGE_KEY = ["run_id", "feed", "page"]


def distinct_responses(api_pages: DataFrame) -> DataFrame:
    """The log with rows written twice (same ``response_id``) kept once.

    Copies of a response are identical, so they share their page: the log is hash partitioned
    once by page and deduplicated inside that partitioning, which the page aggregation reuses.
    """
    return api_pages.repartition(*PAGE_KEY).dropDuplicates([*PAGE_KEY, "response_id"])


def backoff_seconds(attempts: Column) -> Column:
    """Total wait before the last attempt: 0, 2 or 6 seconds for 1, 2 or 3 attempts."""
    first, second = BACKOFF_AFTER_FAILURE
    return (F.when(attempts >= 2, first).otherwise(0) + F.when(attempts >= 3, second).otherwise(0)).cast("int")


def resolve_pages(api_pages: DataFrame) -> DataFrame:
    """One row per requested page with its outcome under the three-attempt rule.

    The first successful attempt (error null) among attempts 1..3 is the result and later
    ones are ignored; otherwise the page failed and the last failed attempt is reported.
    """
    rows = distinct_responses(api_pages).where(F.col("attempt").between(1, MAX_ATTEMPTS))
    ok = F.col("error").isNull()
    by_page = rows.groupBy(*PAGE_KEY).agg(
        F.min(F.when(ok, F.struct("attempt", "response_id", "status_code", "body"))).alias("_ok"),
        F.max(F.when(~ok, F.struct("attempt", "response_id", "status_code", "body", "error"))).alias("_bad"),
        *[F.count_if(F.col("attempt") == n).alias(f"_n{n}") for n in range(1, MAX_ATTEMPTS + 1)],
    )
    succeeded = F.col("_ok").isNotNull()
    upto = F.when(succeeded, F.col("_ok.attempt")).otherwise(F.lit(MAX_ATTEMPTS))
    attempts = sum((F.when(upto >= n, F.col(f"_n{n}")).otherwise(0) for n in range(1, MAX_ATTEMPTS + 1)), F.lit(0))
    out = by_page.select(
        *PAGE_KEY,
        attempts.cast("int").alias("attempts"),
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("_ok.status_code")).otherwise(F.col("_bad.status_code")).alias("status_code"),
        F.when(succeeded, F.col("_ok.body")).otherwise(F.col("_bad.body")).alias("body"),
        F.when(succeeded, F.lit(None).cast("string")).otherwise(F.col("_bad.error")).alias("error"),
    )
    return out.withColumn("backoff_seconds", backoff_seconds(F.col("attempts")))


def body_elements(body: Column) -> Column:
    """The elements of a response body as JSON texts; null unless it is exactly one JSON array.

    Reading an array as text leaves objects as they are but drops the quotes of text elements and
    turns JSON null into SQL null, so arrays that hold anything but objects are printed anew.
    """
    plain = lambda elements: F.exists(elements, lambda e: F.coalesce(~F.startswith(e, F.lit("{")), F.lit(True)))
    printed = F.transform(F.try_parse_json(body).cast("array<variant>"), lambda e: F.coalesce(F.to_json(e), F.lit("null")))
    return once(strict_value(body, "array<string>"), lambda elements: F.when(plain(elements), printed).otherwise(elements))


def _stop_and_first_bad(elements: Column) -> tuple[Column, Column]:
    """Aggregates over a feed's pages: its stop page, and its earliest bad page with whether that succeeded.

    ``elements`` is how many elements the page's body holds, null unless it succeeded with an array.
    """
    stop = F.min(F.when(elements == 0, F.col("page")))
    return stop, F.min(F.when(elements.isNull(), F.struct("page", "succeeded")))


def _feed_status(stop: Column, bad: Column) -> Column:
    bad_before_stop = bad.isNotNull() & (stop.isNull() | (bad["page"] < stop))
    failure = F.when(bad["succeeded"], "bad_body").otherwise("failed_page")
    return F.when(bad_before_stop, failure).when(stop.isNull(), "no_end").otherwise("ok")


def _with_records(pages: DataFrame) -> DataFrame:
    return pages.withColumn("records", F.when(F.col("succeeded"), body_elements(F.col("body"))))


def _elements() -> Column:
    return F.when(F.col("records").isNotNull(), F.size("records"))


def paginate(pages: DataFrame) -> DataFrame:
    """Page outcomes with each feed's ``stop_page`` and ``feed_status``.

    The stop page is the lowest succeeded page whose body is an empty JSON array.  The
    feed is ``ok`` when every page before it succeeded with an array body; otherwise the
    earliest bad page decides (``failed_page`` or ``bad_body``); with no bad page and no
    stop page it is ``no_end``.  ``records`` holds the parsed array of each page and takes the place of its
    body.  It is written to the shared checkpoint folder, so that the log is read and parsed once, though
    feeds are judged before their records can be returned.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    p = _with_records(pages).drop("body").checkpoint()
    stop, bad = _stop_and_first_bad(_elements())
    feeds = p.groupBy(*FEED_KEY).agg(stop.alias("stop_page"), bad.alias("bad"))
    status = _feed_status(F.col("stop_page"), F.col("bad"))
    # One row per feed, sent to every task: dealt out by feed, all pages of a long one would meet in a single task.
    return p.join(F.broadcast(feeds.select(*FEED_KEY, "stop_page", status.alias("feed_status"))), FEED_KEY)


def measure_pages(pages: DataFrame, **figures: Column) -> DataFrame:
    """Like ``paginate`` for questions that need no records: each page's ``elements`` and ``figures``.

    ``figures`` are columns over a page's ``records``.  Bodies are measured where they are parsed, and
    only the numbers move on to be judged by feed, so the log is read once.
    """
    small = _with_records(pages).select(
        *PAGE_KEY, "succeeded", _elements().alias("elements"), *[c.alias(name) for name, c in figures.items()]
    )
    feed = Window.partitionBy(*FEED_KEY)
    stop, bad = _stop_and_first_bad(F.col("elements"))
    judged = small.withColumns({"stop_page": stop.over(feed), "bad": bad.over(feed)})
    return judged.withColumn("feed_status", _feed_status(F.col("stop_page"), F.col("bad"))).drop("bad")


def paged_records(paged: DataFrame) -> DataFrame:
    """``(run_id, feed, page, pos, payload)`` for the pages before the stop page of ok feeds."""
    kept = paged.where((F.col("feed_status") == "ok") & (F.col("page") < F.col("stop_page")))
    return kept.select(*PAGE_KEY, F.posexplode("records").alias("pos", "payload"))


def feed_statuses(paged: DataFrame) -> DataFrame:
    """``(run_id, feed, status, stop_page)``, one row per feed."""
    return paged.groupBy(*FEED_KEY).agg(
        F.first("feed_status").alias("status"), F.first("stop_page").alias("stop_page")
    )


def run_fetch_status(paged: DataFrame) -> DataFrame:
    """Per run: ``fetch_ok`` and, when a feed is not ok, the earliest such feed's status."""
    feeds = feed_statuses(paged)
    return feeds.groupBy("run_id").agg(
        F.min(F.when(F.col("status") != "ok", F.struct("feed", "status"))).alias("_bad")
    ).select("run_id", F.col("_bad").isNull().alias("fetch_ok"), F.col("_bad.status").alias("fetch_failure"))


def page_fetch_summary(api_pages: DataFrame) -> DataFrame:
    """Per (run, feed): status, stop page, pages and records kept, attempts and failures."""
    paged = measure_pages(resolve_pages(api_pages))
    before = F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    kept_records = F.when(F.col("feed_status") == "ok", F.when(before, F.coalesce("elements", F.lit(0))))
    per_feed = paged.groupBy(*FEED_KEY).agg(
        F.first("feed_status").alias("status"),
        F.first("stop_page").cast("int").alias("stop_page"),
        F.count_distinct(F.when(before, F.col("page"))).alias("pages_kept"),
        F.coalesce(F.sum(kept_records), F.lit(0)).cast("bigint").alias("records"),
        F.count_distinct(F.when(F.col("page") > F.col("stop_page"), F.col("page"))).alias("pages_after_stop"),
    )
    tries = distinct_responses(api_pages).groupBy(*FEED_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("error").isNotNull()).alias("failed_attempts")
    )
    j = tries.join(per_feed, FEED_KEY, "left")
    return j.select(
        *FEED_KEY, "status", "stop_page", F.coalesce("pages_kept", F.lit(0)).cast("bigint").alias("pages_kept"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("attempts").cast("bigint").alias("attempts"), F.col("failed_attempts").cast("bigint").alias("failed_attempts"),
        F.coalesce("pages_after_stop", F.lit(0)).cast("bigint").alias("pages_after_stop"),
    )
