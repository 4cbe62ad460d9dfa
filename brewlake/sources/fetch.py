"""Fetching a paginated JSON API on executors, in bounded waves of pages.

The driver only plans waves: for every feed still open it asks for the next ``wave_pages``
page numbers, and a ``mapInArrow`` task fetches each requested page with retries (waits
of 2 s and 4 s between the three attempts).  Every attempt is logged as one row shaped
like the response log (``run_id, feed, page, per_page, attempt, requested_at, logged_at,
status_code, elapsed_ms, body, error``) and each wave is appended to a staging table at
once, so recomputing a later stage never calls the API again.  A wave's own responses tell
which feeds it ended, by the same rules as for any response log: a feed is closed once it
reached an empty page or an unrecoverable one, and fetching stops when no feed is open.  The wave
size bounds the load on the API; ``max_pages`` bounds the pages of a feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.sources import api, fetch_worker
from brewlake.sources.fetch_worker import HttpTransport, PageFetcher, no_wait

__all__ = ["HttpTransport", "PageFetcher", "no_wait", "fetch_feeds"]

cloudpickle.register_pickle_by_value(fetch_worker)

ATTEMPT_SCHEMA = (
    "response_id long, run_id string, feed string, page int, per_page int, attempt int, requested_at timestamp, "
    "logged_at timestamp, status_code int, elapsed_ms int, body string, error string"
)


def fetch_feeds(
    feeds: DataFrame, staging: str, fetcher: PageFetcher, wave_pages: int = 4, max_pages: int = 10_000,
    extra: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fetch every feed of ``feeds`` (``run_id, feed, per_page`` and whatever the transport
    needs, such as ``base_url``) into the staging log, and return the staged log.

    ``extra`` may add columns to each wave's requests before fetching.  A feed without an end
    within ``max_pages`` pages is left there; the log then shows it as ``no_end``, which fails its
    run and no other.
    """
    spark = feeds.sparkSession
    open_feeds, first, wave = feeds.persist(), 1, 0
    while first <= max_pages and open_feeds.count():
        last = min(first + wave_pages - 1, max_pages)
        requests = open_feeds.withColumn("page", F.explode(F.sequence(F.lit(first), F.lit(last))))
        if extra is not None:
            requests = extra(requests)
        fetched = requests.mapInArrow(fetcher, ATTEMPT_SCHEMA)
        fetched = fetched.withColumn("response_id", F.xxhash64("run_id", "feed", "page", "attempt", F.lit(wave)))
        fetched.withColumn("wave", F.lit(wave)).write.mode("append").partitionBy("wave").parquet(staging)
        own = spark.read.parquet(staging).where(F.col("wave") == wave).drop("wave")
        going_on = api.feed_statuses(api.paginate(api.resolve_pages(own))).where(F.col("status") == "no_end")
        still_open = open_feeds.join(going_on.select("run_id", "feed"), ["run_id", "feed"], "left_semi").persist()
        still_open.count()
        open_feeds.unpersist()
        open_feeds, first, wave = still_open, last + 1, wave + 1
    open_feeds.unpersist()
    return spark.read.parquet(staging).drop("wave") if wave else spark.createDataFrame([], ATTEMPT_SCHEMA)
