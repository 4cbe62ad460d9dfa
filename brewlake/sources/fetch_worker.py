"""Executor-side page fetching: transports and the ``mapInArrow`` function.

This module imports only the standard library and pyarrow, and is shipped to executors
by value, so Python workers need not have the package installed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa

class HttpTransport:
    """GET ``<base_url>?page=<n>&per_page=<k>`` with the standard library; picklable."""

    def __init__(self, timeout_seconds: float = 30.0):
        self.timeout_seconds = timeout_seconds

    def __call__(self, request: dict, attempt: int) -> tuple[int | None, str | None, str | None]:
        query = urllib.parse.urlencode({"page": request["page"], "per_page": request["per_page"]})
        url = f"{request['base_url']}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as resp:
                body = resp.read().decode("utf-8")
                status = resp.status
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), f"{exc.code} {exc.reason}"
        except Exception as exc:  # connection errors, timeouts
            return None, None, f"{type(exc).__name__}: {exc}"
        try:
            json.loads(body)
        except ValueError as exc:
            return status, body, f"invalid JSON body: {exc}"
        return status, body, None


def no_wait(seconds: float) -> None:
    """A sleep that returns at once, for replays."""


class PageFetcher:
    """The executor-side function of ``mapInArrow``: one logged row per attempt."""

    def __init__(self, transport: Callable, sleep: Callable[[float], None] = time.sleep,
                 max_attempts: int = 3, waits: tuple[float, ...] = (2.0, 4.0)):
        self.transport, self.sleep, self.max_attempts, self.waits = transport, sleep, max_attempts, waits

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for req in batch.to_pylist():
                for attempt in range(1, self.max_attempts + 1):
                    started = dt.datetime.now(dt.timezone.utc)
                    t0 = time.perf_counter()
                    status, body, error = self.transport(req, attempt)
                    elapsed = int((time.perf_counter() - t0) * 1000)
                    out.append({
                        "response_id": None, "run_id": req["run_id"], "feed": req["feed"], "page": req["page"],
                        "per_page": req["per_page"], "attempt": attempt, "requested_at": started,
                        "logged_at": dt.datetime.now(dt.timezone.utc), "status_code": status,
                        "elapsed_ms": elapsed, "body": body, "error": error,
                    })
                    if error is None:
                        break
                    if attempt < self.max_attempts:
                        self.sleep(self.waits[min(attempt, len(self.waits)) - 1])
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_ATTEMPT)


_ARROW_ATTEMPT = pa.schema([
    ("response_id", pa.int64()), ("run_id", pa.string()), ("feed", pa.string()), ("page", pa.int32()),
    ("per_page", pa.int32()), ("attempt", pa.int32()), ("requested_at", pa.timestamp("us", tz="UTC")),
    ("logged_at", pa.timestamp("us", tz="UTC")), ("status_code", pa.int32()), ("elapsed_ms", pa.int32()),
    ("body", pa.string()), ("error", pa.string()),
])


