"""Run-id expressions.  A run id is the UTC start instant formatted as yyyyMMdd'T'HHmmss'Z'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_ID_SHAPE = "^[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]Z$"
_DAY_SECONDS = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_id_at(ts: Column | str) -> Column:
    """The run id a run started at ``ts`` carries: UTC wall clock, fractions dropped."""
    second = F.pmod(F.unix_seconds(_col(ts)), F.lit(_DAY_SECONDS))
    clock = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return F.concat(F.replace(utc_day(ts), F.lit("-")), F.format_string("T%02d%02d%02dZ", *clock))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of an instant as ``yyyy-MM-dd``, counted from the epoch.

    Spark's date functions take days from the session's time zone; this one never does.
    """
    days = F.floor(F.unix_seconds(_col(ts)) / _DAY_SECONDS).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def ingestion_date_of(run_id: Column | str) -> Column:
    """The yyyyMMdd folder a run lands under: the first eight characters of its id."""
    return F.substring(_col(run_id), 1, 8)


def is_well_formed_run_id(run_id: Column | str) -> Column:
    """True for ids of exactly the timestamp shape that name a real UTC date and time."""
    rid = _col(run_id)
    date = F.concat_ws("-", F.substring(rid, 1, 4), F.substring(rid, 5, 2), F.substring(rid, 7, 2))
    return F.coalesce(rid.rlike(_RUN_ID_SHAPE) & date.try_cast("date").isNotNull(), F.lit(False))
