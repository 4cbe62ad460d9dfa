"""Permissive reading of landed bronze lines into the fixed 17-field raw schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.json import quoted_numbers, strict_value
from brewlake.functions.text import is_blank_unicode
from brewlake.schema import RAW_FIELDS, RAW_SCHEMA, RAW_TEXT_FIELDS


def raw_fields(parsed: Column, quoted: Column) -> list[Column]:
    """The 17 raw fields of one payload, permissively, from its two readings (see ``parse_records``).

    Absent and JSON-null fields are null, unknown fields are dropped, a number standing in
    a text field keeps its literal text, ``is_closed`` is set only from JSON true/false, and
    text that is not one JSON object yields all nulls.
    """
    cols = []
    for f in RAW_TEXT_FIELDS:
        nested = parsed[f].startswith("{") | parsed[f].startswith("[")  # numbers inside must not turn into text
        cols.append(F.when(quoted.isNull() | nested, parsed[f]).otherwise(quoted[f]).alias(f))
    return [*cols, parsed["is_closed"].alias("is_closed")]


def is_blank_line(payload: Column | str) -> Column:
    """A landed line that is empty or only white space carries no record."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(is_blank_unicode(p), F.lit(False))


def parse_records(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Turn each non-blank line into one raw record, keeping every other column as identity.

    The payload is parsed once into a struct column and the fields are read from that
    column in a later projection.  Reading fields straight off ``from_json`` would let the
    optimizer split it into one single-field parse per field.  Only lines with a number that would
    be printed in another way are read a second time.
    """
    keep = [c for c in lines.columns if c != payload]
    p = F.col(payload)
    parsed = lines.where(~is_blank_line(p)).select(*keep, p, strict_value(p, RAW_SCHEMA.simpleString()).alias("_parsed"))
    text_fields = ", ".join(f"{f} string" for f in RAW_TEXT_FIELDS)
    both = parsed.select(*keep, "_parsed", F.when(F.col("_parsed").isNotNull(), quoted_numbers(p, text_fields)).alias("_quoted"))
    return both.select(*keep, *raw_fields(F.col("_parsed"), F.col("_quoted")))


def scan_bronze_json(bronze_lines: DataFrame) -> DataFrame:
    """Raw records of landed bronze lines, with their line identity (run, date, file, line)."""
    return parse_records(
        bronze_lines.select("run_id", "ingestion_date", "file_name", "line_no", "payload")
    ).select("run_id", "ingestion_date", "file_name", "line_no", *RAW_FIELDS)
