"""Checks of landed bronze: inventory, bad lines, unknown fields, wrong JSON types, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.json import has_field, is_json_object, json_value_kind, top_level_keys
from brewlake.functions.text import strip_unicode
from brewlake.schema import RAW_FIELDS, RAW_TEXT_FIELDS
from brewlake.sources.bronze import is_blank_line


def bronze_run_inventory(bronze_lines: DataFrame) -> DataFrame:
    """Per run: files, lines, blank and unparsable lines, raw records, dates and late lines.

    Lines are first counted per file (map-side combined), then the per-file table, one row
    per landed file, is rolled up per run.
    """
    p = F.col("payload")
    blank = is_blank_line(p)
    per_file = bronze_lines.groupBy("run_id", "ingestion_date", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & ~is_json_object(p)).alias("unparsable"),
    )
    first_date = F.min("ingestion_date").over(Window.partitionBy("run_id"))
    per_file = per_file.withColumn("_late", F.when(F.col("ingestion_date") > first_date, F.col("lines")).otherwise(0))
    return per_file.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.sum("blank").cast("bigint").alias("blank_lines"),
        F.sum("unparsable").cast("bigint").alias("unparsable_lines"),
        (F.sum("lines") - F.sum("blank")).cast("bigint").alias("raw_records"),
        F.count_distinct("ingestion_date").alias("ingestion_dates"),
        F.sum("_late").cast("bigint").alias("late_lines"),
    )


def bad_line_reason(payload: F.Column) -> F.Column:
    """Why a non-blank line cannot yield a usable brewery, or null when it can."""
    idv = F.get_json_object(payload, "$.id")
    return (
        F.when(~is_json_object(payload), F.lit("not_object"))
        .when(~has_field(payload, "id"), F.lit("id_absent"))
        .when(idv.isNull(), F.lit("id_null"))
        .when(strip_unicode(idv) == F.lit(""), F.lit("id_blank"))
    )


def bronze_bad_lines(bronze_lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not a JSON object or lack a usable id, with the reason."""
    p = F.col("payload")
    tagged = bronze_lines.where(~is_blank_line(p)).withColumn("reason", bad_line_reason(p))
    return tagged.where(F.col("reason").isNotNull()).select(
        "run_id", "ingestion_date", "file_name", "line_no", "reason", "payload"
    )


def bronze_unknown_fields(bronze_lines: DataFrame) -> DataFrame:
    """Top-level fields outside the raw schema, per run, with the lines carrying them."""
    known = F.array(*[F.lit(f) for f in RAW_FIELDS])
    keys = F.array_except(F.array_distinct(top_level_keys("payload")), known)
    fields = bronze_lines.select("run_id", F.explode(keys).alias("field"))
    return fields.groupBy("run_id", "field").agg(F.count(F.lit(1)).alias("line_count"))


def bronze_type_mismatches(bronze_lines: DataFrame) -> DataFrame:
    """Per run and raw field, lines whose value has the wrong JSON type (null is never wrong)."""
    # A column of its own, so that a line is parsed once for all fields.
    parsed = bronze_lines.where(is_json_object("payload")).select("run_id", F.try_parse_json("payload").alias("_value"))
    right = {**dict.fromkeys(RAW_TEXT_FIELDS, "STRING"), "is_closed": "BOOLEAN"}
    wrong = {f: ~F.coalesce(json_value_kind(F.col("_value"), f), F.lit("VOID")).isin(kind, "VOID") for f, kind in right.items()}
    counts = parsed.groupBy("run_id").agg(*[F.count_if(w).alias(f) for f, w in wrong.items()])
    return counts.unpivot("run_id", list(wrong), "field", "line_count").where("line_count > 0")


def duplicate_ids_by_run(records: DataFrame) -> DataFrame:
    """Ids with more than one raw record in a run: copies and distinct versions.

    The distinct count is planned as a two-level aggregation keyed by the record itself,
    so a heavily repeated id is combined across many tasks.
    """
    version = F.struct(*[F.col(f) for f in RAW_FIELDS])
    grouped = records.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions")
    )
    return grouped.where(F.col("copies") > 1)
