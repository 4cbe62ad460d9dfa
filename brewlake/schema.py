"""The brewery preset: field names, schemas, keys and rule names shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen raw directory fields, in the order the directory API documents them.
RAW_TEXT_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]
RAW_BOOL_FIELDS = ["is_closed"]
RAW_FIELDS = RAW_TEXT_FIELDS + RAW_BOOL_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_TEXT_FIELDS]
    + [T.StructField("is_closed", T.BooleanType())]
)

# Identity of one landed line: which run, which ingestion-date folder, which file, which line.
LINE_KEY = ["run_id", "ingestion_date", "file_name", "line_no"]

# The curated columns silver keeps, before the partition slugs.
CURATED_FIELDS = [
    "id", "name", "brewery_type", "city", "state", "state_province", "country",
    "latitude", "longitude", "website_url", "is_closed",
]
# Columns cleaned by trimming spaces and lower-casing.
NORMALIZED_FIELDS = ["brewery_type", "city", "state", "country"]
PARTITION_SLUGS = {"city_partition": "city", "state_partition": "state", "country_partition": "country"}

SILVER_COLUMNS = ["run_id"] + CURATED_FIELDS + ["city_partition", "state_partition", "country_partition"]
SILVER_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType())]
    + [T.StructField(f, T.BooleanType() if f == "is_closed" else T.StringType()) for f in CURATED_FIELDS]
    + [T.StructField(c, T.StringType()) for c in ("city_partition", "state_partition", "country_partition")]
)
# Directory layout of silver below the run: country slug, then state slug (city stays a column).
SILVER_LAYOUT = ["country_partition", "state_partition"]

GOLD_DIMENSIONS = ["country", "state", "city", "brewery_type"]
GOLD_COLUMNS = ["run_id"] + GOLD_DIMENSIONS + ["brewery_count"]
GOLD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["run_id"] + GOLD_DIMENSIONS]
    + [T.StructField("brewery_count", T.LongType())]
)

# Run ids are the UTC start instant in this pattern (Spark datetime pattern syntax).
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# Stage names recorded in a run's timing map, in execution order.
STAGE_TIMING_KEYS = [
    "api_fetch_seconds", "bronze_write_seconds", "transform_and_quality_seconds",
    "silver_write_seconds", "gold_write_seconds",
]

RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("stage_timings_seconds", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("artifacts", T.StructType([
        T.StructField("bronze_path", T.StringType()),
        T.StructField("silver_path", T.StringType()),
        T.StructField("gold_path", T.StringType()),
    ])),
    T.StructField("raw_record_count", T.LongType()),
    T.StructField("quality", T.StructType([
        T.StructField("silver", T.MapType(T.StringType(), T.LongType())),
        T.StructField("gold", T.MapType(T.StringType(), T.LongType())),
        T.StructField("warnings", T.ArrayType(T.StringType())),
    ])),
    T.StructField("error", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("message", T.StringType()),
    ])),
])
RUN_RECORD_COLUMNS = [f.name for f in RUN_RECORD_SCHEMA.fields]

RUN_OUTCOME_COLUMNS = [
    "run_id", "status", "failed_stage", "failed_rule", "raw_record_count",
    "silver_row_count", "gold_row_count", "warning_count",
]
