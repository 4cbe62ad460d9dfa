"""Row-wise cleaning and key-based deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.text import is_blank, normalize, partition_slug
from brewlake.schema import CURATED_FIELDS, NORMALIZED_FIELDS, PARTITION_SLUGS


def project_curated(df: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = CURATED_FIELDS) -> DataFrame:
    """Keep the identity columns ``keep`` and the curated fields; the rest is dropped."""
    return df.select(*keep, *fields)


def coalesce_fallback(df: DataFrame, target: str = "state", fallbacks: Sequence[str] = ("state_province",)) -> DataFrame:
    """Replace a null ``target`` with the first non-null fallback; raw values, before trimming."""
    return df.withColumn(target, F.coalesce(F.col(target), *[F.col(c) for c in fallbacks]))


def normalize_text(df: DataFrame, columns: Sequence[str] = NORMALIZED_FIELDS) -> DataFrame:
    """Trim U+0020 at both ends and lower-case each column; null stays null."""
    return df.withColumns({c: normalize(c) for c in columns})


def partition_slugs(df: DataFrame, slugs: Mapping[str, str] = PARTITION_SLUGS) -> DataFrame:
    """Add never-null directory keys, ``{slug_column: source_column}``."""
    return df.withColumns({name: partition_slug(src) for name, src in slugs.items()})


def clean_location(df: DataFrame) -> DataFrame:
    """State fallback, then trimming and lower-casing of type and location, as silver stores them."""
    return normalize_text(coalesce_fallback(df))


def blank_flags(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Blankness flags of a raw record: raw id and name, cleaned type and location."""
    cleaned = clean_location(df)
    flags = {
        "id_blank": is_blank("id"),
        "name_blank": is_blank("name"),
        "type_blank": is_blank("brewery_type"),
        "city_blank": is_blank("city"),
        "state_blank": is_blank("state"),
        "country_blank": is_blank("country"),
    }
    out = cleaned.select(*keep, *[v.alias(k) for k, v in flags.items()])
    return out.withColumn("no_location", F.col("city_blank") & F.col("state_blank") & F.col("country_blank"))


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One whole row per ``keys``: the row with the smallest ``order`` (ascending, nulls first).

    Written as ``min(struct(order..., rest...))`` so the aggregation combines map-side:
    a key holding a large share of the rows is reduced inside each input task before the
    shuffle instead of being gathered into one task.  Null keys form one group.  ``order``
    must identify a row within its key for the survivor to be unique.  With ``count_as``
    the number of rows of each key is added under that name.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    extra = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"), *extra)
    out = first.select(*keys, *[F.col("_first")[c].alias(c) for c in order + rest], *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))
