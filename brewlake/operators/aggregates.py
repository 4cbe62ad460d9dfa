"""Counts and profiles of silver, gold and published snapshots.

Each function takes the grouping columns as an argument, so the same rule serves one
run, every run of a batch (``by=["run_id"]``) or any other split such as a dashboard
filter option.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.text import bucket_unknown, is_blank
from brewlake.operators.ordering import top_k, with_position
from brewlake.schema import GOLD_DIMENSIONS

SILVER_METRICS = [
    "row_count", "null_id_count", "null_name_count", "null_country_count",
    "null_brewery_type_count", "records_without_location_count",
]
GOLD_METRICS = ["row_count", "aggregated_brewery_count", "brewery_type_count", "location_count"]


def gold_counts(silver: DataFrame, by: Sequence[str] = ("run_id",), dims: Sequence[str] = GOLD_DIMENSIONS) -> DataFrame:
    """Rows per group and distinct dimensions; null and '' are separate groups."""
    return silver.groupBy(*by, *dims).agg(F.count(F.lit(1)).alias("brewery_count"))


def _zero_fill(metrics: DataFrame, groups: DataFrame | None, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    if groups is None:
        return metrics
    joined = groups.join(metrics, list(by), "left")
    return joined.select(*by, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def profile_silver(silver: DataFrame, by: Sequence[str] = ("run_id",), groups: DataFrame | None = None) -> DataFrame:
    """One pass: rows, blank ids, names, countries, types and rows with no location.

    ``groups`` lists every group to report, so a group without rows gets zeros.
    """
    no_location = is_blank("city") & is_blank("state") & is_blank("country")
    metrics = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_blank("id")).alias("null_id_count"),
        F.count_if(is_blank("name")).alias("null_name_count"),
        F.count_if(is_blank("country")).alias("null_country_count"),
        F.count_if(is_blank("brewery_type")).alias("null_brewery_type_count"),
        F.count_if(no_location).alias("records_without_location_count"),
    )
    return _zero_fill(metrics, groups, by, SILVER_METRICS)


def location_key(dims: Sequence[str] = ("country", "state", "city")) -> Column:
    """Joined location text: non-null parts joined by '||' (nulls skipped)."""
    return F.concat_ws("||", *[F.col(c) for c in dims])


def profile_gold(gold: DataFrame, by: Sequence[str] = ("run_id",), groups: DataFrame | None = None) -> DataFrame:
    """Rows, summed count, distinct non-null types and distinct joined locations."""
    metrics = gold.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("brewery_count"), F.lit(0)).alias("aggregated_brewery_count"),
        F.count_distinct("brewery_type").alias("brewery_type_count"),
        F.count_distinct(location_key()).alias("location_count"),
    )
    return _zero_fill(metrics, groups, by, GOLD_METRICS)


def layer_metrics(silver: DataFrame, groups: DataFrame, copies: str = "copies", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Raw, silver and gold metrics of every group from one aggregation of silver.

    ``silver`` carries ``copies`` (raw records per id, see ``silver_transform``).  Silver
    is first counted per group and gold dimensions, which is the gold table itself plus
    per-group sums, and that small table is rolled up once.  Gives ``source_rows``, the
    ``profile_silver`` columns and the ``profile_gold`` columns prefixed ``gold_``.
    """
    gold = silver.groupBy(*by, *GOLD_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("brewery_count"), F.sum(copies).alias("_src"),
        F.count_if(is_blank("id")).alias("_bid"), F.count_if(is_blank("name")).alias("_bname"),
    )
    rows = F.col("brewery_count")
    no_location = is_blank("city") & is_blank("state") & is_blank("country")
    m = gold.groupBy(*by).agg(
        F.sum("_src").alias("source_rows"),
        F.sum(rows).alias("row_count"), F.sum("_bid").alias("null_id_count"), F.sum("_bname").alias("null_name_count"),
        F.sum(F.when(is_blank("country"), rows).otherwise(0)).alias("null_country_count"),
        F.sum(F.when(is_blank("brewery_type"), rows).otherwise(0)).alias("null_brewery_type_count"),
        F.sum(F.when(no_location, rows).otherwise(0)).alias("records_without_location_count"),
        F.count(F.lit(1)).alias("gold_row_count"), F.sum(rows).alias("gold_aggregated_brewery_count"),
        F.count_distinct("brewery_type").alias("gold_brewery_type_count"),
        F.count_distinct(location_key()).alias("gold_location_count"),
    )
    names = ["source_rows", *SILVER_METRICS, *["gold_" + c for c in GOLD_METRICS]]
    return _zero_fill(m, groups, by, names)


def total_measure(gold: DataFrame, by: Sequence[str] = ("run_id",), measure: str = "brewery_count", name: str = "brewery_total") -> DataFrame:
    """Sum of the measure per group, null read as 0 (0 when every value is null)."""
    return gold.groupBy(*by).agg(F.coalesce(F.sum(F.coalesce(F.col(measure), F.lit(0))), F.lit(0)).cast("bigint").alias(name))


def count_types(gold: DataFrame, by: Sequence[str] = ("run_id",), column: str = "brewery_type") -> DataFrame:
    """Distinct values per group, compared exactly, with null counted as one value."""
    return gold.groupBy(*by).agg(F.count_distinct(F.struct(F.col(column))).alias("type_count"))


def count_locations(gold: DataFrame, by: Sequence[str] = ("run_id",), dims: Sequence[str] = ("country", "state", "city")) -> DataFrame:
    """Distinct location tuples per group; null is a value of its own, unlike ''."""
    return gold.groupBy(*by).agg(F.count_distinct(F.struct(*[F.col(c) for c in dims])).alias("location_count"))


def snapshot_kpis(gold: DataFrame, by: Sequence[str]) -> DataFrame:
    """Total, distinct types and distinct locations per group, in one aggregation."""
    return gold.groupBy(*by).agg(
        F.coalesce(F.sum(F.coalesce(F.col("brewery_count"), F.lit(0))), F.lit(0)).cast("bigint").alias("brewery_total"),
        F.count_distinct(F.struct(F.col("brewery_type"))).alias("type_count"),
        F.count_distinct(F.struct("country", "state", "city")).alias("location_count"),
    )


def dimension_totals(gold: DataFrame, dimension: str, by: Sequence[str] = ("run_id",), bucket: str = "bucket") -> DataFrame:
    """Re-aggregate to one dimension; null, '' and 'unknown' share the bucket 'unknown'."""
    return gold.groupBy(*by, bucket_unknown(dimension).alias(bucket)).agg(
        F.sum(F.coalesce(F.col("brewery_count"), F.lit(0))).cast("bigint").alias("brewery_count")
    )


def totals_by_dimension(gold: DataFrame, dimension: str = "brewery_type", by: Sequence[str] = ("run_id",), bucket: str = "bucket") -> DataFrame:
    """Dimension totals ranked by total descending, then bucket ascending (``pos``)."""
    totals = dimension_totals(gold, dimension, by, bucket)
    return with_position(totals, by, [F.col("brewery_count").desc(), F.col(bucket).asc()])


def top_k_dimension(gold: DataFrame, dimension: str = "state", k: int | None = 15, by: Sequence[str] = ("run_id",), bucket: str = "bucket") -> DataFrame:
    """The first ``k`` buckets of ``totals_by_dimension`` per group."""
    totals = dimension_totals(gold, dimension, by, bucket)
    return top_k(totals, by, [F.col("brewery_count").desc(), F.col(bucket).asc()], k)


def stripped_values(gold: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values stripped of Unicode padding, without null and '', in no order."""
    from brewlake.functions.text import strip_unicode

    kept = gold.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))
    return kept.select(*by, strip_unicode(column).alias(column)).distinct()


def distinct_values(gold: DataFrame, column: str = "country", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Distinct values stripped of Unicode padding, without null and '', ranked ascending."""
    return with_position(stripped_values(gold, column, by), by, [F.col(column).asc()])


def sort_gold(gold: DataFrame, by: Sequence[str] = ("run_id",), dims: Sequence[str] = GOLD_DIMENSIONS) -> DataFrame:
    """Gold in dimension order, each ascending with nulls first (``pos``)."""
    return with_position(gold, by, [F.col(c).asc_nulls_first() for c in dims])


def sort_detail(gold: DataFrame, by: Sequence[str] = ("run_id",), dims: Sequence[str] = GOLD_DIMENSIONS) -> DataFrame:
    """Detail-view order: count descending (null as 0), dimensions with null as '', then raw."""
    order = [F.coalesce(F.col("brewery_count"), F.lit(0)).desc()]
    order += [F.coalesce(F.col(c), F.lit("")).asc() for c in dims]
    order += [F.col(c).asc_nulls_first() for c in dims]
    return with_position(gold, by, order)


def location_type_cube(gold: DataFrame) -> DataFrame:
    """Each run's breweries, locations and types at every level from all countries to the city, in total and per type.

    ``level`` and ``by_type`` tell the grouping; columns outside it are null, as are groups of a null value inside it.
    """
    levels = {"all": [], "country": ["country"], "state": ["country", "state"], "city": ["country", "state", "city"]}
    # Null is a value of its own here, which grouping sets alone would mix with the totals.
    location, kind = F.struct("country", "state", "city"), F.struct("brewery_type")
    cells = gold.groupBy("run_id", *GOLD_DIMENSIONS).agg(F.sum("brewery_count").alias("n"))
    cells = cells.withColumns({"location": location, "type": kind})
    sets = [["run_id", *cols, *types] for cols in levels.values() for types in ([], ["brewery_type"])]
    cube = cells.groupingSets([[F.col(c) for c in s] for s in sets], "run_id", *GOLD_DIMENSIONS).agg(
        F.grouping_id().alias("grouping"), F.sum("n").alias("brewery_count"),
        F.count_distinct("location").alias("locations"), F.count_distinct("type").alias("types"))
    # Each bit of the grouping, from run_id to brewery_type, is 1 where a column is summed over.
    bits = {15 - sum(8 >> i for i in range(len(cols))): level for level, cols in levels.items()}
    place = F.shiftright("grouping", 1)
    level = F.coalesce(*[F.when(place == (b >> 1), F.lit(name)) for b, name in bits.items()])
    return cube.select("run_id", level.alias("level"), (F.col("grouping") % 2 == 0).alias("by_type"), *GOLD_DIMENSIONS, "brewery_count", "locations", "types")
