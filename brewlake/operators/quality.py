"""Quality gates as data.

Every check returns rule rows ``(<group>, seq, rule, severity, observed, passed)`` so a
failure is a queryable fact.  ``gate_outcome`` picks, per group, the first failed error
rule; warnings never fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.json import has_field
from brewlake.functions.text import strip_unicode

RULE_COLUMNS = ["seq", "rule", "severity", "observed", "passed"]


class QualityGateError(Exception):
    """Raised by ``enforce`` when a blocking rule failed."""


def _rule(seq: int, rule: str, severity: str, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(seq).alias("seq"), F.lit(rule).alias("rule"), F.lit(severity).alias("severity"),
        observed.cast("bigint").alias("observed"), F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def _rules(df: DataFrame, by: Sequence[str], rules: Sequence[Column]) -> DataFrame:
    return df.select(*by, F.inline(F.array(*rules))).select(*by, *RULE_COLUMNS)


def missing_id(payload: Column) -> Column:
    """A fetched record lacks a usable id: the field is absent, or its string is blank.

    A JSON null id is not counted here (silver catches it); neither is a numeric id.
    """
    idv = F.get_json_object(payload, "$.id")
    blank_string = idv.isNotNull() & (strip_unicode(idv) == F.lit(""))
    return ~has_field(payload, "id") | F.coalesce(blank_string, F.lit(False))


def check_payload(records: DataFrame, runs: DataFrame, by: Sequence[str] = ("run_id",), payload: str = "payload") -> DataFrame:
    """Before landing: the run has records (seq 1) and every record has a non-blank id (seq 2)."""
    counts = records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing_id(F.col(payload))).alias("missing")
    )
    return payload_rules(runs.select(*by).distinct().join(counts, list(by), "left").fillna(0, ["n", "missing"]), by)


def payload_rules(counts: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """The rules of ``check_payload`` over its counts: ``n`` records, ``missing`` of them without an id."""
    return _rules(counts, by, [
        _rule(1, "has_records", "error", F.col("n"), F.col("n") > 0),
        _rule(2, "ids_present", "error", F.col("missing"), F.col("missing") == 0),
    ])


def silver_rules(m: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Silver gate over metrics with ``source_rows`` and the ``profile_silver`` columns."""
    return _rules(m, by, [
        _rule(1, "silver_not_empty", "error", F.col("row_count"), (F.col("source_rows") > 0) & (F.col("row_count") > 0)),
        _rule(2, "no_blank_ids", "error", F.col("null_id_count"), F.col("null_id_count") == 0),
        _rule(3, "not_more_than_source", "error", F.col("row_count"), F.col("row_count") <= F.col("source_rows")),
    ])


_WARNINGS = {
    "missing_location": "records_without_location_count",
    "missing_country": "null_country_count",
    "missing_name": "null_name_count",
    "missing_type": "null_brewery_type_count",
}


def silver_warnings(m: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Silver warning counts and duplicate ids removed, over the same metrics."""
    fired = sum((F.when(F.col(src) > 0, 1).otherwise(0) for src in _WARNINGS.values()), F.lit(0))
    return m.select(
        *by,
        (F.col("source_rows") - F.col("row_count")).cast("bigint").alias("duplicate_ids_removed"),
        *[F.col(src).cast("bigint").alias(name) for name, src in _WARNINGS.items()],
        fired.cast("int").alias("warning_count"),
    )


def gold_rules(m: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Gold gate over metrics with ``row_count`` (silver) and the ``gold_`` profile columns."""
    return _rules(m, by, [
        _rule(1, "gold_not_empty", "error", F.col("gold_row_count"), F.col("gold_row_count") > 0),
        _rule(2, "total_matches_silver", "error", F.col("gold_aggregated_brewery_count"),
              F.col("gold_aggregated_brewery_count") == F.col("row_count")),
        _rule(3, "has_location", "warning", F.col("gold_location_count"), F.col("gold_location_count") > 0),
    ])


def check_silver(source_counts: DataFrame, silver_profile: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Silver gate: not empty, no blank ids, no more rows than raw records.

    ``source_counts`` has ``(<by>, source_rows)``; ``silver_profile`` is ``profile_silver``.
    """
    return silver_rules(source_counts.join(silver_profile, list(by), "left").fillna(0), by)


def warn_silver(source_counts: DataFrame, silver_profile: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Silver warnings with their counts, and the duplicate ids removed (raw minus silver)."""
    return silver_warnings(source_counts.join(silver_profile, list(by), "left").fillna(0), by)


def silver_warning_texts(warnings: DataFrame) -> Column:
    """The warning sentences of ``warn_silver`` counts, in rule order (unfired ones dropped)."""
    texts = F.array(
        F.when(F.col("missing_location") > 0, F.format_string("%d records are missing city, state and country.", F.col("missing_location"))),
        F.when(F.col("missing_country") > 0, F.format_string("%d records are missing country.", F.col("missing_country"))),
        F.when(F.col("missing_name") > 0, F.format_string("%d records are missing brewery name.", F.col("missing_name"))),
        F.when(F.col("missing_type") > 0, F.format_string("%d records are missing brewery type.", F.col("missing_type"))),
    )
    return F.filter(texts, lambda t: t.isNotNull())


def reconcile_gold(gold_profile: DataFrame, silver_profile: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Gold gate: not empty, total equals silver rows (errors); some location (warning)."""
    s = silver_profile.select(*by, "row_count")
    g = gold_profile.select(*by, *[F.col(c).alias("gold_" + c) for c in gold_profile.columns if c not in by])
    return gold_rules(s.join(g, list(by), "left").fillna(0), by)


def gate_outcome(rules: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group: ``gate_passed`` and the first failed error rule (``failed_rule``), and
    ``warnings_failed``, the number of failed warning rules."""
    failed_error = ~F.col("passed") & (F.col("severity") == "error")
    return rules.groupBy(*by).agg(
        F.min(F.when(failed_error, F.struct("seq", "rule"))).alias("_first"),
        F.count_if(~F.col("passed") & (F.col("severity") == "warning")).alias("warnings_failed"),
    ).select(
        *by, F.col("_first").isNull().alias("gate_passed"), F.col("_first.rule").alias("failed_rule"),
        F.col("warnings_failed").cast("int").alias("warnings_failed"),
    )


def enforce(rules: DataFrame) -> None:
    """Raise ``QualityGateError`` for the first failed error rule (by group, then seq)."""
    failed = rules.where(~F.col("passed") & (F.col("severity") == "error"))
    first = failed.orderBy(*[c for c in rules.columns if c not in RULE_COLUMNS], "seq").limit(1).collect()
    if first:
        r = first[0].asDict()
        raise QualityGateError(f"rule {r['rule']} failed: observed {r['observed']} ({r})")
