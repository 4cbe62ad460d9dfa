"""Silver and gold on the nine-record edge table: padding, case, fallbacks, duplicates, nulls."""

from pyspark.sql import functions as F

from brewlake.functions.text import partition_slug
from brewlake.operators import aggregates as agg
from brewlake.operators import quality
from brewlake.plans.silver import silver_transform
from brewlake.sources.bronze import scan_bronze_json
from tests.rows import edge_lines


def _silver(spark):
    return silver_transform(scan_bronze_json(edge_lines(spark)))


def test_gold_of_edge_table(spark):
    gold = agg.sort_gold(agg.gold_counts(_silver(spark))).orderBy("pos").collect()
    got = [(r.country, r.state, r.city, r.brewery_type, r.brewery_count) for r in gold]
    assert got == [
        (None, None, None, None, 1),
        ("", "a/b", "\t", "unknown", 1),
        ("brazil", "sp", "sao paulo", "micro", 3),
        ("ireland", None, "cork", "", 1),
        ("ireland", "cork", None, "micro", 1),
        ("united states", "", "new  york", "brewpub", 1),
    ]


def test_first_duplicate_survives_and_ids_are_case_sensitive(spark):
    rows = {r.id: r for r in _silver(spark).collect()}
    assert rows["a"].name == "Alpha" and rows["A"].name == "Upper"
    assert len(rows) == 8


def test_slugs(spark):
    rows = {r.id: r for r in _silver(spark).collect()}
    c, g = rows["c"], rows["g"]
    assert (c.country_partition, c.state_partition, c.city_partition) == ("united_states", "unknown", "new_york")
    assert (g.country_partition, g.state_partition, g.city_partition) == ("unknown", "a/b", "_")
    assert _silver(spark).select("country_partition", "state_partition").distinct().count() == 6


def test_slug_of_padded_and_null(spark):
    df = spark.createDataFrame([("  Sao Paulo ",), (None,), ("New  York",), ("São Luís",)], "v string")
    got = [r[0] for r in df.select(partition_slug("v")).collect()]
    assert got == ["sao_paulo", "unknown", "new_york", "são luís"]


def test_profiles_and_warnings(spark):
    silver = _silver(spark)
    runs = spark.createDataFrame([("r1",)], "run_id string")
    sp = agg.profile_silver(silver, groups=runs).collect()[0]
    assert tuple(sp[1:]) == (8, 0, 2, 2, 2, 1)
    gp = agg.profile_gold(agg.gold_counts(silver), groups=runs).collect()[0]
    assert tuple(gp[1:]) == (6, 8, 4, 5)
    gold = agg.gold_counts(silver)
    assert agg.count_locations(gold).collect()[0].location_count == 6
    assert agg.count_types(gold).collect()[0].type_count == 5
    source = spark.createDataFrame([("r1", 9)], "run_id string, source_rows long")
    w = quality.warn_silver(source, agg.profile_silver(silver)).collect()[0]
    assert w.duplicate_ids_removed == 1 and w.warning_count == 4


def test_dashboard_rules_on_edge_gold(spark):
    gold = agg.gold_counts(_silver(spark))
    countries = [r.country for r in agg.distinct_values(gold).orderBy("pos").collect()]
    assert countries == ["brazil", "ireland", "united states"]
    types = [(r.bucket, r.brewery_count) for r in agg.totals_by_dimension(gold, "brewery_type").orderBy("pos").collect()]
    assert types == [("micro", 4), ("unknown", 3), ("brewpub", 1)]
    states = [(r.bucket, r.brewery_count) for r in agg.totals_by_dimension(gold, "state").orderBy("pos").collect()]
    assert states == [("sp", 3), ("unknown", 3), ("a/b", 1), ("cork", 1)]
    assert agg.top_k_dimension(gold, "state", 0).count() == 0
    assert agg.top_k_dimension(gold, "state", None).count() == 4
    assert [r.bucket for r in agg.top_k_dimension(gold, "state", 2).orderBy("pos").collect()] == ["sp", "unknown"]


def test_gates_fire_in_order(spark):
    silver = _silver(spark).withColumn("id", F.when(F.col("id") == "d", F.lit(" ")).otherwise(F.col("id")))
    source = spark.createDataFrame([("r1", 9)], "run_id string, source_rows long")
    rules = quality.check_silver(source, agg.profile_silver(silver))
    out = quality.gate_outcome(rules).collect()[0]
    assert not out.gate_passed and out.failed_rule == "no_blank_ids"
    tiny = spark.createDataFrame([("r1", 5)], "run_id string, source_rows long")
    out = quality.gate_outcome(quality.check_silver(tiny, agg.profile_silver(_silver(spark)))).collect()[0]
    assert out.failed_rule == "not_more_than_source"
    gp = spark.createDataFrame([("r1", 3, 9, 2, 2)], "run_id string, row_count long, aggregated_brewery_count long, brewery_type_count long, location_count long")
    sp = spark.createDataFrame([("r1", 10)], "run_id string, row_count long")
    out = quality.gate_outcome(quality.reconcile_gold(gp, sp)).collect()[0]
    assert out.failed_rule == "total_matches_silver"
