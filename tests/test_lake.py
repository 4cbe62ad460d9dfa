"""Layer round trips: values come back unchanged and re-writing a run replaces that run only."""

import os

from pyspark.sql import functions as F

from brewlake.operators import aggregates as agg
from brewlake.plans.silver import silver_transform
from brewlake.sources.bronze import scan_bronze_json
from brewlake.sources.lake import Lake, read_bronze, read_gold, read_silver, write_bronze, write_gold, write_silver
from tests.rows import edge_lines


def test_silver_round_trip_keeps_text_partitions(spark, scratch):
    silver = silver_transform(scan_bronze_json(edge_lines(spark)))
    odd = silver.withColumn("state_partition", F.when(F.col("id") == "a", F.lit("01")).otherwise(F.col("state_partition")))
    lake = Lake(scratch)
    write_silver(odd, lake)
    back = read_silver(spark, lake)
    assert back.columns == odd.columns
    assert sorted(back.collect()) == sorted(odd.collect())
    assert os.path.isdir(f"{scratch}/silver/run_id=r1/country_partition=unknown/state_partition=a%2Fb")


def test_rewriting_a_run_replaces_only_it(spark, scratch):
    silver = silver_transform(scan_bronze_json(edge_lines(spark)))
    two = silver.unionByName(silver.withColumn("run_id", F.lit("r2")))
    lake = Lake(scratch)
    write_gold(agg.gold_counts(two), lake)
    write_gold(agg.gold_counts(silver.where(F.col("id") == "a")), lake)
    counts = {r.run_id: r.n for r in read_gold(spark, lake).groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {"r1": 1, "r2": 6}


def test_bronze_lines_keep_values(spark, scratch):
    payloads = ['{"id": "x", "extra": {"a": null}, "name": null}', '{"id": "y", "city": "S\\u00e3o"}']
    rows = spark.createDataFrame([("20260101T000000Z", "20260101", p) for p in payloads], "run_id string, ingestion_date string, payload string")
    lake = Lake(scratch)
    write_bronze(rows, lake)
    back = sorted(r.payload for r in read_bronze(spark, lake).collect())
    assert back == sorted(payloads)
    assert os.path.isdir(f"{scratch}/bronze/ingestion_date=20260101/run_id=20260101T000000Z")


def test_a_rerun_leaves_nothing_of_the_run_it_replaces(spark, scratch):
    silver = silver_transform(scan_bronze_json(edge_lines(spark)))
    other = silver.withColumn("run_id", F.lit("back fill: 2"))
    both = silver.unionByName(other)
    lake, runs = Lake(scratch), both.select("run_id").distinct()
    write_silver(both, lake, runs)
    write_gold(agg.gold_counts(both), lake, runs)
    moved = other.limit(1).withColumn("state_partition", F.lit("elsewhere"))  # one run moves and shrinks, one ends up empty
    write_silver(moved, lake, runs)
    write_gold(agg.gold_counts(moved), lake, runs)
    assert [(r.run_id, r.state_partition) for r in read_silver(spark, lake).collect()] == [("back fill: 2", "elsewhere")]
    assert [r.run_id for r in read_gold(spark, lake).collect()] == ["back fill: 2"]


def test_landing_nothing_leaves_a_readable_layer(spark, scratch):
    row = ("20260101T000000Z", "20260101", "{}")
    rows = spark.createDataFrame([row], "run_id string, ingestion_date string, payload string")
    lake = Lake(scratch)
    for _ in range(2):
        write_bronze(rows.limit(0), lake, runs=rows)
        assert read_bronze(spark, lake).select("run_id", "payload").collect() == []
    write_bronze(rows, lake)
    assert [tuple(r) for r in read_bronze(spark, lake).collect()] == [row]
