"""Ids that stand for the same brewery, mapped to one master id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.text import is_blank, is_blank_unicode, normalize
from brewlake.operators.components import connected_components
from brewlake.sources.lake import ensure_checkpoint_dir

PLACE = ("city", "state", "country")


def brewery_id_crosswalk(silver: DataFrame) -> DataFrame:
    """``id``, ``master_id`` and ``ids_in_group`` for every id of any run that is not blank.

    Two ids are the same brewery if they differ only in case, or if they ever had the same name, city,
    state and country, none of them blank.  That holds along chains of ids too.  The master is the
    group's id that most runs have; of equally common ones, the first in code-point order.

    Ids that share a trait are each linked to the smallest of them, never to one another, so a name
    that very many ids share costs one link for each.
    """
    rows = silver.where(~is_blank_unicode("id"))
    whole = ~(is_blank("name") | is_blank("city") | is_blank("state") | is_blank("country"))
    same_place = F.when(whole, F.struct(normalize("name").alias("name"), *PLACE))
    # Silver has one row per run and id, so rows count runs.
    seen = rows.groupBy("id", same_place.alias("place")).agg(F.count("*").alias("runs"))
    ensure_checkpoint_dir(silver.sparkSession)
    seen = seen.checkpoint()
    ids = seen.groupBy("id").agg(F.sum("runs").alias("runs"))

    no_place = [F.lit(None).cast("string").alias(c) for c in PLACE]
    by_case = seen.select("id", F.struct(F.lower("id").alias("name"), *no_place).alias("trait"))
    by_place = seen.where("place is not null").select("id", F.col("place").alias("trait"))
    traits = by_case.unionByName(by_place).distinct()
    smallest = traits.groupBy("trait").agg(F.min("id").alias("b"), F.count("*").alias("ids")).where("ids > 1")
    links = traits.join(smallest, "trait").select(F.col("id").alias("a"), "b")

    rooted = ids.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "id"))
    groups = rooted.groupBy("root").agg(
        F.min(F.struct((-F.col("runs")).alias("runs"), "id"))["id"].alias("master_id"), F.count("*").alias("ids_in_group"),
    )
    return rooted.join(groups, "root").select("id", "master_id", "ids_in_group")
