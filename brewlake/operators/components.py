"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.sources.lake import ensure_checkpoint_dir

#: Tasks that the neighbours of one node are dealt to.
PARTS = 64


def _settled(df: DataFrame) -> DataFrame:
    """Cut the lineage at the shared checkpoint folder, so that plans don't grow with the rounds."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _towards_smallest(arcs: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    A node may have most of all neighbours, so they are dealt to ``PARTS`` tasks, each with its own smallest.
    """
    parted = arcs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    in_part = parted.groupBy("a", "part").agg(F.min("b").alias("m"))
    smallest = in_part.groupBy("a").agg(F.min("m").alias("m")).withColumn("m", F.least("a", "m"))
    moved = parted.join(in_part.select("a", "part").join(smallest, "a"), ["a", "part"])
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns ``node`` and ``root``.

    ``links`` has two columns ``a`` and ``b`` of one type, numbers or text, in any order; loops and
    repeats do no harm.  Each round links every node's larger neighbours to its smallest neighbour,
    then its smaller ones, until each component is a star around its smallest node.  The number of
    rounds grows with the logarithm of the longest chain.  Nodes without links do not appear.
    """
    stars = _settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _settled(_towards_smallest(_towards_smallest(both, larger_only=True), larger_only=False))
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == state or now[0] == 0:
            break
        state = now
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
