"""The nearest places on a sphere, searched in growing rings of a grid.

Places become points in space, which has no date line and no poles, and space is cut into cubes.  All points
within one cube's side of a point lie in its own cube and the 26 around it.  A place that finds enough neighbours so
near is done; the others look again in a grid four times as coarse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.sources.lake import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0088
#: The side of the first grid's cubes, and by how much each next one is coarser.
FIRST_SIDE_KM = 1.0
COARSER = 4


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance between two places given in degrees, to the micrometre.

    Without the last digits, which are noise, places equally far away are ties.
    """
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 9)


def _cube(side: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    space = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x * EARTH_RADIUS_KM / side) for x in space]


def nearest_neighbours(places: DataFrame, k: int, key: str = "id") -> DataFrame:
    """The ``k`` nearest other rows of each row of ``places`` (``key``, ``lat``, ``lon`` in degrees).

    Returns ``key``, ``rank`` (from 1), ``neighbour_id`` and ``distance_km``; all others if there are fewer than ``k``.
    Equal distances are ranked by the smaller neighbour.  Keys are distinct and not null.  Rows at one spot are
    searched as one, and of these only the first ``k`` and one more can be anyone's neighbours.
    """
    ensure_checkpoint_dir(places.sparkSession)
    # One spot has one pair of numbers, also at the poles and on the date line.
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    rows = places.select(F.col(key).alias("key"), F.col("lat").cast("double"), lon.cast("double").alias("lon")).checkpoint()
    nth = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("key"))
    first = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    spots = first.groupBy("lat", "lon").agg(F.array_sort(F.collect_list("key")).alias("keys")).checkpoint()
    near = F.array_sort(F.flatten(F.collect_list("found")))
    open_spots, done, side = spots.select("lat", "lon"), [], FIRST_SIDE_KM
    while True:
        whole = side >= 2 * EARTH_RADIUS_KM  # every cube then touches all others
        cubes = F.array(*_cube(side))
        around = F.expr("sequence(-1L, 1L)")
        asking = open_spots.withColumn("cube", cubes)
        for i in range(3):
            asking = asking.withColumn(f"step{i}", F.explode(around))
        asking = asking.select("lat", "lon", F.array(*[F.col("cube")[i] + F.col(f"step{i}") for i in range(3)]).alias("cube"))
        there = spots.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "keys", cubes.alias("cube"))
        away = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        met = asking.join(there, "cube").select("lat", "lon", away.alias("away"), "keys")
        # One neighbour more than asked for, since a row at the spot meets itself.
        nth = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("away", F.col("keys")[0]))
        nearest = met.withColumn("nth", nth).where(F.col("nth") <= k + 1)
        found = nearest.select("lat", "lon", F.transform("keys", lambda n: F.struct(F.col("away").alias("away"), n.alias("neighbour"))).alias("found"))
        found = found.groupBy("lat", "lon").agg(F.slice(near, 1, k + 1).alias("found"))
        sure = (F.size("found") > k) & (F.element_at("found", -1)["away"] <= side * (1 - 1e-9))
        found = found.withColumn("sure", F.lit(True) if whole else sure).checkpoint()
        done.append(found.where("sure").drop("sure"))
        open_spots = found.where("not sure").select("lat", "lon")
        if whole or open_spots.isEmpty():
            break
        side *= COARSER
    every = rows.join(reduce(DataFrame.unionByName, done), ["lat", "lon"])
    others = F.slice(F.filter("found", lambda n: n["neighbour"] != F.col("key")), 1, k)
    return every.select("key", F.posexplode(others).alias("place", "near")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("rank"), F.col("near.neighbour").alias("neighbour_id"), F.col("near.away").alias("distance_km"))
