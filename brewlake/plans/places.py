"""Where breweries are, and which others are near."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.operators.nearest import nearest_neighbours

_DECIMAL = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *$"


def coordinate(text: str, limit: int) -> Column:
    """A coordinate in degrees; null unless ``text`` is a decimal number within ``limit`` on either side of 0."""
    degrees = F.when(F.col(text).rlike(_DECIMAL), F.trim(text).try_cast("double"))
    return F.when(F.abs(degrees) <= limit, degrees)


def nearest_breweries(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other breweries of each brewery with an id and usable coordinates."""
    placed = silver.select("id", coordinate("latitude", 90).alias("lat"), coordinate("longitude", 180).alias("lon"))
    return nearest_neighbours(placed.where("id is not null and lat is not null and lon is not null"), k)
