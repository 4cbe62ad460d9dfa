"""Sharding by histogram sort: shards of nearly equal bytes, with one exchange of the texts.

Documents are ordered by the hash of their text and then their identifier.  To cut that order
into shards, every partition counts the bytes below some candidate keys; the candidates around
each wanted cut are then set closer, until the cuts meet the tolerance.  Only then do texts move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.common import settled, shuffle_partitions

KEY_BITS = 128
PROBES = 64


def _order_key(id_col: str, text_col: str) -> Column:
    """16 bytes: the text's hash, so that equal texts are neighbours, then the identifier."""
    part = lambda c: F.unhex(F.lpad(F.hex(c), 16, "0"))
    key = F.concat(part(F.xxhash64(text_col)), part(F.coalesce(F.col(id_col).cast("long"), F.lit(0))))
    return F.coalesce(key, F.lit(b""))  # never null; saying so spares later steps a null check on each text


def count_below(keys: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """The exact bytes and rows whose ``key`` is below each of the sorted ``probes``."""
    edges = np.array([p.to_bytes(KEY_BITS // 8) for p in probes], f"S{KEY_BITS // 8}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, np.array(batch["key"].to_list(), edges.dtype), side="right")
            np.add.at(size, at, batch["size"].to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        yield pd.DataFrame({"bin": np.arange(len(size)), "size": size, "rows": rows})[rows > 0]

    bins = keys.mapInPandas(count, "bin int, size long, rows long").groupBy("bin").agg(F.sum("size"), F.sum("rows")).collect()
    table = np.zeros((len(edges) + 1, 2), np.int64)
    for at, size, rows in bins:  # one row for each probe at most
        table[at] = size, rows
    return [tuple(x) for x in table.cumsum(axis=0)[:-1].tolist()]


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which to cut ``keys`` (``key``, ``size``) into ``shards`` of nearly equal bytes."""
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    goals = [total * (i + 1) / shards for i in range(shards - 1)]
    low, high = [(0, 0, 0)] * len(goals), [(2**KEY_BITS - 1, total, rows)] * len(goals)  # key, bytes, rows below
    half = 2 ** (KEY_BITS // 2)

    def nearest(i: int) -> tuple[int, int, int]:
        return min(low[i], high[i], key=lambda x: abs(x[1] - goals[i]))

    def is_open(i: int) -> bool:
        near = abs(nearest(i)[1] - goals[i]) <= tolerance * total / shards
        return not near and high[i][0] - low[i][0] > 1 and high[i][2] - low[i][2] > 1

    while unmet := [i for i in range(len(goals)) if is_open(i)]:
        probes = set()
        for i in unmet:
            a, b = low[i][0], high[i][0]
            for j in range(1, PROBES + 1):
                probe = a + (b - a) * j // (PROBES + 1)
                # Between texts as long as there is more than one: copies then stay in one shard.
                probes.add(probe - probe % half if probe - probe % half > a else probe)
        tried = sorted(probes)
        found = [(p, *below) for p, below in zip(tried, count_below(keys, tried), strict=True)]
        for i in unmet:
            low[i] = max([low[i], *(x for x in found if x[1] <= goals[i])])
            high[i] = min([high[i], *(x for x in found if x[1] > goals[i])])
    return [nearest(i)[0] for i in range(len(goals))]


def shard_documents(
    docs: DataFrame, shards: int = 8, tolerance: float = 0.0002, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``id_col``, ``text_col``, ``size`` (UTF-8 bytes and one more), ``shard`` and ``slot``, the
    document's place in its shard, without gaps from 0.  Shards differ from equal parts by
    ``tolerance`` of a shard or by one document.  Equal texts share a shard unless their group must be
    cut to keep sizes equal.  A null text stays null and has size 1.  Repeated rows each get a slot.
    An empty table gives an empty result.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")
    keyed = docs.select(id_col, text_col, size.alias("size"), _order_key(id_col, text_col).alias("key"))
    keys = settled(keyed.select(id_col, "key", "size"))
    splitters = [F.lit(s.to_bytes(KEY_BITS // 8)) for s in find_splitters(keys, shards, tolerance)]
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    # A shard is written by several tasks; each numbers its rows behind those of the earlier ones.
    tasks = -(-shuffle_partitions(docs) // shards)
    part = (shard * tasks + F.pmod(F.xxhash64(id_col), F.lit(tasks))).cast("int")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy(shard.alias("shard"), part.alias("part")).count()  # a row for each task
    before = sizes.select("part", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    moved = keyed.withColumn("part", part).repartitionById(shards * tasks, F.col("part"))
    own = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    placed = moved.withColumn("own", own).join(F.broadcast(before), "part")
    return placed.select(id_col, text_col, "size", "shard", (F.col("before") + F.col("own")).alias("slot"))
