"""Near-duplicates by SimHash fingerprints a few bits apart.

Pigeonhole blocks: cut the 64 bits into more blocks than bits may differ, and two close
fingerprints agree on some combination of the others.  Fingerprints are therefore joined on
every such combination, and their Hamming distance is verified.  Buckets that hold many
fingerprints are cut into parts, and every two parts meet in a task of their own, so no link
is lost and no task grows with the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import settled, shuffle_partitions
from brewlake.operators.components import connected_components

SEED = 42
#: Fingerprints of one bucket that meet in one task; larger buckets are cut.
BUCKET_PART = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    Words are separated by ASCII white space, and A-Z count as lower case.  A text of fewer words
    than a shingle has is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """The fingerprint of every document, as a signed long ``fp``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias(id_col), simhash(text).alias("fp"))


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links between fingerprints at most ``distance`` bits apart that connect all those so linked.

    Each fingerprint is compared with those not yet reached, so a dense bucket is soon used up.
    """
    left = np.unique(values)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                for other in left[near]:
                    yield int(one), int(other)
                    reached.append(other)
                left = left[~near]


def close_pairs(fps: DataFrame, distance: int, blocks: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values at most ``distance`` bits apart."""
    blocks = blocks or 2 * distance or 1
    if blocks <= distance:
        raise ValueError("there must be more blocks than bits that may differ")
    cuts = np.linspace(0, 64, blocks + 1).astype(int)
    block = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [np.uint64(sum(c)).view(np.int64).item() for c in combinations(block, blocks - distance)]
    buckets = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
    ])).alias("bucket"))
    # A bucket of one fingerprint has no pair; the sizes also say into how many parts to cut the others.
    sizes = buckets.groupBy("bucket").count().where("count > 1")
    units = buckets.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("count") / BUCKET_PART).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    units = units.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    units = units.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = fp = np.empty(0, np.int64)
        for batch in _with_end(batches):
            last = batch is None
            if not last:
                unit = np.concatenate([unit, batch.column(0).to_numpy()])
                fp = np.concatenate([fp, batch.column(1).to_numpy()])
            if not len(unit):
                continue
            starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            ends = np.append(starts[1:], len(unit))
            if not last:  # the last unit may go on in the next batch
                starts, ends, rest = starts[:-1], ends[:-1], starts[-1]
            pairs = starts[ends - starts == 2]
            near = pairs[np.bitwise_count((fp[pairs] ^ fp[pairs + 1]).view(np.uint64)) <= distance]
            more = [
                link
                for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True)
                for link in spanning_links(fp[s:e].view(np.uint64), distance)
            ]
            found = np.array(more, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([fp[near], found[:, 0]])), pa.array(np.concatenate([fp[near + 1], found[:, 1]])),
            ], ["a", "b"])
            if not last:
                unit, fp = unit[rest:], fp[rest:]

    tasks = shuffle_partitions(fps)
    return units.repartition(tasks, "unit").sortWithinPartitions("unit").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3,
) -> DataFrame:
    """Each document's fingerprint and the group of near-copies it belongs to.

    Returns ``id_col``, ``fp`` (the 64 bits as a signed long) and ``component_id``, the smallest
    identifier that a chain of fingerprints at most ``distance`` bits apart reaches, the document
    itself included.  Null and empty texts have fingerprint zero and are linked like others.  Rows
    that repeat an identifier each get a row.  A null identifier never names a group unless the
    group has no other.  An empty table gives an empty result.
    """
    marked = settled(fingerprints(docs, id_col, text_col, shingle))
    distinct = settled(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(close_pairs(distinct.select("fp"), distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(id_col, "fp", "component_id")
