"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition sorts its SHA-256 digests into a run that names the best identifier
of each digest and the number of its copies.  Partitions then exchange runs in binomial
rounds: in a round, partitions that differ in one digit of their number swap the parts of
their runs that belong to each other, and each merges what it receives into one shorter
run.  After the last round every digest has one entry, in the partition that its value
names.  A group of copies, however large, reaches any task at most once per partner, since
each round has merged it before the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import shuffle_partitions

RUN = "digest binary, rank long, copies long"


def merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the equal digests of a sorted partition: the first rank and all copies."""
    held = None  # the last digest so far; the next batch may continue it
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        digest = batch.column("digest")
        changes = pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.concatenate([[True], changes]))
        copies = np.add.reduceat(batch.column("copies").to_numpy(), first)
        merged = pa.RecordBatch.from_arrays(
            [digest.take(pa.array(first)), batch.column("rank").take(pa.array(first)), pa.array(copies)],
            schema=batch.schema,
        )
        yield merged[:-1]
        held = merged[-1:]
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, partners: int = 8) -> DataFrame:
    """One row per digest: its smallest rank and the number of its copies.

    ``entries`` has the columns of ``RUN``.  ``partners`` is how many runs a task merges in
    each round at most.
    """
    def merged(df: DataFrame) -> DataFrame:
        run = df.select("digest", "rank", "copies", *[c for c in df.columns if c == "node"])
        run = run.sortWithinPartitions("digest", F.asc_nulls_last("rank")).select("digest", "rank", "copies")
        return run.mapInArrow(merge_run, RUN)

    tasks = max(2, shuffle_partitions(entries))
    rounds = max(1, ceil(log(tasks) / log(partners)))
    radix = ceil(tasks ** (1 / rounds))
    nodes = radix**rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(nodes))
    runs = merged(entries)
    for r in range(rounds):
        # The partition's own number, with digit r replaced by that of the digest's home.  The
        # digits below r already are the home's, so numbers stay those of the tree's nodes.
        step = radix**r
        here = F.pmod(F.spark_partition_id(), F.lit(nodes))
        digit = lambda node, step=step: F.floor(node / step) % radix
        node = here + (digit(home) - digit(here)) * step
        runs = merged(runs.withColumn("node", node.cast("int")).repartitionById(nodes, F.col("node")))
    return runs


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Each document with the one that stays of all documents with exactly its text.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per
    input row.  ``keep`` says whether the ``smallest`` or ``largest`` identifier stays.  A null
    text equals an empty one.  A null identifier stays only if its group has no other.  Rows
    that repeat an identifier and its text are the same document and stay or go together.
    Other columns are not read.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    turn = F.bitwise_not if keep == "largest" else (lambda c: c)  # reverses the order without overflow
    digests = docs.select(
        F.col(id_col).cast("long").alias(id_col),
        # Never null; saying so spares the join a null check that would hash each text again.
        F.coalesce(F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)), F.lit(b"")).alias("digest"),
    )
    best = merge_runs(digests.select("digest", turn(F.col(id_col)).alias("rank"), F.lit(1).cast("long").alias("copies")))
    best = best.select("digest", turn(F.col("rank")).alias("keep_id"), F.col("copies").alias("group_size"))
    return digests.join(best, "digest").select(
        id_col, "keep_id", "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
