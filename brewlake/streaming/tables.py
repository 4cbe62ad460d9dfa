"""Streaming sources and partition-level upserts for micro-batch sinks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.sources.lake import spread_for_write


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder, or over one Parquet file.

    A single file is matched by a one-file glob under its folder, since the file source
    watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB, so that it may outgrow the executors' memory.

    A stream that goes on from an earlier checkpoint stays with the store it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with its schema, or an empty frame before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        # Spark knows that this is empty when it plans, and leaves out joins with it.
        return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_partitions(rows: DataFrame, table: str, staging: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``rows`` in ``table``.

    ``rows`` may be computed from the table itself, so it is first written to this
    batch's own staging folder and the table's partitions are then overwritten from it.
    Replaying a batch writes the same staging folder and the same partitions again.
    """
    rows.write.mode("overwrite").parquet(staging)
    publish(rows.sparkSession, staging, rows.schema, table, partition_by)


def publish(spark: SparkSession, staging: str | list[str], schema: T.StructType, table: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``table`` that the staged rows belong to."""
    staged = spark.read.schema(schema).format("parquet").load(staging)
    spread = spread_for_write(staged, list(partition_by), [F.xxhash64(*staged.columns)])
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(table)
