"""The lake's layers on storage: bronze JSON lines, silver and gold Parquet, the run table.

Every layer is one directory tree keyed by run, so re-landing a run replaces that run
only (dynamic partition overwrite) and every other run is left as it was.  Partition
values are always read back through an explicit schema, so ``01`` stays text and an
escaped ``a/b`` comes back as ``a/b``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.schema import (
    GOLD_COLUMNS, GOLD_DIMENSIONS, GOLD_SCHEMA, RUN_RECORD_COLUMNS, RUN_RECORD_SCHEMA, SILVER_COLUMNS,
    SILVER_LAYOUT, SILVER_SCHEMA,
)

BRONZE_LINE_SCHEMA = T.StructType([
    T.StructField("payload", T.StringType()),
    T.StructField("ingestion_date", T.StringType()),
    T.StructField("run_id", T.StringType()),
])
LANDED_SCHEMA = T.StructType([T.StructField("value", T.StringType()), *BRONZE_LINE_SCHEMA.fields[1:]])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or one already set on the context).  Only a
    local-mode session without one gets a fresh private folder; a cluster session must
    name a shared folder, because a machine-local one would not survive an executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brewlake-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running brewlake jobs")
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, the same for every session.

    Spark keeps each session's own checkpoints in a new folder under it.
    """
    return ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def default_lake_root(spark: SparkSession, name: str) -> str:
    """A lake folder for one job under the session's shared checkpoint folder.

    ``brewlake.lake.dir`` names the lake explicitly; otherwise the job gets
    ``<checkpoint dir>/lake/<name>``, so later runs, in this session or another, meet its
    earlier output.
    """
    explicit = spark.conf.get("brewlake.lake.dir", None)
    base = explicit or shared_folder(spark) + "/lake"
    return f"{base.rstrip('/')}/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder (for one call's output)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/out/{name}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Lake:
    """Locations of the layers under one root URI."""

    root: str

    def _p(self, leaf: str) -> str:
        return f"{self.root.rstrip('/')}/{leaf}"

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def gold(self) -> str:
        return self._p("gold")

    @property
    def runs(self) -> str:
        return self._p("monitoring")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def markers(self) -> str:
        return self._p("gold/_markers")

    @property
    def failures(self) -> str:
        return self._p("monitoring/_failures")

    def bronze_path(self, run_id: str, ingestion_date: str) -> str:
        return f"{self.bronze}/ingestion_date={ingestion_date}/run_id={run_id}"

    def silver_path(self, run_id: str) -> str:
        return f"{self.silver}/run_id={run_id}"

    def gold_path(self, run_id: str) -> str:
        return f"{self.gold}/run_id={run_id}"

    def record_path(self, run_id: str) -> str:
        return f"{self.runs}/run_id={run_id}"


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by the executors for all steps of a write; what an executor loses is computed again."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``rows`` of the ``runs`` listed.

    The list has a row per run, so it goes to every task, and the rows stay spread as they are: dealt out by
    run, all rows of one would meet in a single task.
    """
    return rows.join(F.broadcast(runs.select("run_id").distinct()), "run_id", "left_semi")


def spread_for_write(df: DataFrame, keys: list[str], tiebreak: list) -> DataFrame:
    """Range-partition on the directory keys plus a row-level tiebreak before a
    partitioned write.

    Each task then writes a contiguous key range: small directories share a task (few
    files), while a directory holding a large share of the rows (most breweries sit in a
    few countries) is split over several tasks by the tiebreak instead of landing on one.
    The task count is the session's shuffle partition setting, sized by the caller.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(k).asc_nulls_first() for k in keys] + [t if not isinstance(t, str) else F.col(t) for t in tiebreak]
    return df.repartitionByRange(n, *cols)


def partition_folder(column: str, value: str) -> str:
    """The folder name Spark gives a partition value."""
    return f"{column}=" + "".join(f"%{ord(c):02X}" if c < " " or c in '"#%\'*/:=?\\\x7f{[]^' else c for c in value)


def read_partitions(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame | None:
    """A layer as it stands, or None before its first write.

    A layer of text without any run counts as not written: its folder has no partitions yet, and Spark
    reads partition columns of text only where it finds them.
    """
    try:
        if fmt == "text" and "run_id" not in spark.read.text(path).columns:
            return None
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None


def replace_runs(rows: DataFrame, path: str, keys: list[str], schema: T.StructType, fmt: str = "parquet", runs: DataFrame | None = None) -> None:
    """Write ``rows`` under their partition ``keys``, replacing each run in ``runs`` as a whole.

    ``rows`` are read several times, so callers keep what is costly to compute (see ``computed_once``).
    One write replaces every directory that has rows.  A run that left some of its earlier
    directories, or has no rows at all any more, is then overwritten by itself.  ``keys`` starts with
    the keys that tell runs apart, the last of which is ``run_id``; ``runs`` (``run_id``) defaults to those of ``rows``.
    """
    own = keys[: keys.index("run_id") + 1]
    before = read_partitions(rows.sparkSession, path, fmt, schema)
    left = []
    if before is not None:
        runs = rows if runs is None else runs
        now = rows.select(*keys).distinct()
        old = of_runs(before, runs).select(*keys).distinct()
        left = old.join(now, keys, "left_anti").select(*own).distinct().collect()  # some runs' names at most
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
    writer.partitionBy(*keys).save(path)
    for run in left:
        one = rows
        for k in own:
            one = one.where(F.col(k) == run[k])
        folder = "/".join(partition_folder(k, run[k]) for k in own)
        rest = one.drop(*own).write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
        rest.partitionBy(*keys[len(own):]).save(f"{path}/{folder}")


def write_bronze(records: DataFrame, lake: Lake, payload: str = "payload", runs: DataFrame | None = None) -> None:
    """Land records as UTF-8 JSON lines under ``ingestion_date=<yyyyMMdd>/run_id=<id>``.

    ``records`` has ``run_id``, ``ingestion_date`` and the payload text; each payload is
    written verbatim as one line, so unknown fields and explicit nulls are kept.  A run in
    ``runs`` without records loses what was landed before.
    """
    out = records.select(F.col(payload).alias("value"), "ingestion_date", "run_id")
    out = spread_for_write(out, ["ingestion_date", "run_id"], [F.xxhash64("value")])
    replace_runs(out, lake.bronze, ["ingestion_date", "run_id"], LANDED_SCHEMA, "text", runs)


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Landed lines read back as ``(run_id, ingestion_date, payload)``; empty when no run was landed."""
    df = read_partitions(spark, lake.bronze, "text", LANDED_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], LANDED_SCHEMA)
    return df.select("run_id", "ingestion_date", F.col("value").alias("payload"))


def write_silver(silver: DataFrame, lake: Lake, runs: DataFrame | None = None) -> None:
    """Silver as Parquet under ``run_id=/country_partition=/state_partition=``."""
    keys = ["run_id", *SILVER_LAYOUT]
    out = spread_for_write(silver.select(*SILVER_COLUMNS), keys, ["id"])
    replace_runs(out, lake.silver, keys, SILVER_SCHEMA, runs=runs)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver read back with its schema, columns in silver order (partition values as text)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(lake.silver).select(*SILVER_COLUMNS)


def write_gold(gold: DataFrame, lake: Lake, runs: DataFrame | None = None) -> None:
    """Gold as Parquet under ``run_id=``, without further partitioning."""
    out = spread_for_write(gold.select(*GOLD_COLUMNS), ["run_id"], GOLD_DIMENSIONS)
    replace_runs(out, lake.gold, ["run_id"], GOLD_SCHEMA, runs=runs)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(lake.gold).select(*GOLD_COLUMNS)


def write_run_records(records: DataFrame, lake: Lake) -> None:
    """Write run records as JSON under ``run_id=``; a run's new record replaces its old one."""
    out = records.select(*RUN_RECORD_COLUMNS).repartition("run_id")
    writer = out.write.partitionBy("run_id").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").json(lake.runs)


def read_run_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """The run table with its fixed schema; empty when nothing was recorded yet."""
    try:
        df = (spark.read.schema(RUN_RECORD_SCHEMA)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(lake.runs))
    except Exception as exc:  # a lake with no run table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], RUN_RECORD_SCHEMA)
    return df.select(*RUN_RECORD_COLUMNS)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("ingestion_date", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


def seed_run_records(run_log: DataFrame) -> DataFrame:
    """Existing run-log rows shaped as run-table records (columns the log lacks are null)."""
    have = set(run_log.columns)
    cols = [
        F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in RUN_RECORD_SCHEMA.fields
    ]
    return run_log.select(*cols)
