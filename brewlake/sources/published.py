"""A published lake: silver, gold and run records that become visible together.

Data files are only ever added, in a new folder for each publication, and nobody looks at them until a commit names
them.  A commit is one small file that holds the records of all runs it publishes.  Storage shows that file whole or
not at all, and with it the runs' silver, gold and records.  What a run id was published as last is what
readers find: a success with its data, a failure with its record alone.

A publication that stops before its commit leaves files that no reader ever sees; doing it again adds new ones.
Earlier states stay readable by their commit number until their folders are removed (see ``unused_folders``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.schema import GOLD_COLUMNS, GOLD_DIMENSIONS, GOLD_SCHEMA, RUN_RECORD_COLUMNS, RUN_RECORD_SCHEMA, SILVER_COLUMNS, SILVER_LAYOUT, SILVER_SCHEMA
from brewlake.sources.lake import read_partitions, spread_for_write

#: The commit that published a run, and the folder its data is in; later commits have larger numbers.
COMMIT_SCHEMA = T.StructType([
    T.StructField("commit", T.LongType()), T.StructField("version", T.StringType()), *RUN_RECORD_SCHEMA.fields,
])
LAYERS = {"silver": SILVER_SCHEMA, "gold": GOLD_SCHEMA}


class PublishedLake:
    """The published state under ``root``, a shared folder of its own."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        commits = read_partitions(self.spark, f"{self.root}/commits", "parquet", COMMIT_SCHEMA)
        return self.spark.createDataFrame([], COMMIT_SCHEMA) if commits is None else commits

    def write_data(self, silver: DataFrame, gold: DataFrame) -> str:
        """Store the data of runs to publish; returns the name by which a commit makes it visible."""
        version = uuid.uuid4().hex
        for layer, rows, order in (
            ("silver", silver.select(*SILVER_COLUMNS), [*SILVER_LAYOUT, "id"]), ("gold", gold.select(*GOLD_COLUMNS), GOLD_DIMENSIONS),
        ):
            spread = spread_for_write(rows, ["run_id"], order).sortWithinPartitions("run_id", *order)
            spread.write.partitionBy("run_id").parquet(f"{self.root}/{layer}/version={version}")
        return version

    def commit(self, records: DataFrame, version: str) -> None:
        """Make the runs of ``records`` visible as they are in ``version``, in place of what was published of them."""
        number = self._commits().agg(F.coalesce(F.max("commit"), F.lit(0)) + 1).first()[0]
        path = lambda layer: F.concat(F.lit(f"{self.root}/{layer}/version={version}/run_id="), F.col("run_id"))
        paths = F.struct(F.col("artifacts.bronze_path").alias("bronze_path"), path("silver").alias("silver_path"), path("gold").alias("gold_path"))
        rows = records.withColumn("artifacts", paths).select(
            F.lit(number).cast("long").alias("commit"), F.lit(version).alias("version"), *RUN_RECORD_COLUMNS)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")  # one file: the moment of publication

    def _current(self, as_of: int | None) -> DataFrame:
        """The last commit row of each run, up to commit ``as_of``."""
        commits = self._commits().where(F.lit(True) if as_of is None else F.col("commit") <= as_of)
        # Commits made at the same time may share a number; their versions then decide for all readers alike.
        newest = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("commit"), F.desc("version")))
        return commits.withColumn("newest", newest).where("newest = 1")

    def records(self, as_of: int | None = None) -> DataFrame:
        """The run table: one record for each published run."""
        return self._current(as_of).select(*RUN_RECORD_COLUMNS)

    def read(self, layer: str, as_of: int | None = None) -> DataFrame:
        """Silver or gold of all runs whose published record is a success."""
        schema = LAYERS[layer]
        stored = read_partitions(
            self.spark, f"{self.root}/{layer}", "parquet", T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
        if stored is None:
            return self.spark.createDataFrame([], schema)
        shown = self._current(as_of).where("status = 'SUCCESS'").select("version", "run_id")
        return stored.join(shown, ["version", "run_id"], "left_semi").select(*schema.fieldNames())

    def unused_folders(self) -> DataFrame:
        """Folders of data that today's readers don't need: replaced runs, and publications that stopped or are under way."""
        needed = self._current(None).where("status = 'SUCCESS'").select("version", "run_id")
        found = None
        for layer in LAYERS:
            stored = read_partitions(self.spark, f"{self.root}/{layer}", "parquet", T.StructType([
                T.StructField("version", T.StringType()), T.StructField("run_id", T.StringType())]))
            if stored is not None:
                unused = stored.select("version", "run_id").distinct().join(needed, ["version", "run_id"], "left_anti")
                unused = unused.select(F.lit(layer).alias("layer"), "version", "run_id")
                found = unused if found is None else found.unionByName(unused)
        return self.spark.createDataFrame([], "layer string, version string, run_id string") if found is None else found
