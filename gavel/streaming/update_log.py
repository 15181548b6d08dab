"""Values by key that a stream keeps changing, as a log of updates that is folded now and then."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.versioned import OwnFolders, VersionedTable, read_if_present


class UpdateLog:
    """The latest value of every key, written batch by batch.

    A batch overwrites the folder of its batch id, so a replayed one changes
    nothing. After every ``fold_every`` batches the latest values of all keys
    are written as one table, and only later updates are read besides it: the
    cost of reading follows the number of keys, not of batches. A fold counts
    once it is committed, so one that stops part-way loses nothing. Updates
    that an earlier fold covers are removed if this writer made them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], fold_every: int = 20) -> None:
        self.spark, self.keys, self.fold_every = spark, keys, fold_every
        self.schema = T.StructType([*T._parse_datatype_string(schema).fields, T.StructField("batch_id", T.LongType())])
        self.updates_path = os.path.join(root, "updates")
        self.folds = VersionedTable(spark, os.path.join(root, "folds"))
        self._folders = OwnFolders(spark)
        self._removed = self._covered = -1

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the changed values of one batch; fits ``foreachBatch``."""
        path = self._folders.add(os.path.join(self.updates_path, f"batch_id={batch_id}"))
        batch.write.mode("overwrite").parquet(path)
        if (batch_id + 1) % self.fold_every == 0:
            self.fold(batch_id)

    def fold(self, upto: int) -> None:
        """Write the latest values as of batch ``upto`` as one table and read no older updates from then on."""
        version = self.folds.write(self._latest(upto), str(upto))
        self._folders.add(self.folds.version_path(version))
        # Readers of the fold before may still be at work on it and the updates since.
        self._folders.remove(self.folds.version_path(version - 2))
        for batch_id in range(self._removed + 1, self._covered + 1):
            self._folders.remove(os.path.join(self.updates_path, f"batch_id={batch_id}"))
        self._removed, self._covered = self._covered, upto

    def read(self) -> DataFrame:
        """The latest value of every key."""
        return self._latest(None)

    def _latest(self, upto: int | None) -> DataFrame:
        folded = self.folds.latest()
        rows = read_if_present(self.spark, self.updates_path, self.schema)
        rows = self.spark.createDataFrame([], self.schema) if rows is None else rows
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        if folded:
            version, covered = folded
            old = self.folds.read(version).withColumn("batch_id", F.lit(-1).cast("long"))
            rows = rows.where(F.col("batch_id") > int(covered)).unionByName(old)
        values = [c for c in self.schema.names if c not in (*self.keys, "batch_id")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("value"))
        return latest.select(*self.keys, *[F.col(f"value.{v}").alias(v) for v in values])
