"""Parquet tables that are replaced as a whole or in parts, each with a commit log.

A writer first writes new files and only then appends to the log, which
readers follow. A writer that stops part-way leaves the last committed state
current.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("tag", T.StringType(), False),
])
BUCKET_COMMITS = "version long, bucket long, folder string"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A Parquet folder, or None if nothing is there yet; any other trouble is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class OwnFolders:
    """The folders that one writer has made, so that it can remove them once they are out of date."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: set[str] = set()

    def add(self, path: str) -> str:
        self.made.add(path)
        return path

    def remove(self, path: str) -> None:
        """Remove a folder if this writer made it; folders of earlier runs stay."""
        if path in self.made:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
            self.made.discard(path)


class VersionedTable:
    """A table kept as numbered versions: each write lands in ``versions/v=<n>/`` and then appends (n, tag) to the log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits_path = os.path.join(root, "commits")

    def version_path(self, version: int) -> str:
        return os.path.join(self.root, "versions", f"v={version}")

    def commits(self) -> DataFrame | None:
        return read_if_present(self.spark, self.commits_path, COMMITS)

    def latest(self) -> tuple[int, str] | None:
        """The latest committed version and what it was written for."""
        commits = self.commits()
        row = commits and commits.orderBy(F.desc("version")).first()
        return (row["version"], row["tag"]) if row else None

    def latest_version(self) -> int | None:
        found = self.latest()
        return found[0] if found else None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, tag: str) -> int:
        """Write ``df`` as the next version and commit it under ``tag``; returns the version."""
        version = (self.latest_version() or 0) + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        entry = self.spark.createDataFrame([(version, tag)], COMMITS)
        entry.coalesce(1).write.mode("append").parquet(self.commits_path)
        return version


class BucketedTable:
    """A table cut into buckets of neighbouring keys, of which a merge rewrites only those it touches.

    A bucket holds ``keys_per_bucket`` values of the whole-number ``key``, so
    its size is bounded where keys are unique. Each merge writes the buckets
    it touches to a new folder, then commits a map of every bucket to its
    current folder. Buckets replaced since are removed once ``keep`` newer
    versions exist, if this writer made them; readers of older versions have
    to be done by then.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, key: str,
                 keys_per_bucket: int = 50_000, keep: int = 2) -> None:
        self.spark, self.root, self.key = spark, root, key
        self.schema, self.keys_per_bucket, self.keep = schema, keys_per_bucket, keep
        self._folders = OwnFolders(spark)
        self._replaced: list[tuple[int, list[str]]] = []

    def bucket_of(self) -> Column:
        """The bucket of a row; rows without a key share one."""
        return F.coalesce(F.floor(F.col(self.key) / self.keys_per_bucket), F.lit(-1)).cast("long")

    def current(self) -> tuple[int, dict[int, str | None]]:
        """The latest committed version (0 if there is none) and each bucket's folder, None for an empty one."""
        commits = read_if_present(self.spark, os.path.join(self.root, "commits"), BUCKET_COMMITS)
        version = commits and commits.agg(F.max("version")).first()[0]
        if not version:
            return 0, {}
        return version, {r.bucket: r.folder for r in commits.where(F.col("version") == version).collect()}

    def _rows(self, folders: Iterable[str | None]) -> DataFrame:
        paths = [os.path.join(self.root, f) for f in folders if f]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows of the latest version."""
        return self._rows(self.current()[1].values())

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets that ``changes`` touch by ``combine(their rows, changes)``; returns these buckets."""
        version, folders = self.current()
        touched = [r.bucket for r in changes.select(self.bucket_of().alias("bucket")).distinct().collect()]
        if not touched:
            return []
        rows = combine(self._rows(folders.get(b) for b in touched), changes)
        made = os.path.join("data", f"{version + 1}-{uuid.uuid4().hex[:12]}")
        path = os.path.join(self.root, made)
        columns = self._rows([]).columns
        rows.select(*columns, self.bucket_of().alias("bucket")).repartition("bucket") \
            .write.partitionBy("bucket").parquet(path)
        filled = read_if_present(self.spark, path, "bucket long")
        written = {r.bucket for r in filled.distinct().collect()}
        now = folders | {b: os.path.join(made, f"bucket={b}") if b in written else None for b in {*touched, *written}}
        self.spark.createDataFrame([(version + 1, b, f) for b, f in now.items()], BUCKET_COMMITS).coalesce(1) \
            .write.mode("append").parquet(os.path.join(self.root, "commits"))
        for bucket in written:
            self._folders.add(os.path.join(path, f"bucket={bucket}"))
        self._expire(version + 1, [os.path.join(self.root, folders[b]) for b in touched if folders.get(b)])
        return sorted(touched)

    def _expire(self, version: int, replaced: list[str]) -> None:
        self._replaced.append((version, replaced))
        while self._replaced and self._replaced[0][0] <= version - self.keep:
            for folder in self._replaced.pop(0)[1]:
                self._folders.remove(folder)
