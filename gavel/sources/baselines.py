"""Versioned report baselines: each committed run's rendered report, and a commit log.

A run writes its report once, makes its other outputs from what it wrote, and
appends one row to the commit log after they have all succeeded. Readers take
the latest committed version. Every attempt writes to a folder of its own,
which the log names, so a run or rerun that stops part-way leaves the
previous baseline whole and current. Where the reports of many days are made
together, they share one folder, in which each row stands once with the days
it is part of; each day is then committed by its own entry in the log.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.schemas import RENDERED_REPORT, REPORT_COLUMNS
from gavel.sources.versioned import read_if_present

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("as_of", T.TimestampNTZType(), False),
    T.StructField("commit_seq", T.LongType(), False),
    T.StructField("folder", T.StringType(), True),
    # The day to read from a folder with the reports of several days, else NULL.
    T.StructField("day", T.DateType(), True),
])
REPORTS_BY_SPAN = T.StructType([
    *RENDERED_REPORT.fields, T.StructField("last_run", T.DateType()), T.StructField("first_run", T.DateType())])


class BaselineStore:
    """Baselines under ``root``: ``snapshots/run_id=<id>/<attempt>/`` and a ``commits/`` log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits_path = os.path.join(root, "commits")

    def commits(self) -> DataFrame | None:
        return read_if_present(self.spark, self.commits_path, COMMIT_SCHEMA)

    def latest(self, before: dt.datetime | None = None) -> tuple[str, dt.datetime] | None:
        """(run_id, as_of) of the latest committed version, optionally with as_of before a moment."""
        commits = self.commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("as_of") < F.lit(before.strftime("%Y-%m-%d %H:%M:%S"))
                                    .cast("timestamp_ntz"))
        row = commits.orderBy(F.col("as_of").desc(), F.col("commit_seq").desc()).first()
        return (row["run_id"], row["as_of"]) if row else None

    def read(self, run_id: str) -> DataFrame:
        """The rendered report committed as version ``run_id``."""
        commits = self.commits()
        row = commits and commits.where(F.col("run_id") == F.lit(run_id)).orderBy(F.col("commit_seq").desc()).first()
        if not row:
            raise FileNotFoundError(f"no committed baseline {run_id} under {self.root}")
        # Commits from before attempts had folders name none.
        folder = row["folder"] or f"run_id={run_id}"
        if row["day"]:
            day = F.lit(row["day"])
            return self.staged_spans(folder).where(day.between(F.col("first_run"), F.col("last_run"))) \
                .select(*REPORT_COLUMNS)
        return self.spark.read.schema(RENDERED_REPORT).parquet(os.path.join(self.root, "snapshots", folder))

    def committed_days(self) -> dict[dt.datetime, str]:
        """The run id last committed for each as_of moment."""
        commits = self.commits()
        rows = commits.orderBy("commit_seq").collect() if commits is not None else []
        return {r["as_of"]: r["run_id"] for r in rows}

    def read_latest(self, before: dt.datetime | None = None) -> DataFrame | None:
        found = self.latest(before)
        return self.read(found[0]) if found else None

    def stage(self, run_id: str, rendered: DataFrame) -> tuple[str, DataFrame]:
        """Write a run's report once, to be read by all its outputs; it is no baseline before ``commit_staged``.

        Returns its folder and the written rows. Columns besides the report's
        are kept for the run itself; readers of baselines skip them.
        """
        folder = os.path.join(f"run_id={run_id}", f"attempt-{uuid.uuid4().hex[:12]}")
        path = os.path.join(self.root, "snapshots", folder)
        rendered.write.parquet(path)
        return folder, self.spark.read.schema(rendered.schema).parquet(path)

    def stage_spans(self, rendered: DataFrame) -> str:
        """Write the reports of several days once, each row with its first and last day; returns their folder."""
        folder = os.path.join("spans", f"attempt-{uuid.uuid4().hex[:12]}")
        rendered.select(*REPORTS_BY_SPAN.names).hint("rebalance", "first_run") \
            .write.partitionBy("first_run").parquet(os.path.join(self.root, "snapshots", folder))
        return folder

    def staged_spans(self, folder: str) -> DataFrame:
        return self.spark.read.schema(REPORTS_BY_SPAN).parquet(os.path.join(self.root, "snapshots", folder))

    def commit_staged(self, run_id: str, as_of: dt.datetime, folder: str, day: dt.date | None = None) -> None:
        """Make a staged report the baseline ``run_id`` by an entry in the commit log.

        ``day`` tells which report is meant in a folder written by ``stage_spans``.
        """
        entry = self.spark.createDataFrame([(run_id, as_of, time.time_ns(), folder, day)], COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.commits_path)

    def commit(self, run_id: str, as_of: dt.datetime, rendered: DataFrame) -> None:
        """Write ``rendered`` as version ``run_id``, then record it in the commit log."""
        self.commit_staged(run_id, as_of, self.stage(run_id, rendered.select(*REPORT_COLUMNS))[0])
