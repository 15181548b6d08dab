"""Intermediate tables kept in the cluster's shared folder, so that lost executors can be replaced."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gavel.session import stored

__all__ = ["Shared", "read_documents", "stored"]


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


class Shared:
    """A value broadcast to all tasks together with its class, so that executors needn't have this package."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._loaded: list[Any] = []

    @property
    def value(self) -> Any:
        if not self._loaded:
            self._loaded.append(cloudpickle.loads(self._data.value))
        return self._loaded[0]
