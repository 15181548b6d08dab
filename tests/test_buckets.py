"""Tables in buckets: what a merge rewrites, what it removes, and what a stopped merge leaves."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gavel.sources.versioned import BucketedTable


def replaced(rows, changes):
    return rows.join(changes, "id", "left_anti").unionAll(changes)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="gavel-buckets-"), "id long, v string", "id", keys_per_bucket=10)
    assert table.read().count() == 0 and table.merge(table.read(), replaced) == []
    table.merge(spark.range(100).select("id", F.lit("old").alias("v")), replaced)
    _, before = table.current()
    assert table.merge(spark.createDataFrame([(5, "new"), (205, "new"), (None, "new")], "id long, v string"), replaced) == [-1, 0, 20]
    version, after = table.current()
    assert version == 2 and {b for b in after if after[b] != before.get(b)} == {-1, 0, 20}
    rows = {r.id: r.v for r in table.read().collect()}
    assert len(rows) == 102 and rows[5] == rows[205] == rows[None] == "new" and rows[6] == "old"


def test_old_buckets_expire_and_a_bucket_may_become_empty(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="gavel-buckets-"), "id long, v string", "id", keys_per_bucket=10)
    one = spark.createDataFrame([(1, "a")], "id long, v string")
    first = None
    for _ in range(5):
        table.merge(one, replaced)
        first = first or os.path.join(table.root, table.current()[1][0])
    assert not os.path.exists(first) and table.read().count() == 1
    kept = [f for f, _, files in os.walk(os.path.join(table.root, "data")) if any(x.endswith(".parquet") for x in files)]
    assert len(kept) <= 3
    table.merge(one, lambda rows, changes: rows.limit(0))
    assert table.read().count() == 0


def test_a_stopped_merge_changes_nothing(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="gavel-buckets-"), "id long, v string", "id")
    table.merge(spark.range(5).select("id", F.lit("a").alias("v")), replaced)
    with pytest.raises(PySparkException):
        table.merge(spark.range(5).select("id", F.lit("b").alias("v")),
                    lambda rows, new: new.withColumn("v", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise("b")))
    again = BucketedTable(spark, table.root, "id long, v string", "id")
    assert {r.v for r in again.read().collect()} == {"a"}
