"""Declared schemas, landing with quarantine, and JDBC read options."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gavel.sources.jdbc import jdbc_read_options
from gavel.sources.landing import land_sources
from gavel.sources.tables import SchemaMismatch, read_table


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="gavel-badschema-")
    spark.createDataFrame([(1, "CV010125", "2025-01-01")], "sale_id long, sale_no string, sale_date string") \
        .write.parquet(os.path.join(folder, "sale_details.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "sale_details")


def test_landing_keeps_every_row_and_quarantines_failures(spark, odd):
    out = tempfile.mkdtemp(prefix="gavel-landing-")
    counts = {(r.table_name, r.check_name): r.rows for r in land_sources(spark, odd, out).collect()}
    assert len(counts) == 10
    for name in ("statements", "statement_payments", "lot_details"):
        landed = spark.read.parquet(os.path.join(out, "landed", name))
        assert landed.count() == read_table(spark, odd, name).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine", "statement_payments"))
    got = {r.check_name: r["count"] for r in quarantine.groupBy("check_name").count().collect()}
    assert all(counts[("statement_payments", k)] == v for k, v in got.items())
    nulls = quarantine.where(F.col("check_name") == "null_amount")
    assert nulls.where(F.col("amount").isNotNull()).count() == 0


def test_jdbc_options_cover_every_row():
    opts = jdbc_read_options("jdbc:example://db", "dbo.statements", "statement_no", 1000000,
                             1100000, 16, {"user": "reader"})
    assert opts["partitionColumn"] == "statement_no"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1000000", "1100000", "16")
    assert opts["user"] == "reader"
