"""Reruns, late deliveries, empty results and changed sources."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import golden as G
import pytest
from helpers import as_multiset
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gavel.functions.dates import format_payment_date, format_timestamp
from gavel.operators.changes import upsert_statements
from gavel.plans.incremental_jobs import write_report_snapshot
from gavel.plans.incremental import rendered_report
from gavel.plans.stream_jobs import late_payment_entries
from gavel.sources.baselines import BaselineStore
from gavel.sources.csv_reports import SnapshotHeaderError, read_snapshot
from gavel.sources.landing import land_sources
from gavel.sources.schemas import RENDERED_REPORT, REPORT_COLUMNS, STATEMENT_PAYMENTS
from gavel.sources.tables import SchemaMismatch, load_sources, read_table
from gavel.streaming import payments as P
from gavel.streaming.changes import change_stream, current_statements, seed_statements, start_change_upserts, statements_table


def folder(name):
    return tempfile.mkdtemp(prefix=f"gavel-{name}-")


def test_a_payment_delivered_long_after_newer_ones_passes_once(spark):
    # Made-up payments; the second batch repeats one and brings one recorded 100 days before.
    new, old = dt.datetime(2026, 6, 1, 9), dt.datetime(2026, 2, 21, 9)
    batches = [[(1, new, "bacs", Decimal("5"), new), (1, new, "bacs", Decimal("5"), new), (2, new, None, None, new)],
               [(3, old, "bacs", Decimal("7"), old), (2, new, None, None, new)]]
    inbox, out, checkpoint = folder("inbox"), folder("out") + "/passed", folder("checkpoint")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, STATEMENT_PAYMENTS).coalesce(1).write.parquet(f"{inbox}/{i}")
        P.start_dedupe(P.payment_stream(spark, inbox + "/*"), out, checkpoint).awaitTermination()
    assert sorted(r.statement_no for r in P.read_deduplicated(spark, out).collect()) == [1, 2, 3]


def test_a_new_checkpoint_on_an_existing_table_applies_every_batch(spark, sf0001):
    statements, changes = read_table(spark, sf0001, "statements"), read_table(spark, sf0001, "statement_changes")
    inbox, table = folder("inbox"), statements_table(spark, folder("table") + "/t")
    seed_statements(table, statements)
    middle = F.lit("2026-06-01").cast("timestamp_ntz")
    for i, part in enumerate((changes.where(F.col("changed_at") < middle), changes.where(F.col("changed_at") >= middle))):
        part.coalesce(1).write.parquet(f"{inbox}/{i}/x")
        start_change_upserts(change_stream(spark, f"{inbox}/{i}/*"), table, folder("checkpoint")).awaitTermination()
    assert as_multiset(current_statements(table).collect()) == as_multiset(upsert_statements(statements, changes).collect())


def test_a_failed_rerun_leaves_the_committed_baseline_whole(spark):
    store, day = BaselineStore(spark, folder("state")), dt.datetime(2026, 6, 1)
    rows = spark.createDataFrame([tuple(f"{c} {i}" for c in REPORT_COLUMNS) for i in range(20)], RENDERED_REPORT)
    store.commit("2026-06-01", day, rows)
    broken = rows.withColumn("notes", F.when(F.col("notes") == "notes 19", F.raise_error(F.lit("stopped"))).otherwise(F.col("notes")))
    with pytest.raises(PySparkException):
        store.commit("2026-06-01", day, broken)
    assert store.read_latest().count() == 20
    store.commit("2026-06-01", day, rows.limit(3))
    assert store.read_latest().count() == 3


def test_clean_sources_have_empty_results(spark):
    source = G.write_tables(spark, folder("clean"))
    keep = read_table(spark, source, "statement_payments").limit(0)
    keep.write.parquet(folder("late") + "/statement_payments.parquet")
    counts = land_sources(spark, source, folder("landed"))
    assert counts.count() == 10 and counts.where("rows is null").count() == 0
    late = folder("late")
    day = dt.datetime(2026, 6, 1)
    spark.createDataFrame([(1, day, "bacs", Decimal("5"), day)], STATEMENT_PAYMENTS).write.parquet(late + "/statement_payments.parquet")
    assert late_payment_entries(spark, late).count() == 0


def test_snapshot_header_and_parts(spark, sf0001):
    rendered = rendered_report(load_sources(spark, sf0001), dt.datetime(2026, 7, 1)).cache()
    parts, whole = folder("csv") + "/parts", folder("csv") + "/whole"
    write_report_snapshot(rendered, parts, single_file=False)
    write_report_snapshot(rendered, whole)
    assert len([f for f in os.listdir(parts) if f.startswith("part-")]) > 1
    want = as_multiset(rendered.select(*REPORT_COLUMNS).fillna("").collect())
    assert as_multiset(read_snapshot(spark, parts).collect()) == want == as_multiset(read_snapshot(spark, whole).collect())
    for text in ("", "a,b\r\n"):
        path = folder("csv") + "/bad.csv"
        with open(path, "w", newline="") as f:
            f.write(text)
        with pytest.raises(SnapshotHeaderError):
            read_snapshot(spark, path)


def test_changed_sources_are_noticed_at_once(spark):
    source = folder("schema")
    rates = spark.createDataFrame([], read_table(spark, G.write_tables(spark, folder("tables")), "vat_rates").schema)
    rates.write.parquet(f"{source}/vat_rates.parquet")
    read_table(spark, source, "vat_rates", whole=True)
    rates.withColumn("extra", F.lit(1)).write.mode("overwrite").parquet(f"{source}/vat_rates.parquet")
    read_table(spark, source, "vat_rates")
    with pytest.raises(SchemaMismatch, match="extra: not declared"):
        read_table(spark, source, "vat_rates", whole=True)
    rates.drop("label").write.mode("overwrite").parquet(f"{source}/vat_rates.parquet")
    with pytest.raises(SchemaMismatch, match="label"):
        read_table(spark, source, "vat_rates")


def test_date_texts_ignore_clock_changes_of_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-29 01:30:00' t, timestamp_ntz'2026-06-05 12:05:00' u") \
            .select(format_payment_date(F.col("t")), format_timestamp(F.col("t")), format_payment_date(F.col("u"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("Mar 29 2026  1:30AM", "2026-03-29 01:30:00", "Jun  5 2026 12:05PM")
