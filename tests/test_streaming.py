"""Streams over payment and change files arriving in batches, with a restart between.

The batches are slices of the test tables written here as separate files.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import as_multiset
from gavel.operators.changes import upsert_statements
from gavel.operators.payments import payment_totals
from gavel.sources.schemas import STATEMENT_CHANGES, STATEMENT_PAYMENTS
from gavel.sources.tables import load_sources, read_table
from gavel.streaming import payments as P
from gavel.streaming.changes import (
    change_stream, current_statements, seed_statements, start_change_upserts, statements_table,
)
from gavel.streaming.report import read_streaming_report, start_streaming_report
from gavel.plans.report import paid_statements


def slices(df, column, cuts):
    """Split a table into consecutive slices by a timestamp column."""
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(column) < F.lit(hi))
        yield part


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_bank_totals_and_dedupe_survive_a_restart(spark, sf0001):
    payments = read_table(spark, sf0001, "statement_payments")
    cuts = [dt.datetime(2025, 6, 1), dt.datetime(2026, 3, 1)]
    pieces = list(slices(payments, "entered_at", cuts))
    inbox = tempfile.mkdtemp(prefix="gavel-inbox-")
    work = tempfile.mkdtemp(prefix="gavel-stream-")
    land(pieces[0], inbox, "batch0")
    land(pieces[1], inbox, "batch1")

    def run():
        stream = P.payment_stream(spark, inbox + "/*", max_files_per_trigger=1)
        P.start_bank_totals(stream, work + "/bank", work + "/bank_ck").awaitTermination()
        stream = P.payment_stream(spark, inbox + "/*", max_files_per_trigger=1)
        P.start_dedupe(stream, work + "/dedupe", work + "/dedupe_ck").awaitTermination()

    run()
    land(pieces[2], inbox, "batch2")
    run()
    totals = P.read_bank_totals(spark, work + "/bank")
    want = payment_totals(payments).select("statement_no", "pay_date",
                                           F.col("other_total").alias("bank_transfer"))
    assert as_multiset(totals.collect()) == as_multiset(want.collect())
    deduped = P.read_deduplicated(spark, work + "/dedupe")
    assert as_multiset(deduped.collect()) == as_multiset(payments.distinct().collect())


def test_stream_jobs_read_tables_of_one_file_and_of_several(spark, sf0001):
    from gavel.plans import change_jobs, stream_jobs

    several = tempfile.mkdtemp(prefix="gavel-parts-")
    names = ("sale_details", "client_accounts", "statements", "statement_payments", "statement_lines", "lot_details",
             "vat_rates", "statement_changes")
    for name in names:
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(several, f"{name}.parquet"))
    for job in (stream_jobs.daily_payment_intake, stream_jobs.payment_stream_dedupe,
                stream_jobs.payment_stream_bank_totals, stream_jobs.late_payment_entries,
                stream_jobs.streaming_paid_statements, stream_jobs.overpayment_alerts,
                change_jobs.change_stream_upsert):
        want = as_multiset(job(spark, sf0001).collect())
        assert want and as_multiset(job(spark, several).collect()) == want, job.__name__


def test_folded_totals_equal_the_log_and_survive_a_stop(spark):
    # Made-up payments, one batch each; every second batch folds the log.
    inbox, work = tempfile.mkdtemp(prefix="gavel-inbox-"), tempfile.mkdtemp(prefix="gavel-folds-")
    day = dt.datetime(2026, 6, 1)
    for i in range(7):
        rows = [(n, day, "bacs", Decimal(i + n), day) for n in (i % 3, 9)]
        land(spark.createDataFrame(rows, STATEMENT_PAYMENTS), inbox, f"batch{i}")
        stream = P.payment_stream(spark, inbox + "/*", max_files_per_trigger=1)
        P.start_bank_totals(stream, work, work + "/ck", fold_every=2).awaitTermination()
    want = {9: 21 + 63, 0: 0 + 3 + 6, 1: 2 + 5, 2: 4 + 7}
    log = P.bank_total_log(spark, work, 2)
    assert log.folds.latest() == (3, "5")
    assert {r.statement_no: r.bank_transfer for r in log.read().collect()} == want
    # A fold that stopped before its commit leaves files that no reader follows.
    spark.range(3).write.parquet(log.folds.version_path(4))
    assert {r.statement_no: r.bank_transfer for r in P.read_bank_totals(spark, work).collect()} == want
    assert log.folds.read(3).count() == 4
    log.fold(6)
    assert {r.statement_no: r.bank_transfer for r in P.read_bank_totals(spark, work).collect()} == want


def test_a_payment_late_by_half_a_second_is_late(spark):
    # Made-up payments, recorded 30 days after their date: to the second, and half a second more.
    day = dt.datetime(2026, 5, 1)
    rows = [(n, day, "bacs", Decimal(1), day + dt.timedelta(days=30, microseconds=n * 500_000)) for n in (0, 1)]
    late = P.late_entries(spark.createDataFrame(rows, STATEMENT_PAYMENTS)).collect()
    assert [(r.statement_no, r.days_late) for r in late] == [(1, 30)]


def test_streaming_report_equals_batch_report(spark, sf0001):
    src = load_sources(spark, sf0001)
    payments = read_table(spark, sf0001, "statement_payments")
    inbox = tempfile.mkdtemp(prefix="gavel-inbox-")
    work = tempfile.mkdtemp(prefix="gavel-live-")
    for i, piece in enumerate(slices(payments, "entered_at", [dt.datetime(2026, 1, 1),
                                                              dt.datetime(2026, 5, 1)])):
        land(piece, inbox, f"batch{i}")
        stream = P.payment_stream(spark, inbox + "/*", max_files_per_trigger=1)
        start_streaming_report(src, stream, dt.datetime(2026, 7, 1), work,
                               work + "/ck").awaitTermination()
    got = read_streaming_report(spark, work)
    assert as_multiset(got.collect()) == as_multiset(
        paid_statements(src, dt.datetime(2026, 7, 1)).collect())


def test_daily_intake_and_late_entries(spark, sf0001):
    payments = read_table(spark, sf0001, "statement_payments")
    inbox = tempfile.mkdtemp(prefix="gavel-inbox-")
    work = tempfile.mkdtemp(prefix="gavel-intake-")
    for i, piece in enumerate(slices(payments, "entered_at", [dt.datetime(2025, 1, 1)])):
        land(piece, inbox, f"batch{i}")
    stream = P.payment_stream(spark, inbox + "/*", max_files_per_trigger=1)
    P.start_daily_intake(stream, work, work + "/ck").awaitTermination()
    got = P.read_daily_intake(spark, work)
    want = payments.groupBy(F.to_date("entered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,4)").alias("amount"),
        F.countDistinct("statement_no").alias("statements"))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    late = P.late_entries(payments).collect()
    for r in late:
        assert (r.entered_at - r.pay_date) > dt.timedelta(days=30)
        assert r.days_late == (r.entered_at - r.pay_date).days


def test_change_stream_ignores_a_late_older_change(spark, sf0001):
    statements = read_table(spark, sf0001, "statements")
    some = statements.orderBy("statement_no").limit(2).collect()
    first, second = some[0].statement_no, some[1].statement_no
    t = dt.datetime(2026, 6, 10)

    def change(cid, no, op, at, left):
        return (cid, no, op, at, 1, 1, "01/06/2026", Decimal("10"), left, None, Decimal("0"),
                Decimal("0"))

    # Made-up changes: a newer update, then an older one delivered late, and a delete.
    newer = [change(1, first, "U", t, Decimal("5")), change(3, second, "D", t, None)]
    older = [change(2, first, "U", t - dt.timedelta(days=3), Decimal("9")),
             change(1, first, "U", t, Decimal("5"))]
    inbox = tempfile.mkdtemp(prefix="gavel-changes-")
    work = tempfile.mkdtemp(prefix="gavel-change-stream-")
    table = statements_table(spark, work + "/statements")
    seed_statements(table, statements)
    for i, rows in enumerate((newer, older)):
        land(spark.createDataFrame(rows, STATEMENT_CHANGES), inbox, f"batch{i}")
        stream = change_stream(spark, inbox + "/*", max_files_per_trigger=1)
        start_change_upserts(stream, table, work + "/ck").awaitTermination()
    result = {r.statement_no: r for r in current_statements(table).collect()}
    assert result[first].left_to_pay == Decimal("5")
    assert second not in result
    everything = spark.createDataFrame(newer + older, STATEMENT_CHANGES)
    assert as_multiset(current_statements(table).collect()) == \
        as_multiset(upsert_statements(statements, everything).collect())


def test_live_report_drops_a_group_that_nets_to_zero(spark):
    import golden as G

    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="gavel-live-golden-"))
    src = load_sources(spark, folder)
    inbox = tempfile.mkdtemp(prefix="gavel-inbox-")
    work = tempfile.mkdtemp(prefix="gavel-live-zero-")
    day = dt.datetime(2025, 6, 5)
    # Made-up payments: a transfer, then its reversal in a later batch.
    batches = [[(100, day, "bacs", Decimal("1000"), day)],
               [(100, day, "bacs", Decimal("-1000"), day + dt.timedelta(days=1))]]
    seen = []
    for i, rows in enumerate(batches):
        land(spark.createDataFrame(rows, STATEMENT_PAYMENTS), inbox, f"batch{i}")
        stream = P.payment_stream(spark, inbox + "/*", max_files_per_trigger=1)
        start_streaming_report(src, stream, G.AS_OF, work, work + "/ck").awaitTermination()
        report = read_streaming_report(spark, work)
        seen.append(sorted(r.statement_no for r in report.collect()))
    assert seen == [[100], []]
