"""Overpayment alerts: raised and corrected batch by batch, whatever the order and the cuts."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from helpers import as_multiset, duck_for

from gavel.sources.schemas import STATEMENT_PAYMENTS, STATEMENTS
from gavel.streaming.overpayments import OVERPAYMENT_ALERTS_SQL, read_overpayment_alerts, start_overpayment_alerts
from gavel.streaming.payments import payment_stream

NOON = dt.datetime(2026, 5, 1, 12)


def payment(statement, amount, hours):
    return statement, NOON, "bacs", None if amount is None else Decimal(amount), NOON + dt.timedelta(hours=hours)


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver a batch of payments, process it, and return the alerts as they stand."""
    # Statements made up for the test; 3 has no positive total.
    statements = spark.createDataFrame(
        [(n, 1, 10 + n, None, Decimal(t), None, None, None, None) for n, t in ((1, 100), (2, 50), (3, 0))], STATEMENTS)
    inbox, out = tmp_path / "inbox", str(tmp_path / "out")
    inbox.mkdir()

    def deliver(rows):
        spark.createDataFrame(rows, STATEMENT_PAYMENTS).coalesce(1).write.mode("append").parquet(str(inbox))
        start_overpayment_alerts(payment_stream(spark, str(inbox)), statements, out, os.path.join(out, "checkpoint"),
                                 fold_every=2).awaitTermination()
        return {(r.statement_no, (r.alerted_at - NOON).seconds // 3600, int(r.excess),
                 r.cleared_at and (r.cleared_at - NOON).seconds // 3600) for r in read_overpayment_alerts(spark, out).collect()}
    return deliver


def test_alerts_follow_the_payments(feed):
    assert feed([payment(1, 100, 0), payment(3, 5, 0), payment(9, 5, 0), payment(2, None, 0)]) == set()
    assert feed([payment(1, 20, 4)]) == {(1, 4, 20, None)}
    assert feed([payment(1, -20, 6), payment(2, 60, 1)]) == {(1, 4, 20, 6), (2, 1, 10, None)}
    # Recorded before the others but delivered last: the alert began earlier and lasts.
    assert feed([payment(1, 5, 2), payment(2, -60, 1)]) == {(1, 2, 5, None)}


def test_cuts_and_order_do_not_matter(spark, sf0001, tmp_path):
    payments = spark.read.parquet(os.path.join(sf0001, "statement_payments.parquet")).collect()
    random.Random(3).shuffle(payments)
    inbox, out = tmp_path / "inbox", str(tmp_path / "out")
    for i in range(3):
        spark.createDataFrame(payments[i::3], STATEMENT_PAYMENTS).coalesce(1).write.mode("append").parquet(str(inbox))
    statements = spark.read.parquet(os.path.join(sf0001, "statements.parquet"))
    start_overpayment_alerts(payment_stream(spark, str(inbox), max_files_per_trigger=1), statements, out,
                             os.path.join(out, "checkpoint")).awaitTermination()
    want = duck_for(sf0001).execute(OVERPAYMENT_ALERTS_SQL).fetchall()
    assert as_multiset(read_overpayment_alerts(spark, out).collect()) == as_multiset(want) and want
