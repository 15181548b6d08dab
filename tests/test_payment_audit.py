"""Reversals against a plain stack, and restatements against the two reports."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

from helpers import as_multiset

from gavel.operators.payment_audit import reversal_matches
from gavel.plans.audit_jobs import SENT_AT, report_restatement, reversed_payments
from gavel.sources.schemas import STATEMENT_PAYMENTS
from gavel.sources.tables import read_table


def cancel_in_turn(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        if r.amount:
            groups[r.statement_no, None if r.method is None else r.method.rstrip(" ").lower(), abs(r.amount)].append(r)
    for group in groups.values():
        open_ = []
        for r in sorted(group, key=lambda r: (r.pay_date, r.amount < 0, r.entered_at, r.method or "")):
            if r.amount > 0:
                open_.append(r)
            else:
                found = open_.pop() if open_ else None
                yield (r.statement_no, r.pay_date, r.method, r.amount, r.entered_at,
                       found and found.pay_date, found and found.entered_at)


def test_reversals_cancel_the_latest_open_payment(spark, sf001, odd):
    rng, day = random.Random(7), dt.datetime(2026, 1, 1)
    # Payments made up for the test, with many reversals of equal amounts.
    rows = [(rng.randrange(12), day + dt.timedelta(days=rng.randrange(9)), rng.choice(["bacs", "BACS ", None]),
             Decimal(rng.choice([5, -5, 7, -7, 0])), day + dt.timedelta(hours=rng.randrange(50))) for _ in range(900)]
    payments = spark.createDataFrame([*rows, (1, day, "bacs", None, day)], STATEMENT_PAYMENTS)
    assert as_multiset(reversal_matches(payments).collect()) == as_multiset(cancel_in_turn(payments.collect()))
    for folder in (sf001, odd):
        want = as_multiset(cancel_in_turn(read_table(spark, folder, "statement_payments").collect()))
        assert as_multiset(reversed_payments(spark, folder).collect()) == want and want


def test_restatement(spark, sf001, tmp_path):
    rows = report_restatement(spark, sf001).collect()
    assert {r.status for r in rows} == {"withdrawn", "added", "amended"}
    assert all((r.amount_sent is None) == (r.status == "added") for r in rows)
    assert all((r.amount_restated is None) == (r.status == "withdrawn") for r in rows)
    # Without later changes and payments nothing is restated.
    for name in os.listdir(sf001):
        if name not in ("statement_changes.parquet", "statement_payments.parquet"):
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    for name, column in (("statement_changes", "changed_at"), ("statement_payments", "entered_at")):
        read_table(spark, sf001, name).where(f"{column} < timestamp_ntz'{SENT_AT}'").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert report_restatement(spark, str(tmp_path)).count() == 0
