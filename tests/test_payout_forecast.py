"""The payout forecast: its error over a year of Mondays, and its blindness to what came later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gavel.functions.dates import parse_uk_date
from gavel.operators.payout_forecast import payout_forecast
from gavel.plans import forecast_jobs
from gavel.sources.tables import read_table
from helpers import duck_for


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_forecast_beats_repeating_the_last_four_weeks(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = {r.start: r for r in forecast_jobs.payout_forecast(spark, folder).collect()}
    assert len(rows) == 53 and rows[dt.date(2026, 7, 1)].actual is None
    past = [r for r in rows.values() if r.actual is not None]
    error = sum(abs(r.forecast - float(r.actual)) for r in past)
    naive = sum(abs(float(r.previous - r.actual)) for r in past)
    print(f"error {error / naive:.3f} of that of the last four weeks")
    assert len(past) == 52 and error <= 0.8 * naive
    con = duck_for(folder)
    for start, row in rows.items():
        paid = """SELECT coalesce(sum(amount), 0) FROM statement_payments
                  WHERE lower(rtrim(method, ' ')) NOT IN ('cheque', 'contra', 'xko') AND pay_date >= ? AND pay_date < ?"""
        month = dt.timedelta(days=28)
        assert row.actual is None or row.actual == con.execute(paid, [start, start + month]).fetchone()[0]
        assert row.previous == con.execute(paid + " AND entered_at < ?", [start - month, start, start]).fetchone()[0]


def test_later_data_does_not_change_a_forecast(spark, sf001):
    statements, sales, lots, payments = (
        read_table(spark, sf001, t) for t in ("statements", "sale_details", "lot_details", "statement_payments"))
    start = dt.date(2026, 2, 2)
    moment = F.lit(start).cast("timestamp_ntz")
    later_sales = sales.where(F.col("sale_date") >= moment).select("sale_id")
    early_lots = lots.join(later_sales, "sale_id", "left_anti")
    early_statements = statements.where(F.coalesce(parse_uk_date(F.col("statement_date")) < F.lit(start), F.lit(True))) \
        .withColumn("left_to_pay", F.lit(None).cast("decimal(19,4)"))
    early_payments = payments.where(F.col("entered_at") < moment)
    whole = payout_forecast(statements, sales, lots, payments, [start, dt.date(2026, 3, 2)], dt.date(2026, 7, 1))
    early = payout_forecast(early_statements, sales, early_lots, early_payments, [start], dt.date(2026, 7, 1)).first()
    same = whole.where(F.col("start") == F.lit(start)).first()
    assert early.forecast == pytest.approx(same.forecast, rel=1e-9) and early.forecast > 0
    assert early.previous == same.previous


def test_empty_tables(spark, sf0001):
    tables = [read_table(spark, sf0001, t).limit(0) for t in ("statements", "sale_details", "lot_details", "statement_payments")]
    row = payout_forecast(*tables, [dt.date(2026, 2, 2)], dt.date(2026, 7, 1)).first()
    assert (row.forecast, row.actual, row.previous) == (0.0, 0, 0)
