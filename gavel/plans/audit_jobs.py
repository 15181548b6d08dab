"""Jobs that check past reports against all payments known today."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.dates import timestamp_literal
from gavel.functions.reference_sql import uk_date
from gavel.operators import payment_audit as A
from gavel.operators.changes import statements_as_of, upsert_statements
from gavel.operators.liability import month_end_balances, month_end_balances_sql
from gavel.operators.lot_audit import UNCREDITED_LOTS_SQL, uncredited_lots
from gavel.operators.payments import BANK_PAID_ONLY_SQL
from gavel.plans.report import EXEMPT_SALES, LOOKBACK_DAYS, paid_statements
from gavel.sources.tables import load_sources, read_table

FIRST_RUN, LAST_RUN = dt.date(2024, 1, 2), dt.date(2026, 7, 1)
SENT_AT = dt.datetime(2026, 6, 1)
FIRST_MONTH_END, LAST_MONTH_END = dt.date(2024, 1, 31), dt.date(2026, 6, 30)


def payment_report_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily run that first reported each bank transfer, or NULL for those that no run reported."""
    statements, sales, payments = (read_table(spark, source_dir, t)
                                   for t in ("statements", "sale_details", "statement_payments"))
    return A.first_reporting_runs(statements, sales, payments, FIRST_RUN, LAST_RUN, LOOKBACK_DAYS, EXEMPT_SALES)


def reversed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reversal with the payment it cancels, if any."""
    return A.reversal_matches(read_table(spark, source_dir, "statement_payments"))


def report_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed between the report of 1 June as sent and the same report from today's data."""
    src = load_sources(spark, source_dir)
    changes = read_table(spark, source_dir, "statement_changes")
    sent = paid_statements(src.replace(statements=statements_as_of(src.statements, changes, SENT_AT)), SENT_AT,
                           entered_before=SENT_AT)
    moment = timestamp_literal(SENT_AT)
    known = src.payments.where((F.col("entered_at") < moment) | (F.col("pay_date") < moment))
    restated = paid_statements(src.replace(statements=upsert_statements(src.statements, changes), payments=known), SENT_AT)
    return A.report_changes(sent, restated)


def lot_credit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold lots never credited to their vendor, or more than once, with the mistyped line that may explain it."""
    return uncredited_lots(*(read_table(spark, source_dir, t) for t in ("lot_details", "statement_lines", "statements")))


def month_end_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was owed to vendors at each month end, as known then and as known now."""
    statements, sales, payments = (read_table(spark, source_dir, t)
                                   for t in ("statements", "sale_details", "statement_payments"))
    return month_end_balances(statements, sales, payments, FIRST_MONTH_END, LAST_MONTH_END)


#: Replays every daily run; used by tests.
PAYMENT_REPORT_AUDIT_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_RUN}', DATE '{LAST_RUN}', INTERVAL 1 DAY)) AS DATE) AS d),
seen AS (SELECT statement_no, pay_date, d,
                sum(CASE WHEN lower(rtrim(method, ' ')) NOT IN ('cheque', 'contra', 'xko') THEN amount ELSE 0 END) AS b
         FROM statement_payments JOIN days ON entered_at < d GROUP BY ALL),
held AS (SELECT seen.statement_no, seen.pay_date, min(d) AS first_run
         FROM seen JOIN statements s ON s.statement_no = seen.statement_no JOIN sale_details sd ON sd.sale_id = s.sale_id
         WHERE b <> 0 AND s.total > 0
           AND (sd.sale_date <= d OR upper(rtrim(sd.sale_no, ' ')) IN ({", ".join(f"'{s}'" for s in EXEMPT_SALES)}))
           AND {uk_date('s.statement_date')} > d - INTERVAL {LOOKBACK_DAYS} DAY
         GROUP BY ALL)
SELECT a.statement_no, a.pay_date, a.bank_transfer, first_run
FROM ({BANK_PAID_ONLY_SQL}) a LEFT JOIN held h ON h.statement_no = a.statement_no AND h.pay_date = a.pay_date
"""

REFERENCE_SQL = {
    "payment_report_audit": PAYMENT_REPORT_AUDIT_SQL,
    "lot_credit_audit": UNCREDITED_LOTS_SQL,
    "month_end_liability": month_end_balances_sql(FIRST_MONTH_END, LAST_MONTH_END),
}
