"""Streaming jobs: each replays a table file as a stream and returns the final result.

Each job streams the table's Parquet files with ``availableNow`` (process all
that is there, then stop) into a fresh folder with its own checkpoint, and
returns the result as a batch read of the sink.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from gavel.session import scratch_dir
from gavel.sources.tables import load_sources, read_table, stream_path
from gavel.streaming import payments as P
from gavel.streaming.overpayments import OVERPAYMENT_ALERTS_SQL, read_overpayment_alerts, start_overpayment_alerts
from gavel.streaming.report import read_streaming_report, start_streaming_report

REPORT_AS_OF = dt.datetime(2026, 7, 1)


def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.payment_stream(spark, stream_path(source_dir, "statement_payments"))


def payment_stream_bank_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "bank-totals")
    P.start_bank_totals(_stream(spark, source_dir), work,
                        os.path.join(work, "checkpoint")).awaitTermination()
    return P.read_bank_totals(spark, work)


def payment_stream_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "dedupe")
    out = os.path.join(work, "payments")
    P.start_dedupe(_stream(spark, source_dir), out,
                   os.path.join(work, "checkpoint")).awaitTermination()
    return P.read_deduplicated(spark, out)


def late_payment_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "late")
    out = os.path.join(work, "late")
    P.start_late_entries(_stream(spark, source_dir), out,
                         os.path.join(work, "checkpoint")).awaitTermination()
    return spark.read.schema(P.LATE_ENTRIES).parquet(out).select("statement_no", "pay_date", "entered_at", "method",
                                          "amount", "days_late")


def daily_payment_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "intake")
    P.start_daily_intake(_stream(spark, source_dir), work,
                         os.path.join(work, "checkpoint")).awaitTermination()
    return P.read_daily_intake(spark, work)


def streaming_paid_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "live-report")
    src = load_sources(spark, source_dir)
    start_streaming_report(src, _stream(spark, source_dir), REPORT_AS_OF, work,
                           os.path.join(work, "checkpoint")).awaitTermination()
    return read_streaming_report(spark, work)


def overpayment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements paid above their total: when that began, by how much, and when it was put right."""
    work = scratch_dir(spark, "overpayments")
    start_overpayment_alerts(_stream(spark, source_dir), read_table(spark, source_dir, "statements"), work,
                             os.path.join(work, "checkpoint")).awaitTermination()
    return read_overpayment_alerts(spark, work)


def _reference_sql() -> dict[str, str]:
    from gavel.plans.report import PAID_STATEMENTS_SQL
    return {
        "payment_stream_bank_totals": """
SELECT statement_no, pay_date,
       CAST(sum(CASE WHEN lower(rtrim(method, ' ')) NOT IN ('cheque', 'contra', 'xko')
                     THEN amount ELSE 0 END) AS DECIMAL(38,4)) AS bank_transfer
FROM statement_payments GROUP BY statement_no, pay_date""",
        "payment_stream_dedupe": "SELECT DISTINCT * FROM statement_payments",
        "late_payment_entries": """
SELECT statement_no, pay_date, entered_at, method, amount,
       CAST(floor(datesub('second', pay_date, entered_at) / 86400) AS INTEGER) AS days_late
FROM statement_payments WHERE entered_at > pay_date + INTERVAL 30 DAY""",
        "daily_payment_intake": """
SELECT CAST(entered_at AS DATE) AS day, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount, count(DISTINCT statement_no) AS statements
FROM statement_payments GROUP BY 1""",
        "streaming_paid_statements": PAID_STATEMENTS_SQL,
        "overpayment_alerts": OVERPAYMENT_ALERTS_SQL,
    }


REFERENCE_SQL = _reference_sql()
