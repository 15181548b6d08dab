"""Jobs that look ahead from what the accounts show."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import payout_forecast as P
from gavel.sources.tables import read_table

FIRST_MONDAY, LAST_MONDAY = dt.date(2025, 6, 2), dt.date(2026, 5, 25)
TODAY = dt.date(2026, 7, 1)


def forecast_starts() -> list[dt.date]:
    """Every Monday of the past year, to test the forecast on, and today."""
    weeks = (LAST_MONDAY - FIRST_MONDAY).days // 7
    return [FIRST_MONDAY + dt.timedelta(weeks=w) for w in range(weeks + 1)] + [TODAY]


def payout_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank transfers expected over the coming four weeks, and what each past Monday's forecast would have been."""
    statements, sales, lots, payments = (
        read_table(spark, source_dir, t) for t in ("statements", "sale_details", "lot_details", "statement_payments"))
    return P.payout_forecast(statements, sales, lots, payments, forecast_starts(), TODAY)
