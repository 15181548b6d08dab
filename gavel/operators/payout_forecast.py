"""Forecast of the bank transfers to vendors over the coming weeks.

Vendors are paid in the weeks after a sale. How much is paid so many days
after a sale, per pound of hammer price, is learnt from the sales and payments
known at the start of the forecast. Applied to the sales already held, at
their hammer prices, and to those on the calendar, at the usual price of a
sale, it gives the payments due in the period.

Payments and lots are summed by calendar day first. What follows works on a
few rows per day and start, however many statements there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import parse_uk_date
from gavel.operators.payments import bucket_sums
from gavel.sources.schemas import MONEY_SUM

#: Payments later than this many days after the sale are too few to forecast.
LONGEST_WAIT_DAYS = 120


def _dates(starts: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(s) for s in sorted(starts)])


def first_start_after(day: Column, starts: Sequence[dt.date]) -> Column:
    """The earliest start at which something that happened on ``day`` is known; NULL if there is none."""
    return F.array_min(F.filter(_dates(starts), lambda s: s > day))


def _known_so_far(amounts: DataFrame, keys: list[str], starts: Sequence[dt.date], value: str) -> DataFrame:
    """Sum ``value`` per start and keys over everything first known at that start or an earlier one."""
    per_start = amounts.groupBy("first_start", *keys).agg(F.sum(value).alias(value))
    later = F.filter(_dates(starts), lambda s: s >= F.col("first_start"))
    return per_start.withColumn("start", F.explode(later)).groupBy("start", *keys).agg(F.sum(value).alias(value))


def sales_by_day(sales: DataFrame, lots: DataFrame) -> DataFrame:
    """Per day with sales: how many there are and the hammer total of their lots."""
    hammer = lots.groupBy("sale_id").agg(F.sum("hammer_ex_vat").cast("double").alias("hammer"))
    return sales.where(F.col("sale_date").isNotNull()).select("sale_id", F.to_date("sale_date").alias("sale_day")) \
        .join(hammer, "sale_id", "left").groupBy("sale_day") \
        .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("hammer"), F.lit(0.0)).alias("hammer"))


def payout_rates(payments: DataFrame, statements: DataFrame, sales: DataFrame, sale_days: DataFrame,
                 starts: Sequence[dt.date], longest: int = LONGEST_WAIT_DAYS) -> DataFrame:
    """(start, wait, rate): what is paid ``wait`` days after a sale per pound of hammer, as known at ``start``.

    A payment counts from the first start after it was due and recorded and
    its statement dated. Each day's hammer total counts for the waits that
    were over by then, so recent sales teach the short waits.
    """
    bank = payments.groupBy("statement_no", F.to_date("pay_date").alias("pay_day"), F.to_date("entered_at").alias("entered_day")) \
        .agg(bucket_sums(F.col("method"), F.col("amount"))[2].cast("double").alias("paid"))
    dated = statements.select("statement_no", "sale_id", parse_uk_date(F.col("statement_date")).alias("statement_day"))
    sale_of = sales.select("sale_id", F.to_date("sale_date").alias("sale_day"))
    wait = F.datediff("pay_day", "sale_day")
    known = F.greatest("pay_day", "entered_day", "statement_day", "sale_day")
    paid = bank.join(dated, "statement_no").join(sale_of, "sale_id").withColumn("wait", wait) \
        .where(F.col("wait").between(0, longest - 1)).withColumn("first_start", first_start_after(known, starts)) \
        .where(F.col("first_start").isNotNull())
    sold = sale_days.withColumn("wait", F.explode(F.sequence(F.lit(0), F.lit(longest - 1)))) \
        .withColumn("first_start", first_start_after(F.date_add("sale_day", F.col("wait")), starts)) \
        .where(F.col("first_start").isNotNull())
    return _known_so_far(sold, ["wait"], starts, "hammer").where("hammer > 0") \
        .join(_known_so_far(paid, ["wait"], starts, "paid"), ["start", "wait"]) \
        .select("start", "wait", (F.col("paid") / F.col("hammer")).alias("rate"))


def expected_hammer(sale_days: DataFrame, starts: Sequence[dt.date], horizon: int,
                    longest: int = LONGEST_WAIT_DAYS) -> DataFrame:
    """(start, sale_day, expected): hammer totals of sales whose vendors may be paid in the period.

    Sales before the start have their own total. For later ones only the date
    is known, so each counts as the mean of all sales held before.
    """
    near = F.filter(_dates(starts), lambda s: (s > F.date_sub("sale_day", horizon)) & (s < F.date_add("sale_day", longest)))
    held = sale_days.withColumn("first_start", first_start_after(F.col("sale_day"), starts)).where(F.col("first_start").isNotNull())
    usual = _known_so_far(held, [], starts, "hammer").join(_known_so_far(held, [], starts, "sales"), "start") \
        .select("start", (F.col("hammer") / F.col("sales")).alias("usual"))
    total = F.when(F.col("sale_day") < F.col("start"), F.col("hammer")).otherwise(F.col("sales") * F.col("usual"))
    return sale_days.withColumn("start", F.explode(near)).join(usual, "start").select("start", "sale_day", total.alias("expected"))


def payout_forecast(statements: DataFrame, sales: DataFrame, lots: DataFrame, payments: DataFrame,
                    starts: Sequence[dt.date], known_until: dt.date, horizon: int = 28) -> DataFrame:
    """Forecast the bank transfers with a payment date in the ``horizon`` days from each start.

    Returns start, forecast, actual (NULL where the period ends after
    ``known_until``) and previous, what was paid in as many days before the
    start. Forecast and previous use only what was recorded before the start:
    no later payment, statement or hammer price can change them. Sale dates
    count as known ahead. Without any sale or payment before a start its
    forecast is 0.
    """
    sale_days = sales_by_day(sales, lots)
    first = F.greatest(F.lit(0), F.datediff("start", "sale_day"))
    last = F.least(F.lit(LONGEST_WAIT_DAYS), F.datediff("start", "sale_day") + horizon) - 1
    due = expected_hammer(sale_days, starts, horizon).where(first <= last).withColumn("wait", F.explode(F.sequence(first, last))) \
        .join(payout_rates(payments, statements, sales, sale_days, starts), ["start", "wait"]) \
        .groupBy("start").agg(F.sum(F.col("expected") * F.col("rate")).alias("forecast"))

    days = payments.groupBy(F.to_date("pay_date").alias("pay_day"), F.to_date("entered_at").alias("entered_day")) \
        .agg(bucket_sums(F.col("method"), F.col("amount"))[2].alias("paid"))

    def paid(name: str, inside: Column) -> DataFrame:
        return days.withColumn("start", F.explode(_dates(starts))).where(inside) \
            .groupBy("start").agg(F.sum("paid").alias(name))
    since = F.datediff("pay_day", "start")
    actual = paid("actual", (since >= 0) & (since < horizon))
    previous = paid("previous", (since < 0) & (since >= -horizon) & (F.col("entered_day") < F.col("start")))
    all_starts = statements.sparkSession.createDataFrame([(s,) for s in sorted(starts)], "start date")
    none = F.lit(0).cast(MONEY_SUM)
    return all_starts.join(due, "start", "left").join(actual, "start", "left").join(previous, "start", "left").select(
        "start", F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        F.when(F.date_add("start", horizon) <= F.lit(known_until), F.coalesce("actual", none)).cast(MONEY_SUM).alias("actual"),
        F.coalesce("previous", none).cast(MONEY_SUM).alias("previous"))
