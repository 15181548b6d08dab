"""Checks of what the daily reports said about payments: first reports, reversals and restatements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import parse_uk_date
from gavel.operators.payments import bank_paid_only, bucket_sums, method_key, payment_totals
from gavel.sources.schemas import MONEY_SUM

REPORT_KEY = ["statement_no", "payment_date"]
REPORT_VALUES = ["amount", "left_to_pay", "net_total", "bank_transfer"]


def first_reporting_runs(statements: DataFrame, sales: DataFrame, payments: DataFrame, first_day: dt.date,
                         last_day: dt.date, days: int, exempt: Sequence[str]) -> DataFrame:
    """Per bank-paid (statement_no, pay_date), the first daily run whose report held it, NULL if none did.

    The sum that a run sees only changes on days after payments were entered.
    Each stretch between two such days is compared with the days on which the
    statement qualifies, so no run is replayed.
    """
    first, last = F.lit(first_day), F.lit(last_day)
    by_day = payments.withColumn("seen_from", F.date_add(F.to_date("entered_at"), 1)) \
        .groupBy("statement_no", "pay_date", "seen_from").agg(bucket_sums(F.col("method"), F.col("amount"))[2])
    group = Window.partitionBy("statement_no", "pay_date").orderBy("seen_from")
    stretches = by_day.select(
        "statement_no", "pay_date", "seen_from",
        F.sum("other_total").over(group.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"),
        F.coalesce(F.date_sub(F.lead("seen_from").over(group), 1), last).alias("seen_to")).where("seen <> 0")
    held_from = F.when(F.col("sale_date") == F.to_date("sale_date").cast("timestamp_ntz"), F.to_date("sale_date")) \
        .otherwise(F.date_add(F.to_date("sale_date"), 1))
    is_exempt = F.upper(F.rtrim(F.col("sale_no"))).isin([s.upper().rstrip(" ") for s in exempt])
    eligible = statements.where("total > 0").join(sales, "sale_id").select(
        "statement_no", F.when(is_exempt, first).otherwise(F.greatest(first, held_from)).alias("from_day"),
        F.when(is_exempt | F.col("sale_date").isNotNull(),
               F.least(last, F.date_add(parse_uk_date(F.col("statement_date")), days - 1))).alias("to_day"),
        parse_uk_date(F.col("statement_date")).isNotNull().alias("dated")).where("dated and to_day is not null")
    run = F.greatest("seen_from", "from_day")
    found = stretches.join(eligible, "statement_no").where(run <= F.least("seen_to", "to_day")) \
        .groupBy("statement_no", "pay_date").agg(F.min(run).alias("first_run"))
    return bank_paid_only(payment_totals(payments)).join(found, ["statement_no", "pay_date"], "left")


def reversal_matches(payments: DataFrame) -> DataFrame:
    """Every reversal (negative amount) with the payment it cancels.

    A reversal cancels the latest earlier payment of its statement, method
    and opposite amount that is still uncancelled. That is how brackets
    match: a payment opens a level, a reversal closes the latest open one. The
    level comes from a running count, and the payment is the row just before
    the reversal on its level. Only groups with a reversal are sorted.
    """
    keyed = payments.where("amount <> 0").select(
        "*", method_key(F.col("method")).alias("_method"), F.abs("amount").alias("_size"),
        F.when(F.col("amount") < 0, -1).otherwise(1).alias("_step"))
    key = ["statement_no", "_method", "_size"]
    reversed_ = keyed.where("_step < 0").select(*[F.col(k).alias(f"r{k}") for k in key]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"r{k}")) for k in key]
    rows = keyed.join(reversed_, same[0] & same[1] & same[2], "left_semi")
    order = [F.col("pay_date"), F.col("_step").desc(), F.col("entered_at"), F.col("method")]
    so_far = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("_sum", F.sum("_step").over(so_far)).withColumn("_place", F.count(F.lit(1)).over(so_far))
    by_place = Window.partitionBy(*key).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # Reversals without an open payment lower the floor; levels count from it.
    levels = counted.withColumn("_floor", F.least(F.lit(0), F.min("_sum").over(by_place))) \
        .withColumn("_level", F.col("_sum") - F.col("_floor") + F.when(F.col("_step") < 0, 1).otherwise(0)) \
        .withColumn("_open", (F.col("_step") > 0))
    before = Window.partitionBy(*key, "_level").orderBy("_place")
    last = F.lag(F.struct("_open", "pay_date", "entered_at")).over(before)
    return levels.withColumn("_last", last).where("_step < 0").select(
        "statement_no", "pay_date", "method", "amount", "entered_at",
        F.when(F.col("_last._open"), F.col("_last.pay_date")).alias("cancelled_pay_date"),
        F.when(F.col("_last._open"), F.col("_last.entered_at")).alias("cancelled_entered_at"))


def report_changes(sent: DataFrame, restated: DataFrame) -> DataFrame:
    """Report rows that only one of two reports has, or that differ in one of their four money values."""
    old = sent.select(*REPORT_KEY, *[F.col(c).alias(f"{c}_sent") for c in REPORT_VALUES], F.lit(True).alias("_old"))
    new = restated.select(*REPORT_KEY, *[F.col(c).alias(f"{c}_restated") for c in REPORT_VALUES], F.lit(True).alias("_new"))
    both = old.join(new, REPORT_KEY, "full_outer")
    equal = F.lit(True)
    for c in REPORT_VALUES:
        equal = equal & F.col(f"{c}_sent").eqNullSafe(F.col(f"{c}_restated"))
    status = F.when(F.col("_new").isNull(), "withdrawn").when(F.col("_old").isNull(), "added").when(~equal, "amended")
    pairs = [F.col(f"{c}_{side}").cast(MONEY_SUM if c in ("net_total", "bank_transfer") else "decimal(19,4)").alias(f"{c}_{side}")
             for c in REPORT_VALUES for side in ("sent", "restated")]
    return both.withColumn("status", status).where("status is not null").select(*REPORT_KEY, "status", *pairs)
