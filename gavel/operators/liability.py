"""What is owed to vendors at each month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import parse_uk_date
from gavel.functions.reference_sql import uk_date
from gavel.sources.schemas import MONEY_SUM


def month_end_balances(statements: DataFrame, sales: DataFrame, payments: DataFrame, first: dt.date,
                       last: dt.date) -> DataFrame:
    """Open and overpaid vendor balances at every month end from ``first`` to ``last``.

    A statement counts from its date on, or from its sale's day if the date
    can't be read. ``owed`` and ``overpaid`` use every payment dated by then;
    ``owed_then`` and ``overpaid_then`` only those also recorded by then. An
    overpaid statement never lowers what is owed to others.

    A balance changes only in months with a payment. So each statement adds
    its change to these months alone, and the few monthly sums are added up
    at the end; no statement is repeated for every month.
    """
    dated = F.coalesce(parse_uk_date(F.col("statement_date")), F.to_date("sale_date"))
    counted = statements.where("total > 0").join(sales.select("sale_id", "sale_date"), "sale_id", "left") \
        .select("statement_no", "total", F.greatest(F.last_day(dated), F.lit(first)).alias("start"), dated.alias("dated")) \
        .where(F.col("dated").isNotNull() & (F.col("start") <= F.lit(last)))
    paid = payments.where("amount is not null").select("statement_no", "pay_date", "entered_at", "amount")

    def event(then: bool, month: Column, amount: Column) -> Column:
        return F.struct(F.lit(then).alias("then"), month.alias("month"), amount.alias("amount"))

    start, nothing = F.col("start"), F.lit(0).cast("decimal(19,4)")
    amount = F.coalesce("amount", nothing)
    # greatest() skips NULLs: a statement without payments only has its start.
    dated_in = F.greatest(start, F.last_day("pay_date"))
    known_in = F.greatest(dated_in, F.last_day("entered_at"))
    events = counted.join(paid, "statement_no", "left").select("statement_no", "total", F.explode(F.array(
        event(False, start, nothing), event(True, start, nothing),
        event(False, dated_in, amount), event(True, known_in, amount))).alias("event")) \
        .select("statement_no", "total", "event.*").where(F.col("month") <= F.lit(last)) \
        .groupBy("statement_no", "total", "then", "month").agg(F.sum("amount").alias("amount"))

    months = Window.partitionBy("statement_no", "then").orderBy("month")
    balance = F.col("total") - F.sum("amount").over(months.rowsBetween(Window.unboundedPreceding, 0))
    changes = events.withColumn("balance", balance.cast(MONEY_SUM)) \
        .withColumn("before", F.coalesce(F.lag("balance").over(months), F.lit(0)))

    def change(side: int) -> Column:
        return F.greatest(side * F.col("balance"), F.lit(0)) - F.greatest(side * F.col("before"), F.lit(0))

    opened = (F.col("balance") > 0).cast("long") - (F.col("before") > 0).cast("long")
    then = F.col("then")
    sums = {"open_statements": F.when(~then, opened), "owed": F.when(~then, change(1)),
            "overpaid": F.when(~then, change(-1)), "owed_then": F.when(then, change(1)),
            "overpaid_then": F.when(then, change(-1))}
    monthly = changes.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    ends = payments.sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month"))).alias("month")) \
        .select(F.last_day("month").alias("month"))
    # One row per month from here on.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return ends.join(monthly, "month", "left").select(F.col("month").alias("month_end"), *[
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long" if name == "open_statements" else MONEY_SUM).alias(name)
        for name in sums])


def month_end_balances_sql(first: dt.date, last: dt.date) -> str:
    """Reference SQL (DuckDB): every statement against every month end."""
    def paid(known: str) -> str:
        return f"coalesce(sum(p.amount) FILTER (p.pay_date < m.month_end + INTERVAL 1 DAY {known}), 0)"

    def total(sign: str, column: str) -> str:
        return f"CAST(coalesce(sum({sign}{column}) FILTER ({sign}{column} > 0), 0) AS DECIMAL(38,4))"

    return f"""
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', DATE '{first}'), DATE '{last}', INTERVAL 1 MONTH)) AS DATE)) AS month_end),
dated AS (
  SELECT s.statement_no, s.total, coalesce({uk_date('s.statement_date')}, CAST(d.sale_date AS DATE)) AS day
  FROM statements s LEFT JOIN sale_details d ON d.sale_id = s.sale_id WHERE s.total > 0),
balances AS (
  SELECT m.month_end, s.statement_no, s.total - {paid('')} AS now,
         s.total - {paid('AND p.entered_at < m.month_end + INTERVAL 1 DAY')} AS seen
  FROM months m JOIN dated s ON s.day <= m.month_end LEFT JOIN statement_payments p ON p.statement_no = s.statement_no
  GROUP BY m.month_end, s.statement_no, s.total)
SELECT m.month_end, count(CASE WHEN now > 0 THEN 1 END) AS open_statements, {total('', 'now')} AS owed,
       {total('-', 'now')} AS overpaid, {total('', 'seen')} AS owed_then, {total('-', 'seen')} AS overpaid_then
FROM months m LEFT JOIN balances b ON b.month_end = m.month_end GROUP BY m.month_end
"""
