"""Alerts for statements that have been paid more than their total, kept up to date as payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel.sources.schemas import MONEY_SUM
from gavel.streaming.update_log import UpdateLog

ALERTS = "statement_no long, alerts array<struct<alerted_at: timestamp_ntz, vendor_ref: long, " \
    "excess: decimal(38,4), cleared_at: timestamp_ntz>>"


def overpaid_moments(payments: DataFrame, statements: DataFrame) -> DataFrame:
    """Every moment at which payments of a statement were recorded, with its excess over the total.

    Payments recorded at the same moment count together, and only statements
    with a positive total count. ``raised`` marks the moments that take a
    statement above its total; ``cleared_at`` is when it next isn't.
    """
    totals = statements.where("total > 0").select("statement_no", "vendor_ref", "total")
    moments = payments.where("amount is not null").groupBy("statement_no", "entered_at") \
        .agg(F.sum("amount").alias("amount")).join(totals, "statement_no")
    statement = Window.partitionBy("statement_no")
    in_time, later = statement.orderBy("entered_at"), statement.orderBy(F.desc("entered_at"))
    paid = F.sum("amount").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    cleared = F.min(F.when(F.col("excess") <= 0, F.col("entered_at"))).over(later.rowsBetween(Window.unboundedPreceding, -1))
    return moments.withColumn("excess", (paid - F.col("total")).cast(MONEY_SUM)).select(
        "statement_no", F.col("entered_at").alias("alerted_at"), "vendor_ref", "excess", cleared.alias("cleared_at"),
        ((F.col("excess") > 0) & (F.coalesce(F.lag("excess").over(in_time), F.lit(0)) <= 0)).alias("raised"))


def alert_log(spark: SparkSession, out_root: str, fold_every: int = 20) -> UpdateLog:
    return UpdateLog(spark, out_root, ALERTS, ["statement_no"], fold_every)


def start_overpayment_alerts(payments: DataFrame, statements: DataFrame, out_root: str, checkpoint: str,
                             fold_every: int = 20) -> StreamingQuery:
    """Process the payments that are there, then stop; a later start goes on from the checkpoint.

    The state holds each statement's payments, so its size follows the
    payments and a single statement's have to fit into a task. A batch
    works out the alerts of the statements that it touches anew and replaces
    them: a payment that arrives out of order corrects earlier alerts, and a
    batch that is run again after a stop repeats none.
    """
    log = alert_log(payments.sparkSession, out_root, fold_every)
    histories = payments.where("amount is not null").groupBy("statement_no") \
        .agg(F.collect_list(F.struct("entered_at", "amount")).alias("payments"))

    def write(batch: DataFrame, batch_id: int) -> None:
        moments = overpaid_moments(batch.select("statement_no", F.inline("payments")), statements)
        alert = F.struct("alerted_at", "vendor_ref", "excess", "cleared_at")
        # A statement without an alert is stored too, as it may have had one before.
        log.write(moments.groupBy("statement_no").agg(F.collect_list(F.when(F.col("raised"), alert)).alias("alerts")), batch_id)

    return histories.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_overpayment_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts as they stand after the batches so far."""
    return alert_log(spark, out_root).read().select("statement_no", F.inline("alerts")) \
        .select("statement_no", "alerted_at", "vendor_ref", "excess", "cleared_at")


OVERPAYMENT_ALERTS_SQL = """
WITH moments AS (
  SELECT p.statement_no, s.vendor_ref, s.total, p.entered_at, sum(p.amount) AS amount
  FROM statement_payments p JOIN statements s ON s.statement_no = p.statement_no
  WHERE s.total > 0 AND p.amount IS NOT NULL GROUP BY ALL),
paid AS (
  SELECT *, sum(amount) OVER (PARTITION BY statement_no ORDER BY entered_at) - total AS excess FROM moments),
marked AS (
  SELECT *, coalesce(lag(excess) OVER (PARTITION BY statement_no ORDER BY entered_at), 0) AS before FROM paid)
SELECT statement_no, entered_at AS alerted_at, vendor_ref, CAST(excess AS DECIMAL(38,4)) AS excess,
       (SELECT min(n.entered_at) FROM paid n
        WHERE n.statement_no = m.statement_no AND n.entered_at > m.entered_at AND n.excess <= 0) AS cleared_at
FROM marked m WHERE excess > 0 AND before <= 0
"""
