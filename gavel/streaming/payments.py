"""Structured Streaming jobs over the payment feed.

Payments arrive in the order they are recorded (``entered_at``), some long
after their payment date. Each job is exactly-once through its checkpoint:
file sinks are transactional, and ``foreachBatch`` writers overwrite the
folder of their batch id, so a replayed batch rewrites the same data.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gavel.operators.payments import bucket_sums
from gavel.sources.schemas import MONEY_SUM, STATEMENT_PAYMENTS
from gavel.sources.versioned import read_if_present
from gavel.streaming.update_log import UpdateLog

LATE_ENTRIES = "statement_no long, pay_date timestamp_ntz, entered_at timestamp_ntz, method string, " \
    "amount decimal(19,4), days_late int"
BANK_TOTALS = "statement_no long, pay_date timestamp_ntz, bank_transfer decimal(38,4)"
PAYMENT_COLUMNS = [f.name for f in STATEMENT_PAYMENTS.fields]


def payment_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment rows as a stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(STATEMENT_PAYMENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_writer(out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_root, f"batch_id={batch_id}"))
    return write


# --- running bank-transfer totals ---------------------------------------------------

def bank_total_updates(payments: DataFrame) -> DataFrame:
    """Running bank-transfer sums per (statement_no, pay_date) as a stateful aggregation.

    No payment is dropped for lateness: state is kept per group (on disk,
    in the sessions that ``build_session`` makes). Each trigger emits the groups it changed.
    """
    other = bucket_sums(F.col("method"), F.col("amount"))[2]
    return payments.groupBy("statement_no", "pay_date").agg(other.alias("bank_transfer"))


def bank_total_log(spark: SparkSession, out_root: str, fold_every: int = 20) -> UpdateLog:
    return UpdateLog(spark, out_root, BANK_TOTALS, ["statement_no", "pay_date"], fold_every)


def start_bank_totals(payments: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
                      fold_every: int = 20) -> StreamingQuery:
    log = bank_total_log(payments.sparkSession, out_root, fold_every)
    writer = bank_total_updates(payments).writeStream.outputMode("update").foreachBatch(log.write)
    return _run(writer, checkpoint, available_now)


def read_bank_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The running bank-transfer sum of every statement and payment date seen."""
    return bank_total_log(spark, out_root).read()


# --- duplicate removal --------------------------------------------------------------

def first_deliveries(batch: DataFrame, passed: DataFrame | None) -> DataFrame:
    """The distinct payments of a batch that are not among those ``passed`` before (NULL equal to NULL).

    Both have the day a payment was recorded on, so only the stored days that
    the batch touches are read.
    """
    rows = batch.select(*PAYMENT_COLUMNS).distinct().withColumn("day", F.to_date("entered_at"))
    if passed is None:
        return rows
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    same_day = F.col("day").isin([d for d in days if d is not None])
    if None in days:
        same_day = same_day | F.col("day").isNull()
    known = passed.where(same_day).select(*[F.col(c).alias(f"_{c}") for c in PAYMENT_COLUMNS])
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAYMENT_COLUMNS]
    return rows.join(known, reduce(Column.__and__, equal), "left_anti")


def start_dedupe(payments: DataFrame, out_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Pass each distinct payment once, however late a copy or a first delivery arrives.

    Every batch is checked against the payments passed before it, so nothing
    is forgotten and no state grows in memory. A replayed batch is checked
    against the batches before it and overwrites its own folder.
    """
    spark = payments.sparkSession
    schema = T.StructType([*STATEMENT_PAYMENTS.fields, T.StructField("batch_id", T.LongType()),
                           T.StructField("day", T.DateType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        passed = read_if_present(spark, out_root, schema)
        if passed is not None:
            passed = passed.where(F.col("batch_id") < batch_id)
        # Few tasks hold each day, else every task would write a small file for every day.
        first_deliveries(batch, passed).hint("rebalance", "day").write.mode("overwrite").partitionBy("day") \
            .parquet(os.path.join(out_root, f"batch_id={batch_id}"))
    return _run(payments.writeStream.foreachBatch(write), checkpoint, available_now)


def read_deduplicated(spark: SparkSession, out_root: str) -> DataFrame:
    """All payments passed so far."""
    return spark.read.schema(STATEMENT_PAYMENTS).parquet(out_root).select(*PAYMENT_COLUMNS)


# --- late entries --------------------------------------------------------------------

LATE_AFTER_DAYS = 30


def late_entries(payments: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Payments recorded more than ``late_after_days`` times 24 hours after their payment date."""
    due = F.col("pay_date") + F.make_dt_interval(days=F.lit(late_after_days))
    lag = F.timestamp_diff("SECOND", F.col("pay_date"), F.col("entered_at"))
    return payments.where(F.col("entered_at") > due).select(
        "statement_no", "pay_date", "entered_at", "method", "amount",
        F.floor(lag / F.lit(86400)).cast("int").alias("days_late"))


def start_late_entries(payments: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = late_entries(payments).writeStream.outputMode("append").format("parquet") \
        .option("path", out_path)
    return _run(writer, checkpoint, available_now)


# --- daily intake --------------------------------------------------------------------

def intake_partials(batch: DataFrame) -> DataFrame:
    """One batch's payments per (day recorded, statement): rows and amount."""
    return batch.groupBy(F.to_date("entered_at").alias("day"), "statement_no").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def start_daily_intake(payments: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Fold each batch into per-(day, statement) partials, written by batch id."""
    write = batch_writer(os.path.join(out_root, "partials"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        write(intake_partials(batch), batch_id)

    return _run(payments.writeStream.foreachBatch(fold), checkpoint, available_now)


def read_daily_intake(spark: SparkSession, out_root: str) -> DataFrame:
    """Per day: payments, amount (NULL if none) and distinct statements touched."""
    partials = spark.read.parquet(os.path.join(out_root, "partials"))
    per_statement = partials.groupBy("day", "statement_no").agg(
        F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    return per_statement.groupBy("day").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("statements"))
