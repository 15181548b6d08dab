"""The payment report maintained as payments arrive, instead of recomputed daily.

The statement side of the report (window, sale, lot sums, names) is fixed for
a report date, so it is computed once and stored. Payments stream through a
semi-join to the stored statements into a stateful aggregation, and the report
is the latest sum of each group joined to the stored details. A group whose
sum returns to zero leaves the report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel.functions.dates import as_datetime
from gavel.plans.report import (
    LOOKBACK_DAYS, qualifying_statements, report_rows, statement_details,
)
from gavel.sources.tables import Sources
from gavel.sources.versioned import VersionedTable
from gavel.streaming.payments import bank_total_log, bank_total_updates


def stored_details(spark: SparkSession, out_root: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(out_root, "details"))


def start_streaming_report(src: Sources, payments: DataFrame, as_of, out_root: str,
                           checkpoint: str, days: int = LOOKBACK_DAYS,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the report of ``as_of`` under ``out_root`` up to date with ``payments``.

    The statement details are stored by the first start for this report date
    and window; a restart goes on with them. Another date needs a folder and
    checkpoint of its own, as its stream has to see all payments.
    """
    spark = payments.sparkSession
    details, tag = stored_details(spark, out_root), f"{as_datetime(as_of).isoformat()} {days} days"
    found = details.latest()
    if found and found[1] != tag:
        raise ValueError(f"{out_root} holds the report of {found[1]}, not of {tag}")
    if not found:
        details.write(statement_details(src, qualifying_statements(src, as_of, days)), tag)
    relevant = payments.join(details.read().select("statement_no"), "statement_no", "left_semi")
    writer = bank_total_updates(relevant).writeStream.outputMode("update") \
        .foreachBatch(bank_total_log(spark, out_root).write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_streaming_report(spark: SparkSession, out_root: str) -> DataFrame:
    """The report as of the payments read so far, from stored details and sums alone."""
    bank = bank_total_log(spark, out_root).read().where(F.col("bank_transfer") != F.lit(0))
    return report_rows(stored_details(spark, out_root).read(), bank)
