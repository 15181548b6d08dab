"""Who receives which report: one manifest row per attachment to deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The route of the all-types report, and the texts of each delivery: subject
# (per sale type and for the master), message body and attachment file name.
MASTER_ROUTE = "master"
TYPE_SUBJECT = "{route} Payments Raised Yesterday"
MASTER_SUBJECT = "All Payments Raised Yesterday"
MESSAGE_BODY = "Yesterday's paid statements"
ATTACHMENT_NAME = "paidStatements.csv"


def dispatch_manifest(new: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per sale type with new rows, plus a master row that always exists.

    ``new`` carries a sale_type column; ``routes`` is (route, recipients).
    A type without a route is kept with ``routed`` false and NULL
    recipients, and its rows still count in the master. Recipients are
    joined by ', ' in stored order. The route table is a fixed, small set
    of mailing routes, so it is broadcast.
    """
    per_type = new.groupBy(F.col("sale_type").alias("route")).agg(
        F.count(F.lit(1)).alias("new_rows"))
    master = new.agg(F.count(F.lit(1)).alias("new_rows")).select(
        F.lit(MASTER_ROUTE).alias("route"), "new_rows")
    wanted = per_type.unionByName(master)
    known = routes.select("route", F.array_join("recipients", ", ").alias("recipients"),
                          F.lit(True).alias("_known"))
    joined = wanted.join(F.broadcast(known), "route", "left")
    route = F.col("route")
    subject = F.when(route == F.lit(MASTER_ROUTE), F.lit(MASTER_SUBJECT)).otherwise(
        F.concat(route, F.lit(TYPE_SUBJECT.replace("{route}", ""))))
    return joined.select(
        "route", "recipients", F.coalesce(F.col("_known"), F.lit(False)).alias("routed"),
        subject.alias("subject"), F.lit(MESSAGE_BODY).alias("body"),
        F.lit(ATTACHMENT_NAME).alias("attachment"), F.col("new_rows").cast("bigint"))
