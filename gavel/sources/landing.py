"""Landing the accounts sources as typed Parquet, with checks and a quarantine.

Every source is read with its declared schema (a mismatch fails the job) and
written whole. Rows failing a check are copied to ``quarantine/<table>/``
tagged with the check's name, and the number failing each check, zero
included, is written to ``checks/`` and returned.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.dates import parse_uk_date
from gavel.sources.tables import read_table

LANDED_TABLES = ["statements", "sale_details", "client_accounts", "statement_payments",
                 "statement_lines", "lot_details", "vat_rates"]

CHECK_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def extra_copies(df: DataFrame, chunk: int = 4096) -> DataFrame:
    """Every copy beyond the first of each set of identical rows (NULL equal to NULL).

    Identical rows are counted with an aggregate that combines before the
    shuffle, then the extra copies are regenerated in chunks of ``chunk``
    spread over tasks, so even one huge set of copies never sits in one
    task or one array.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")) \
        .where(F.col("_copies") > 1)
    extra = F.col("_copies") - 1
    chunks = counted.select(*cols, extra.alias("_extra"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((extra - 1) / F.lit(chunk)).cast("bigint"))
    ).alias("_chunk"))
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in cols[:1]])
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_extra") - F.col("_chunk") * F.lit(chunk))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_i")) \
        .select(*cols)


def _checks(t: dict[str, DataFrame]) -> dict[str, list[tuple[str, Callable[[], DataFrame]]]]:
    st, pay, lines, lots = (t["statements"], t["statement_payments"], t["statement_lines"],
                            t["lot_details"])
    clients = t["client_accounts"].select(F.col("client_ref").alias("vendor_ref"))
    sales = t["sale_details"].select("sale_id")
    keys = st.select("statement_no")
    text = F.col("statement_date")

    def unknown_lot() -> DataFrame:
        with_sale = lines.join(st.select("statement_no", "sale_id"), "statement_no", "left")
        known = lots.select("sale_id", "lot_no")
        return with_sale.join(known, ["sale_id", "lot_no"], "left_anti").select(*lines.columns)

    return {
        "statements": [
            ("bad_date", lambda: st.where(text.isNotNull() & (F.trim(text) != F.lit(""))
                                          & parse_uk_date(text).isNull())),
            ("unknown_vendor", lambda: st.join(clients, "vendor_ref", "left_anti")),
            ("unknown_sale", lambda: st.join(sales, "sale_id", "left_anti")),
        ],
        "statement_payments": [
            ("unknown_statement", lambda: pay.join(keys, "statement_no", "left_anti")),
            ("null_amount", lambda: pay.where(F.col("amount").isNull())),
            ("null_method", lambda: pay.where(F.col("method").isNull())),
            ("repeated", lambda: extra_copies(pay)),
        ],
        "statement_lines": [
            ("repeated", lambda: extra_copies(lines)),
            ("unknown_lot", unknown_lot),
        ],
        "lot_details": [
            ("unknown_vat", lambda: lots.where(F.col("vat_id").isNotNull()).join(
                F.broadcast(t["vat_rates"].select("vat_id")), "vat_id", "left_anti")
             .select(*lots.columns)),
        ],
    }


def land_sources(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Land, check and quarantine the seven sources; returns (table_name, check_name, rows)."""
    tables = {name: read_table(spark, source_dir, name, whole=True) for name in LANDED_TABLES}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out_root, "landed", name))
    landed = {name: spark.read.parquet(os.path.join(out_root, "landed", name))
              for name in LANDED_TABLES}
    expected, counts = [], []
    for table, checks in _checks(landed).items():
        failing = None
        for check, rows in checks:
            expected.append((table, check, 0))
            tagged = rows().select(*landed[table].columns, F.lit(check).alias("check_name"))
            failing = tagged if failing is None else failing.unionByName(tagged)
        path = os.path.join(out_root, "quarantine", table)
        failing.write.mode("overwrite").partitionBy("check_name").parquet(path)
        # Without a failing row the folder is empty, so its schema can't be inferred.
        counts.append(spark.read.schema(failing.schema).parquet(path).groupBy("check_name").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"),
                                                    "check_name", "rows"))
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    zero = spark.createDataFrame(expected, CHECK_COUNTS).select("table_name", "check_name")
    result = zero.join(found, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    result.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_root, "checks"))
    return spark.read.parquet(os.path.join(out_root, "checks"))
