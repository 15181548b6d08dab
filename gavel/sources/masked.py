"""Copies of the accounts tables without personal data, for testing and support."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.masking import masked_name, masked_reference
from gavel.sources.schemas import CLIENT_ACCOUNTS
from gavel.sources.tables import read_table

EXTRACT_TABLES = ["statements", "sale_details", "client_accounts", "statement_payments", "statement_lines",
                  "lot_details", "vat_rates"]
_NAMES = [f.name for f in CLIENT_ACCOUNTS.fields if f.name != "client_ref"]


def masked_table(table: DataFrame, name: str, key: str) -> DataFrame:
    """One table with vendor references and client names replaced and statement notes cleared; all else stays."""
    if name == "client_accounts":
        ref = F.col("client_ref")
        return table.withColumns({"client_ref": masked_reference(ref, key),
                                  **{c: masked_name(F.col(c), ref, c, key) for c in _NAMES}})
    if name == "statements":
        return table.withColumns({"vendor_ref": masked_reference(F.col("vendor_ref"), key),
                                  "notes": F.lit(None).cast("string")})
    return table


def write_masked_copies(spark: SparkSession, source_dir: str, out_dir: str, key: str) -> None:
    """Write masked copies of the tables that the payment report reads to ``out_dir``, which must not hold any yet.

    The same ``key`` gives every vendor the same replacement in later runs;
    without it no replacement can be recomputed. Hashes of the key are part of
    the query plans, so keep the event logs of this job as private as the key.
    """
    for name in EXTRACT_TABLES:
        masked_table(read_table(spark, source_dir, name), name, key).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
