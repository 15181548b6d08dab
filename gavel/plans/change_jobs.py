"""Change-feed jobs: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import changes as C
from gavel.session import scratch_dir
from gavel.sources.tables import read_table, stream_path
from gavel.streaming.changes import (
    change_stream, current_statements, merge_changes, seed_statements, start_change_upserts, statements_table,
)

STATE_MOMENT = dt.datetime(2026, 6, 15)


def statements_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statements table after merging the whole change feed into it."""
    table = statements_table(spark, scratch_dir(spark, "statements"))
    seed_statements(table, read_table(spark, source_dir, "statements"))
    merge_changes(table, read_table(spark, source_dir, "statement_changes"))
    return current_statements(table)


def statement_state_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.statements_as_of(read_table(spark, source_dir, "statements"),
                              read_table(spark, source_dir, "statement_changes"), STATE_MOMENT)


def balance_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.balance_replay(read_table(spark, source_dir, "statements"),
                            read_table(spark, source_dir, "statement_changes"))


def change_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed applied as a stream to the statements table, batch by batch."""
    work = scratch_dir(spark, "change-stream")
    table = statements_table(spark, os.path.join(work, "statements"))
    seed_statements(table, read_table(spark, source_dir, "statements"))
    stream = change_stream(spark, stream_path(source_dir, "statement_changes"))
    start_change_upserts(stream, table, os.path.join(work, "checkpoint")).awaitTermination()
    return current_statements(table)


def _reference_sql() -> dict[str, str]:
    cols = ("statement_no, sale_id, vendor_ref, statement_date, total, left_to_pay, notes, "
            "vendor_charges, vendor_charges_vat")

    def upsert(where: str = "") -> str:
        return f"""
WITH ch AS (SELECT DISTINCT * FROM statement_changes {where}),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY statement_no
                                                    ORDER BY changed_at DESC, change_id DESC) AS r
                      FROM ch) WHERE r = 1)
SELECT {cols} FROM statements s WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.statement_no = s.statement_no)
UNION ALL
SELECT {cols} FROM win WHERE op <> 'D'
"""

    replay = """
WITH ch AS (SELECT DISTINCT * FROM statement_changes)
SELECT c.change_id, c.statement_no, c.changed_at, c.op,
       CASE WHEN lag(c.change_id) OVER w IS NULL THEN s.left_to_pay
            ELSE lag(CASE WHEN c.op = 'D' THEN NULL ELSE c.left_to_pay END) OVER w END AS left_to_pay_before,
       CASE WHEN c.op = 'D' THEN NULL ELSE c.left_to_pay END AS left_to_pay_after
FROM ch c LEFT JOIN statements s ON s.statement_no = c.statement_no
WINDOW w AS (PARTITION BY c.statement_no ORDER BY c.changed_at, c.change_id)
"""
    return {
        "statements_upsert": upsert(),
        "change_stream_upsert": upsert(),
        "statement_state_as_of": upsert("WHERE changed_at <= TIMESTAMP '2026-06-15 00:00:00'"),
        "balance_replay": replay,
    }


REFERENCE_SQL = _reference_sql()
