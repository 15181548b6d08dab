"""Applying the statement change feed: current state, state at a moment, balance history.

Changes are I (insert), U (update) and D (delete) with the statement's
after-image. Delivery can repeat a change and deliver it late, so the winner
for each statement is the change with the latest ``changed_at``, ties broken
by the higher ``change_id``; the winner is picked with a max-of-struct
aggregate that combines partially before the shuffle. A state table keeps
each statement's applied version, so a late, older change never overwrites
a newer one and applying the same changes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordering import previous_in_order
from gavel.sources.schemas import STATEMENTS

STATEMENT_COLUMNS = [f.name for f in STATEMENTS.fields]
VERSION_COLUMNS = ["_changed_at", "_change_id", "_deleted"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once: rows with the same change_id are copies of one delivery."""
    return changes.dropDuplicates(["change_id"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per statement, the latest change (changed_at, then change_id), as a versioned state row."""
    image = [c for c in STATEMENT_COLUMNS if c != "statement_no"]
    # Copies of a change can't alter the maximum, so they needn't be removed first.
    best = changes.groupBy("statement_no").agg(
        F.max(F.struct("changed_at", "change_id", "op", *image)).alias("w"))
    return best.select(
        "statement_no", *[F.col(f"w.{c}").alias(c) for c in image],
        F.col("w.changed_at").alias("_changed_at"), F.col("w.change_id").alias("_change_id"),
        (F.col("w.op") == F.lit("D")).alias("_deleted"))


def as_state(statements: DataFrame) -> DataFrame:
    """A statements table as a state table: every row live, with no applied version."""
    return statements.select(
        *STATEMENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(None).cast("bigint").alias("_change_id"), F.lit(False).alias("_deleted"))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a state table; a change applies only if newer than the row's version."""
    win = winning_changes(changes).alias("w")
    cur = state.alias("s")
    merged = cur.join(win, F.col("s.statement_no") == F.col("w.statement_no"), "full_outer")
    newer = F.col("s.statement_no").isNull() | F.col("s._changed_at").isNull() | (
        F.struct(F.col("w._changed_at"), F.col("w._change_id"))
        > F.struct(F.col("s._changed_at"), F.col("s._change_id")))
    take = F.col("w.statement_no").isNotNull() & newer
    return merged.select(*[F.when(take, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                           for c in STATEMENT_COLUMNS + VERSION_COLUMNS])


def live_statements(state: DataFrame) -> DataFrame:
    """The statements of a state table, deleted ones left out."""
    return state.where(~F.col("_deleted")).select(*STATEMENT_COLUMNS)


def upsert_statements(statements: DataFrame, changes: DataFrame) -> DataFrame:
    """The current state of every statement after the change feed."""
    return live_statements(apply_changes(as_state(statements), changes))


def statements_as_of(statements: DataFrame, changes: DataFrame, moment) -> DataFrame:
    """Every statement as it stood at ``moment``: only changes with changed_at <= moment apply."""
    from gavel.functions.dates import timestamp_literal
    return upsert_statements(statements, changes.where(F.col("changed_at") <= timestamp_literal(moment)))


def balance_replay(statements: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change with the outstanding balance before and after it.

    Changes of a statement are taken in (changed_at, change_id) order. The
    balance before the first change is the statements row's (NULL without
    one); after a delete it is NULL.
    """
    rows = distinct_changes(changes).select(
        "change_id", "statement_no", "changed_at", "op",
        F.when(F.col("op") == F.lit("D"), F.lit(None)).otherwise(F.col("left_to_pay"))
        .cast(STATEMENTS["left_to_pay"].dataType).alias("left_to_pay_after"))
    prev = previous_in_order(rows, "statement_no", ["changed_at", "change_id"],
                             "left_to_pay_after", name="_before")
    base = statements.select("statement_no", F.col("left_to_pay").alias("_base"))
    joined = prev.join(base, "statement_no", "left")
    before = F.when(F.col("_before_exists"), F.col("_before")).otherwise(F.col("_base"))
    return joined.select("change_id", "statement_no", "changed_at", "op",
                         before.alias("left_to_pay_before"), "left_to_pay_after")
