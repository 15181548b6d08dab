"""Finding the report rows that are new since the previous baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.sources.schemas import REPORT_COLUMNS


def new_rows(current: DataFrame, baseline: DataFrame | None,
             cols: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Current rows whose text in ``cols`` matches no baseline row.

    Comparison is on rendered text, NULL equal to the empty string, so a
    change too small to alter the printed value is not a change. A changed
    row counts as new; baseline rows no longer present are ignored; a new
    row repeated in the current result stays repeated (a left anti join,
    unlike EXCEPT or EXCEPT ALL). Output rows are the current ones, NULLs
    kept. Without a baseline every current row is new.
    """
    if baseline is None:
        return current
    def keyed() -> tuple[Column, Column]:
        texts = [F.coalesce(F.col(c), F.lit("")) for c in cols]
        return F.xxhash64(*texts).alias("_mark"), F.struct(*[t.alias(c) for t, c in zip(texts, cols)])

    mark, texts = keyed()
    left = current.select("*", mark, texts.alias("_texts"))
    right = baseline.select(mark.alias("_base_mark"), texts.alias("_base_texts"))
    # Rows meet by a checksum of their texts. The texts themselves are compared by order, as an
    # equality would become part of the key that both sides are sorted by.
    same = (F.col("_mark") == F.col("_base_mark")) \
        & (F.col("_texts") <= F.col("_base_texts")) & (F.col("_texts") >= F.col("_base_texts"))
    return left.join(right, same, "left_anti").drop("_mark", "_texts")


# Reference SQL (DuckDB) template: {current} and {baseline} are subqueries.
NEW_ROWS_SQL = """
SELECT c.* FROM ({current}) c
WHERE NOT EXISTS (
  SELECT 1 FROM ({baseline}) b WHERE {match})
"""


def new_rows_sql(current: str, baseline: str, cols: Sequence[str] = REPORT_COLUMNS) -> str:
    match = " AND ".join(f"coalesce(c.{c}, '') = coalesce(b.{c}, '')" for c in cols)
    return NEW_ROWS_SQL.format(current=current, baseline=baseline, match=match)


def new_row_reasons(new: DataFrame, baseline: DataFrame | None,
                    key_cols: Sequence[str] = ("statement_no", "payment_date")) -> DataFrame:
    """Tag each new row 'changed' or 'first_seen'.

    A new row is 'changed' when the baseline already held a row for the same
    statement and payment date (as rendered) with other text, such as a
    lower balance after another payment; otherwise it is reported for the
    first time. The baseline side is reduced to its distinct keys first.
    """
    if baseline is None:
        return new.withColumn("reason", F.lit("first_seen"))
    seen = baseline.select(*key_cols).distinct().withColumn("_seen", F.lit(True))
    tagged = new.join(seen, list(key_cols), "left")
    reason = F.when(F.col("_seen"), F.lit("changed")).otherwise(F.lit("first_seen"))
    return tagged.withColumn("reason", reason).drop("_seen")
