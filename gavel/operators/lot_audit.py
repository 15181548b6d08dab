"""Sold lots that no statement line credits to their vendor, or that several do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.lots import MIN_SOLD_HAMMER

LOT = ["sale_id", "lot_no"]


def uncredited_lots(lots: DataFrame, lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Every sold lot that is not credited exactly once, with the mistyped line that probably meant it.

    A line points at the lot with its number in its statement's sale, and
    credits it if the line's hammer price counts as a sale. A stray line
    points at no lot at all. It is offered for a sold lot without lines if
    both have the same price and no other stray line or such lot of the sale has it.
    """
    credit = F.count_if(F.col("hammer") > F.lit(MIN_SOLD_HAMMER))
    per_line = lines.groupBy("statement_no", "lot_no", "hammer").agg(
        F.count(F.lit(1)).alias("lines"), credit.alias("credits")) \
        .join(statements.select("statement_no", "sale_id"), "statement_no")
    per_lot = per_line.groupBy(*LOT).agg(F.sum("lines").alias("lines"), F.sum("credits").alias("credits"))
    sold = lots.where("hammer_ex_vat is not null").select(*LOT, "hammer_ex_vat")
    wrong = sold.join(per_lot, LOT, "left").select(
        *LOT, "hammer_ex_vat", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("credits", F.lit(0)).alias("credits")).where("credits <> 1")

    stray = per_line.join(lots.select(*LOT), LOT, "left_anti").select(
        "sale_id", F.col("hammer").alias("price"), F.struct("statement_no", "lot_no").alias("line"),
        F.lit(None).cast("long").alias("missing"))
    missing = wrong.where("lines = 0").select(
        "sale_id", F.col("hammer_ex_vat").alias("price"), F.lit(None).cast(stray.schema["line"].dataType).alias("line"),
        F.col("lot_no").alias("missing"))
    # Counted per sale and price, so that a large sale spreads over tasks.
    meant = stray.unionByName(missing).groupBy("sale_id", "price").agg(
        F.count("line").alias("strays"), F.count("missing").alias("lots"),
        F.max("line").alias("line"), F.max("missing").alias("lot_no")).where("strays = 1 and lots = 1")
    return wrong.join(meant.select(*LOT, "line"), LOT, "left").select(
        *LOT, "hammer_ex_vat", "lines", "credits", F.col("line.statement_no").alias("stray_statement_no"),
        F.col("line.lot_no").alias("stray_lot_no"))


UNCREDITED_LOTS_SQL = f"""
WITH pointing AS (SELECT l.*, s.sale_id FROM statement_lines l JOIN statements s ON s.statement_no = l.statement_no),
sold AS (
  SELECT d.sale_id, d.lot_no, d.hammer_ex_vat, count(p.statement_no) AS lines,
         count(CASE WHEN p.hammer > {MIN_SOLD_HAMMER} THEN 1 END) AS credits
  FROM lot_details d LEFT JOIN pointing p ON p.sale_id = d.sale_id AND p.lot_no = d.lot_no
  WHERE d.hammer_ex_vat IS NOT NULL GROUP BY ALL),
stray AS (
  SELECT DISTINCT * FROM pointing p
  WHERE NOT EXISTS (SELECT 1 FROM lot_details d WHERE d.sale_id = p.sale_id AND d.lot_no = p.lot_no)),
single_stray AS (
  SELECT sale_id, hammer, min(statement_no) AS statement_no, min(lot_no) AS lot_no
  FROM stray GROUP BY ALL HAVING count(*) = 1),
single_missing AS (
  SELECT sale_id, hammer_ex_vat, min(lot_no) AS lot_no FROM sold WHERE lines = 0 GROUP BY ALL HAVING count(*) = 1)
SELECT a.sale_id, a.lot_no, a.hammer_ex_vat, a.lines, a.credits,
       t.statement_no AS stray_statement_no, t.lot_no AS stray_lot_no
FROM sold a
LEFT JOIN single_missing m ON m.sale_id = a.sale_id AND m.lot_no = a.lot_no
LEFT JOIN single_stray t ON t.sale_id = m.sale_id AND t.hammer = m.hammer_ex_vat
WHERE a.credits <> 1
"""
