"""Statement lines matched to the lots they sold, and the per-statement lot sums."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.sources.schemas import MONEY_SUM

# A line's hammer price must exceed this to count as a sale of its lot.
MIN_SOLD_HAMMER = Decimal("0.005")


def lines_with_sale(lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Each statement line with the sale_id of its statement (NULL if none)."""
    return lines.join(statements.select("statement_no", "sale_id"), "statement_no", "left")


def with_sold_lots(lines_sale: DataFrame, lots: DataFrame,
                   min_hammer: Decimal = MIN_SOLD_HAMMER) -> DataFrame:
    """Attach the lot of each line's sale and lot number, where the line's hammer exceeds min_hammer.

    The threshold belongs to the join condition: other lines stay, with NULL
    lot columns. The join key is (sale_id, lot_no), so one large sale spreads
    over many tasks.
    """
    line = lines_sale.alias("line")
    lot = lots.select("sale_id", "lot_no", "hammer_ex_vat", "hammer_vat", "vat_id",
                      "commission_ex_vat", "commission_vat").alias("lot")
    cond = ((F.col("line.sale_id") == F.col("lot.sale_id"))
            & (F.col("line.lot_no") == F.col("lot.lot_no"))
            & (F.col("line.hammer") > F.lit(min_hammer)))
    return line.join(lot, cond, "left").select(
        "line.*", "lot.hammer_ex_vat", "lot.hammer_vat", "lot.vat_id",
        "lot.commission_ex_vat", "lot.commission_vat")


def with_vat_rate(df: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Attach the rate's shown_separately flag; NULL for a NULL or unknown vat_id.

    VAT rates are a fixed handful of rows that does not grow with the data,
    so the table is broadcast.
    """
    flags = vat_rates.select("vat_id", "shown_separately")
    return df.join(F.broadcast(flags), "vat_id", "left")


def lot_total_aggregates() -> list:
    """The eight lot sums over sold-lot rows carrying shown_separately."""
    hammer, hammer_vat = F.col("hammer_ex_vat"), F.col("hammer_vat")
    flag = F.col("shown_separately")
    zero = F.lit(0)

    def total(expr, name):
        return F.sum(expr).cast(MONEY_SUM).alias(name)

    return [
        # goods and the hammer split are NULL when no lot matched
        total(hammer, "goods"),
        total(hammer_vat, "goods_vat"),
        total(F.when(hammer_vat != zero, hammer), "hammer_liable"),
        total(F.when(hammer_vat == zero, hammer), "hammer_not_liable"),
        # commission buckets add 0 for rows outside them (a NULL flag included)
        total(F.when(flag != zero, F.col("commission_ex_vat")).otherwise(zero), "commission_sep"),
        total(F.when(flag != zero, F.col("commission_vat")).otherwise(zero), "commission_vat_sep"),
        total(F.when(flag == zero, F.col("commission_ex_vat")).otherwise(zero), "commission_incl"),
        total(F.when(flag == zero, F.col("commission_vat")).otherwise(zero), "commission_vat_incl"),
    ]


def lot_sums(lines_sale: DataFrame, lots: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Per statement_no: the eight lot sums over lines that already carry their sale_id."""
    sold = with_vat_rate(with_sold_lots(lines_sale, lots), vat_rates)
    return sold.groupBy("statement_no").agg(*lot_total_aggregates())


def lot_totals(lines: DataFrame, statements: DataFrame, lots: DataFrame,
               vat_rates: DataFrame) -> DataFrame:
    """Per statement_no of ``lines``: goods, VAT split and commission split sums.

    ``statements`` supplies each line's sale (NULL for lines of unknown
    statements, which then match no lot). Repeated lines count each time.
    """
    return lot_sums(lines_with_sale(lines, statements), lots, vat_rates)


def net_total() -> Column:
    """(goods + goods VAT) - (separated commission + its VAT + vendor charges + their VAT).

    Commission not shown separately is not deducted. Any NULL term gives
    NULL. Decimal arithmetic keeps four places exactly.
    """
    net = (F.col("goods") + F.col("goods_vat")) - (
        F.col("commission_sep") + F.col("commission_vat_sep")
        + F.col("vendor_charges") + F.col("vendor_charges_vat"))
    return net.cast(MONEY_SUM)


# Reference SQL (DuckDB): every statement line with its sold lot and rate flag.
SOLD_LOTS_SQL = """
SELECT l.statement_no, l.lot_no, l.hammer, s.sale_id,
       t.hammer_ex_vat, t.hammer_vat, t.vat_id, t.commission_ex_vat, t.commission_vat,
       v.shown_separately
FROM statement_lines l
LEFT JOIN statements s ON s.statement_no = l.statement_no
LEFT JOIN lot_details t ON t.sale_id = s.sale_id AND t.lot_no = l.lot_no AND l.hammer > 0.005
LEFT JOIN vat_rates v ON v.vat_id = t.vat_id
"""

LOT_TOTALS_SQL = f"""
SELECT statement_no,
  CAST(sum(hammer_ex_vat) AS DECIMAL(38,4)) AS goods,
  CAST(sum(hammer_vat) AS DECIMAL(38,4)) AS goods_vat,
  CAST(sum(CASE WHEN hammer_vat <> 0 THEN hammer_ex_vat END) AS DECIMAL(38,4)) AS hammer_liable,
  CAST(sum(CASE WHEN hammer_vat = 0 THEN hammer_ex_vat END) AS DECIMAL(38,4)) AS hammer_not_liable,
  CAST(sum(CASE WHEN shown_separately <> 0 THEN commission_ex_vat ELSE 0 END) AS DECIMAL(38,4)) AS commission_sep,
  CAST(sum(CASE WHEN shown_separately <> 0 THEN commission_vat ELSE 0 END) AS DECIMAL(38,4)) AS commission_vat_sep,
  CAST(sum(CASE WHEN shown_separately = 0 THEN commission_ex_vat ELSE 0 END) AS DECIMAL(38,4)) AS commission_incl,
  CAST(sum(CASE WHEN shown_separately = 0 THEN commission_vat ELSE 0 END) AS DECIMAL(38,4)) AS commission_vat_incl
FROM ({SOLD_LOTS_SQL})
GROUP BY statement_no
"""
