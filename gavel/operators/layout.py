"""Laying new report rows out as subtotalled attachments.

Each sale type's attachment lists its new rows in report order. Consecutive
rows of one sale number form a run; every run is followed by a subtotal row,
and runs are separated by a spacer row. The master attachment holds every
type's block in the order the types first appear, each followed by a
separator row, so it has ``new rows + 2 x runs`` lines.

Order-dependent steps (runs, offsets, type ranks) are computed on small
tables: the distinct (type, sale date, sale number) keys of the new rows and
the handful of sale types. Detail rows get their positions from a parallel
numbering, so no step gathers all detail rows of a type into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import plain_money, round_money
from gavel.functions.text import sale_type
from gavel.operators.ordering import number_rows
from gavel.session import stored
from gavel.sources.schemas import MONEY_2DP, MONEY_COLUMNS, REPORT_COLUMNS

# Typed columns the layout needs next to the rendered text.
TYPED_FOR_LAYOUT = ["sale_date", "statement_no", "payment_date", *MONEY_COLUMNS]

# Row kinds of an attachment, and the cell texts of subtotal, spacer and
# separator rows.
ROW_DETAIL, ROW_SUBTOTAL, ROW_SPACER, ROW_SEPARATOR = 0, 1, 2, 3
SUBTOTAL_LABEL = "Subtotal:"
SPACER_CELL = "-"
SEPARATOR_CELL = "~~~~~~"

_KEY = ["sale_type", "t_sale_date", "sale_no"]


def _key_join(left: DataFrame, right: DataFrame) -> list:
    # The sale date may be NULL, so keys match null-safely.
    return [left["sale_type"] == right["sale_type"],
            left["t_sale_date"].eqNullSafe(right["t_sale_date"]),
            left["sale_no"] == right["sale_no"]]


def with_sale_type(new: DataFrame) -> DataFrame:
    return new.withColumn("sale_type", sale_type(F.col("sale_no")))


def sale_keys(new: DataFrame) -> DataFrame:
    """Distinct (type, sale date, sale number) keys with run ids and line offsets.

    Within a type, keys follow report order (sale date NULL first, then sale
    number by code point). A run starts whenever the sale number differs
    from the previous key's, so a sale number split by another sale of its
    type gets two runs. ``key_offset`` is the line before the key's first
    detail row in its type's attachment: earlier rows plus a subtotal and a
    spacer for each earlier run.
    """
    firsts = [F.min("_g").alias("_first")] if "_g" in new.columns else []
    keys = new.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("rows"), *firsts)
    order = Window.partitionBy("sale_type").orderBy(
        F.col("t_sale_date").asc_nulls_first(), F.col("sale_no").asc())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lag("sale_no").over(order)
    starts = F.when(prev.isNull() | (prev != F.col("sale_no")), 1).otherwise(0)
    keys = keys.withColumn("_starts", starts)
    keys = keys.withColumn("run_id", F.sum("_starts").over(upto).cast("bigint"))
    rows_before = F.coalesce(F.sum("rows").over(before), F.lit(0))
    return keys.withColumn("key_offset", rows_before + 2 * (F.col("run_id") - 1)).drop("_starts")


def number_details(new: DataFrame) -> DataFrame:
    """New rows numbered ``_g`` 1..n by type, then report order; pinned by the numbering."""
    order = [F.col("sale_type"), F.col("t_sale_date").asc_nulls_first(), F.col("sale_no"),
             F.col("t_statement_no"), F.col("t_payment_date").asc_nulls_first()]
    return number_rows(new, order, name="_g")


def numbered_details(numbered: DataFrame, keys: DataFrame) -> DataFrame:
    """Numbered new rows with run_id and their line number within the type's attachment.

    A key's rows are consecutive in the numbering, so a row's place in its
    key is its number minus the key's first number (kept on the key table).
    """
    k = keys.alias("k")
    joined = numbered.join(k, _key_join(numbered, k))
    return joined.select(
        numbered["*"], k["run_id"],
        (k["key_offset"] + (numbered["_g"] - k["_first"]) + 1).alias("line_no")).drop("_g")


def run_subtotals(details: DataFrame) -> DataFrame:
    """Per (sale_type, run_id): sale number, row count and sums of the rounded money values.

    Each value is rounded to 2 places before summing; NULLs are skipped. A
    statement paid on two new dates counts its amounts twice, as the
    attachment shows it twice. The aggregate combines partially before the
    shuffle, so a large sale does not make a hot task.
    """
    sums = [F.sum(round_money(F.col(f"t_{c}"))).cast(MONEY_2DP).alias(c) for c in MONEY_COLUMNS]
    return details.groupBy("sale_type", "run_id").agg(
        F.min("sale_no").alias("sale_no"), F.count(F.lit(1)).alias("new_rows"), *sums)


def run_lines(keys: DataFrame) -> DataFrame:
    """Per run: the line of its subtotal and whether it is the type's last run."""
    runs = keys.groupBy("sale_type", "run_id").agg(
        F.max(F.col("key_offset") + F.col("rows")).alias("_last_detail"))
    last = Window.partitionBy("sale_type")
    return runs.select(
        "sale_type", "run_id", (F.col("_last_detail") + 1).alias("subtotal_line"),
        (F.col("run_id") == F.max("run_id").over(last)).alias("last_run"))


def type_order(keys: DataFrame) -> DataFrame:
    """Sale types ranked by where their first new row falls in report order.

    One row per type with its rank, attachment line count (rows + 2 x runs
    - 1) and the master line before its block. The window here runs over
    one row per sale type only.
    """
    types = keys.groupBy("sale_type").agg(
        F.min(F.struct(F.col("t_sale_date"), F.col("sale_no"))).alias("_first"),
        F.sum("rows").alias("rows"), F.max("run_id").alias("runs"))
    ranked = Window.orderBy("_first")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    block = F.col("rows") + 2 * F.col("runs")
    return types.select(
        "sale_type",
        F.row_number().over(ranked).cast("bigint").alias("type_rank"),
        (block - 1).alias("type_lines"),
        F.coalesce(F.sum(block).over(before), F.lit(0)).alias("master_offset"))


def _cells(values: dict[str, object]) -> list:
    out = []
    for name in REPORT_COLUMNS:
        value = values.get(name, "")
        out.append((value if not isinstance(value, str) else F.lit(value)).alias(name))
    return out


def type_layout(details: DataFrame, subtotals: DataFrame, runs: DataFrame) -> DataFrame:
    """Every line of every type's attachment: sale_type, line_no, row_kind and 13 cells."""
    detail_rows = details.select(
        "sale_type", "line_no", F.lit(ROW_DETAIL).alias("row_kind"),
        *_cells({**{c: F.col(c) for c in REPORT_COLUMNS},
                 **{c: plain_money(F.col(f"t_{c}")) for c in MONEY_COLUMNS}}))
    with_lines = subtotals.join(runs, ["sale_type", "run_id"])
    subtotal_rows = with_lines.select(
        "sale_type", F.col("subtotal_line").alias("line_no"), F.lit(ROW_SUBTOTAL).alias("row_kind"),
        *_cells({"sale_no": SUBTOTAL_LABEL,
                 **{c: F.coalesce(plain_money(F.col(c)), F.lit("")) for c in MONEY_COLUMNS}}))
    spacer_rows = runs.where(~F.col("last_run")).select(
        "sale_type", (F.col("subtotal_line") + 1).alias("line_no"),
        F.lit(ROW_SPACER).alias("row_kind"),
        *_cells({c: SPACER_CELL for c in REPORT_COLUMNS}))
    return detail_rows.unionByName(subtotal_rows).unionByName(spacer_rows)


def master_layout(types_layout: DataFrame, types: DataFrame) -> DataFrame:
    """The master attachment: type blocks in first-seen order, each closed by a separator."""
    placed = types_layout.join(F.broadcast(types.select("sale_type", "master_offset")),
                               "sale_type")
    body = placed.select(
        (F.col("master_offset") + F.col("line_no")).alias("line_no"), "sale_type", "row_kind",
        *REPORT_COLUMNS)
    separators = types.select(
        (F.col("master_offset") + F.col("type_lines") + 1).alias("line_no"), "sale_type",
        F.lit(ROW_SEPARATOR).alias("row_kind"),
        *_cells({c: SEPARATOR_CELL for c in REPORT_COLUMNS}))
    return body.unionByName(separators)


@dataclass
class Layout:
    """Every layout product of one run's new rows."""

    new: DataFrame
    keys: DataFrame
    details: DataFrame
    subtotals: DataFrame
    runs: DataFrame
    types: DataFrame
    type_layout: DataFrame
    master_layout: DataFrame


def build_layout(new: DataFrame) -> Layout:
    """Lay out rendered new rows that carry the typed columns of TYPED_FOR_LAYOUT as ``t_*``.

    The rows are numbered (and so pinned) once; every other product is
    derived from that pinned set and small per-key or per-type tables.
    """
    numbered = number_details(with_sale_type(new))
    keys = sale_keys(numbered)
    details = numbered_details(numbered, keys)
    subtotals = run_subtotals(details)
    runs = run_lines(keys)
    types = type_order(keys)
    by_type = type_layout(details, subtotals, runs)
    return Layout(new=numbered.drop("_g"), keys=keys, details=details, subtotals=subtotals,
                  runs=runs, types=types, type_layout=by_type,
                  master_layout=master_layout(by_type, types))


def pinned(layout: Layout) -> Layout:
    """The layout with its attachment lines materialised once, for several writes."""
    by_type = stored(layout.type_layout, "type-layout")
    types = stored(layout.types, "sale-types")
    return Layout(new=layout.new, keys=layout.keys, details=layout.details,
                  subtotals=layout.subtotals, runs=layout.runs, types=types,
                  type_layout=by_type, master_layout=master_layout(by_type, types))
