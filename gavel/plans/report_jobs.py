"""Report jobs: each takes (spark, source_dir) and returns a DataFrame.

They cover the report's building blocks (column rules, filters, joins and
sums) applied over whole tables, the report itself, its rendered text, its
order, and the report as parameterised SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.dates import (
    cutoff_date, format_day, format_payment_date, lookback_cutoff, parse_uk_date,
)
from gavel.functions.money import format_money, parse_money
from gavel.functions.text import display_name, sale_type, single_line
from gavel.operators.lots import (
    lines_with_sale, lot_totals, net_total, with_sold_lots, with_vat_rate,
)
from gavel.operators.ordering import number_rows, report_order_columns
from gavel.operators.payments import bank_paid_only, payment_totals
from gavel.plans import report as R
from gavel.sources.tables import Sources, load_sources, read_table

# The report date the jobs run at by default: a run on 2026-07-01 sees all data.
REPORT_AS_OF = dt.datetime(2026, 7, 1)


# --- column rules over whole tables -------------------------------------------------

def account_display_name(spark: SparkSession, source_dir: str) -> DataFrame:
    c = read_table(spark, source_dir, "client_accounts")
    return c.select("client_ref", display_name(c.company_name, c.title, c.first_name,
                                               c.surname).alias("display_name"))


def clean_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements")
    return s.select("statement_no", single_line(s.notes).alias("notes"))


def parse_uk_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements")
    return s.select("statement_no", parse_uk_date(s.statement_date).alias("statement_date"))


def format_statement_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements")
    return s.select("statement_no", format_day(parse_uk_date(s.statement_date)).alias("text"))


def format_payment_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_table(spark, source_dir, "statement_payments")
    groups = p.select("statement_no", "pay_date").distinct()
    return groups.select("statement_no", "pay_date",
                         format_payment_date(F.col("pay_date")).alias("text"))


def lookback_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_table(spark, source_dir, "statement_payments")
    days = p.select(F.to_date("entered_at").alias("run_date")).distinct()
    return days.select("run_date", lookback_cutoff(F.col("run_date"), R.LOOKBACK_DAYS)
                       .alias("cutoff"))


def net_statement_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    totals = lot_totals(src.lines, src.statements, src.lots, src.vat_rates)
    return (src.statements.join(totals, "statement_no", "left")
            .select("statement_no", net_total().alias("net_total")))


def format_money_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements")
    return s.select("statement_no", format_money(s.total).alias("total_text"),
                    format_money(s.left_to_pay).alias("left_to_pay_text"))


def parse_money_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    texts = format_money_texts(spark, source_dir)
    return texts.select("statement_no", parse_money(F.col("total_text")).alias("total"),
                        parse_money(F.col("left_to_pay_text")).alias("left_to_pay"))


def sale_type_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "sale_details")
    return s.select("sale_id", sale_type(s.sale_no).alias("sale_type"))


# --- filters -----------------------------------------------------------------------

def positive_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.positive_statements(read_table(spark, source_dir, "statements"))


def held_or_exempt_sales(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return R.held_or_exempt(read_table(spark, source_dir, "sale_details"), as_of)


def trailing_window(spark: SparkSession, source_dir: str,
                    as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    s = read_table(spark, source_dir, "statements")
    return R.trailing_window(s, as_of).select("statement_no", "statement_date")


# --- joins ---------------------------------------------------------------------------

def join_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements").select("statement_no", "sale_id")
    sales = read_table(spark, source_dir, "sale_details")
    return s.join(sales, "sale_id", "left").select("statement_no", "sale_id", "sale_no",
                                                    "sale_date")


def join_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements").select("statement_no", "vendor_ref")
    c = read_table(spark, source_dir, "client_accounts")
    joined = s.join(c, s.vendor_ref == c.client_ref, "left")
    return joined.select("statement_no", "vendor_ref", "company_name", "title", "first_name",
                         "surname", "account_name")


def join_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "statements").select("statement_no")
    totals = payment_totals(read_table(spark, source_dir, "statement_payments"))
    return s.join(totals, "statement_no", "left").select(
        "statement_no", "pay_date", "cheque_total", "contra_total", "other_total")


def join_lines_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, "statement_lines")
    st = read_table(spark, source_dir, "statements")
    return lines_with_sale(lines, st).select("statement_no", "lot_no", "hammer", "sale_id")


def join_sold_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return with_sold_lots(lines_with_sale(src.lines, src.statements), src.lots).select(
        "statement_no", "lot_no", "hammer", "sale_id", "hammer_ex_vat", "hammer_vat", "vat_id",
        "commission_ex_vat", "commission_vat")


def join_vat_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    lots = read_table(spark, source_dir, "lot_details").select("sale_id", "lot_no", "vat_id")
    return with_vat_rate(lots, read_table(spark, source_dir, "vat_rates")).select(
        "sale_id", "lot_no", "vat_id", "shown_separately")


def join_lot_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    totals = lot_totals(src.lines, src.statements, src.lots, src.vat_rates)
    return src.statements.select("statement_no").join(totals, "statement_no", "left")


# --- sums ----------------------------------------------------------------------------

def payments_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_totals(read_table(spark, source_dir, "statement_payments"))


def bank_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    return bank_paid_only(payments_by_method(spark, source_dir))


def _lot_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return lot_totals(src.lines, src.statements, src.lots, src.vat_rates)


def lot_goods_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lot_sums(spark, source_dir).select("statement_no", "goods", "goods_vat")


def hammer_vat_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lot_sums(spark, source_dir).select("statement_no", "hammer_liable",
                                                "hammer_not_liable")


def commission_vat_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lot_sums(spark, source_dir).select(
        "statement_no", "commission_sep", "commission_vat_sep", "commission_incl",
        "commission_vat_incl")


# --- the report ----------------------------------------------------------------------

def paid_statements(spark: SparkSession, source_dir: str,
                    as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The payment report at ``as_of`` from the seven source tables."""
    return R.paid_statements(load_sources(spark, source_dir), as_of)


def report_projection(spark: SparkSession, source_dir: str,
                      as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return R.render_report(paid_statements(spark, source_dir, as_of))


def report_order(spark: SparkSession, source_dir: str,
                 as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Report rows numbered 1..n in report order, numbered in parallel."""
    report = paid_statements(spark, source_dir, as_of).select(
        "sale_date", "sale_no", "statement_no", "payment_date")
    return number_rows(report, report_order_columns()).select(
        "statement_no", "payment_date", "line_no")


# The report as Spark SQL text. Tables are bound as DataFrames and the run
# moment and cutoff as parameters, never spliced into the text. The column
# rules (date reading, names, notes) are applied to the bound tables first.
# Payments, lines and lots are cut to the statements due before they are summed.
PAID_STATEMENTS_SPARK_SQL = """
WITH due AS (
  SELECT s.*, sd.sale_no, sd.sale_date
  FROM {statements} s JOIN {sales} sd ON sd.sale_id = s.sale_id
  WHERE s.total > 0 AND s.parsed_date > :cutoff
    AND (sd.sale_date <= CAST(:as_of AS TIMESTAMP_NTZ)
         OR upper(rtrim(sd.sale_no)) IN ('TO010100', 'PM281299'))),
transfers AS (
  SELECT statement_no, pay_date, SUM(IF(lower(rtrim(method)) NOT IN ('cheque', 'contra', 'xko'), amount, 0)) AS paid
  FROM {payments} LEFT SEMI JOIN due USING (statement_no)
  GROUP BY statement_no, pay_date
  HAVING paid <> 0),
credits AS (
  SELECT statement_no, SUM(hammer_ex_vat) + SUM(hammer_vat) AS goods,
         SUM(IF(shown_separately <> 0, commission_ex_vat, 0)) + SUM(IF(shown_separately <> 0, commission_vat, 0)) AS commission
  FROM (SELECT statement_no, lot_no, hammer, sale_id FROM {lines} JOIN due USING (statement_no)) AS credited
  LEFT JOIN (SELECT * FROM {lots} LEFT SEMI JOIN due USING (sale_id)) AS sold
    ON sold.sale_id = credited.sale_id AND sold.lot_no = credited.lot_no AND credited.hammer > 0.005
  LEFT JOIN {vat_rates} USING (vat_id)
  GROUP BY statement_no)
SELECT sale_no, sale_date, vendor_ref, display_name AS account_name, account_name AS payee, statement_no,
       parsed_date AS statement_date, total AS amount, left_to_pay, single_line_notes AS notes,
       CAST(goods - (commission + vendor_charges + vendor_charges_vat) AS DECIMAL(38,4)) AS net_total,
       pay_date AS payment_date, CAST(paid AS DECIMAL(38,4)) AS bank_transfer
FROM due
JOIN transfers USING (statement_no)
LEFT JOIN credits USING (statement_no)
LEFT JOIN {clients} ON client_ref = vendor_ref
"""


def report_from_sql(spark: SparkSession, src: Sources, as_of: dt.datetime | str,
                    cutoff: dt.date) -> DataFrame:
    """The report from SQL text, with ``as_of`` and ``cutoff`` bound as parameters.

    The values travel as bound literals, never spliced into the text: a value
    holding quote characters stays data (and fails its cast to a timestamp).
    """
    as_of_text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else as_of
    statements = src.statements.select(
        "*", parse_uk_date(F.col("statement_date")).alias("parsed_date"),
        single_line(F.col("notes")).alias("single_line_notes"))
    clients = src.clients.select(
        "client_ref", "account_name",
        display_name(F.col("company_name"), F.col("title"), F.col("first_name"),
                     F.col("surname")).alias("display_name"))
    return spark.sql(
        PAID_STATEMENTS_SPARK_SQL,
        args={"as_of": as_of_text, "cutoff": cutoff},
        payments=src.payments, lines=src.lines, statements=statements, lots=src.lots,
        vat_rates=src.vat_rates, sales=src.sales, clients=clients)


def run_report_sql(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                   cutoff: dt.date | None = None) -> DataFrame:
    """The report at ``as_of`` from parameterised SQL text over the source tables."""
    return report_from_sql(spark, load_sources(spark, source_dir), as_of,
                           cutoff or cutoff_date(as_of, R.LOOKBACK_DAYS))


# --- reference SQL (DuckDB) for the jobs above, used by tests ----------------------

def _reference_sql() -> dict[str, str]:
    from gavel.functions import reference_sql as Q
    from gavel.operators.lots import LOT_TOTALS_SQL, SOLD_LOTS_SQL
    from gavel.operators.payments import BANK_PAID_ONLY_SQL, PAYMENTS_BY_METHOD_SQL

    net = ("CAST((l.goods + l.goods_vat) - (l.commission_sep + l.commission_vat_sep "
           "+ s.vendor_charges + s.vendor_charges_vat) AS DECIMAL(38,4))")
    return {
        "account_display_name": f"""
SELECT client_ref, {Q.display_name('company_name', 'title', 'first_name', 'surname')} AS display_name
FROM client_accounts""",
        "clean_notes": f"SELECT statement_no, {Q.single_line('notes')} AS notes FROM statements",
        "parse_uk_date": f"SELECT statement_no, {Q.uk_date('statement_date')} AS statement_date "
                         "FROM statements",
        "format_statement_date": f"SELECT statement_no, {Q.day_text(Q.uk_date('statement_date'))} "
                                 "AS text FROM statements",
        "format_payment_date": f"""
SELECT statement_no, pay_date, {Q.payment_date_text('pay_date')} AS text
FROM (SELECT DISTINCT statement_no, pay_date FROM statement_payments)""",
        "lookback_cutoff": """
SELECT run_date, CAST(run_date - INTERVAL 180 DAY AS DATE) AS cutoff
FROM (SELECT DISTINCT CAST(entered_at AS DATE) AS run_date FROM statement_payments)""",
        "net_statement_total": f"""
SELECT s.statement_no, {net} AS net_total
FROM statements s LEFT JOIN ({LOT_TOTALS_SQL}) l ON l.statement_no = s.statement_no""",
        "format_money": f"""
SELECT statement_no, {Q.money_text('total')} AS total_text,
       {Q.money_text('left_to_pay')} AS left_to_pay_text FROM statements""",
        "parse_money": """
SELECT statement_no, CAST(round(total, 2) AS DECIMAL(38,2)) AS total,
       CAST(round(left_to_pay, 2) AS DECIMAL(38,2)) AS left_to_pay FROM statements""",
        "sale_type_prefix": f"SELECT sale_id, {Q.sale_type('sale_no')} AS sale_type FROM sale_details",
        "positive_statements": "SELECT * FROM statements WHERE total > 0",
        "held_or_exempt_sales": """
SELECT * FROM sale_details
WHERE sale_date <= TIMESTAMP '2026-07-01 00:00:00'
   OR upper(rtrim(sale_no, ' ')) IN ('TO010100', 'PM281299')""",
        "trailing_window": f"""
SELECT statement_no, d AS statement_date
FROM (SELECT statement_no, {Q.uk_date('statement_date')} AS d FROM statements)
WHERE d > DATE '2026-01-02'""",
        "join_sales": """
SELECT s.statement_no, s.sale_id, d.sale_no, d.sale_date
FROM statements s LEFT JOIN sale_details d ON d.sale_id = s.sale_id""",
        "join_clients": """
SELECT s.statement_no, s.vendor_ref, c.company_name, c.title, c.first_name, c.surname,
       c.account_name
FROM statements s LEFT JOIN client_accounts c ON c.client_ref = s.vendor_ref""",
        "join_payments": f"""
SELECT s.statement_no, p.pay_date, p.cheque_total, p.contra_total, p.other_total
FROM statements s LEFT JOIN ({PAYMENTS_BY_METHOD_SQL}) p ON p.statement_no = s.statement_no""",
        "join_lines_statements": """
SELECT l.statement_no, l.lot_no, l.hammer, s.sale_id
FROM statement_lines l LEFT JOIN statements s ON s.statement_no = l.statement_no""",
        "join_sold_lots": f"""
SELECT statement_no, lot_no, hammer, sale_id, hammer_ex_vat, hammer_vat, vat_id,
       commission_ex_vat, commission_vat FROM ({SOLD_LOTS_SQL})""",
        "join_vat_rates": """
SELECT t.sale_id, t.lot_no, t.vat_id, v.shown_separately
FROM lot_details t LEFT JOIN vat_rates v ON v.vat_id = t.vat_id""",
        "join_lot_totals": f"""
SELECT s.statement_no, l.goods, l.goods_vat, l.hammer_liable, l.hammer_not_liable,
       l.commission_sep, l.commission_vat_sep, l.commission_incl, l.commission_vat_incl
FROM statements s LEFT JOIN ({LOT_TOTALS_SQL}) l ON l.statement_no = s.statement_no""",
        "payments_by_method": PAYMENTS_BY_METHOD_SQL,
        "bank_paid_only": BANK_PAID_ONLY_SQL,
        "lot_goods_totals": f"SELECT statement_no, goods, goods_vat FROM ({LOT_TOTALS_SQL})",
        "hammer_vat_liability": f"SELECT statement_no, hammer_liable, hammer_not_liable "
                                f"FROM ({LOT_TOTALS_SQL})",
        "commission_vat_split": f"""
SELECT statement_no, commission_sep, commission_vat_sep, commission_incl, commission_vat_incl
FROM ({LOT_TOTALS_SQL})""",
        "paid_statements": R.PAID_STATEMENTS_SQL,
        "parameterised_query": R.PAID_STATEMENTS_SQL,
        "report_projection": R.REPORT_PROJECTION_SQL,
        "report_order": f"""
SELECT statement_no, payment_date,
       row_number() OVER (ORDER BY sale_date ASC NULLS FIRST, sale_no, statement_no,
                          payment_date) AS line_no
FROM ({R.PAID_STATEMENTS_SQL})""",
    }


REFERENCE_SQL = _reference_sql()
