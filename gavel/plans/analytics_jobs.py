"""Analytics jobs: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import analytics as A
from gavel.operators.lots import lot_totals, net_total
from gavel.plans import report as R
from gavel.sources.tables import load_sources, read_table

REPORT_AS_OF = dt.datetime(2026, 7, 1)


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def sale_settlement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sale_settlement_summary(_t(spark, source_dir, "sale_details"),
                                     _t(spark, source_dir, "lot_details"),
                                     _t(spark, source_dir, "statements"),
                                     _t(spark, source_dir, "statement_payments"))


def sell_through_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sell_through_by_type(_t(spark, source_dir, "sale_details"),
                                  _t(spark, source_dir, "lot_details"))


def duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.duplicate_payments(_t(spark, source_dir, "statement_payments"))


def unknown_vendor_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unknown_vendor_statements(_t(spark, source_dir, "statements"),
                                       _t(spark, source_dir, "client_accounts"))


def statement_date_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.statement_date_quality(_t(spark, source_dir, "statements"))


def payment_method_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_method_spellings(_t(spark, source_dir, "statement_payments"))


def top_vendors_bank_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    report = R.paid_statements(load_sources(spark, source_dir), REPORT_AS_OF)
    return A.top_vendors_bank_transfer(report)


def top_lots_by_hammer(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_lots_by_hammer(_t(spark, source_dir, "sale_details"),
                                _t(spark, source_dir, "lot_details"))


def payment_lag_by_sale_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_lag_by_sale_type(_t(spark, source_dir, "statement_payments"),
                                      _t(spark, source_dir, "statements"),
                                      _t(spark, source_dir, "sale_details"))


def monthly_method_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_method_totals(_t(spark, source_dir, "statement_payments"))


def sale_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sale_number_collisions(_t(spark, source_dir, "sale_details"))


def unknown_vat_rate_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unknown_vat_rate_lots(_t(spark, source_dir, "lot_details"),
                                   _t(spark, source_dir, "vat_rates"))


def vendor_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.vendor_name_variants(_t(spark, source_dir, "client_accounts"))


def approx_vendors_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_vendors_per_type(_t(spark, source_dir, "statements"),
                                     _t(spark, source_dir, "sale_details"))


def approx_hammer_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_hammer_quantiles(_t(spark, source_dir, "sale_details"),
                                     _t(spark, source_dir, "lot_details"))


def approx_payment_median(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_payment_median(_t(spark, source_dir, "statement_payments"))


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    report = R.paid_statements(load_sources(spark, source_dir), REPORT_AS_OF)
    return A.audit_sample(report)


def vendor_payment_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.vendor_payment_ledger(_t(spark, source_dir, "statements"),
                                   _t(spark, source_dir, "client_accounts"),
                                   _t(spark, source_dir, "statement_payments"))


def outstanding_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.outstanding_ageing(_t(spark, source_dir, "statements"), REPORT_AS_OF.date())


def unpaid_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unpaid_statements(_t(spark, source_dir, "statements"),
                               _t(spark, source_dir, "statement_payments"))


def overpaid_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.overpaid_statements(_t(spark, source_dir, "statements"),
                                 _t(spark, source_dir, "statement_payments"))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_reconciliation(_t(spark, source_dir, "statements"),
                                    _t(spark, source_dir, "statement_payments"))


def stored_vs_net_total(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    totals = lot_totals(src.lines, src.statements, src.lots, src.vat_rates)
    nets = src.statements.join(totals, "statement_no", "left").select(
        "statement_no", net_total().alias("net_total"))
    return A.stored_vs_net_total(src.statements, nets)


def vat_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.vat_by_month(_t(spark, source_dir, "lot_details"),
                          _t(spark, source_dir, "sale_details"))


def commission_by_sale_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.commission_by_sale_type(_t(spark, source_dir, "lot_details"),
                                     _t(spark, source_dir, "sale_details"))


def sale_payment_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sale_payment_progress(_t(spark, source_dir, "sale_details"),
                                   _t(spark, source_dir, "statements"),
                                   _t(spark, source_dir, "statement_payments"))


def vendor_statement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.vendor_statement_history(_t(spark, source_dir, "statements"),
                                      _t(spark, source_dir, "statement_payments"))


# --- reference SQL (DuckDB) for the exact jobs above, used by tests -----------------

def _reference_sql() -> dict[str, str]:
    from gavel.functions import reference_sql as Q
    from gavel.operators.lots import LOT_TOTALS_SQL
    from gavel.operators.payments import PAYMENTS_BY_METHOD_SQL

    m4 = "DECIMAL(38,4)"
    sold = f"""(SELECT t.*, d.sale_no, d.sale_date, {Q.sale_type('d.sale_no')} AS sale_type
       FROM lot_details t JOIN sale_details d ON d.sale_id = t.sale_id
       WHERE t.hammer_ex_vat IS NOT NULL)"""
    paid = f"SELECT statement_no, CAST(sum(amount) AS {m4}) AS paid FROM statement_payments GROUP BY statement_no"
    name = Q.display_name("company_name", "title", "first_name", "surname")
    ds = Q.uk_date("statement_date")
    form = f"""CASE WHEN statement_date IS NULL THEN 'null'
      WHEN trim(statement_date, ' ') = '' THEN 'empty'
      WHEN {ds} IS NULL THEN 'invalid'
      WHEN trim(statement_date, ' ') <> statement_date THEN 'padded'
      WHEN contains(statement_date, ':') THEN 'with_time'
      WHEN regexp_matches(statement_date, '^[0-9]{{4}}') THEN 'iso'
      WHEN regexp_matches(statement_date, '[A-Za-z]') THEN 'month_name'
      WHEN regexp_matches(statement_date, '^[0-9]{{2}}/[0-9]{{2}}/') THEN 'dd/MM/yyyy'
      ELSE 'd/M/yyyy' END"""
    age = f"datediff('day', {ds}, DATE '2026-07-01')"
    return {
        "sale_settlement_summary": f"""
SELECT d.sale_id, d.sale_no, coalesce(l.offered, 0) AS lots_offered,
       coalesce(l.sold, 0) AS lots_sold, l.hammer, coalesce(s.n, 0) AS statements,
       s.total_due, p.paid
FROM sale_details d
LEFT JOIN (SELECT sale_id, count(*) AS offered, count(hammer_ex_vat) AS sold,
                  CAST(sum(hammer_ex_vat) AS {m4}) AS hammer FROM lot_details GROUP BY sale_id) l
  ON l.sale_id = d.sale_id
LEFT JOIN (SELECT sale_id, count(*) AS n, CAST(sum(total) AS {m4}) AS total_due
           FROM statements GROUP BY sale_id) s ON s.sale_id = d.sale_id
LEFT JOIN (SELECT st.sale_id, CAST(sum(p.amount) AS {m4}) AS paid
           FROM statement_payments p JOIN statements st ON st.statement_no = p.statement_no
           GROUP BY st.sale_id) p ON p.sale_id = d.sale_id""",
        "sell_through_by_type": f"""
SELECT {Q.sale_type('d.sale_no')} AS sale_type, count(*) AS offered,
       count(t.hammer_ex_vat) AS sold, count(t.hammer_ex_vat) / count(*) AS rate
FROM lot_details t JOIN sale_details d ON d.sale_id = t.sale_id GROUP BY 1""",
        "duplicate_payments": """
SELECT statement_no, pay_date, method, amount, entered_at, count(*) AS copies
FROM statement_payments GROUP BY ALL HAVING count(*) > 1""",
        "unknown_vendor_statements": f"""
SELECT vendor_ref, count(*) AS statements, CAST(sum(total) AS {m4}) AS total,
       CAST(sum(left_to_pay) AS {m4}) AS left_to_pay
FROM statements s WHERE NOT EXISTS (SELECT 1 FROM client_accounts c WHERE c.client_ref = s.vendor_ref)
GROUP BY vendor_ref""",
        "statement_date_quality": f"SELECT {form} AS form, count(*) AS statements FROM statements GROUP BY 1",
        "payment_method_spellings": f"""
SELECT method, {Q.method_bucket('method')} AS bucket, count(*) AS payments,
       CAST(sum(amount) AS {m4}) AS amount FROM statement_payments GROUP BY method""",
        "top_vendors_bank_transfer": f"""
SELECT CAST(rank AS INTEGER) AS rank, vendor_ref, display_name, bank_transfer FROM (
  SELECT vendor_ref, max(account_name) AS display_name, CAST(sum(bank_transfer) AS {m4}) AS bank_transfer,
         row_number() OVER (ORDER BY sum(bank_transfer) DESC NULLS LAST, vendor_ref) AS rank
  FROM ({R.PAID_STATEMENTS_SQL}) GROUP BY vendor_ref) WHERE rank <= 10""",
        "top_lots_by_hammer": f"""
SELECT sale_type, CAST(rank AS INTEGER) AS rank, sale_id, lot_no, hammer_ex_vat, description FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_type ORDER BY hammer_ex_vat DESC, sale_id, lot_no) AS rank
  FROM {sold}) WHERE rank <= 5""",
        "payment_lag_by_sale_type": f"""
SELECT {Q.sale_type('d.sale_no')} AS sale_type, count(*) AS payments,
       avg(datediff('day', CAST(d.sale_date AS DATE), CAST(p.pay_date AS DATE))) AS mean_lag,
       CAST(max(datediff('day', CAST(d.sale_date AS DATE), CAST(p.pay_date AS DATE))) AS INTEGER) AS max_lag
FROM statement_payments p JOIN statements s ON s.statement_no = p.statement_no
JOIN sale_details d ON d.sale_id = s.sale_id WHERE d.sale_date IS NOT NULL GROUP BY 1""",
        "monthly_method_totals": f"""
SELECT strftime(pay_date, '%Y-%m') AS month, {Q.method_bucket('method')} AS bucket,
       count(*) AS payments, CAST(sum(amount) AS {m4}) AS amount FROM statement_payments GROUP BY 1, 2""",
        "sale_number_collisions": """
SELECT sale_no, count(*) AS sales, list_sort(list(sale_id)) AS sale_ids
FROM sale_details GROUP BY sale_no HAVING count(*) >= 2""",
        "unknown_vat_rate_lots": f"""
SELECT vat_id, count(*) AS lots, CAST(sum(hammer_ex_vat) AS {m4}) AS hammer
FROM lot_details t WHERE NOT EXISTS (SELECT 1 FROM vat_rates v WHERE v.vat_id = t.vat_id)
GROUP BY vat_id""",
        "vendor_name_variants": f"""
SELECT name_key, count(*) AS clients, list_sort(list(client_ref)) AS client_refs FROM (
  SELECT client_ref, trim(regexp_replace(lower({name}), '[\\s\\x{{00A0}}]+', ' ', 'g'), ' ') AS name_key
  FROM client_accounts) WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(*) >= 2""",
        "vendor_payment_ledger": f"""
SELECT s.vendor_ref, {Q.display_name('c.company_name', 'c.title', 'c.first_name', 'c.surname')} AS display_name,
       s.statements, s.total, s.left_to_pay,
       CAST(coalesce(p.cheque_paid, 0) AS {m4}) AS cheque_paid,
       CAST(coalesce(p.contra_paid, 0) AS {m4}) AS contra_paid,
       CAST(coalesce(p.other_paid, 0) AS {m4}) AS other_paid
FROM (SELECT vendor_ref, count(*) AS statements, CAST(sum(total) AS {m4}) AS total,
             CAST(sum(left_to_pay) AS {m4}) AS left_to_pay FROM statements GROUP BY vendor_ref) s
LEFT JOIN (SELECT st.vendor_ref, sum(b.cheque_total) AS cheque_paid, sum(b.contra_total) AS contra_paid,
                  sum(b.other_total) AS other_paid
           FROM ({PAYMENTS_BY_METHOD_SQL}) b JOIN statements st ON st.statement_no = b.statement_no
           GROUP BY st.vendor_ref) p ON p.vendor_ref = s.vendor_ref
LEFT JOIN client_accounts c ON c.client_ref = s.vendor_ref""",
        "outstanding_ageing": f"""
SELECT CASE WHEN {age} IS NULL THEN 'undated' WHEN {age} <= 30 THEN '0-30'
            WHEN {age} <= 60 THEN '31-60' WHEN {age} <= 90 THEN '61-90'
            WHEN {age} <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS statements, CAST(sum(left_to_pay) AS {m4}) AS left_to_pay
FROM statements WHERE left_to_pay > 0 GROUP BY 1""",
        "unpaid_statements": """
SELECT statement_no, vendor_ref, total, left_to_pay FROM statements s
WHERE total > 0 AND NOT EXISTS (SELECT 1 FROM statement_payments p WHERE p.statement_no = s.statement_no)""",
        "overpaid_statements": f"""
SELECT s.statement_no, s.total, p.paid, CAST(p.paid - s.total AS {m4}) AS excess
FROM statements s JOIN ({paid}) p ON p.statement_no = s.statement_no
WHERE s.total IS NOT NULL AND p.paid > s.total""",
        "payment_reconciliation": f"""
SELECT s.statement_no, s.total, CAST(coalesce(p.paid, 0) AS {m4}) AS paid,
       CAST(s.total - coalesce(p.paid, 0) AS {m4}) AS expected_left, s.left_to_pay,
       coalesce(s.left_to_pay = s.total - coalesce(p.paid, 0), false) AS in_step
FROM statements s LEFT JOIN ({paid}) p ON p.statement_no = s.statement_no
WHERE s.total IS NOT NULL""",
        "stored_vs_net_total": f"""
SELECT statement_no, total, net_total, CAST(total - net_total AS {m4}) AS difference FROM (
  SELECT s.statement_no, s.total,
         CAST((l.goods + l.goods_vat) - (l.commission_sep + l.commission_vat_sep
              + s.vendor_charges + s.vendor_charges_vat) AS {m4}) AS net_total
  FROM statements s LEFT JOIN ({LOT_TOTALS_SQL}) l ON l.statement_no = s.statement_no)
WHERE total IS NOT NULL AND net_total IS NOT NULL AND total <> net_total""",
        "vat_by_month": f"""
SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS lots,
       CAST(sum(hammer_ex_vat) AS {m4}) AS hammer_ex_vat, CAST(sum(hammer_vat) AS {m4}) AS hammer_vat,
       CAST(sum(commission_ex_vat) AS {m4}) AS commission_ex_vat,
       CAST(sum(commission_vat) AS {m4}) AS commission_vat
FROM {sold} GROUP BY 1""",
        "sale_payment_progress": f"""
SELECT d.sale_id, d.sale_no, s.total_due,
       CAST(coalesce(p.bank, 0) AS {m4}) AS bank_paid, CAST(coalesce(p.cheque, 0) AS {m4}) AS cheque_paid,
       CAST(coalesce(p.contra, 0) AS {m4}) AS contra_paid,
       CASE WHEN s.total_due > 0 THEN CAST(coalesce(a.paid, 0) AS DOUBLE) / CAST(s.total_due AS DOUBLE) END AS paid_share
FROM sale_details d
LEFT JOIN (SELECT sale_id, CAST(sum(total) AS {m4}) AS total_due FROM statements GROUP BY sale_id) s
  ON s.sale_id = d.sale_id
LEFT JOIN (SELECT st.sale_id, sum(b.other_total) AS bank, sum(b.cheque_total) AS cheque,
                  sum(b.contra_total) AS contra
           FROM ({PAYMENTS_BY_METHOD_SQL}) b JOIN statements st ON st.statement_no = b.statement_no
           GROUP BY st.sale_id) p ON p.sale_id = d.sale_id
LEFT JOIN (SELECT st.sale_id, sum(b.paid) AS paid FROM ({paid}) b JOIN statements st ON st.statement_no = b.statement_no
           GROUP BY st.sale_id) a ON a.sale_id = d.sale_id""",
        "vendor_statement_history": f"""
SELECT vendor_ref, row_number() OVER w AS seq, statement_no, d AS statement_date, total,
       left_to_pay, first_paid,
       CAST(sum(left_to_pay) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS {m4}) AS outstanding
FROM (SELECT s.vendor_ref, s.statement_no, {ds} AS d, s.total, s.left_to_pay, p.first_paid
      FROM statements s
      LEFT JOIN (SELECT statement_no, CAST(min(pay_date) AS DATE) AS first_paid
                 FROM statement_payments GROUP BY statement_no) p
        ON p.statement_no = s.statement_no)
WINDOW w AS (PARTITION BY vendor_ref ORDER BY d ASC NULLS LAST, statement_no)""",
        "commission_by_sale_type": f"""
SELECT sale_type, count(*) AS lots, CAST(sum(hammer_ex_vat) AS {m4}) AS hammer,
       CAST(sum(commission_ex_vat) AS {m4}) AS commission, CAST(sum(commission_vat) AS {m4}) AS commission_vat,
       CASE WHEN sum(hammer_ex_vat) <> 0
            THEN CAST(sum(commission_ex_vat) AS DOUBLE) / CAST(sum(hammer_ex_vat) AS DOUBLE) END AS rate
FROM {sold} GROUP BY sale_type""",
    }


REFERENCE_SQL = _reference_sql()


def payment_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much longer each open statement's vendor will probably wait, given the days waited so far."""
    from gavel.operators.delay_model import fit_waits, score_open, waits

    observed = waits(load_sources(spark, source_dir), REPORT_AS_OF)
    return score_open(observed, fit_waits(observed))