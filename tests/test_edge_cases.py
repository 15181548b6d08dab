"""Edge cases of the report and the run, on small rows built here (all made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from gavel.operators.diff import new_rows
from gavel.operators.layout import TYPED_FOR_LAYOUT, build_layout
from gavel.operators.lots import lot_totals, with_sold_lots
from gavel.operators.manifest import dispatch_manifest
from gavel.operators.payments import bank_paid_only, payment_totals
from gavel.plans.report import held_or_exempt, render_report
from gavel.sources.schemas import (
    LOT_DETAILS, REPORT_ROUTES, SALE_DETAILS, STATEMENT_LINES, STATEMENT_PAYMENTS, STATEMENTS,
    VAT_RATES,
)

REPORT_SCHEMA = ("sale_no string, sale_date timestamp_ntz, vendor_ref bigint, account_name string, "
                 "payee string, statement_no bigint, statement_date date, amount decimal(19,4), "
                 "left_to_pay decimal(19,4), notes string, net_total decimal(38,4), "
                 "payment_date timestamp_ntz, bank_transfer decimal(38,4)")


def report_row(sale_no, sale_day, statement_no, left=D("0"), pay_day=5, bank=D("10")):
    return (sale_no, dt.datetime(2025, 6, sale_day), 10, "Acme", "ACME", statement_no,
            dt.date(2025, 6, sale_day), D("100"), left, None, D("100"),
            dt.datetime(2025, 6, pay_day), bank)


def test_change_below_printed_precision_is_not_new(spark):
    before = spark.createDataFrame([report_row("CV010625", 1, 101, D("100.125"))], REPORT_SCHEMA)
    same = spark.createDataFrame([report_row("CV010625", 1, 101, D("100.126"))], REPORT_SCHEMA)
    moved = spark.createDataFrame([report_row("CV010625", 1, 101, D("100.135"))], REPORT_SCHEMA)
    baseline = render_report(before)
    assert new_rows(render_report(same), baseline).count() == 0
    assert new_rows(render_report(moved), baseline).count() == 1


def _lines_and_lots(spark, hammers):
    lines = spark.createDataFrame([(1, i + 1, h) for i, h in enumerate(hammers)], STATEMENT_LINES) \
        .withColumn("sale_id", F.lit(7).cast("bigint"))
    lots = spark.createDataFrame(
        [(7, i + 1, None, D("10"), D("2"), 1, D("1"), D("0.2")) for i in range(len(hammers))],
        LOT_DETAILS)
    return lines, lots


def test_hammer_threshold_is_strict(spark):
    lines, lots = _lines_and_lots(spark, [D("0.005"), D("0.0051"), None])
    got = {r.lot_no: r.hammer_ex_vat for r in with_sold_lots(lines, lots).collect()}
    assert got == {1: None, 2: D("10"), 3: None}


def test_statement_with_no_sold_lot(spark):
    statements = spark.createDataFrame(
        [(1, 7, 10, "01/06/2025", D("5"), D("0"), None, D("0"), D("0"))], STATEMENTS)
    lines = spark.createDataFrame([(1, 1, D("0"))], STATEMENT_LINES)
    lots = spark.createDataFrame([(7, 1, None, D("10"), D("2"), 1, D("1"), D("0.2"))], LOT_DETAILS)
    rates = spark.createDataFrame([(1, 1, D("20"), "Standard")], VAT_RATES)
    row = lot_totals(lines, statements, lots, rates).first()
    assert (row.goods, row.goods_vat, row.hammer_liable) == (None, None, None)
    assert (row.commission_sep, row.commission_vat_sep) == (D("0"), D("0"))


def test_payment_groups(spark):
    t = dt.datetime(2025, 6, 5)
    payments = spark.createDataFrame([
        (1, t, "bacs", D("10"), t), (1, t.replace(hour=15), "bacs", D("5"), t),
        (2, t, "bacs", D("-10"), t), (3, t, "bacs", D("10"), t), (3, t, "BACS ", D("-10"), t),
        (4, t, "cheque", D("10"), t), (5, t, None, D("10"), t),
    ], STATEMENT_PAYMENTS)
    got = {(r.statement_no, r.pay_date.hour): r.bank_transfer
           for r in bank_paid_only(payment_totals(payments)).collect()}
    assert got == {(1, 0): D("10"), (1, 15): D("5"), (2, 0): D("-10")}


def test_sale_dated_exactly_at_the_report_moment_is_held(spark):
    moment = dt.datetime(2025, 7, 1)
    sales = spark.createDataFrame([
        (1, "CV010725", moment), (2, "CV010725", moment + dt.timedelta(seconds=1)),
        (3, "pm281299 ", dt.datetime(2099, 12, 28)), (4, " TO010100", None),
    ], SALE_DETAILS)
    assert sorted(r.sale_id for r in held_or_exempt(sales, moment).collect()) == [1, 3]


def _layout(spark, rows):
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    return build_layout(render_report(report, keep=TYPED_FOR_LAYOUT))


def test_runs_follow_consecutive_sale_numbers(spark):
    rows = [report_row("CV010625", 1, 1), report_row("PM020625", 2, 2),
            report_row("CV010625", 3, 3), report_row("CV040625", 4, 4),
            report_row("CV010625", 5, 5)]
    layout = _layout(spark, rows)
    runs = {(r.sale_type, r.t_statement_no): r.run_id for r in layout.details.collect()}
    # Another type's row in between does not split a run: three CV runs and one PM run.
    assert runs == {("CV", 1): 1, ("CV", 3): 1, ("CV", 4): 2, ("CV", 5): 3, ("PM", 2): 1}
    master = layout.master_layout.orderBy("line_no").collect()
    assert len(master) == 5 + 2 * 4


def test_types_ordered_by_first_appearance(spark):
    rows = [report_row("VT010625", 1, 1), report_row("CC020625", 2, 2),
            report_row("AB030625", 3, 3), report_row("VT040625", 4, 4)]
    order = {r.sale_type: r.type_rank for r in _layout(spark, rows).types.collect()}
    assert order == {"VT": 1, "CC": 2, "AB": 3}


def test_unknown_type_is_kept_but_not_routed(spark):
    new = spark.createDataFrame([("ZZ",), ("CV",), ("CV",), ("PL",)], "sale_type string")
    routes = spark.createDataFrame([("CV", ["cv@example.com"]), ("PL", []),
                                    ("master", ["all@example.com"])], REPORT_ROUTES)
    got = {r.route: (r.recipients, r.routed, r.new_rows) for r in dispatch_manifest(new, routes).collect()}
    assert got == {"ZZ": (None, False, 1), "CV": ("cv@example.com", True, 2),
                   "PL": ("", True, 1), "master": ("all@example.com", True, 4)}


def test_sql_report_binds_values_as_data(spark, sf0001):
    import pytest

    from gavel.functions.dates import cutoff_date
    from gavel.plans.report import paid_statements
    from gavel.plans.report_jobs import report_from_sql
    from gavel.sources.tables import load_sources
    from helpers import as_multiset

    src = load_sources(spark, sf0001)
    june = dt.datetime(2026, 6, 1)
    got = report_from_sql(spark, src, june, cutoff_date(june)).collect()
    assert as_multiset(got) == as_multiset(paid_statements(src, june).collect())
    # A made-up hostile value: quotes must stay inside the bound string.
    hostile = "2026-07-01 00:00:00' OR '1'='1"
    with pytest.raises(Exception):
        report_from_sql(spark, src, hostile, cutoff_date(june)).collect()
