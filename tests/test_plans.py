"""Physical plans: pushed filters, pruned columns, no Python or cartesian steps."""

import contextlib
import io
import os

from gavel.operators import analytics as A
from gavel.plans.incremental import rendered_report
from gavel.plans.report import paid_statements
from gavel.sources.tables import load_sources, read_table

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_plan(spark, sf0001):
    text = formatted(paid_statements(load_sources(spark, sf0001), "2026-07-01"))
    assert not any(b in text for b in BAD)
    assert "GreaterThan(total,0.0000)" in text
    lots_scan = [block for block in text.split("Scan parquet") if "lot_details" in block]
    assert lots_scan and all("description" not in block.split("ReadSchema")[1].split("\n")[0]
                             for block in lots_scan)


def test_daily_report_reads_the_statements_table_once(spark, sf0001):
    text = formatted(rendered_report(load_sources(spark, sf0001), "2026-07-01"))
    assert os.path.join(sf0001, "statement_payments.parquet") in text
    # The qualifying statements were written beforehand; the report reads only those.
    assert os.path.join(sf0001, "statements.parquet") not in text


def test_top_k_limits_groups_before_the_shuffle(spark, sf0001):
    df = A.top_lots_by_hammer(read_table(spark, sf0001, "sale_details"),
                              read_table(spark, sf0001, "lot_details"))
    df.collect()
    text = formatted(df)
    assert "WindowGroupLimit" in text
    assert not any(b in text for b in BAD)


def test_analytics_plans_have_no_python_or_cartesian_steps(spark, sf0001):
    sales, lots = read_table(spark, sf0001, "sale_details"), read_table(spark, sf0001, "lot_details")
    st, pay = read_table(spark, sf0001, "statements"), read_table(spark, sf0001, "statement_payments")
    clients = read_table(spark, sf0001, "client_accounts")
    for df in (A.sale_settlement_summary(sales, lots, st, pay),
               A.vendor_payment_ledger(st, clients, pay),
               A.vendor_name_variants(clients),
               A.payment_reconciliation(st, pay)):
        text = formatted(df)
        assert not any(b in text for b in BAD)
