"""The hand-built case end to end: report rows, layout, CSV bytes and manifest."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

import golden as G
from gavel.plans.incremental import RunPaths, run_report
from gavel.plans.report import paid_statements, render_report
from gavel.sources.csv_reports import read_lines
from gavel.sources.tables import load_sources, read_table


@pytest.fixture(scope="module")
def golden_dir(spark):
    return G.write_tables(spark, tempfile.mkdtemp(prefix="gavel-golden-"))


@pytest.fixture(scope="module")
def golden_run(spark, golden_dir):
    work = tempfile.mkdtemp(prefix="gavel-golden-run-")
    src = load_sources(spark, golden_dir)
    routes = read_table(spark, golden_dir, "report_routes")
    manifest = run_report(spark, src, routes, os.path.join(work, "state"),
                          os.path.join(work, "out"), G.AS_OF)
    return work, manifest


def test_report_rows(spark, golden_dir):
    rows = paid_statements(load_sources(spark, golden_dir), G.AS_OF).collect()
    got = sorted((r.statement_no, r.payment_date.day, r.bank_transfer, r.net_total) for r in rows)
    assert got == [
        (100, 5, Decimal("1068"), Decimal("1068")),
        (101, 6, Decimal("150"), Decimal("500")),
        (101, 20, Decimal("250"), Decimal("500")),
        (102, 18, Decimal("200"), Decimal("200")),
        (103, 19, Decimal("50"), Decimal("50")),
    ]
    names = {r.statement_no: (r.account_name, r.payee, r.notes) for r in rows}
    assert names[100] == ("Acme Ltd", "ACME", "a b")
    assert names[102] == (None, "B POE", 'x,"y')
    assert names[103] == (None, None, None)


def test_rendered_rows(spark, golden_dir):
    rendered = render_report(paid_statements(load_sources(spark, golden_dir), G.AS_OF))
    row = rendered.where("statement_no = '101'").orderBy("payment_date").first()
    assert (row.statement_date, row.amount, row.left_to_pay, row.payment_date) == \
        ("04 Jun 2025", "500.00", "100.13", "Jun  6 2025 12:00AM")


def test_master_csv(spark, golden_run):
    work, _ = golden_run
    lines = read_lines(spark, RunPaths(os.path.join(work, "out"), "2025-07-01").master_report)
    assert [r.text for r in lines.orderBy("line_no").collect()] == G.MASTER


def test_master_file_bytes(golden_run):
    work, _ = golden_run
    folder = RunPaths(os.path.join(work, "out"), "2025-07-01").master_report
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), "rb") as f:
        assert f.read() == ("\r\n".join(G.MASTER) + "\r\n").encode("utf-8")


def test_type_csvs(spark, golden_run):
    work, _ = golden_run
    lines = read_lines(spark, RunPaths(os.path.join(work, "out"), "2025-07-01").type_reports,
                       group="sale_type")
    by_type = {}
    for r in lines.orderBy("sale_type", "line_no").collect():
        by_type.setdefault(r.sale_type, []).append(r.text)
    assert by_type == {"CV": [G.HEADER, *G.CV_BLOCK], "PM": [G.HEADER, *G.PM_BLOCK]}


def test_manifest(golden_run):
    _, manifest = golden_run
    got = {r.route: (r.recipients, r.routed, r.subject, r.new_rows) for r in manifest.collect()}
    assert got == {
        "CV": ("cv@example.com", True, "CV Payments Raised Yesterday", 4),
        "PM": ("pm@example.com", True, "PM Payments Raised Yesterday", 1),
        "master": ("all@example.com", True, "All Payments Raised Yesterday", 5),
    }
    row = manifest.first()
    assert (row.body, row.attachment) == ("Yesterday's paid statements", "paidStatements.csv")


def test_rerun_next_day_with_nothing_new(spark, golden_dir, golden_run):
    work, _ = golden_run
    src = load_sources(spark, golden_dir)
    routes = read_table(spark, golden_dir, "report_routes")
    manifest = run_report(spark, src, routes, os.path.join(work, "state"),
                          os.path.join(work, "out"), dt.datetime(2025, 7, 2))
    assert [(r.route, r.new_rows) for r in manifest.collect()] == [("master", 0)]
    paths = RunPaths(os.path.join(work, "out"), "2025-07-02")
    assert [r.text for r in read_lines(spark, paths.master_report).collect()] == [G.HEADER]
