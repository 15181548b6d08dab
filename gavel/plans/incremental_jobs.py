"""Incremental jobs: each takes (spark, source_dir) and returns a DataFrame.

The standard scenario is the daily run of 2026-07-01 (all payments) against
the baseline left by the run of 2026-06-01, which saw only the payments
recorded before it. Jobs that write files do so in a fresh folder under the
session's shared checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.dates import as_datetime
from gavel.operators.diff import new_row_reasons, new_rows
from gavel.operators.layout import Layout, build_layout
from gavel.operators.ordering import number_rows
from gavel.operators.layout import TYPED_FOR_LAYOUT
from gavel.plans.incremental import (
    RunPaths, default_run_id, rendered_report, run_report, seed_baseline,
)
from gavel.plans.report import paid_statements_by_span, render_report
from gavel.session import checkpoint_root, scratch_dir
from gavel.sources.baselines import BaselineStore
from gavel.sources.csv_reports import as_lines, read_lines, read_snapshot, write_lines
from gavel.sources.schemas import RENDERED_REPORT, REPORT_COLUMNS
from gavel.sources.tables import Sources, load_sources, read_table
from gavel.sources.versioned import read_if_present

REPORT_AS_OF = dt.datetime(2026, 7, 1)
BASELINE_AS_OF = dt.datetime(2026, 6, 1)


class RunStopped(RuntimeError):
    """Raised to stop a run part-way, as a crash or a killed job would."""


def _stop_after(step_name: str):
    def hook(step: str) -> None:
        if step == step_name:
            raise RunStopped(f"run stopped after {step}")
    return hook


# --- the standard scenario's new rows and layout ------------------------------------

def scenario_new_rows(spark: SparkSession, src: Sources) -> DataFrame:
    """Rendered 2026-07-01 rows (typed columns as ``t_*``) new against the 2026-06-01 report."""
    checkpoint_root(spark)
    current = rendered_report(src, REPORT_AS_OF).checkpoint(eager=True)
    baseline = rendered_report(src, BASELINE_AS_OF, entered_before=BASELINE_AS_OF)
    return new_rows(current, baseline.select(*REPORT_COLUMNS))


def new_row_reasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each new row of the 2026-07-01 run, tagged 'changed' or 'first_seen'."""
    src = load_sources(spark, source_dir)
    checkpoint_root(spark)
    current = rendered_report(src, REPORT_AS_OF).checkpoint(eager=True)
    baseline = rendered_report(src, BASELINE_AS_OF, entered_before=BASELINE_AS_OF) \
        .select(*REPORT_COLUMNS)
    tagged = new_row_reasons(new_rows(current, baseline), baseline)
    return tagged.select(F.col("t_statement_no").alias("statement_no"),
                         F.col("t_payment_date").alias("payment_date"),
                         F.substring("sale_no", 1, 2).alias("sale_type"), "reason")


def scenario_layout(spark: SparkSession, source_dir: str) -> Layout:
    return build_layout(scenario_new_rows(spark, load_sources(spark, source_dir)))


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    new = scenario_new_rows(spark, load_sources(spark, source_dir))
    return new.select(*REPORT_COLUMNS)


def split_by_sale_type(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = scenario_layout(spark, source_dir)
    return layout.new.select(F.col("t_statement_no").alias("statement_no"),
                             F.col("t_payment_date").alias("payment_date"), "sale_type")


def sale_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    details = scenario_layout(spark, source_dir).details
    return details.select("sale_type", F.col("t_statement_no").alias("statement_no"),
                          F.col("t_payment_date").alias("payment_date"), "sale_no", "run_id")


def sale_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenario_layout(spark, source_dir).subtotals.select(
        "sale_type", "run_id", "sale_no", "new_rows", "amount", "left_to_pay", "net_total",
        "bank_transfer")


def type_first_seen_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenario_layout(spark, source_dir).types.select("sale_type", "type_rank")


def subtotal_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenario_layout(spark, source_dir).type_layout.select(
        "sale_type", "line_no", "row_kind", *REPORT_COLUMNS)


def master_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    return scenario_layout(spark, source_dir).master_layout.select(
        "line_no", "sale_type", "row_kind", *REPORT_COLUMNS)


# --- whole runs ----------------------------------------------------------------------

def _scenario_run(spark: SparkSession, source_dir: str) -> tuple[RunPaths, DataFrame]:
    """Seed the 2026-06-01 baseline, then run 2026-07-01 in a fresh folder."""
    work = scratch_dir(spark, "daily-run")
    src = load_sources(spark, source_dir)
    routes = read_table(spark, source_dir, "report_routes")
    state, out = os.path.join(work, "state"), os.path.join(work, "out")
    seed_baseline(spark, src, BaselineStore(spark, state), BASELINE_AS_OF,
                  entered_before=BASELINE_AS_OF)
    manifest = run_report(spark, src, routes, state, out, REPORT_AS_OF)
    return RunPaths(out, default_run_id(REPORT_AS_OF)), manifest


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of the 2026-07-01 daily run."""
    return _scenario_run(spark, source_dir)[1]


def type_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    paths, _ = _scenario_run(spark, source_dir)
    return read_lines(spark, paths.type_reports, group="sale_type")


def master_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    paths, _ = _scenario_run(spark, source_dir)
    return read_lines(spark, paths.master_report)


def incremental_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 2026-07-01 run stopped after its type reports, then retried under the same run id."""
    work = scratch_dir(spark, "retry")
    src = load_sources(spark, source_dir)
    routes = read_table(spark, source_dir, "report_routes")
    state, out = os.path.join(work, "state"), os.path.join(work, "out")
    store = BaselineStore(spark, state)
    seed_baseline(spark, src, store, BASELINE_AS_OF, entered_before=BASELINE_AS_OF)
    try:
        run_report(spark, src, routes, state, out, REPORT_AS_OF,
                   after_step=_stop_after("type_reports"))
    except RunStopped:
        pass
    if store.latest()[0] != default_run_id(BASELINE_AS_OF):
        raise RuntimeError("a stopped run advanced the baseline")
    return run_report(spark, src, routes, state, out, REPORT_AS_OF)


def snapshot_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of 06-01 (commits), 06-15 (stops before its commit) and 07-01 (commits).

    Returns the baseline then read as the latest, with its run date.
    """
    work = scratch_dir(spark, "advance")
    src = load_sources(spark, source_dir)
    routes = read_table(spark, source_dir, "report_routes")
    state, out = os.path.join(work, "state"), os.path.join(work, "out")
    store = BaselineStore(spark, state)
    for day, stop in ((dt.datetime(2026, 6, 1), None), (dt.datetime(2026, 6, 15), "manifest"),
                      (dt.datetime(2026, 7, 1), None)):
        try:
            run_report(spark, src, routes, state, out, day, entered_before=day,
                       after_step=_stop_after(stop) if stop else None)
        except RunStopped:
            pass
    run_id, as_of = store.latest()
    return store.read(run_id).fillna("").select(
        F.lit(as_of.date()).alias("run_date"), *REPORT_COLUMNS)


# --- CSV snapshots -------------------------------------------------------------------

def write_report_snapshot(rendered: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a rendered report (typed ``t_*`` columns kept) as a CSV snapshot in report order."""
    order = [F.col("t_sale_date").asc_nulls_first(), F.col("sale_no"),
             F.col("t_statement_no"), F.col("t_payment_date").asc_nulls_first()]
    numbered = number_rows(rendered, order)
    write_lines(as_lines(numbered), path, single_file=single_file)


def snapshot_csv_write(spark: SparkSession, source_dir: str) -> DataFrame:
    path = os.path.join(scratch_dir(spark, "snapshot-csv"), "snapshot")
    rendered = rendered_report(load_sources(spark, source_dir), REPORT_AS_OF)
    write_report_snapshot(rendered, path)
    return read_lines(spark, path)


def snapshot_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed from a CSV snapshot: the 2026-06-01 report written as CSV, read back."""
    path = os.path.join(scratch_dir(spark, "snapshot-csv"), "snapshot")
    rendered = rendered_report(load_sources(spark, source_dir), BASELINE_AS_OF,
                               entered_before=BASELINE_AS_OF)
    write_report_snapshot(rendered, path)
    return read_snapshot(spark, path)


# --- backfill ------------------------------------------------------------------------

BACKFILL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
    + [T.StructField("run_date", T.DateType())])


def backfill(spark: SparkSession, src: Sources, state_root: str, out_root: str,
             first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Replay the daily run for each day, committing each day's baseline before the next.

    Day D runs at D 00:00:00 with the payments recorded before it and diffs
    against the previous day's committed report; the first day's baseline is
    the report of the day before it, whatever older baselines the store holds.
    New rows go to ``out_root/run_date=D/``. A rerun resumes after the last
    day in sequence that has both its new rows and its baseline.

    The reports of all remaining days are computed together and written
    once, each row with the days it stands in. A row that stood in the day
    before's report too isn't new, so each day compares only the rows that
    begin on it with the committed baseline's rows of the same statements.
    """
    store = BaselineStore(spark, state_root)
    committed = store.committed_days()

    def folder(day: dt.date) -> str:
        return os.path.join(out_root, f"run_date={day.isoformat()}")

    seed_day = first_day - dt.timedelta(days=1)
    previous, start = committed.get(as_datetime(seed_day)), first_day
    while previous and start <= last_day and as_datetime(start) in committed \
            and read_if_present(spark, folder(start), RENDERED_REPORT) is not None:
        previous = committed[as_datetime(start)]
        start += dt.timedelta(days=1)
    if start <= last_day:
        reports = paid_statements_by_span(src, start if previous else seed_day, last_day)
        rendered = render_report(reports, keep=["first_run", "last_run"]) \
            .withColumnsRenamed({"t_first_run": "first_run", "t_last_run": "last_run"})
        staged = store.stage_spans(rendered)
        if not previous:
            previous = default_run_id(as_datetime(seed_day))
            store.commit_staged(previous, as_datetime(seed_day), staged, seed_day)
        for day in (start + dt.timedelta(days=n) for n in range((last_day - start).days + 1)):
            begun = store.staged_spans(staged).where(F.col("first_run") == F.lit(day)).select(*REPORT_COLUMNS)
            baseline = store.read(previous).join(begun.select("statement_no"), "statement_no", "left_semi")
            new_rows(begun, baseline).write.mode("overwrite").parquet(folder(day))
            previous = default_run_id(as_datetime(day))
            store.commit_staged(previous, as_datetime(day), staged, day)
    found = spark.read.schema(BACKFILL_SCHEMA).parquet(out_root)
    return found.where(F.col("run_date").between(F.lit(first_day), F.lit(last_day))).select(
        "run_date", *REPORT_COLUMNS)


def daily_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """New rows of each daily run from 2026-06-02 to 2026-07-01."""
    work = scratch_dir(spark, "backfill")
    return backfill(spark, load_sources(spark, source_dir), os.path.join(work, "state"),
                    os.path.join(work, "new_rows"), dt.date(2026, 6, 2), dt.date(2026, 7, 1))


# --- reference SQL (DuckDB) for the jobs above, used by tests ----------------------

def _reference_sql() -> dict[str, str]:
    from gavel.functions import reference_sql as Q
    from gavel.operators.diff import new_rows_sql
    from gavel.plans.report import paid_statements_sql, report_projection_sql

    current = report_projection_sql("2026-07-01 00:00:00")
    baseline = report_projection_sql("2026-06-01 00:00:00",
                                     entered_before="2026-06-01 00:00:00")
    diff = new_rows_sql(current, baseline)
    typed_current = paid_statements_sql("2026-07-01 00:00:00")
    # New rows with their typed values: the NOT EXISTS test renders each typed row.
    rendered_cols = {
        "sale_no": "t.sale_no",
        "sale_date": Q.timestamp_text("t.sale_date"),
        "vendor_ref": "CAST(t.vendor_ref AS VARCHAR)",
        "account_name": "t.account_name",
        "payee": "t.payee",
        "statement_no": "CAST(t.statement_no AS VARCHAR)",
        "statement_date": Q.day_text("t.statement_date"),
        "amount": Q.money_text("t.amount"),
        "left_to_pay": Q.money_text("t.left_to_pay"),
        "notes": "t.notes",
        "net_total": Q.money_text("t.net_total"),
        "payment_date": Q.payment_date_text("t.payment_date"),
        "bank_transfer": Q.money_text("t.bank_transfer"),
    }
    match = " AND ".join(f"coalesce(b.{c}, '') = coalesce({e}, '')"
                         for c, e in rendered_cols.items())
    typed_new = f"""
SELECT t.*, {Q.sale_type('t.sale_no')} AS sale_type
FROM ({typed_current}) t
WHERE NOT EXISTS (SELECT 1 FROM ({baseline}) b WHERE {match})
"""
    ordered = f"""
SELECT *,
  lag(sale_no) OVER w AS prev_no
FROM ({typed_new})
WINDOW w AS (PARTITION BY sale_type ORDER BY sale_date ASC NULLS FIRST, sale_no,
             statement_no, payment_date)
"""
    runs = f"""
SELECT *, sum(CASE WHEN prev_no IS NULL OR prev_no <> sale_no THEN 1 ELSE 0 END)
            OVER (PARTITION BY sale_type ORDER BY sale_date ASC NULLS FIRST, sale_no,
                  statement_no, payment_date ROWS UNBOUNDED PRECEDING) AS run_id
FROM ({ordered})
"""
    subtotals = f"""
SELECT sale_type, run_id, min(sale_no) AS sale_no, count(*) AS new_rows,
       CAST(sum(round(amount, 2)) AS DECIMAL(38,2)) AS amount,
       CAST(sum(round(left_to_pay, 2)) AS DECIMAL(38,2)) AS left_to_pay,
       CAST(sum(round(net_total, 2)) AS DECIMAL(38,2)) AS net_total,
       CAST(sum(round(bank_transfer, 2)) AS DECIMAL(38,2)) AS bank_transfer
FROM ({runs}) GROUP BY sale_type, run_id
"""
    first_seen = f"""
SELECT sale_type, row_number() OVER (ORDER BY first_g) AS type_rank
FROM (SELECT sale_type, min(g) AS first_g
      FROM (SELECT sale_type, row_number() OVER (ORDER BY sale_date ASC NULLS FIRST, sale_no,
                                                 statement_no, payment_date) AS g
            FROM ({typed_new}))
      GROUP BY sale_type)
"""
    return {
        "snapshot_diff": diff,
        "split_by_sale_type": f"SELECT statement_no, payment_date, sale_type FROM ({typed_new})",
        "sale_runs": f"SELECT sale_type, statement_no, payment_date, sale_no, run_id FROM ({runs})",
        "sale_subtotals": subtotals,
        "type_first_seen_order": first_seen,
        "new_row_reasons": f"""
SELECT t.statement_no, t.payment_date, t.sale_type,
       CASE WHEN EXISTS (SELECT 1 FROM ({baseline}) b
                         WHERE b.statement_no = CAST(t.statement_no AS VARCHAR)
                           AND b.payment_date = {rendered_cols['payment_date']})
            THEN 'changed' ELSE 'first_seen' END AS reason
FROM ({typed_new}) t""",
    }


REFERENCE_SQL = _reference_sql()
