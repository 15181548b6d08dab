"""One daily run: report, diff against the baseline, lay out, export, route, commit.

The report is rendered and written once, as a staged baseline, so every output
of the run (type files, master file and manifest) comes from one consistent
result even if sources change meanwhile or tasks rerun. Outputs are keyed by
run id and overwritten whole, so a retry of a stopped run leaves no files of
the stopped attempt. The staged report becomes the baseline last, by an entry
in the commit log, only after every other output has succeeded.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavel.functions.dates import as_datetime
from gavel.operators.diff import new_rows
from gavel.operators.layout import TYPED_FOR_LAYOUT, Layout, build_layout, pinned
from gavel.operators.manifest import dispatch_manifest
from gavel.plans.report import LOOKBACK_DAYS, qualifying_statements, render_report, report_of
from gavel.session import stored
from gavel.sources.baselines import BaselineStore
from gavel.sources.csv_reports import as_lines, write_lines
from gavel.sources.schemas import REPORT_COLUMNS
from gavel.sources.tables import Sources

# Steps of a run, in order, as reported to an ``after_step`` callback.
STEPS = ("type_reports", "master_report", "manifest", "baseline")


@dataclass(frozen=True)
class RunPaths:
    """Where one run's outputs go."""

    out_root: str
    run_id: str

    @property
    def folder(self) -> str:
        return os.path.join(self.out_root, f"run_id={self.run_id}")

    @property
    def type_reports(self) -> str:
        return os.path.join(self.folder, "type_reports")

    @property
    def master_report(self) -> str:
        return os.path.join(self.folder, "master_report")

    @property
    def manifest(self) -> str:
        return os.path.join(self.folder, "manifest")


def default_run_id(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d")


def rendered_report(src: Sources, as_of, entered_before: dt.datetime | None = None,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """The rendered report with the typed columns the layout needs (as ``t_*``).

    The qualifying statements are picked from the whole table and written
    once, as the report reads them several times.
    """
    qualifying = stored(qualifying_statements(src, as_of, days), "qualifying-statements")
    return render_report(report_of(src, qualifying, entered_before), keep=TYPED_FOR_LAYOUT)


def new_rows_for_run(spark: SparkSession, src: Sources, store: BaselineStore, as_of, run_id: str | None = None,
                     entered_before: dt.datetime | None = None,
                     days: int = LOOKBACK_DAYS) -> tuple[str, DataFrame]:
    """(folder of the staged report, its rows new against the latest earlier baseline)."""
    as_of = as_datetime(as_of)
    folder, rendered = store.stage(run_id or default_run_id(as_of), rendered_report(src, as_of, entered_before, days))
    return folder, new_rows(rendered, store.read_latest(before=as_of))


def seed_baseline(spark: SparkSession, src: Sources, store: BaselineStore, as_of,
                  entered_before: dt.datetime | None = None, run_id: str | None = None,
                  days: int = LOOKBACK_DAYS) -> None:
    """Commit the report at ``as_of`` as a baseline without writing any attachment."""
    as_of = as_datetime(as_of)
    rendered = rendered_report(src, as_of, entered_before, days).select(*REPORT_COLUMNS)
    store.commit(run_id or default_run_id(as_of), as_of, rendered)


def run_report(spark: SparkSession, src: Sources, routes: DataFrame, state_root: str,
               out_root: str, as_of, run_id: str | None = None,
               entered_before: dt.datetime | None = None, days: int = LOOKBACK_DAYS,
               after_step: Callable[[str], None] | None = None, single_file: bool = True) -> DataFrame:
    """Run the daily report at ``as_of`` and return its manifest, read back from storage.

    Writes, under ``<out_root>/run_id=<id>/``: one CSV per sale type with
    new rows (``type_reports/sale_type=<type>/``), the master CSV
    (``master_report/``) and the manifest table (``manifest/``); then
    commits the rendered report as the next baseline in ``state_root``.
    ``after_step`` is called with each finished step's name. With
    ``single_file=False`` large reports are written as ordered part files.
    """
    as_of = as_datetime(as_of)
    run_id = run_id or default_run_id(as_of)
    paths = RunPaths(out_root, run_id)
    store = BaselineStore(spark, state_root)
    staged, new = new_rows_for_run(spark, src, store, as_of, run_id, entered_before, days)
    layout = build_layout(new)
    publish(layout, routes, paths, after_step, single_file)
    store.commit_staged(run_id, as_of, staged)
    if after_step:
        after_step("baseline")
    return spark.read.parquet(paths.manifest)


def publish(layout: Layout, routes: DataFrame, paths: RunPaths,
            after_step: Callable[[str], None] | None = None, single_file: bool = True) -> None:
    """Write the type reports, the master report and the manifest of one run."""
    layout = pinned(layout)
    write_lines(as_lines(layout.type_layout, group="sale_type"), paths.type_reports,
                group="sale_type", single_file=single_file)
    if after_step:
        after_step("type_reports")
    write_lines(as_lines(layout.master_layout), paths.master_report, single_file=single_file)
    if after_step:
        after_step("master_report")
    dispatch_manifest(layout.new, routes).coalesce(1).write.mode("overwrite").parquet(paths.manifest)
    if after_step:
        after_step("manifest")
