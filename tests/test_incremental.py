"""Incremental runs: diff laws, layout arithmetic, CSV round trips, retry and backfill."""

import collections
import csv
import datetime as dt
import io
import os
import tempfile

import pytest

from helpers import as_multiset, duck_for
from gavel.operators.diff import new_rows
from gavel.plans import incremental_jobs as inc
from gavel.plans.incremental import RunPaths, run_report, seed_baseline
from gavel.plans.report import report_projection_sql
from gavel.plans.report_jobs import report_projection
from gavel.sources.baselines import BaselineStore
from gavel.sources.schemas import DISPLAY_HEADERS, REPORT_COLUMNS
from gavel.sources.tables import load_sources, read_table


def text_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REPORT_COLUMNS))


def row(tag, notes=None):
    return tuple([tag] + ["x"] * 8 + [notes] + ["y"] * 3)


def test_diff_laws(spark):
    a, b = row("a"), row("b")
    current = text_rows(spark, [a, a, b, b])
    assert new_rows(current, current).count() == 0
    assert new_rows(current, None).count() == 4
    got = collections.Counter(r.sale_no for r in new_rows(current, text_rows(spark, [a])).collect())
    assert got == {"b": 2}


def test_diff_treats_null_as_empty(spark):
    current = text_rows(spark, [row("a", None), row("b", "")])
    previous = text_rows(spark, [row("a", ""), row("b", None)])
    assert new_rows(current, previous).count() == 0
    changed = text_rows(spark, [row("a", "n")])
    assert new_rows(changed, previous).count() == 1


@pytest.fixture(scope="module")
def layout(spark, sf0001):
    lay = inc.scenario_layout(spark, sf0001)
    return {
        "new": lay.new.count(),
        "runs": lay.subtotals.count(),
        "details": lay.details.collect(),
        "subtotals": lay.subtotals.collect(),
        "types": lay.type_layout.collect(),
        "master": lay.master_layout.collect(),
        "order": lay.types.collect(),
    }


def test_master_line_count(layout):
    assert len(layout["master"]) == layout["new"] + 2 * layout["runs"]
    assert sorted(r.line_no for r in layout["master"]) == list(range(1, len(layout["master"]) + 1))


def test_type_lines_are_consecutive(layout):
    by_type = collections.defaultdict(list)
    for r in layout["types"]:
        by_type[r.sale_type].append(r.line_no)
    for lines in by_type.values():
        assert sorted(lines) == list(range(1, len(lines) + 1))


def test_subtotals_add_up(layout):
    sums = collections.defaultdict(lambda: [0, 0])
    for d in layout["details"]:
        key = (d.sale_type, d.run_id)
        sums[key][0] += 1
        sums[key][1] += round(d.t_bank_transfer, 2)
    for s in layout["subtotals"]:
        assert sums[(s.sale_type, s.run_id)] == [s.new_rows, s.bank_transfer]


def test_runs_follow_report_order(layout):
    by_type = collections.defaultdict(list)
    for d in layout["details"]:
        by_type[d.sale_type].append(d)
    for rows in by_type.values():
        rows.sort(key=lambda d: d.line_no)
        run, last = 0, None
        for d in rows:
            if d.sale_no != last:
                run += 1
                last = d.sale_no
            assert d.run_id == run


def test_master_csv_is_the_layout(spark, sf0001):
    lines = [r.text for r in inc.master_csv_export(spark, sf0001).orderBy("line_no").collect()]
    master = inc.master_layout(spark, sf0001).orderBy("line_no").collect()
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(DISPLAY_HEADERS)
    for r in master:
        writer.writerow(["" if r[c] is None else r[c] for c in REPORT_COLUMNS])
    assert lines == out.getvalue().split("\r\n")[:-1]


def test_snapshot_csv_round_trip(spark, sf0001):
    lines = inc.snapshot_csv_write(spark, sf0001).orderBy("line_no").collect()
    parsed = list(csv.reader(io.StringIO("\r\n".join(r.text for r in lines) + "\r\n", newline="")))
    assert parsed[0] == DISPLAY_HEADERS
    want = [tuple("" if v is None else v for v in r) for r in report_projection(spark, sf0001).collect()]
    assert as_multiset(map(tuple, parsed[1:])) == as_multiset(want)


def test_snapshot_csv_read_equals_baseline_report(spark, sf0001):
    got = inc.snapshot_csv_read(spark, sf0001).collect()
    sql = report_projection_sql("2026-06-01 00:00:00", entered_before="2026-06-01 00:00:00")
    want = [tuple("" if v is None else v for v in r) for r in duck_for(sf0001).execute(sql).fetchall()]
    assert as_multiset(got) == as_multiset(want)


def test_snapshot_advance_skips_the_failed_run(spark, sf0001):
    got = inc.snapshot_advance(spark, sf0001).collect()
    assert {r.run_date for r in got} == {dt.date(2026, 7, 1)}
    sql = report_projection_sql("2026-07-01 00:00:00", entered_before="2026-07-01 00:00:00")
    want = [tuple("" if v is None else v for v in r) for r in duck_for(sf0001).execute(sql).fetchall()]
    assert as_multiset(tuple(r)[1:] for r in got) == as_multiset(want)


def _files(folder):
    found = []
    for root, _, names in os.walk(folder):
        for n in names:
            if n.startswith("part-"):
                with open(os.path.join(root, n), "rb") as f:
                    found.append((os.path.relpath(root, folder), f.read()))
    return sorted(found)


def test_retry_equals_clean_run(spark, sf0001):
    src = load_sources(spark, sf0001)
    routes = read_table(spark, sf0001, "report_routes")
    outs = []
    for stop in (False, True):
        work = tempfile.mkdtemp(prefix="gavel-retry-")
        state, out = os.path.join(work, "state"), os.path.join(work, "out")
        store = BaselineStore(spark, state)
        seed_baseline(spark, src, store, inc.BASELINE_AS_OF, entered_before=inc.BASELINE_AS_OF)
        if stop:
            with pytest.raises(inc.RunStopped):
                run_report(spark, src, routes, state, out, inc.REPORT_AS_OF,
                           after_step=inc._stop_after("type_reports"))
            assert store.latest()[0] == "2026-06-01"
        manifest = run_report(spark, src, routes, state, out, inc.REPORT_AS_OF)
        assert store.latest()[0] == "2026-07-01"
        commits = store.commits().groupBy("run_id").count().collect()
        assert all(c["count"] == 1 for c in commits)
        outs.append((sorted(map(tuple, manifest.collect())),
                     _files(RunPaths(out, "2026-07-01").folder)))
    assert outs[0] == outs[1]


def test_backfill_resumes_and_matches_brute_force(spark, odd):
    src = load_sources(spark, odd)
    work = tempfile.mkdtemp(prefix="gavel-backfill-")
    state, out = os.path.join(work, "state"), os.path.join(work, "new")
    first, last = dt.date(2026, 6, 20), dt.date(2026, 6, 26)
    # An older baseline in the store must not become the first day's.
    seed_baseline(spark, src, BaselineStore(spark, state), dt.datetime(2026, 3, 1))
    inc.backfill(spark, src, state, out, first, dt.date(2026, 6, 22))
    got = inc.backfill(spark, src, state, out, first, last).collect()
    con = duck_for(odd)
    want = []
    day = first
    while day <= last:
        cur = report_projection_sql(f"{day} 00:00:00", entered_before=f"{day} 00:00:00")
        prev_day = day - dt.timedelta(days=1)
        prev = report_projection_sql(f"{prev_day} 00:00:00", entered_before=f"{prev_day} 00:00:00")
        from gavel.operators.diff import new_rows_sql
        for r in con.execute(new_rows_sql(cur, prev)).fetchall():
            want.append((day, *r))
        day += dt.timedelta(days=1)
    assert as_multiset(got) == as_multiset(want)


def test_backfill_stores_a_lasting_row_once(spark, odd):
    src = load_sources(spark, odd)
    state, out = (os.path.join(tempfile.mkdtemp(prefix="gavel-spans-"), d) for d in ("state", "new"))
    first, last = dt.date(2026, 6, 20), dt.date(2026, 6, 26)
    inc.backfill(spark, src, state, out, first, last).count()
    store = BaselineStore(spark, state)
    report = inc.rendered_report(src, dt.datetime(2026, 6, 26), entered_before=dt.datetime(2026, 6, 26))
    want = report.select(*REPORT_COLUMNS).fillna("").collect()
    assert as_multiset(store.read("2026-06-26").fillna("").collect()) == as_multiset(want)
    assert len(store.committed_days()) == 8
    stored = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(state, "snapshots")).count()
    assert stored < 2 * len(want)


def _plain(value):
    from decimal import ROUND_HALF_UP, Decimal
    if value is None:
        return None
    return str(Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_subtotal_layout_matches_a_plain_python_layout(spark, sf0001):
    from decimal import ROUND_HALF_UP, Decimal

    new = inc.scenario_new_rows(spark, load_sources(spark, sf0001)).collect()
    by_type = collections.defaultdict(list)
    for r in new:
        by_type[r.sale_no[:2]].append(r)
    money = ["amount", "left_to_pay", "net_total", "bank_transfer"]
    want = []
    for sale_type, rows in by_type.items():
        rows.sort(key=lambda r: (r.t_sale_date is not None, r.t_sale_date or dt.datetime.min,
                                 r.sale_no, r.t_statement_no, r.t_payment_date))
        runs, current = [], None
        for r in rows:
            if current is None or r.sale_no != current[0].sale_no:
                current = []
                runs.append(current)
            current.append(r)
        line = 0
        for i, run in enumerate(runs):
            for r in run:
                line += 1
                cells = [r[c] for c in REPORT_COLUMNS]
                for c in money:
                    cells[REPORT_COLUMNS.index(c)] = _plain(r[f"t_{c}"])
                want.append((sale_type, line, 0, *cells))
            line += 1
            cells = [""] * len(REPORT_COLUMNS)
            cells[0] = "Subtotal:"
            for c in money:
                values = [Decimal(r[f"t_{c}"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                          for r in run if r[f"t_{c}"] is not None]
                cells[REPORT_COLUMNS.index(c)] = str(sum(values)) if values else ""
            want.append((sale_type, line, 1, *cells))
            if i < len(runs) - 1:
                line += 1
                want.append((sale_type, line, 2, *(["-"] * len(REPORT_COLUMNS))))
    got = [tuple(r) for r in inc.subtotal_layout(spark, sf0001).collect()]
    assert sorted(got, key=lambda t: (t[0], t[1])) == sorted(want, key=lambda t: (t[0], t[1]))
