"""Approximate and sampled jobs against exact brute-force answers."""

import collections
import math

import pytest

from helpers import duck_for
from gavel.plans import analytics_jobs as ana


@pytest.fixture(scope="module")
def con(sf001):
    return duck_for(sf001)


def test_approx_vendors_within_five_percent(spark, sf001, con):
    got = {r.sale_type: r.vendors for r in ana.approx_vendors_per_type(spark, sf001).collect()}
    exact = dict(con.execute(
        "SELECT substr(d.sale_no, 1, 2), count(DISTINCT s.vendor_ref) FROM statements s "
        "JOIN sale_details d ON d.sale_id = s.sale_id GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * n, (t, got[t], n)


def _rank_ok(values, answer, q):
    below = sum(1 for v in values if v <= answer)
    return abs(below / len(values) - q) <= 0.01 + 1e-9 and answer in values


def test_approx_hammer_quantiles_by_rank(spark, sf001, con):
    rows = con.execute(
        "SELECT substr(d.sale_no, 1, 2), CAST(t.hammer_ex_vat AS DOUBLE) FROM lot_details t "
        "JOIN sale_details d ON d.sale_id = t.sale_id WHERE t.hammer_ex_vat IS NOT NULL").fetchall()
    by_type = collections.defaultdict(list)
    for t, v in rows:
        by_type[t].append(v)
    got = ana.approx_hammer_quantiles(spark, sf001).collect()
    assert {r.sale_type for r in got} == set(by_type)
    for r in got:
        values = by_type[r.sale_type]
        assert r.lots == len(values)
        for q, answer in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, answer, q), (r.sale_type, q, answer)


def test_approx_payment_median_by_rank(spark, sf001, con):
    rows = con.execute(
        "SELECT CASE WHEN method IS NULL THEN 'none' "
        "WHEN lower(rtrim(method, ' ')) = 'cheque' THEN 'cheque' "
        "WHEN lower(rtrim(method, ' ')) IN ('contra', 'xko') THEN 'contra' ELSE 'other' END, "
        "CAST(amount AS DOUBLE) FROM statement_payments WHERE amount IS NOT NULL").fetchall()
    by_bucket = collections.defaultdict(list)
    for b, v in rows:
        by_bucket[b].append(v)
    for r in ana.approx_payment_median(spark, sf001).collect():
        assert r.payments == len(by_bucket[r.bucket])
        assert _rank_ok(by_bucket[r.bucket], r.median_amount, 0.5)


def test_audit_sample_is_independent_and_repeatable(spark, sf001):
    from gavel.plans.report_jobs import paid_statements
    report = paid_statements(spark, sf001)
    first = ana.audit_sample(spark, sf001).collect()
    again = ana.audit_sample(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    keys = [(r.statement_no, r.payment_date) for r in first]
    assert len(keys) == len(set(keys))
    whole = report.collect()
    index = {(r.statement_no, r.payment_date): r for r in whole}
    assert all(k in index for k in keys)

    def within(k, n):
        return abs(k - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1

    assert within(len(first), len(whole))
    per_type = collections.Counter(index[k].sale_no[:2] for k in keys)
    totals = collections.Counter(r.sale_no[:2] for r in whole)
    for t, n in totals.items():
        assert within(per_type.get(t, 0), n), t


def test_delay_model_beats_constants_on_held_out_statements(spark, sf001):
    from gavel.operators.delay_model import held_out_error, waits
    from gavel.sources.tables import load_sources
    found = held_out_error(waits(load_sources(spark, sf001), "2026-07-01"))
    print(found)
    assert found.chance < 0.8 * found.constant_chance
    assert found.days <= found.constant_days


def test_open_statements_are_scored_by_their_age(spark, sf001):
    unpaid = {r.statement_no for r in ana.unpaid_statements(spark, sf001).collect()}
    rows = ana.payment_delay_model(spark, sf001).collect()
    assert len({r.statement_no for r in rows} & unpaid) > 0.8 * len(unpaid)
    assert all(0 <= r.chance_of_payment <= 1 and (r.expected_further_days is None or r.expected_further_days > 0) for r in rows)
    by_age = sorted((r.days_open, r.chance_of_payment) for r in rows)
    assert by_age[0][1] > 2 * by_age[-1][1]


def test_waits_on_a_small_table(spark):
    from gavel.operators.delay_model import fit_waits
    # Of ten made-up statements, half were paid after two days and half are still open after 400.
    rows = [(i, "AA", 2 if i % 2 else 400, bool(i % 2)) for i in range(10)]
    table = {r.age: r for r in fit_waits(spark.createDataFrame(rows, "statement_no long, sale_type string, days int, paid boolean")).collect()}
    assert table[0].chance_soon == pytest.approx(0.5) and table[0].further_days == pytest.approx(2)
    assert table[2].chance_soon == 0 and table[2].further_days is None
