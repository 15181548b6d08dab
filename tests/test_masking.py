"""Masked extracts: one-to-one references, names without a trace of the real ones, and an unchanged report."""

import os
import re

import pytest
from pyspark.sql import functions as F

from gavel.functions.masking import masked_reference
from gavel.plans.report_jobs import paid_statements
from gavel.plans.source_jobs import masked_extract
from gavel.sources.masked import EXTRACT_TABLES, write_masked_copies
from gavel.sources.tables import read_table

KEY = "made up for this test"


def test_references_are_paired_off(spark):
    edges = [(n,) for n in (0, -1, 2**63 - 1, -2**63, 2**32, None)]
    refs = spark.range(20_000).union(spark.createDataFrame(edges[1:], "id long"))
    once = refs.select("id", masked_reference(F.col("id"), KEY).alias("masked"))
    rows = once.select("id", "masked", masked_reference(F.col("masked"), KEY).alias("back")).collect()
    assert all(r.back == r.id and (r.id is None or r.masked != r.id) for r in rows)
    assert len({r.masked for r in rows}) == len(rows)
    other = {r[0] for r in refs.select(masked_reference(F.col("id"), KEY + "!")).collect()}
    assert len(other & {r.masked for r in rows}) == 1  # only NULL
    with pytest.raises(ValueError):
        masked_reference(F.col("id"), "")


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_copies_hold_no_names(spark, request, tmp_path, data):
    folder, out = request.getfixturevalue(data), str(tmp_path / "copies")
    write_masked_copies(spark, folder, out, KEY)
    assert sorted(os.listdir(out)) == sorted(f"{t}.parquet" for t in EXTRACT_TABLES)
    real, masked = read_table(spark, folder, "client_accounts"), read_table(spark, out, "client_accounts")
    by_ref = {r.client_ref: r for r in masked.collect()}
    pairs = real.select("*", masked_reference(F.col("client_ref"), KEY).alias("new")).collect()
    assert len(by_ref) == len(pairs) > 0
    for old in pairs:
        new = by_ref[old.new]
        names = old[1:6]
        words = {w for n in names if n for w in re.findall(r"[^\W\d_]{3,}", n.lower())}
        for before, after in zip(names, new[1:6]):
            if before is None or not before.strip():
                assert after == before
            else:
                assert after != before and not words & set(re.findall(r"[^\W\d_]{3,}", after.lower()))
    assert read_table(spark, out, "statements").where("notes is not null").count() == 0
    for name in ("statement_payments", "statement_lines", "lot_details", "sale_details", "vat_rates"):
        left, right = read_table(spark, folder, name), read_table(spark, out, name)
        assert left.exceptAll(right).isEmpty() and left.count() == right.count()


def test_report_of_the_copies_is_the_same(spark, sf001):
    want = {(r.statement_no, r.payment_date): r for r in paid_statements(spark, sf001).collect()}
    got = masked_extract(spark, sf001, KEY).collect()
    refs = set()
    assert len(got) == len(want) > 0
    for new in got:
        old = want[new.statement_no, new.payment_date]
        for column in set(old.asDict()) - {"vendor_ref", "account_name", "payee", "notes"}:
            assert new[column] == old[column], column
        assert all((new[c] is None) == (old[c] is None) for c in ("account_name", "payee"))
        refs.add((old.vendor_ref, new.vendor_ref))
    assert len(refs) == len({a for a, _ in refs}) == len({b for _, b in refs})
    assert all(a != b for a, b in refs)
