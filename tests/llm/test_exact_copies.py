"""Exact copies against SQL, with weak keys that force chains and tiny buckets that force splits."""

import os

import duckdb
import pytest

from gavel.llm.exact_copies import EXACT_COPIES_SQL, build_directory, exact_copies, text_entries
from gavel.llm.storage import read_documents

TEXTS = ["A b", "a B", None, "", "É", "é", "x" * 300_000, "a b ", *["hot"] * 40, *(f"text {i % 50}" for i in range(200))]


def expected(table):
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.execute(EXACT_COPIES_SQL).fetchall())


@pytest.mark.parametrize(("capacity", "bits"), [(None, 64), (100, 64), (100, 3), (1, 1)])
def test_groups_match_sql_however_the_index_is_split(documents, capacity, bits):
    docs = documents(TEXTS)
    got = sorted(map(tuple, exact_copies(docs, capacity, bits).collect()))
    assert got == expected(docs.toArrow())


def test_source_tables_match_sql(spark):
    docs = read_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert sorted(map(tuple, exact_copies(docs).collect())) == expected(docs.toArrow())


def test_directory_splits_until_buckets_fit(documents):
    entries = text_entries(documents([f"text {i:03}" for i in range(400)]))
    starts = build_directory(entries, 400)
    keys = sorted(r.key for r in entries.collect())
    loads = [sum(8 * (a <= k < b) for k in keys) for a, b in zip(starts, [*starts[1:], 1 << 63], strict=True)]
    assert max(loads) <= 400 and sum(loads) == 3200
    assert starts[0] == -(1 << 63) or loads[0] > 0


def test_empty_table(documents, spark):
    assert exact_copies(documents(["x"]).limit(0)).count() == 0
