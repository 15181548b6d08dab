"""Every job with reference SQL equals it, on the odd-rows copy and on sf0.001."""

import pytest

from helpers import assert_same_rows, duck_for
from gavel.plans.catalog import JOBS, REFERENCE_SQL

# Jobs that write many versions or files; checked on the odd-rows copy only.
SLOW = {"source_landing", "statements_upsert", "change_stream_upsert"}


@pytest.fixture(scope="module")
def ducks(odd, sf0001):
    return {"odd": (odd, duck_for(odd)), "sf0.001": (sf0001, duck_for(sf0001))}


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, ducks, name, data):
    if data != "odd" and name in SLOW:
        pytest.skip("checked on the odd-rows copy")
    folder, con = ducks[data]
    assert_same_rows(JOBS[name](spark, folder), con, REFERENCE_SQL[name])
