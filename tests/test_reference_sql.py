"""Each job with reference SQL returns the rows the SQL states (DuckDB, sf0.01 and
the odd-rows copy)."""

from __future__ import annotations

import os

import pytest

from halfstar.plans import queries as Q
from halfstar.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, run_duckdb

JOBS = {name: getattr(Q, name) for name in REFERENCE_SQL}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).toPandas()
    want = run_duckdb(REFERENCE_SQL[name], sf001)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same on a copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    got = JOBS[name](spark, odd).toPandas()
    want = run_duckdb(REFERENCE_SQL[name], odd)
    assert_same_rows(got, want)
