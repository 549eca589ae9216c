"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from marquee.plans import jobs
from marquee.plans.oracle import ORACLE_SQL
from tests.frames import diff, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_statement(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    rows = [tuple(r) for r in result.collect()]
    columns, expected = duckdb_rows(sf001, ORACLE_SQL[name])
    assert list(result.columns) == columns
    problem = diff(rows, expected)
    assert not problem, problem
