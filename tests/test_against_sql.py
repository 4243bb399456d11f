"""Each query with a plain-SQL statement returns the same multiset of rows
as DuckDB running that statement over the same tables."""

from __future__ import annotations

import pytest

from paytrail import jobs
from paytrail.operators import sql_equivalents
from tests.compare import assert_same, duck

STATEMENTS = sql_equivalents.BY_QUERY | sql_equivalents.FROM_SILVER


@pytest.fixture(scope="module")
def database(spark):
    """DuckDB over the Bronze tables of a folder and the Silver tables made from them."""
    known = {}

    def get(tables_dir):
        if tables_dir not in known:
            known[tables_dir] = duck(tables_dir)
            for name in ("silver_users", "silver_transactions", "silver_app_events"):
                known[tables_dir].register(name, getattr(jobs, name)(spark, tables_dir).toArrow())
        return known[tables_dir]

    return get


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_sql(spark, database, name, which, sf001, odd_dir):
    tables_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(getattr(jobs, name)(spark, tables_dir), database(tables_dir), STATEMENTS[name])
