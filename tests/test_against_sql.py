"""Every query with a plain SQL statement returns the same rows as DuckDB
running that statement over the same tables (typical and odd tables)."""

from __future__ import annotations

import pytest

from flightops import jobs
from flightops.plans.plain_sql import all_plain_sql
from tests.compare import assert_same_rows
from tests.conftest import duck, folder

SQL = all_plain_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, scale):
    path = folder(scale)
    actual = getattr(jobs, name)(spark, path).collect()
    expected = duck(path).execute(SQL[name]).fetchall()
    assert_same_rows(actual, expected)


def test_result_columns_match_sql(spark):
    path = folder("sf0.001")
    con = duck(path)
    for name, sql in SQL.items():
        df = getattr(jobs, name)(spark, path)
        cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert df.columns == cols, name
