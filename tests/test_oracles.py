"""Every query with reference SQL returns exactly what DuckDB returns on the same tables."""

from __future__ import annotations

import os

import pytest
from compare import data_root, diff, duck_connection, duck_rows, spark_rows

from geomarts import jobs
from geomarts.oracle_sql import oracle_queries

ORACLES = oracle_queries()

# The marts and their building blocks, also checked on the small table set
# full of nulls, repeated rows and repeated keys.
ODD_CHECKED = (
    "dedup_events",
    "located_events",
    "event_rejects",
    "current_city",
    "home_city",
    "visits",
    "user_mart",
    "zone_mart",
    "friend_mart",
    "contact_components",
    "contact_triangles",
    "nearest_users",
    "placed_events",
    "user_haunts",
)


def _check(spark, data_dir: str, name: str) -> None:
    con = duck_connection(data_dir)
    df = getattr(jobs, name)(spark, data_dir)
    got = spark_rows(df)
    cols, want = duck_rows(con, ORACLES[name])
    assert df.columns == cols
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name):
    _check(spark, f"{data_root()}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = f"{data_root()}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    _check(spark, odd, name)
