"""Every job that has an independent DuckDB query is compared with it at sf0.01."""

from __future__ import annotations

from pathlib import Path

import pytest

from erp_marts import jobs
from tests.oracle import SQL_DIR, assert_same, duck_connection, read_sql

#: Jobs whose row order is part of the result.
ORDERED = {"partner_balances", "login_activity", "earliest_attendance_rows"}

NAMES = sorted(p.stem for p in Path(SQL_DIR).glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck, read_sql(name), ordered=name in ORDERED)


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    """The same comparison on the small copy with NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck_odd, read_sql(name), ordered=name in ORDERED)
