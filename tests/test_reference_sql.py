"""Every report with reference SQL returns exactly what the SQL states."""

import pytest

from oracle_compare import diff, duckdb_over, duckdb_rows, spark_rows
from oracle_compare import data_dir
from promoledger.plans import jobs
from promoledger.plans.oracles import oracle_queries

SQL = oracle_queries()
# Report names whose job function carries a more specific name.
JOB_NAMES = {"business_day": "business_day_of_orders"}
ORDERED = {"sort_report"}
SLOW = {"sheet_backfill", "tracked_metrics_run"}


def job(name):
    return getattr(jobs, JOB_NAMES.get(name, name))


@pytest.fixture(scope="module")
def cons():
    return {}


def _check(spark, cons, folder, name):
    if folder not in cons:
        cons[folder] = duckdb_over(folder)
    expected_cols, expected = duckdb_rows(cons[folder], SQL[name])
    actual_cols, actual = spark_rows(job(name)(spark, folder))
    assert actual_cols == expected_cols
    problem = diff(expected, actual, ordered=name in ORDERED)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_at_sf001(spark, cons, name):
    _check(spark, cons, data_dir("sf0.01"), name)


@pytest.mark.parametrize("name", sorted(set(SQL) - SLOW))
def test_matches_sql_on_odd_rows(spark, cons, name):
    _check(spark, cons, data_dir("odd"), name)


def test_every_sql_has_a_job():
    for name in SQL:
        assert callable(job(name)), name
