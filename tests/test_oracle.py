"""Each job against its DuckDB statement, on the sample exports and on the
small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from costlake.plans import jobs
from costlake.plans.oracle import oracle_queries

import frames

STATEMENTS = oracle_queries()


def _compare(spark, tables_dir: str, name: str) -> None:
    con = frames.duck(tables_dir)
    cols, got = frames.spark_rows(getattr(jobs, name)(spark, tables_dir))
    want_cols, want = frames.duck_rows(con, STATEMENTS[name])
    assert cols == want_cols
    problems = frames.diff(got, want, columns=cols)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement_on_sample(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement_on_odd_rows(spark, odd, name):
    _compare(spark, odd, name)


def test_every_statement_names_a_job():
    missing = [n for n in STATEMENTS if not hasattr(jobs, n)]
    assert not missing


ZONE_SENSITIVE = ["build_gross_ledger", "check_freshness", "hourly_pattern", "daily_trend", "quarterly_forecast", "ml_features_export"]
