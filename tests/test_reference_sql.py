"""Every job that has reference SQL beside it returns exactly that SQL's rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import taskcast.jobs
from tests.oracle import assert_matches, reference_sql

SQL = reference_sql()


def _jobs():
    found = {}
    for mod in pkgutil.iter_modules(taskcast.jobs.__path__):
        m = importlib.import_module(f"taskcast.jobs.{mod.name}")
        for name in SQL:
            if hasattr(m, name):
                found[name] = getattr(m, name)
    return found


JOBS = _jobs()


def test_every_sql_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_matches(JOBS[name](spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    from tests.conftest import odd_dir

    odd = odd_dir()
    assert_matches(JOBS[name](spark, odd), SQL[name], odd)
