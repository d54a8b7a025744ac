"""Every job that has a SQL statement of its result matches that SQL on DuckDB."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import rows_equal
from turnstile.plans import forecasting, governance, kpis, loading, planning, reports, timeseries

MODULES = (kpis, timeseries, reports, forecasting, loading, governance, planning)


def _jobs_with_sql():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=name))
    return out


JOBS = _jobs_with_sql()


def test_every_module_has_checked_jobs():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, sf01, duck01, job, sql):
    df = job(spark, sf01)
    got = df.collect()
    want = duck01.execute(sql).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, why
    assert len(df.columns) == len(duck01.execute(sql).description)
