"""The jobs on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tests.compare import rows_equal
from tests.test_jobs_against_sql import JOBS
from turnstile.plans import forecasting, kpis, loading


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    ok, why = rows_equal(job(spark, odd_dir).collect(), duck_odd.execute(sql).fetchall())
    assert ok, why


@pytest.mark.parametrize(
    "job", [forecasting.forecast_job, loading.load_fact_renewals, loading.assign_surrogate_ids, kpis.approx_buyers_by_game]
)
def test_jobs_without_sql_run_on_odd_rows(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0


def test_approx_buyers_within_five_percent_and_exact_when_small(spark, sf01):
    est = kpis.approx_buyers_by_game(spark, sf01)
    from turnstile.operators.facts import ticket_fact
    from turnstile.sources.tables import Tables

    exact = ticket_fact(Tables(spark, sf01).tickets, ["game_id"]).groupBy("game_id").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, "game_id").collect()
    assert len(rows) == est.count()
    for r in rows:
        assert r.tickets == r.n
        if r.exact < 100:
            assert r.buyers_estimate == r.exact
        else:
            assert abs(r.buyers_estimate - r.exact) <= 0.05 * r.exact


def test_surrogate_ids_unique_and_above_start(spark, sf01):
    out = loading.assign_surrogate_ids(spark, sf01)
    agg = out.agg(F.min("renewal_id"), F.count_distinct("renewal_id"), F.count(F.lit(1))).first()
    assert agg[0] > 1000 and agg[1] == agg[2]


def test_renewal_reload_count(spark, sf01):
    from turnstile.sources.tables import Tables

    r = Tables(spark, sf01).renewals
    n = r.count()
    keyed = r.filter(F.col("season").isNotNull() & F.col("renewal_date").isNotNull()).count()
    out = loading.load_fact_renewals(spark, sf01)
    assert out.count() == 2 * n - keyed
    assert out.select("renewal_id").distinct().count() == out.count()


def test_forecast_job_replaces_future_rows(spark, sf01):
    out = forecasting.forecast_job(spark, sf01)
    from turnstile.sources.tables import Tables

    stored = Tables(spark, sf01).forecasts
    kept = stored.filter(F.col("forecast_date") < F.lit("2026-01-15").cast("date")).count()
    new = forecasting.forecast_aggregate(spark, sf01).count() + forecasting.forecast_per_game(spark, sf01).count()
    assert out.count() == kept + new
    max_stored = stored.agg(F.max("forecast_id")).first()[0]
    fresh = out.filter(F.col("created_at") == F.lit("2026-01-15 09:30:00").cast("timestamp_ntz"))
    assert fresh.count() == new
    assert fresh.agg(F.min("forecast_id")).first()[0] > max_stored
    assert out.select("forecast_id").distinct().count() == out.count()


def test_forecast_job_rows_are_the_new_forecasts_rounded(spark, sf01):
    from decimal import ROUND_HALF_UP, Decimal

    from turnstile.sources.tables import Tables

    out = forecasting.forecast_job(spark, sf01)
    stored = Tables(spark, sf01).forecasts
    kept = {tuple(r) for r in stored.filter(F.col("forecast_date") < F.lit("2026-01-15").cast("date")).collect()}
    got_kept = {tuple(r) for r in out.filter(F.col("forecast_date") < F.lit("2026-01-15").cast("date")).filter(
        F.col("created_at") != F.lit("2026-01-15 09:30:00").cast("timestamp_ntz")).collect()}
    assert got_kept == kept
    new = forecasting.forecast_aggregate(spark, sf01).unionByName(forecasting.forecast_per_game(spark, sf01)).collect()
    want = sorted(
        (r.game_id, r.forecast_date, r.metric, Decimal(repr(r.forecast_value)).quantize(Decimal("0.01"), ROUND_HALF_UP), r.model)
        for r in new
    )
    fresh = out.filter(F.col("created_at") == F.lit("2026-01-15 09:30:00").cast("timestamp_ntz"))
    got = sorted((r.game_id, r.forecast_date, r.metric, r.forecast_value, r.model) for r in fresh.collect())
    assert got == want
