"""Reports from the loaded star: the same rows as from the feeds that were loaded into it."""

from __future__ import annotations

import threading

import pytest
from turnstile.plans.common import fact
from turnstile.plans.loading import star_load
from turnstile.sources.sinks import run_dir
from turnstile.sources.tables import Tables
from turnstile.sources.warehouse import StarTables


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    warehouse = run_dir(spark, "test_report_tables")
    with pytest.raises(LookupError):
        StarTables(spark, warehouse, odd_dir).games
    star_load(spark, Tables(spark, odd_dir), warehouse, "2026-01-15 09:30:00")
    return StarTables(spark, warehouse, odd_dir)


def test_the_star_gives_tickets_without_a_shuffle(star):
    plan = fact(star, "game_id", "price_paid", "discount")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "revenue" in plan and "fees" not in plan
