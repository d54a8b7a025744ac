"""Planning jobs, summaries and backtest on small cases worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile.operators.loads import stage_tickets
from turnstile.plans import planning
from turnstile.plans.forecasting import backtest
from turnstile.plans.summaries import build_summaries, refresh_summaries, summarize
from turnstile.sources.schemas import FEEDS
from turnstile.sources.sinks import write_ticket_fact

DAY = dt.date.fromisoformat


def ticket(ticket_id, sold, seen, price=10, customer=1, game=24001, channel=1, discount=None):
    when = dt.datetime.fromisoformat
    return (ticket_id, 1, game, customer, channel, Decimal(price), discount, when(sold), None, False, ticket_id, "f.csv", when(seen))


def tables_of(spark, **feeds) -> str:
    """A folder with these rows as feed tables."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("tickets", "games", "attendance", "forecasts", "customers", "renewals"):
        spark.createDataFrame(feeds.get(name, []), FEEDS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_restated_revenue_is_split_by_cause(spark):
    rows = [
        ticket(1, "2025-01-10", "2025-01-11", 10),
        ticket(1, "2025-01-10", "2025-01-11", 10),  # a replay
        ticket(2, "2025-01-20", "2025-01-21", 20),
        ticket(2, "2025-01-20", "2025-03-01", 0),  # refunded after the close
        ticket(3, "2025-01-31", "2025-02-01 23:59:59", 5),  # just in time
        ticket(4, "2025-01-31", "2025-02-02", 7),  # late
        ticket(5, "2025-01-05", "2025-01-06", 40),
        ticket(5, "2025-02-05", "2025-02-06", 40),  # moved to the next month
        ticket(6, "2025-01-05", "2025-01-06", 90, customer=None),
    ]
    got = planning.restatement_by_month(spark.createDataFrame(rows, FEEDS["tickets"])).collect()
    assert sorted((r.sale_month, *map(int, r[1:])) for r in got) == [("2025-01", 75, 7, -60, 22, 1), ("2025-02", 40, 0, 0, 40, 0)]


def test_pace_compares_games_at_the_same_distance(spark):
    games = [(1, "2025-01-06", "Weeknight"), (2, "2025-01-07", "Weeknight"), (3, "2025-02-03", "Weeknight"), (4, "2025-02-01", "Other"), (5, None, "Other")]
    games = spark.createDataFrame([(g, d and DAY(d), t) for g, d, t in games], "game_id int, game_date date, day_type string")
    sold = [(1, "2025-01-01"), (1, "2025-01-02"), (1, "2025-01-06"), (3, "2025-01-20"), (3, "2025-01-29"), (3, "2025-01-30"), (9, "2025-01-01")]
    sold = spark.createDataFrame([(g, dt.datetime.fromisoformat(d)) for g, d in sold], "game_id int, sale_date timestamp_ntz")
    got = {r.game_id: tuple(r)[3:] for r in planning.sales_pace(games, sold, DAY("2025-01-30")).collect()}
    # Four days out, game 1 had sold the ticket of January 1 and game 2 none: half a ticket a game, one and a half in the end.
    assert got == {3: (4, 2, 0.5, 1.5, 4.0, 3.0), 4: (2, 0, None, None, None, None)}


def test_quarters_put_three_facts_side_by_side(spark):
    folder = tables_of(
        spark,
        games=[(1, "2024-25", "A", DAY("2025-01-06"), None, None, None)] * 2,
        tickets=[ticket(1, "2024-02-01", "2024-02-02", 50, game=1), ticket(2, "2025-02-01", "2025-02-02", 75, game=1), ticket(3, "2025-02-01", "2025-02-02", 9, game=7)],
        attendance=[(1, 80, 5, None), (8, 3, 0, None)],
        forecasts=[(i, 1, DAY("2025-03-01"), m, Decimal(v), "", dt.datetime(2025, 1, 1)) for i, (m, v) in enumerate([("Attendance", 60), ("Attendance", 40), ("Revenue", 5)])],
    )
    got = {tuple(r)[:3]: [x if x is None else float(x) for x in tuple(r)[3:]] for r in planning.measures_by_quarter_day_type(spark, folder).collect()}
    assert got == {
        (2024, 1, "Weeknight"): [50, 1, None, None, None, None, None, None],
        (2025, 1, "Weeknight"): [75, 1, 80, 100, 5, 50, 0.5, 0.25],
        (2025, 1, None): [9, 1, None, None, None, None, None, None],
        (None, None, None): [None, 0, 3, None, None, None, None, 1],
    }


def test_account_profiles_add_up_to_all_revenue(spark):
    folder = tables_of(
        spark,
        customers=[(1, 10, None, None, None, None), (1, 10, None, None, None, None), (2, 10, None, None, None, None), (3, None, None, None, None, None)],
        tickets=[ticket(i, "2025-02-01", "2025-02-02", 5, customer=c, game=g) for i, (c, g) in enumerate([(1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (99, 1)])],
        renewals=[(4, 11, p, s, None, None, None, None) for p, s in ((1, "2023-24"), (1, "2023-2024"), (2, "2024-25"), (None, "2022-23"), (1, None))],
    )
    got = {r.account_id: (r.customers, r.tickets, r.games, int(r.revenue), r.plan_seasons, r.upsell_target) for r in planning.account_profile(spark, folder).collect()}
    assert got == {10: (2, 4, 3, 20, 0, True), 11: (0, 0, 0, 0, 2, False), None: (1, 2, 1, 10, 0, False)}


def test_lift_of_groups_below_the_overall_rate(spark):
    rows = [(1, 1, 1, "2024-25", None, True, None, Decimal(100)), (1, 1, 1, "2024-25", None, True, None, Decimal(100)), (1, 1, 1, "2023-24", None, False, None, None),
            (2, 2, 1, "2024-2025", None, False, None, None), (3, 3, 2, "2024-25", None, True, None, Decimal(60)), (3, 3, 2, None, None, None, None, None)]
    customers = [(1, 1, " Family", None, None, None), (2, 2, "family", None, None, None)]
    got = planning.renewal_lift(spark.createDataFrame(rows, FEEDS["renewals"]), spark.createDataFrame(customers, FEEDS["customers"])).collect()
    got = {(r.plan_id, r.segment): tuple(r)[2:] for r in got}
    # Two of five account seasons renewed; plan 1 did so once in three.
    assert got[1, "family"] == (3, pytest.approx(1 / 3), 0.4, 2, pytest.approx(2 / 15), pytest.approx(200 / 15))
    assert got[2, None] == (2, 0.5, 0.4, 1, 0.0, 0.0)


def test_summaries_follow_moved_refunded_and_withdrawn_tickets(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = [ticket(1, "2025-01-06", "2025-02-01"), ticket(2, "2025-01-07", "2025-02-01"), ticket(3, "2025-03-05", "2025-03-06", channel=None),
           ticket(4, "2025-04-01", "2025-04-02", customer=2), ticket(5, "2025-01-31", "2025-02-01", customer=3)]
    write_ticket_fact(stage_tickets(spark.createDataFrame(old, FEEDS["tickets"]), "2025-05-01"), f"{base}/fact")
    build_summaries(spark, f"{base}/fact", f"{base}/1")
    new = [ticket(2, "2025-02-01", "2025-05-02", 4), ticket(4, "2025-04-01", "2025-05-02", customer=None), ticket(6, "2025-01-08", "2025-05-02")]
    staged = spark.createDataFrame(new, FEEDS["tickets"])
    got = refresh_summaries(spark, f"{base}/fact", staged, "2025-05-03", f"{base}/1", f"{base}/2", f"{base}/batch").collect()
    got = {(r.grain, str(r.period_start), r.sales_channel_id): (int(r.revenue), r.tickets, r.buyers, r.changed) for r in got}
    assert got == {
        ("month", "2025-01-01", 1): (30, 3, 2, False),  # one ticket left, a like one came: the same sums
        ("month", "2025-02-01", 1): (4, 1, 1, True),
        ("month", "2025-03-01", None): (10, 1, 1, False),
        ("week", "2025-01-06", 1): (20, 2, 1, False),
        ("week", "2025-01-27", 1): (14, 2, 2, True),
        ("week", "2025-03-03", None): (10, 1, 1, False),
    }
    build_summaries(spark, f"{base}/fact", f"{base}/3")
    for grain in ("week", "month"):
        again, kept = (sorted(map(str, spark.read.parquet(f"{base}/{n}/{grain}").collect())) for n in (3, 2))
        assert again == kept


def test_sums_are_not_shuffled_for_every_buyer(spark):
    sold = [ticket(n, "2025-01-06", "2025-02-01", customer=n % 3, channel=None if n % 2 else 1) for n in range(12)]
    summary = summarize(stage_tickets(spark.createDataFrame(sold, FEEDS["tickets"]), "2025-05-01"), "week")
    assert sorted((r.sales_channel_id or 0, r.tickets, r.buyers) for r in summary.collect()) == [(0, 6, 3), (1, 6, 3)]
    plan = summary._jdf.queryExecution().executedPlan().toString()
    by_buyer = [line for line in plan.splitlines() if "hashpartitioning" in line and "customer_id" in line]
    assert by_buyer
    # What is shuffled by buyer comes from an aggregate of the three keys alone.
    assert not [line for line in plan.splitlines() if "HashAggregate(keys=" in line and "customer_id" in line and "functions=[]" not in line]


def test_backtest_knows_only_what_came_before(spark):
    # Mondays with 100 scans, then one with 200; revenue is never known.
    dates = [DAY("2025-01-06") + dt.timedelta(days=7 * k) for k in range(8)]
    history = spark.createDataFrame([(d, 200 if k == 7 else 100, None) for k, d in enumerate(dates)], "game_date date, attendance long, revenue decimal(38,2)")
    games = spark.createDataFrame([(k, d, False, False) for k, d in enumerate(dates)], "game_id int, game_date date, is_weekend boolean, promo boolean")
    got = {(str(r.origin), r.model, r.metric): (r.dates, r.mape, r.bias) for r in backtest(history, games, DAY("2025-03-01")).collect()}
    # From February 1 on: three dates as forecast, one at half of what came.  From March 1 on nothing has happened yet.
    assert got == {("2025-02-01", "RuleBased-MA28", "Attendance"): (4, pytest.approx(0.125), pytest.approx(-25.0))}
    assert backtest(history, games.filter(F.lit(False)), DAY("2025-03-01")).collect() == []
