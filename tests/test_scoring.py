"""Learned jobs: what they may learn from, cases without anything to learn, and error on seasons they did not see."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from turnstile.plans.scoring import account_seasons, price_guide, renewal_probability, renewal_risk_scores, ticket_price_guide
from turnstile.sources.schemas import FEEDS
from turnstile.sources.tables import Tables


def _frame(spark, feed, rows):
    return spark.createDataFrame(rows, FEEDS[feed])


def _renewal(account, season, renewed, plan=1):
    """One renewal row; the values are made up for the test."""
    return (account, account, plan, season, Decimal(100), renewed, None, None)


def _scores(spark, renewals):
    customers, tickets = _frame(spark, "customers", [(1, 1, "Fan", 3, None, None)]), _frame(spark, "tickets", [])
    return {r.account_id: r for r in renewal_probability(account_seasons(_frame(spark, "renewals", renewals), customers, tickets)).collect()}


def test_accounts_that_kept_renewing_score_higher_and_this_seasons_answers_do_not_count(spark):
    past = [_renewal(a, f"{y}-x", a % 2 == 0) for a in range(40) for y in (2021, 2022, 2023)]
    unknown = _scores(spark, past + [_renewal(a, "2024-25", None) for a in range(40)] + [_renewal(99, None, True)])
    known = _scores(spark, past + [_renewal(a, "2024-25", a % 2 == 1) for a in range(40)])
    assert set(unknown) == set(range(40)) and {r.season for r in unknown.values()} == {2024}
    assert unknown[2].renewal_probability > 0.7 > 0.3 > unknown[1].renewal_probability
    assert {a: r.renewal_probability for a, r in unknown.items()} == pytest.approx({a: r.renewal_probability for a, r in known.items()})
    assert known[1].renewed and not unknown[1].renewed


def test_scores_without_earlier_seasons_or_with_one_answer_only(spark):
    assert _scores(spark, []) == {}
    assert _scores(spark, [_renewal(1, "2024-25", True)])[1].renewal_probability == 0.5
    alike = _scores(spark, [_renewal(a, y, True) for a in (1, 2) for y in ("2023-24", "2024-25")])
    assert all(0 < r.renewal_probability < 1 for r in alike.values())


def test_renewal_scores_are_no_worse_than_the_earlier_rate(spark, sf01):
    seasons = account_seasons(Tables(spark, sf01).renewals, Tables(spark, sf01).customers, Tables(spark, sf01).tickets)
    rows = renewal_risk_scores(spark, sf01).collect()
    season = rows[0].season
    rate = seasons.filter(f"season < {season}").selectExpr("avg(cast(renewed AS int))").first()[0]

    def loss(chance):
        return -sum(math.log(p if r.renewed else 1 - p) for r, p in zip(rows, chance)) / len(rows)

    assert len({r.account_id for r in rows}) == len(rows)
    assert loss([r.renewal_probability for r in rows]) <= 1.05 * loss([rate] * len(rows))


def _sales(spark, rows):
    return spark.createDataFrame(rows, "game_id int, seat_id long, revenue decimal(19,2)")


def test_expected_price_multiplies_zone_and_weekend(spark):
    def game(number, day):
        return (number, "s", "o", dt.date.fromisoformat(day), None, None, False)

    # Monday and Saturday of one season, then of the next.
    games = _frame(spark, "games", [game(24001, "2025-01-06"), game(24002, "2025-01-11"), game(25001, "2026-01-05"), game(25002, "2026-01-10")])
    seats = _frame(spark, "seats", [(1, "a", "", "1", "Club", None), (2, "b", "", "1", "Suite", None), (3, "c", "", "1", None, None)])
    earlier = [(24001, 1, Decimal(100)), (24001, 2, Decimal(200)), (24002, 1, Decimal(150)), (24002, 2, Decimal(300)), (24001, 3, Decimal(9))]
    none = {(r.game_id, r.zone): r for r in price_guide(_sales(spark, earlier), games, seats).collect()}
    some = {(r.game_id, r.zone): r for r in price_guide(_sales(spark, earlier + [(25001, 1, Decimal(80)), (25001, 1, Decimal(90))]), games, seats).collect()}
    expected = {(25001, "Club"): 100, (25001, "Suite"): 200, (25002, "Club"): 150, (25002, "Suite"): 300}
    for guide in (none, some):
        assert {k: r.expected_price for k, r in guide.items()} == pytest.approx(expected, rel=0.01)
    assert not any(r.underpriced or r.tickets or r.actual_price for r in none.values())
    club = some[25001, "Club"]
    assert (club.tickets, club.actual_price, club.underpriced) == (2, 85.0, True)
    assert price_guide(_sales(spark, []), games, seats).collect() == []


def test_expected_prices_beat_the_zone_mean(spark, sf01, duck01):
    rows = [r for r in ticket_price_guide(spark, sf01).collect() if r.tickets]
    mean = dict(
        duck01.execute(
            """SELECT zone, sum(coalesce(price_paid, 0) - coalesce(discount, 0)) / count(*)
               FROM (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC) = 1)
               JOIN (SELECT DISTINCT * FROM games) USING (game_id) JOIN (SELECT DISTINCT * FROM seats) USING (seat_id)
               WHERE customer_id IS NOT NULL AND game_date < DATE '2025-09-01' AND zone IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    error = sum(r.tickets * abs(r.expected_price - r.actual_price) for r in rows)
    assert error <= 0.8 * sum(r.tickets * abs(float(mean[r.zone]) - r.actual_price) for r in rows)
