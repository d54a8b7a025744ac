"""KPIs at any grain through the star model."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.operators import model
from turnstile.plans import kpis
from turnstile.sources.tables import Tables


def test_any_grain_adds_up_to_the_total(spark, sf01):
    t = Tables(spark, sf01)
    total = model.ticket_kpis(t).first()
    by_zone_season = model.ticket_kpis(t, ["season", "zone"]).agg(F.sum("revenue"), F.sum("tickets")).first()
    assert by_zone_season[0] == total.revenue and by_zone_season[1] == total.tickets


def test_month_grain_matches_the_monthly_job(spark, sf01):
    t = Tables(spark, sf01)
    got = {r.month_key: (r.revenue, r.tickets) for r in model.ticket_kpis(t, ["month_key"]).collect()}
    want = {r.sale_month: (r.revenue, r.tickets) for r in kpis.ticket_kpis_by_sale_month(spark, sf01).collect()}
    assert got == want


def test_dimension_filter_acts_as_a_slicer(spark, sf01):
    t = Tables(spark, sf01)
    season = "2024-25"
    sliced = model.ticket_kpis(t, ["opponent"], where={"games": F.col("season") == season})
    grouped = model.ticket_kpis(t, ["season", "opponent"]).filter(F.col("season") == season)
    a = sorted((r.opponent, r.revenue) for r in sliced.collect())
    b = sorted((r.opponent, r.revenue) for r in grouped.collect())
    assert a == b


def test_attendance_and_tickets_side_by_side_per_season(spark, sf01):
    t = Tables(spark, sf01)
    both = {r.season: r for r in model.game_kpis(t, ["season"]).collect()}
    want = {r.season: r for r in kpis.attendance_kpis_by_season(spark, sf01).collect()}
    for season, r in want.items():
        assert both[season].attendance == r.attendance
        assert (both[season].tickets or 0) == r.tickets


def test_renewals_by_plan_type(spark, sf01):
    t = Tables(spark, sf01)
    by_type = model.renewal_kpis(t, ["plan_type"])
    assert by_type.agg(F.sum("renewal_amount")).first()[0] == t.renewals.agg(F.sum("renewal_amount")).first()[0]
