"""Properties that hold whatever the data: totals add up, month ends carry
month totals, partitioning never changes a result."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import rows_equal
from turnstile.plans import kpis, reports, timeseries


def test_monthly_revenue_adds_up_to_the_total(spark, sf01):
    months = kpis.ticket_kpis_by_sale_month(spark, sf01).agg(F.sum("revenue"), F.sum("tickets")).first()
    rollup = kpis.period_rollup(spark, sf01).filter("level = 'all'").first()
    assert months[0] == rollup.revenue and months[1] == rollup.tickets
    steps = {r.step_order: r for r in reports.gross_to_net_waterfall(spark, sf01).collect()}
    assert steps[3].running_total == steps[1].amount + steps[2].amount + steps[3].amount


def test_year_subtotals_equal_their_months(spark, sf01):
    r = kpis.period_rollup(spark, sf01)
    months = r.filter("level = 'month'").groupBy("year").agg(F.sum("revenue").alias("m"), F.sum("tickets").alias("t"))
    years = r.filter("level = 'year'").select("year", "revenue", "tickets")
    for row in months.join(years, "year").collect():
        assert row.m == row.revenue and row.t == row.tickets


def test_month_end_mtd_is_the_month_total(spark, sf01):
    daily = timeseries.revenue_mtd_daily(spark, sf01)
    ends = daily.groupBy(F.date_trunc("month", "day").alias("m")).agg(
        F.max_by("revenue_mtd", "day").alias("end"), F.sum("revenue").alias("total")
    )
    for row in ends.collect():
        assert (row.end or Decimal(0)) == (row.total or Decimal(0))


def test_partitioning_never_changes_results(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = reports.channel_mix_monthly(spark, sf01).collect()
        b = kpis.multi_game_buyers_by_season(spark, sf01).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        ok_a, why_a = rows_equal(a, reports.channel_mix_monthly(spark, sf01).collect())
        ok_b, why_b = rows_equal(b, kpis.multi_game_buyers_by_season(spark, sf01).collect())
        assert ok_a, why_a
        assert ok_b, why_b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_channel_shares_sum_to_one_per_month(spark, sf01):
    shares = reports.channel_mix_monthly(spark, sf01).groupBy("sale_month").agg(F.sum("revenue_share").alias("s"))
    for row in shares.collect():
        assert row.s is None or abs(row.s - 1.0) < 1e-9


def test_tickets_by_game_add_up_to_game_date_revenue(spark, sf01):
    per_game = reports.tickets_vs_revenue_per_game(spark, sf01).agg(F.sum("revenue")).first()[0]
    per_date = reports.revenue_by_game_date(spark, sf01).agg(F.sum("revenue")).first()[0]
    assert per_game == per_date


def test_prior_year_matches_brute_force(spark):
    import calendar
    import datetime as dt
    import random

    from turnstile.operators.ids import assign_ids
    from turnstile.operators.timeintel import with_prior_year

    rng = random.Random(11)
    start = dt.date(2019, 1, 1)
    days = sorted({start + dt.timedelta(days=rng.randrange(0, 2600)) for _ in range(900)})
    days += [dt.date(2020, 2, 29), dt.date(2019, 2, 28), dt.date(2021, 2, 28), dt.date(2024, 2, 29), dt.date(2023, 2, 28)]
    days = sorted(set(days))
    values = {d: Decimal(rng.randrange(0, 10_000)) / 100 for d in days}
    df = spark.createDataFrame([(d, v) for d, v in values.items()], "day date, v decimal(38,2)")
    got = {r.day: r.v_ly for r in with_prior_year(df, [], "day", ["v"]).collect()}

    def last_year(d):
        y = d.year - 1
        return dt.date(y, d.month, min(d.day, calendar.monthrange(y, d.month)[1]))

    want = {d: values.get(last_year(d)) for d in days}
    assert got == want

    ids = assign_ids(df.unionByName(df), "id", 0).collect()
    assert sorted(r.id for r in ids) == list(range(1, 2 * len(days) + 1))
