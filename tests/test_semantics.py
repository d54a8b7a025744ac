"""Hand-worked cases for the rules that are easy to get wrong.

Inputs are small frames built here; the expected numbers are worked out by
hand, not by a second implementation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.functions.columns import blank_add, day_type, is_weekend, ratio, revenue
from turnstile.operators import forecast as fc
from turnstile.operators import loads, measures, quality, refresh, security
from turnstile.operators.facts import latest_versions, ticket_fact
from turnstile.operators.ids import assign_ids
from turnstile.operators.measures import ticket_measures
from turnstile.operators.timeintel import month_to_date, with_prior_year
from turnstile.plans.kpis import season_start_year
from turnstile.sources.schemas import FEEDS

D = Decimal


def tickets_frame(spark, rows):
    """Ticket feed rows; every value here is made up for the test."""
    return spark.createDataFrame(rows, FEEDS["tickets"])


def ticket(tid, extracted, price="10.00", discount=None, customer=1, game=1, fees=None, sale="2025-01-06 10:00:00", seat=1):
    return (
        tid,
        seat,
        game,
        customer,
        1,
        None if price is None else D(price),
        None if discount is None else D(discount),
        dt.datetime.fromisoformat(sale),
        None if fees is None else D(fees),
        False,
        tid,
        f"extract_{extracted[:10]}.csv",
        dt.datetime.fromisoformat(extracted),
    )


def test_revenue_reads_null_as_zero_and_can_be_negative(spark):
    df = spark.createDataFrame(
        [(D("10.00"), None), (None, D("2.50")), (None, None), (D("5.00"), D("7.25"))],
        "price_paid decimal(18,2), discount decimal(18,2)",
    )
    got = [r[0] for r in df.select(revenue()).collect()]
    assert got == [D("10.00"), D("-2.50"), D("0.00"), D("-2.25")]
    assert df.select(revenue()).schema[0].dataType.simpleString() == "decimal(19,2)"


def test_day_flags_friday_is_neither_weekend_nor_weeknight(spark):
    days = [dt.date(2025, 1, 6 + i) for i in range(7)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(day_type("d"), is_weekend("d")).collect()
    assert [r[0] for r in got] == ["Weeknight"] * 4 + ["Other"] * 3 + ["Other"]
    assert [r[1] for r in got] == [False] * 5 + [True, True] + [False]


def test_latest_version_wins_and_null_customer_tickets_drop(spark):
    rows = [
        ticket(1, "2025-01-01 09:00:00", price="10.00"),
        ticket(1, "2025-01-05 09:00:00", price="0.00"),
        ticket(1, "2025-01-05 09:00:00", price="0.00"),
        ticket(2, "2025-01-01 09:00:00", customer=None),
        ticket(3, "2025-01-02 09:00:00", price=None, discount="1.00"),
    ]
    f = ticket_fact(tickets_frame(spark, rows), ["price_paid", "discount"])
    got = {r.ticket_id: r.revenue for r in f.collect()}
    assert got == {1: D("0.00"), 3: D("-1.00")}
    latest = latest_versions(tickets_frame(spark, rows))
    assert latest.count() == 3


def test_net_revenue_subtracts_discount_twice(spark):
    rows = [ticket(1, "2025-01-01 09:00:00", price="100.00", discount="10.00", fees="5.00")]
    f = ticket_fact(tickets_frame(spark, rows), ["price_paid", "discount", "fees"])
    r = ticket_measures(f).first()
    assert r.revenue == D("90.00")
    assert r.net_revenue == D("85.00")
    assert r.discount_rate == pytest.approx(0.1)


def test_blank_arithmetic_and_ratio(spark):
    df = spark.createDataFrame([(None, None), (None, 2), (3, 0)], "a int, b int")
    got = df.select(blank_add("a", "b"), ratio("a", "b")).collect()
    assert [r[0] for r in got] == [None, 2, 3]
    assert [r[1] for r in got] == [None, None, None]


def test_upsert_takes_staged_nulls_and_keeps_target_only_rows(spark):
    target = spark.createDataFrame([(1, "Web"), (2, "Box Office")], FEEDS["channels"])
    staged = spark.createDataFrame([(1, None), (3, "App"), (3, "App")], FEEDS["channels"])
    got = sorted(loads.load_dimension(target, staged, "channels").collect())
    assert [tuple(r) for r in got] == [(1, None), (2, "Box Office"), (3, "App")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([], FEEDS["channels"])
    staged = spark.createDataFrame([(1, "Web"), (2, "Box")], FEEDS["channels"])
    once = loads.load_dimension(target, staged, "channels")
    twice = loads.load_dimension(once, staged, "channels")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_two_different_rows_for_one_key_stop_the_load(spark):
    target = spark.createDataFrame([], FEEDS["channels"])
    staged = spark.createDataFrame([(1, "Web"), (1, "web")], FEEDS["channels"])
    with pytest.raises(Exception, match="two different staged rows"):
        loads.load_dimension(target, staged, "channels").collect()


def test_renewals_plain_equality_reinserts_null_keys(spark):
    rows = [
        (1, 10, 1, "2024-25", D("100.00"), True, dt.date(2024, 5, 1), D("120.00")),
        (2, 20, 1, None, D("50.00"), False, None, None),
        (2, 20, 1, None, D("50.00"), False, None, None),
    ]
    staged = spark.createDataFrame(rows, FEEDS["renewals"])
    from pyspark.sql import types as T

    empty = spark.createDataFrame([], T.StructType([T.StructField("renewal_id", T.LongType()), *FEEDS["renewals"].fields]))
    first = loads.load_fact_renewals(empty, staged)
    assert first.count() == 3
    second = loads.load_fact_renewals(first, staged)
    assert second.count() == 5
    assert second.select("renewal_id").distinct().count() == 5
    safe = loads.load_fact_renewals(first, staged, null_safe=True)
    assert safe.count() == 3


def test_copies_of_one_row_get_their_ids_in_several_tasks(spark):
    same = spark.range(100_005).select(F.lit("a").alias("v")).union(spark.createDataFrame([("b",)], "v string"))
    ids = assign_ids(same, "id", 7).withColumn("task", F.spark_partition_id())
    got = ids.agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id"), F.countDistinct("task")).first()
    assert tuple(got)[:4] == (100_006, 100_006, 8, 100_013) and got[4] > 1


def test_assign_ids_unique_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    one = assign_ids(df.coalesce(1), "rid", 1000).collect()
    many = assign_ids(df.repartition(13), "rid", 1000).collect()
    ids = sorted(r.rid for r in one)
    assert ids == list(range(1001, 2001))
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_attendance_upsert_keeps_ids_and_stamps(spark):
    target = spark.createDataFrame(
        [(1, 100, 0, 0, None, dt.datetime(2026, 1, 1)), (2, 200, 0, 0, None, dt.datetime(2026, 1, 1))],
        "attendance_id bigint, game_id int, scanned_count int, no_show_count int, gate_open_time timestamp_ntz, modified_at timestamp_ntz",
    )
    staged = spark.createDataFrame([(200, 5, None, None), (300, 7, 1, None)], FEEDS["attendance"])
    got = {r.game_id: r for r in loads.load_fact_attendance(target, staged, "2026-01-15 09:30:00").collect()}
    assert got[100].attendance_id == 1 and got[100].modified_at == dt.datetime(2026, 1, 1)
    assert got[200].attendance_id == 2 and got[200].scanned_count == 5 and got[200].no_show_count is None
    assert got[300].attendance_id == 3 and got[300].modified_at == dt.datetime(2026, 1, 15, 9, 30)


def test_trailing_mean_counts_rows_not_days(spark):
    dates = [dt.date(2025, 1, 1) + dt.timedelta(days=10 * i) for i in range(30)]
    df = spark.createDataFrame([("Attendance", d, float(i + 1)) for i, d in enumerate(dates)], "metric string, date date, value double")
    last = fc.trailing_mean(df).orderBy(F.col("date").desc()).first()
    assert last.rows_used == 28
    assert last.trailing_mean == pytest.approx(sum(range(3, 31)) / 28)


def test_multipliers_default_when_base_is_zero_or_class_empty(spark):
    weekdays = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(3)]
    df = spark.createDataFrame([("Revenue", d, 0.0) for d in weekdays] + [("Attendance", d, 10.0) for d in weekdays], "metric string, date date, value double")
    got = {r.metric: r for r in fc.series_stats(df).collect()}
    assert (got["Revenue"].weekend_mult, got["Revenue"].weekday_mult) == (1.05, 0.95)
    assert got["Attendance"].weekend_mult == 1.05
    assert got["Attendance"].weekday_mult == pytest.approx(1.0)


def test_trend_fit_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    start = dt.date(2024, 10, 1)
    offsets = sorted(rng.choice(200, size=40, replace=False))
    dates = [start + dt.timedelta(days=int(o)) for o in offsets]
    y = [1000 + 3.5 * o + 50 * (d.weekday() == 5) + rng.normal(0, 10) for o, d in zip(offsets, dates)]
    df = spark.createDataFrame([("Attendance", d, float(v)) for d, v in zip(dates, y)], "metric string, date date, value double")
    out = fc.forecast_trend_weekly(df).orderBy("forecast_date").collect()
    x = np.array([(d - dates[0]).days for d in dates], dtype=float)
    wd = np.array([d.weekday() for d in dates])
    seen = sorted(set(wd))
    design = np.column_stack([x] + [(wd == w).astype(float) for w in seen])
    coef, *_ = np.linalg.lstsq(design, np.array(y), rcond=None)
    first = out[0]
    fx = (first.forecast_date - dates[0]).days
    w = first.forecast_date.weekday()
    expected = coef[0] * fx + (coef[1 + seen.index(w)] if w in seen else np.mean(y) - coef[0] * np.mean(x))
    assert len(out) == 56 and first.forecast_date == dates[-1] + dt.timedelta(days=1)
    assert first.forecast_value == pytest.approx(expected, rel=1e-9)


def test_per_game_forecast_worked_example(spark):
    # Eight complete history dates: four Saturdays at 200 and four Mondays at 100.
    sat = [dt.date(2025, 1, 4) + dt.timedelta(days=7 * i) for i in range(4)]
    mon = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(4)]
    hist = spark.createDataFrame(
        [(d, 200, Decimal("2000.00")) for d in sat] + [(d, 100, Decimal("1000.00")) for d in mon],
        "game_date date, attendance bigint, revenue decimal(38,2)",
    )
    stats = fc.per_game_stats(hist)
    future = spark.createDataFrame(
        [(1, dt.date(2026, 2, 7), True, True), (2, dt.date(2026, 2, 9), False, False)],
        "game_id int, game_date date, is_weekend boolean, promo boolean",
    )
    got = {(r.game_id, r.metric): r.forecast_value for r in fc.forecast_per_game(future, stats).collect()}
    # mean 150, weekend multiplier 200/150, base = mean of the 8 rows = 150
    assert got[(1, "Attendance")] == pytest.approx(150 * (200 / 150) * 1.10)
    assert got[(2, "Attendance")] == pytest.approx(150 * (100 / 150))
    assert got[(1, "Revenue")] == pytest.approx(1500 * (2000 / 1500) * 1.08)


def test_month_to_date_and_leap_day_prior_year(spark):
    days = [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(4)] + [
        dt.date(2025, 2, 27) + dt.timedelta(days=i) for i in range(3)
    ]
    df = spark.createDataFrame([(d, Decimal("1.00")) for d in days], "day date, revenue decimal(38,2)")
    mtd = month_to_date(df, "revenue", "mtd")
    j = {r.day: r for r in with_prior_year(mtd.select("day", "mtd"), [], "day", ["mtd"]).collect()}
    assert j[dt.date(2024, 2, 29)].mtd == 3
    assert j[dt.date(2024, 3, 1)].mtd == 1
    assert j[dt.date(2025, 2, 28)].mtd_ly == 2
    assert j[dt.date(2025, 3, 1)].mtd_ly == 1


def test_security_ignores_case_and_blanks_and_unknown_user_sees_nothing(spark):
    # User names and grants are made up for the test.
    grants = spark.createDataFrame(
        [(" Jordan.Paz@Example.org", 1), ("jordan.paz@example.org", 9), ("x@example.org", None)], FEEDS["security_user_map"]
    )
    terr = spark.createDataFrame([(1, "Metro", 1, "C")], FEEDS["territories"])
    vis = security.visible_territories(grants, terr).collect()
    assert [tuple(r) for r in vis] == [("jordan.paz@example.org", 1, "Metro")]
    bridge = spark.createDataFrame([(5, 1), (6, 2)], "customer_id bigint, territory_id int")
    facts = spark.createDataFrame([(100, 5), (101, 6), (102, None)], "ticket_id bigint, customer_id bigint")
    mine = security.secure_facts(facts, bridge, grants, terr, "JORDAN.PAZ@example.org ").collect()
    assert [r.ticket_id for r in mine] == [100]
    assert security.secure_facts(facts, bridge, grants, terr, "nobody@example.org").count() == 0


def test_refresh_window_edges():
    keep, reload = refresh.refresh_window(dt.date(2026, 1, 15))
    assert keep == dt.date(2021, 1, 15)
    assert reload == dt.date(2025, 11, 17)
    keep, _ = refresh.refresh_window(dt.date(2024, 2, 29))
    assert keep == dt.date(2019, 2, 28)


def test_incremental_refresh_replaces_only_changed_days(spark):
    schema = "ticket_id bigint, modified_at timestamp_ntz, sale_day date"
    stored = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)), (2, dt.datetime(2026, 1, 2), dt.date(2026, 1, 2)), (3, dt.datetime(2020, 1, 1), dt.date(2020, 1, 1)), (4, dt.datetime(2025, 1, 1), dt.date(2025, 1, 1))],
        schema,
    )
    source = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)), (2, dt.datetime(2026, 1, 9), dt.date(2026, 1, 2)), (4, dt.datetime(2026, 1, 9), dt.date(2025, 1, 1))],
        schema,
    )
    out, changed = refresh.incremental_refresh(stored, source, dt.date(2026, 1, 15))
    got = {r.ticket_id: r.modified_at for r in out.collect()}
    assert got == {1: dt.datetime(2026, 1, 1), 2: dt.datetime(2026, 1, 9), 4: dt.datetime(2025, 1, 1)}
    assert [r.sale_day for r in changed.collect()] == [dt.date(2026, 1, 2)]


def test_constraint_report_counts(spark):
    df = spark.createDataFrame(
        [(1, "Web"), (1, "Web"), (2, "A" * 51), (2, "B"), (None, "C")], FEEDS["channels"]
    )
    summary, bad = quality.constraint_report(df, "channels", "sales_channel_id", ("sales_channel_id",), {"channel_name": 50})
    r = summary.first()
    assert (r.rows, r.duplicate_key, r.null_required, r.too_long) == (5, 1, 1, 1)
    assert {x.rule for x in bad.collect()} == {"duplicate_key", "null_required", "too_long"}


def test_orphans_skip_null_and_exempt_keys(spark):
    fact = spark.createDataFrame([(0,), (5,), (5,), (None,), (1,)], "game_id int")
    dim = spark.createDataFrame([(1,)], "game_id int")
    got = [tuple(r) for r in quality.orphans(fact, "game_id", dim, "game_id", "x", exempt=(0,)).collect()]
    assert got == [("x", 5, 2)]


def test_own_filter_replaces_grouping_on_request(spark):
    rows = [
        (1, 10, 1, "2024-25", None, True, None, None),
        (2, 20, 1, "2024-25", None, False, None, None),
        (3, 30, None, "2024-25", None, False, None, None),
    ]
    r = spark.createDataFrame(rows, FEEDS["renewals"])
    plain = {x.renewed_flag: x.renewed_accounts for x in measures.renewal_measures(r, ["renewed_flag"]).collect()}
    assert plain == {True: 1, False: 0}
    model = {x.renewed_flag: x.renewed_accounts for x in measures.renewal_measures(r, ["renewed_flag"], True).collect()}
    assert model == {True: 1, False: 1}
    per_plan = {x.plan_id: x.plan_buyers for x in measures.renewal_measures(r, ["season", "plan_id"], True).collect()}
    assert per_plan == {1: 2, None: 2}



@pytest.mark.parametrize("points", [0, 1, 5, 9, 10])
def test_short_series_fall_back_beside_long_ones(spark, points):
    """A series below ten points takes the moving average and leaves the others' trend alone; a NULL key is a key."""
    day = dt.date(2025, 1, 1)
    rows = [(None, "Attendance", day + dt.timedelta(i), 100 + i) for i in range(30)]
    rows += [("Club", "Attendance", day + dt.timedelta(i), 50) for i in range(points)]
    series = spark.createDataFrame(rows, "zone string, metric string, date date, value long")
    out = fc.forecast_aggregate(series, F.lit(dt.date(2025, 2, 1)), ["zone"]).collect()
    models = {(r.zone, r.model) for r in out}
    want = {(None, "TrendWeekly")} | ({("Club", "TrendWeekly" if points >= 10 else "RuleBased-MA28")} if points else set())
    assert models == want
    assert all(r.forecast_value is not None for r in out)


def test_seasons_without_multi_game_buyers_count_zero(spark):
    fact = spark.createDataFrame([("2023-24", 1)] * 3 + [("2024-25", 1)] * 2, "season string, customer_id long")
    assert {tuple(r) for r in measures.multi_game_buyers(fact, ["season"]).collect()} == {("2023-24", 1), ("2024-25", 0)}


def test_season_year_is_read_wherever_it_stands(spark):
    rows = spark.createDataFrame([("2024-25",), ("Season 2023-2024",), ("spring",), (None,)], "season string")
    assert [r[0] for r in rows.select(season_start_year("season")).collect()] == [2024, 2023, None, None]
