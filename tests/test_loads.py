"""Loads that rewrite storage: the month-partitioned ticket fact and the refreshed copy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile.operators.facts import latest_versions
from turnstile.operators.loads import latest_of_extracts, stage_tickets
from turnstile.plans.governance import refresh_partitioned_copy
from turnstile.plans.loading import load_ticket_batch, star_load, star_table
from turnstile.sources.schemas import FEEDS
from turnstile.sources.sinks import run_dir
from turnstile.sources.tables import Tables


def _feed_row(tid, sale, price="10.00", customer=1):
    """A staged ticket row; the values are made up for the test."""
    return (tid, 1, 24001, customer, 1, Decimal(price), None, dt.datetime.fromisoformat(sale), None, False, tid, "f.csv", dt.datetime(2026, 1, 10))


def _fact(spark, base, rows):
    staged = spark.createDataFrame(rows, FEEDS["tickets"])
    fact = stage_tickets(staged, "2025-12-01 09:00:00").withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    fact.write.partitionBy("sale_month").parquet(f"{base}/fact")


def test_moved_ticket_empties_its_old_month(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _fact(spark, base, [_feed_row(1, "2025-01-05 10:00:00"), _feed_row(2, "2025-03-05 10:00:00")])
    staged = spark.createDataFrame([_feed_row(1, "2025-02-07 10:00:00", "8.00")], FEEDS["tickets"])
    out = load_ticket_batch(spark, f"{base}/fact", staged, "2026-01-15 09:30:00", f"{base}/scratch")
    got = {r.ticket_id: (r.sale_month, r.revenue, str(r.modified_at)) for r in out.collect()}
    assert got == {
        1: ("2025-02", Decimal("8.00"), "2026-01-15 09:30:00"),
        2: ("2025-03", Decimal("10.00"), "2025-12-01 09:00:00"),
    }
    assert spark.read.parquet(f"{base}/fact").filter("sale_month = '2025-01'").count() == 0
    assert not os.path.exists(f"{base}/scratch")


def test_conflicting_staged_rows_stop_the_load_and_leave_the_fact(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _fact(spark, base, [_feed_row(1, "2025-01-05 10:00:00")])
    staged = spark.createDataFrame(
        [_feed_row(7, "2025-01-06 10:00:00", "5.00"), _feed_row(7, "2025-01-06 10:00:00", "6.00")], FEEDS["tickets"]
    )
    with pytest.raises(Exception, match="two different staged rows"):
        load_ticket_batch(spark, f"{base}/fact", staged, "2026-01-15 09:30:00", f"{base}/scratch")
    assert [r.ticket_id for r in spark.read.parquet(f"{base}/fact").collect()] == [1]


def test_refresh_rewrites_changed_days_and_empties_expired_ones(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "ticket_id bigint, price_paid decimal(18,2), modified_at timestamp_ntz, sale_day date"
    stored = spark.createDataFrame(
        [
            (1, Decimal("1.00"), dt.datetime(2020, 5, 1), dt.date(2020, 5, 1)),
            (2, Decimal("2.00"), dt.datetime(2025, 12, 20), dt.date(2025, 12, 20)),
            (3, Decimal("3.00"), dt.datetime(2025, 12, 21), dt.date(2025, 12, 21)),
            (4, Decimal("4.00"), dt.datetime(2024, 6, 1), dt.date(2024, 6, 1)),
        ],
        schema,
    )
    stored.write.partitionBy("sale_day").parquet(f"{base}/copy")
    source = spark.createDataFrame(
        [
            (2, Decimal("2.50"), dt.datetime(2026, 1, 2), dt.date(2025, 12, 20)),
            (3, Decimal("3.00"), dt.datetime(2025, 12, 21), dt.date(2025, 12, 21)),
            (4, Decimal("9.00"), dt.datetime(2026, 1, 2), dt.date(2024, 6, 1)),
            (5, Decimal("5.00"), dt.datetime(2026, 1, 3), dt.date(2026, 1, 3)),
        ],
        schema,
    )
    out = refresh_partitioned_copy(spark, f"{base}/copy", source, dt.date(2026, 1, 15))
    got = {r.ticket_id: r.price_paid for r in out.collect()}
    # Day 2025-12-20 changed and 2026-01-03 is new: reloaded.  2024-06-01 is
    # outside the 60-day window: its edit is not picked up.  2020-05-01 expired.
    assert got == {2: Decimal("2.50"), 3: Decimal("3.00"), 4: Decimal("4.00"), 5: Decimal("5.00")}


def test_star_loads_again_into_the_same_warehouse(spark, sf001):
    base = run_dir(spark, "test_star_load")
    t = Tables(spark, sf001)
    first = {r.target: r for r in star_load(spark, t, base, "2026-01-15 09:30:00").collect()}
    before = star_table(spark, base, "fact_attendance").select("game_id", "attendance_id").collect()
    second = {r.target: r for r in star_load(spark, t, base, "2026-01-16 09:30:00").collect()}
    # Renewals without a season or a date equal no other and go in again; all other tables stay as large as they were.
    undated = t.renewals.filter("season is null or renewal_date is null").count()
    for target, then in first.items():
        now, added = second[target], undated if target == "fact_renewals" else 0
        assert (then.rows_before, then.matched, then.inserted) == (0, 0, then.row_count)
        assert (now.rows_before, now.row_count, now.rejected) == (then.row_count, then.row_count + added, then.rejected)
        if target == "security_user_map":
            assert (now.inserted, now.matched) == (then.row_count, 0)
        else:
            assert (now.inserted, now.matched) == (added, 0 if target == "fact_renewals" else then.row_count)
    grants = t.security_user_map.filter("upn is not null and territory_id is not null")
    assert grants.distinct().count() < grants.count() == first["security_user_map"].row_count
    assert sorted(star_table(spark, base, "fact_attendance").select("game_id", "attendance_id").collect()) == sorted(before)
    tickets = star_table(spark, base, "fact_ticket_sales")
    assert tickets.select("ticket_id").distinct().count() == tickets.count() == first["fact_ticket_sales"].row_count
    assert [str(r[0]) for r in tickets.select("modified_at").distinct().collect()] == ["2026-01-16 09:30:00"]
    # Renewals that were there already keep the time of their first load.
    loaded = star_table(spark, base, "fact_renewals").groupBy(F.col("modified_at").cast("string")).count()
    assert dict(loaded.collect()) == {"2026-01-15 09:30:00": first["fact_renewals"].row_count, "2026-01-16 09:30:00": undated}
    log = spark.read.parquet(f"{base}/load_audit")
    assert log.count() == 20 and log.filter("ended_at <= started_at").count() == 0


def test_tickets_of_many_extracts_are_picked_with_one_shuffle(spark):
    old, new = _feed_row(1, "2025-01-05 10:00:00"), (*_feed_row(1, "2025-01-05 10:00:00", "8.00")[:-1], dt.datetime(2026, 1, 11))
    latest = latest_of_extracts(spark.createDataFrame([old, new, old, new, _feed_row(2, "2025-01-05 10:00:00")], FEEDS["tickets"]))
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.ticket_id, r.price_paid) for r in latest.collect()) == [(1, Decimal("8.00")), (2, Decimal("10.00"))]
    # An older extract that holds two different rows of a ticket stops the load too.
    other = _feed_row(1, "2025-01-05 10:00:00", "9.00")
    with pytest.raises(Exception, match="two different staged rows for one key of ticket extract"):
        latest_of_extracts(spark.createDataFrame([old, other, new], FEEDS["tickets"])).collect()


def test_wide_tickets_are_picked_without_their_extract_time_in_every_column(spark):
    old, new = _feed_row(1, "2025-01-05 10:00:00"), (*_feed_row(1, "2025-01-05 10:00:00", "8.00")[:-1], dt.datetime(2026, 1, 11))
    feed = spark.createDataFrame([old, new, new], FEEDS["tickets"])
    latest = latest_versions(feed, ["customer_id", "game_id", "seat_id", "sales_channel_id", "price_paid", "discount"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "max_by" not in plan and "WindowGroupLimit" in plan
    assert [(r.ticket_id, r.price_paid) for r in latest.collect()] == [(1, Decimal("8.00"))]
