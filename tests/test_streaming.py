"""Streaming ingest of landed extract files: resume, replay and quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from turnstile.functions.columns import month_key
from turnstile.sources import sinks
from turnstile.sources.schemas import FEEDS
from turnstile.streaming.changes import new_versions, report_batch, watch_ticket_files
from turnstile.streaming.ingest import current_fact, ingest_ticket_files, merge_batch, merged
from turnstile.streaming.staging import rejected, stage_feed_files, staged, staging_profile


def _row(tid, extracted, price, customer=7, sale="2025-01-02 10:00:00", name=None):
    """One ticket feed row; the values are made up for the test."""
    ts = dt.datetime.fromisoformat(extracted)
    return (
        tid, 1, 24001, customer, 1, Decimal(price), None, dt.datetime.fromisoformat(sale), None, False, tid,
        name or f"ticket_sales_{ts:%Y%m%d}_1.csv", ts,
    )


def _land(spark, folder, rows):
    spark.createDataFrame(rows, FEEDS["tickets"]).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, base):
    q = ingest_ticket_files(spark, f"{base}/landing", f"{base}/fact", f"{base}/ck", f"{base}/quarantine", f"{base}/scratch", 1)
    q.awaitTermination()


def test_stream_resumes_replays_nothing_and_quarantines(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, f"{base}/landing/a", [_row(1, "2025-01-03 09:00:00", "50.00"), _row(2, "2025-01-03 09:00:00", "20.00")])
    _land(spark, f"{base}/landing/b", [_row(1, "2025-01-05 09:00:00", "0.00"), _row(3, "2025-01-05 09:00:00", "9.00", customer=None)])
    _run(spark, base)
    first = {r.ticket_id: r.price_paid for r in current_fact(spark, f"{base}/fact").collect()}
    assert first == {1: Decimal("0.00"), 2: Decimal("20.00")}
    # A late copy of the first extract and a repricing arrive after a restart.
    _land(spark, f"{base}/landing/c", [_row(1, "2025-01-03 09:00:00", "50.00", name="ticket_sales_20250103_1.csv.replay")])
    _land(spark, f"{base}/landing/d", [_row(2, "2025-02-10 09:00:00", "18.00", sale="2025-02-01 10:00:00")])
    _run(spark, base)
    final = {r.ticket_id: (r.price_paid, r.sale_date.month) for r in current_fact(spark, f"{base}/fact").collect()}
    assert final == {1: (Decimal("0.00"), 1), 2: (Decimal("18.00"), 2)}
    quarantined = spark.read.parquet(f"{base}/quarantine").collect()
    assert [r.ticket_id for r in quarantined] == [3]
    # The ticket moved to February: January holds only ticket 1 now.
    jan = spark.read.parquet(f"{base}/fact").filter("sale_month = '2025-01' AND customer_id IS NOT NULL").collect()
    assert [r.ticket_id for r in jan] == [1]


def test_a_newer_version_without_customer_is_quarantined_and_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, f"{base}/landing/a", [_row(5, "2025-01-03 09:00:00", "30.00")])
    _run(spark, base)
    _land(spark, f"{base}/landing/b", [_row(5, "2025-01-06 09:00:00", "12.00", customer=None)])
    _run(spark, base)
    assert [r.price_paid for r in current_fact(spark, f"{base}/fact").collect()] == [Decimal("30.00")]
    assert [r.price_paid for r in spark.read.parquet(f"{base}/quarantine").collect()] == [Decimal("12.00")]
    # A still newer one with a customer takes its place.
    _land(spark, f"{base}/landing/c", [_row(5, "2025-01-08 09:00:00", "9.00")])
    _run(spark, base)
    assert [r.price_paid for r in current_fact(spark, f"{base}/fact").collect()] == [Decimal("9.00")]


def test_dimension_files_stream_into_an_upserted_dimension(spark):
    from turnstile.streaming.ingest import ingest_dimension_files

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Channel rows are made up for the test.
    spark.createDataFrame([(1, "Web"), (2, "Box Office"), (2, "Box Office")], FEEDS["channels"]).coalesce(1).write.parquet(f"{base}/landing/a")

    def run():
        ingest_dimension_files(spark, f"{base}/landing", "channels", f"{base}/dim", f"{base}/ck", f"{base}/scratch").awaitTermination()

    run()
    spark.createDataFrame([(2, "Box Office East"), (3, None)], FEEDS["channels"]).coalesce(1).write.parquet(f"{base}/landing/b")
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/dim").collect())
    assert got == [(1, "Web"), (2, "Box Office East"), (3, None)]


@pytest.mark.parametrize("step, call", [("overwrite_partitions", 1), ("_empty_partition", 1), ("_write_journal", 1), ("_write_journal", 2)])
def test_a_batch_stopped_between_writes_is_finished_by_its_replay(spark, monkeypatch, step, call):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merge = lambda rows, number: merge_batch(
        spark, spark.createDataFrame(rows, FEEDS["tickets"]), number, f"{base}/fact", f"{base}/quarantine", f"{base}/scratch"
    )
    merge([_row(1, "2025-01-03 09:00:00", "50.00"), _row(2, "2025-01-03 09:00:00", "7.00", sale="2025-02-03 10:00:00")], 0)
    moved = [_row(1, "2025-01-05 09:00:00", "40.00", sale="2025-02-01 10:00:00")]
    real, calls = getattr(sinks, step), []

    def stopped(*args, **kwargs):
        calls.append(step)
        if len(calls) == call:
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(sinks, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            merge(moved, 1)
    merge(moved, 1)
    got = sorted((r.ticket_id, r.price_paid, r.sale_date.month) for r in current_fact(spark, f"{base}/fact").collect())
    assert got == [(1, Decimal("40.00"), 2), (2, Decimal("7.00"), 2)]


def test_changes_to_sold_tickets_are_reported_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def watch():
        watch_ticket_files(spark, f"{base}/landing", f"{base}/changes", f"{base}/ck").awaitTermination()
        rows = spark.read.parquet(f"{base}/changes").orderBy("ticket_id", "extracted_at").collect()
        return [(r.ticket_id, r.extracted_at.day, r.previous_extracted_at.day, r.changed_columns, r.revenue_change, r.refunded) for r in rows]

    sold = _row(1, "2025-01-03 09:00:00", "50.00")
    _land(spark, f"{base}/landing/a", [sold, sold, _row(1, "2025-01-04 09:00:00", "45.00"), _row(2, "2025-01-03 09:00:00", "20.00")])
    repriced = (1, 4, 3, ["price_paid"], Decimal("-5.00"), False)
    assert watch() == [repriced]
    # A replay, a version without any change, a refund, and a ticket that loses its customer.
    _land(spark, f"{base}/landing/b", [sold, _row(1, "2025-01-05 09:00:00", "45.00"), _row(1, "2025-01-06 09:00:00", "0.00")])
    _land(spark, f"{base}/landing/c", [_row(2, "2025-01-07 09:00:00", "20.00", customer=None)])
    expected = [repriced, (1, 6, 5, ["price_paid"], Decimal("-45.00"), True), (2, 7, 3, ["customer_id"], Decimal("0.00"), False)]
    assert watch() == expected
    assert watch() == expected


def test_a_repeated_batch_reports_its_changes_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def report(rows, number):
        report_batch(spark, spark.createDataFrame(rows, FEEDS["tickets"]), number, f"{base}/changes", f"{base}/versions")

    report([_row(1, "2025-01-03 09:00:00", "50.00")], 0)
    for _ in range(2):
        report([_row(1, "2025-01-05 09:00:00", "40.00"), _row(1, "2025-01-05 09:00:00", "40.00")], 1)
    report([_row(1, "2025-01-03 09:00:00", "50.00"), _row(1, "2025-01-06 09:00:00", "30.00")], 2)
    got = sorted((r.old_price_paid, r.new_price_paid) for r in spark.read.parquet(f"{base}/changes").collect())
    assert got == [(Decimal("40.00"), Decimal("30.00")), (Decimal("50.00"), Decimal("40.00"))]


def test_versions_are_paired_without_a_call_per_ticket(spark):
    tickets = spark.createDataFrame([_row(1, "2025-01-03 09:00:00", "50.00")], FEEDS["tickets"])
    plan = new_versions(tickets, new_versions(tickets))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Python" not in plan and "Pandas" not in plan


def test_the_staging_profile_does_not_copy_rows_for_every_column(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The file is made up for the test.
    _write(f"{base}/landing", "a.csv", "sales_channel_id,channel_name\n1,Web\n")
    stage_feed_files(spark, f"{base}/landing", "channels", f"{base}/staging", f"{base}/ck").awaitTermination()
    plan = staging_profile(spark, f"{base}/staging", ["channels"])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_csv_files_are_staged_unchanged_and_unreadable_rows_quarantined(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stage():
        stage_feed_files(spark, f"{base}/landing", "territories", f"{base}/staging", f"{base}/ck").awaitTermination()
        return sorted((tuple(r) for r in staged(spark, f"{base}/staging", "territories").collect()), key=repr)

    # The files are made up for the test, their damage included.
    _write(f"{base}/landing", "a.csv", 'territory_id,territory_name,rep_id,region\n1," North, ""É""\nside ",7,""\n1," North, ""É""\nside ",7,""\n2,West\nx,South,8,\n')
    north = (1, ' North, "É"\nside ', 7, "")
    assert stage() == [north, north]
    bad = {r.reason: r.text for r in rejected(spark, f"{base}/staging", "territories").collect()}
    assert bad == {"wrong number of fields": "2,West", "territory_id is not a int": "x,South,8,"}
    _write(f"{base}/landing", "b.csv", "region,rep_id,territory_name,territory_id\n,,East,3\n")
    _write(f"{base}/landing", "c.csv", "a,b,c,d\n4,Else,1,z\n")
    assert stage() == [north, north, (3, "East", None, None)] == stage()
    profile = {r.column_name: tuple(r)[2:] for r in staging_profile(spark, f"{base}/staging", ["territories"]).collect()}
    assert profile == {"territory_id": (3, 0, 2, 4), "territory_name": (3, 0, 2, 4), "rep_id": (3, 1, 1, 4), "region": (3, 1, 1, 4)}


def test_a_batch_is_merged_with_one_shuffle(spark):
    rows = [_row(1, "2025-01-03 09:00:00", "50.00"), _row(1, "2025-01-05 09:00:00", "40.00"), _row(2, "2025-01-03 09:00:00", "7.00")]
    stored, accepted = (spark.createDataFrame(part, FEEDS["tickets"]).withColumn("sale_month", month_key("sale_date")) for part in (rows[:1], rows[1:]))
    new, months = merged(stored, accepted)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert months == ["2025-01"]
    assert sorted((r.ticket_id, r.price_paid) for r in new.collect()) == [(1, Decimal("40.00")), (2, Decimal("7.00"))]
