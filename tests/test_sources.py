"""Feed readers and writers: typed CSV with rejects, many files as one feed,
warehouse reads over JDBC, and the month-partitioned fact layout."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile.sources.schemas import FEEDS
from turnstile.sources.sinks import write_ticket_fact
from turnstile.sources.tables import SchemaMismatch, check_schema, read_feed, read_sql_table

# Extract rows below are made up for the test, including the malformed ones.
TICKETS_A = """ticket_id,seat_id,game_id,customer_id,sales_channel_id,price_paid,discount,sale_date,fees,is_renewal,order_id,extracted_at
1,10,24001,100,1,50.00,,2025-01-02 10:00:00,2.50,0,900,2025-01-03 09:00:00
2,11,24001,,1,40.00,5.00,2025-01-02 11:00:00,,1,901,2025-01-03 09:00:00
3,12,24002,101,2,abc,,2025-01-02 12:00:00,,0,902,2025-01-03 09:00:00
"""
TICKETS_B = """ticket_id,seat_id,game_id,customer_id,sales_channel_id,price_paid,discount,sale_date,fees,is_renewal,order_id,extracted_at
1,10,24001,100,1,0.00,,2025-01-02 10:00:00,,true,900,2025-01-04 09:00:00
"""
TICKETS_REORDERED = """extracted_at,ticket_id,seat_id,game_id,customer_id,sales_channel_id,price_paid,discount,sale_date,fees,is_renewal,order_id
2025-01-05 09:00:00,4,10,24001,100,1,0.00,,2025-01-02 10:00:00,,true,903
"""


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_read_feed_types_by_name_and_quarantines(spark, folder):
    _write(folder, "ticket_sales_20250103_1.csv", TICKETS_A)
    read = read_feed(spark, f"{folder}/*.csv", "tickets")
    ok = read.accepted.collect()
    assert [r.ticket_id for r in ok] == [1]
    assert ok[0].price_paid == Decimal("50.00") and ok[0].discount is None and ok[0].is_renewal is False
    assert ok[0].sale_date == dt.datetime(2025, 1, 2, 10)
    assert ok[0].source_file == "ticket_sales_20250103_1.csv"
    reasons = {r.ticket_id: r.reason for r in read.rejected.collect()}
    assert reasons[2] == "customer_id is null"
    assert "price_paid is not a decimal(18,2)" in reasons[3]


def test_many_files_read_as_one_feed_keep_their_file(spark, folder):
    _write(folder, "ticket_sales_20250103_1.csv", TICKETS_A)
    _write(folder, "ticket_sales_20250104_1.csv", TICKETS_B)
    read = read_feed(spark, f"{folder}/ticket_sales_*.csv", "tickets")
    files = {r.source_file: r.n for r in read.accepted.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert files == {"ticket_sales_20250103_1.csv": 1, "ticket_sales_20250104_1.csv": 1}


def test_a_file_with_another_header_layout_fails_instead_of_misreading(spark, folder):
    _write(folder, "ticket_sales_20250103_1.csv", TICKETS_A)
    _write(folder, "ticket_sales_20250105_1.csv", TICKETS_REORDERED)
    with pytest.raises(Exception):
        read_feed(spark, f"{folder}/ticket_sales_*.csv", "tickets").accepted.collect()


def test_missing_column_fails(spark, folder):
    _write(folder, "bad.csv", "ticket_id,seat_id\n1,2\n")
    with pytest.raises(SchemaMismatch):
        read_feed(spark, f"{folder}/bad.csv", "tickets")
    df = spark.createDataFrame([(1, "x")], "game_id string, season string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, "games")


def test_jdbc_read_in_parallel_ranges(spark):
    # An in-memory embedded database that only this process sees.
    url = "jdbc:derby:memory:turnstile_test;create=true"
    rows = [(i, 24000 + i % 7, f"2025-01-{1 + i % 28:02d}") for i in range(1, 201)]
    df = spark.createDataFrame(rows, "game_id int, opponent_code int, game_day string")
    df.write.format("jdbc").option("url", url).option("dbtable", "games_sched").option(
        "driver", "org.apache.derby.jdbc.EmbeddedDriver"
    ).mode("overwrite").save()
    back = read_sql_table(
        spark, url, "games_sched", ["game_id", "opponent_code"], "game_id", 1, 200, 4,
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.game_id for r in back.collect()) == list(range(1, 201))


def test_fact_layout_partitions_by_month_and_rewrites_whole(spark, folder):
    rows = [(1, 24001, dt.datetime(2025, 1, 2), Decimal("5.00")), (2, 24002, dt.datetime(2025, 2, 2), Decimal("7.00"))]
    df = spark.createDataFrame(rows, "ticket_id bigint, game_id int, sale_date timestamp_ntz, revenue decimal(19,2)")
    path = f"{folder}/fact"
    write_ticket_fact(df, path)
    assert sorted(p for p in os.listdir(path) if p.startswith("sale_month=")) == ["sale_month=2025-01", "sale_month=2025-02"]
    write_ticket_fact(df.filter("ticket_id = 1"), path)
    back = spark.read.parquet(path)
    assert [(r.ticket_id, r.sale_month) for r in back.collect()] == [(1, "2025-01")]


def test_feed_schemas_cover_the_ten_feeds():
    assert {"games", "seats", "customers", "channels", "plans", "territories", "security_user_map", "tickets", "renewals", "attendance"} <= set(FEEDS)


def test_forecast_rows_append_over_jdbc(spark):
    # An in-memory embedded database that only this process sees.
    from turnstile.plans.forecasting import append_forecast_rows_jdbc

    url = "jdbc:derby:memory:turnstile_forecasts;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stored = spark.createDataFrame(
        [(41, 0, dt.date(2026, 1, 20), "Attendance", Decimal("100.00"), "RuleBased-MA28", dt.datetime(2026, 1, 1))],
        FEEDS["forecasts"],
    )
    stored.write.format("jdbc").option("url", url).option("dbtable", "fact_forecast").options(**props).mode("overwrite").save()
    new = spark.createDataFrame(
        [(0, dt.date(2026, 1, 21), "Attendance", 10.005, None), (24001, dt.date(2026, 1, 22), "Revenue", 2.5, "RuleBased")],
        "game_id int, forecast_date date, metric string, forecast_value double, model string",
    )
    out = append_forecast_rows_jdbc(spark, url, "fact_forecast", new, "2026-01-15 09:30:00", props)
    rows = {r.forecast_date.day: r for r in out.collect()}
    assert len(rows) == 3
    assert rows[21].forecast_id > 41 and rows[22].forecast_id > 41 and rows[21].forecast_id != rows[22].forecast_id
    assert rows[21].model == "" and rows[21].forecast_value == Decimal("10.01")


def test_the_ticket_fact_is_written_with_its_rows_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("id AS ticket_id", "1 AS game_id", "timestamp_ntz'2025-01-05 10:00:00' AS sale_date")
    write_ticket_fact(rows.mapInArrow(count, rows.schema), f"{tmp_path}/fact")
    assert spark.read.parquet(f"{tmp_path}/fact").filter("sale_month = '2025-01'").count() == 100 == computed.value
