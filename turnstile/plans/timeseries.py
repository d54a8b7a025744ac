"""Time intelligence jobs: calendar, month-to-date and year-over-year series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import blank_add, blank_sub, ratio
from turnstile.operators.facts import attendance_rows, distinct_rows, reuse
from turnstile.operators.timeintel import calendar, date_span, month_span, month_to_date, with_prior_year
from turnstile.plans.common import TICKET_FACT_CTE, fact, tables


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension for every whole calendar year the sale and game dates span."""
    t = tables(spark, tables_dir)
    dates = t.tickets.select(F.to_date("sale_date").alias("d")).unionByName(
        t.games.select(F.col("game_date").alias("d"))
    )
    return calendar(date_span(dates, "d", whole_years=True))


CALENDAR_DIMENSION_SQL = """
WITH b AS (
  SELECT make_date(year(min(d))::BIGINT, 1, 1) AS lo, make_date(year(max(d))::BIGINT, 12, 31) AS hi
  FROM (SELECT CAST(sale_date AS DATE) AS d FROM tickets UNION ALL SELECT game_date FROM games)
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS date, year(day)::INTEGER AS year,
       quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month, day(day)::INTEGER AS day,
       dayname(day) AS day_name, isodow(day) >= 6 AS is_weekend, false AS is_holiday
FROM days
"""


def _daily_revenue(t) -> DataFrame:
    """Revenue per sale day, materialized once: the gap-filled series reads it twice."""
    f = fact(t, "sale_date", "price_paid", "discount")
    return reuse(f.groupBy(F.to_date("sale_date").alias("day")).agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def _revenue_mtd_series(t) -> DataFrame:
    daily = _daily_revenue(t)
    days = date_span(daily, "day")
    series = days.join(daily, "day", "left")
    return month_to_date(series, "revenue", "revenue_mtd").withColumn(
        "revenue_mtd", F.col("revenue_mtd").cast("decimal(38,2)")
    )


def revenue_mtd_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and month-to-date revenue for every day of the sales span."""
    t = tables(spark, tables_dir)
    return _revenue_mtd_series(t).select("day", "revenue", "revenue_mtd")


_DAILY_MTD_SQL = TICKET_FACT_CTE + """,
daily AS (SELECT CAST(sale_date AS DATE) AS day, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
mtd AS (
  SELECT days.day, daily.revenue,
         CAST(sum(daily.revenue) OVER (PARTITION BY date_trunc('month', days.day) ORDER BY days.day
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS revenue_mtd
  FROM days LEFT JOIN daily USING (day)
)
"""

REVENUE_MTD_DAILY_SQL = _DAILY_MTD_SQL + "SELECT day, revenue, revenue_mtd FROM mtd"


def revenue_mtd_yoy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date revenue, the same figure a year earlier and the change."""
    t = tables(spark, tables_dir)
    mtd = _revenue_mtd_series(t).select("day", "revenue_mtd")
    j = with_prior_year(mtd, [], "day", ["revenue_mtd"])
    return j.select(
        "day",
        "revenue_mtd",
        "revenue_mtd_ly",
        ratio(blank_sub("revenue_mtd", "revenue_mtd_ly"), "revenue_mtd_ly").alias("revenue_mtd_yoy_pct"),
    )


REVENUE_MTD_YOY_DAILY_SQL = _DAILY_MTD_SQL + """
SELECT a.day, a.revenue_mtd, b.revenue_mtd AS revenue_mtd_ly,
       CASE WHEN b.revenue_mtd IS NULL OR b.revenue_mtd = 0 THEN NULL
            ELSE (coalesce(a.revenue_mtd, 0) - b.revenue_mtd)::DOUBLE / b.revenue_mtd::DOUBLE END AS revenue_mtd_yoy_pct
FROM mtd a LEFT JOIN mtd b ON b.day = CAST(a.day - INTERVAL 1 YEAR AS DATE)
"""


def revenue_ly_yoy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale month, the same month a year earlier and the change, gaps included."""
    t = tables(spark, tables_dir)
    f = fact(t, "sale_date", "price_paid", "discount")
    monthly = reuse(
        f.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue")
        )
    )
    months = month_span(monthly.select(F.make_date("year", "month", F.lit(1)).alias("m")), "m")
    series = months.join(monthly, ["year", "month"], "left")
    j = with_prior_year(series, [], "year", ["revenue"])
    return j.select(
        "year",
        "month",
        "revenue",
        F.col("revenue_ly"),
        ratio(blank_sub("revenue", "revenue_ly"), "revenue_ly").alias("revenue_yoy_pct"),
    )


REVENUE_LY_YOY_BY_MONTH_SQL = TICKET_FACT_CTE + """,
monthly AS (SELECT year(sale_date) AS year, month(sale_date) AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY 1, 2),
months AS (
  SELECT year(m)::INTEGER AS year, month(m)::INTEGER AS month FROM (
    SELECT unnest(generate_series(make_date(min(year)::BIGINT, 1, 1), make_date(max(year)::BIGINT, 12, 1), INTERVAL 1 MONTH)) AS m FROM monthly)
),
s AS (SELECT months.year, months.month, monthly.revenue FROM months LEFT JOIN monthly USING (year, month))
SELECT a.year, a.month, a.revenue, b.revenue AS revenue_ly,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (coalesce(a.revenue, 0) - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS revenue_yoy_pct
FROM s a LEFT JOIN s b ON b.year = a.year - 1 AND b.month = a.month
"""


def attendance_mtd_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate scans by game date and month to date, for every day of the schedule."""
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games).select("game_id", "game_date")
    att = attendance_rows(t.attendance).join(games, "game_id").filter(F.col("game_date").isNotNull())
    daily = att.groupBy(F.col("game_date").alias("day")).agg(F.sum("scanned_count").cast("bigint").alias("attendance"))
    days = date_span(games, "game_date")
    series = days.join(daily, "day", "left")
    return month_to_date(series, "attendance", "attendance_mtd").select(
        "day", "attendance", F.col("attendance_mtd").cast("bigint").alias("attendance_mtd")
    )


ATTENDANCE_MTD_DAILY_SQL = TICKET_FACT_CTE + """,
daily AS (
  SELECT g.game_date AS day, sum(a.scanned_count)::BIGINT AS attendance
  FROM datt a JOIN dgames g USING (game_id) WHERE g.game_date IS NOT NULL GROUP BY 1
),
days AS (SELECT CAST(unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY)) AS DATE) AS day FROM games)
SELECT days.day, daily.attendance,
       sum(daily.attendance) OVER (PARTITION BY date_trunc('month', days.day) ORDER BY days.day
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS attendance_mtd
FROM days LEFT JOIN daily USING (day)
"""


def exec_scorecard_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue, tickets, average price, discount rate and revenue against last year per month."""
    t = tables(spark, tables_dir)
    f = fact(t, "sale_date", "price_paid", "discount", "fees")
    m = f.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("fees").alias("fees"),
        F.sum("discount").alias("discounts"),
        F.sum("price_paid").alias("gross"),
    )
    m = with_prior_year(m, [], "year", ["revenue"])
    return m.select(
        "year",
        "month",
        "revenue",
        blank_add(blank_sub("revenue", "discounts"), "fees").cast("decimal(38,2)").alias("net_revenue"),
        "tickets",
        ratio("revenue", "tickets").alias("avg_ticket_price"),
        ratio("discounts", "gross").alias("discount_rate"),
        "revenue_ly",
        ratio(F.col("revenue") - F.col("revenue_ly"), "revenue_ly").alias("revenue_yoy_pct"),
    )


EXEC_SCORECARD_MONTHLY_SQL = TICKET_FACT_CTE + """,
m AS (
  SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS tickets,
         sum(fees) AS fees, sum(discount) AS discounts, sum(price_paid) AS gross
  FROM fact GROUP BY 1, 2
)
SELECT a.year, a.month, a.revenue,
       CAST(coalesce(a.revenue, 0) - coalesce(a.discounts, 0) + coalesce(a.fees, 0) AS DECIMAL(38,2)) AS net_revenue,
       a.tickets, a.revenue::DOUBLE / a.tickets AS avg_ticket_price,
       CASE WHEN a.gross IS NULL OR a.gross = 0 THEN NULL ELSE a.discounts::DOUBLE / a.gross::DOUBLE END AS discount_rate,
       b.revenue AS revenue_ly,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS revenue_yoy_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""
