"""KPI tables: ticket, attendance, renewal and forecast measures at a fixed grain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import month_key, ratio, revenue
from turnstile.operators.facts import attendance_rows, distinct_rows, filter_date_range, games_dim, latest_versions
from turnstile.operators.facts import future_games as scheduled_after
from turnstile.operators.measures import (
    UNDERPRICED_RATIO_DEN,
    UNDERPRICED_RATIO_NUM,
    attendance_measures,
    distinct_buyers,
    exact_below,
    forecast_measures,
    mape_of_totals,
    multi_game_buyers,
    renewal_measures,
    ticket_measures,
)
from turnstile.operators.model import ticket_kpis
from turnstile.plans.common import TICKET_FACT_CTE, fact, tables


def ticket_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every feed row (repeats and versions kept)."""
    t = tables(spark, tables_dir)
    return t.tickets.select(
        "ticket_id", "extracted_at", "price_paid", "discount", "fees", revenue().alias("revenue")
    )


TICKET_REVENUE_SQL = """
SELECT ticket_id, extracted_at, price_paid, discount, fees,
       CAST(coalesce(price_paid, 0) - coalesce(discount, 0) AS DECIMAL(19,2)) AS revenue
FROM tickets
"""


def ticket_dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest extracted version of every ticket, all feed columns."""
    return latest_versions(tables(spark, tables_dir).tickets)


TICKET_DEDUPE_LATEST_SQL = """
SELECT ticket_id, seat_id, game_id, customer_id, sales_channel_id, price_paid, discount,
       sale_date, fees, is_renewal, order_id, source_file, extracted_at
FROM tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC) = 1
"""


def ticket_kpis_by_sale_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket KPIs per sale month ('yyyy-MM')."""
    t = tables(spark, tables_dir)
    f = fact(t, "sale_date", "price_paid", "discount", "fees")
    return ticket_measures(f, [month_key("sale_date").alias("sale_month")])


TICKET_KPIS_BY_SALE_MONTH_SQL = TICKET_FACT_CTE + """
SELECT sale_month, revenue, tickets, revenue::DOUBLE / tickets AS avg_ticket_price,
       fees, discounts,
       CAST(CASE WHEN revenue IS NULL AND discounts IS NULL AND fees IS NULL THEN NULL
            ELSE coalesce(revenue, 0) - coalesce(discounts, 0) + coalesce(fees, 0) END AS DECIMAL(38,2)) AS net_revenue,
       gross_box_office,
       CASE WHEN gross_box_office = 0 THEN NULL ELSE discounts::DOUBLE / gross_box_office::DOUBLE END AS discount_rate
FROM (
  SELECT strftime(sale_date, '%Y-%m') AS sale_month,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS tickets,
         CAST(sum(fees) AS DECIMAL(38,2)) AS fees, CAST(sum(discount) AS DECIMAL(38,2)) AS discounts,
         CAST(sum(price_paid) AS DECIMAL(38,2)) AS gross_box_office
  FROM fact GROUP BY 1
)
"""


def _season_attendance(t) -> DataFrame:
    games = distinct_rows(t.games).select("game_id", "season")
    att = attendance_rows(t.attendance).select("game_id", "scanned_count", "no_show_count")
    return games.join(att, "game_id", "left")


def attendance_kpis_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans, no-shows, attendance rate, tickets and show rate per season."""
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games).select("game_id", "season")
    att = attendance_measures(_season_attendance(t), ["season"])
    tickets_per_game = fact(t, "game_id").groupBy("game_id").agg(F.count(F.lit(1)).alias("tickets"))
    tickets = games.join(tickets_per_game, "game_id").groupBy("season").agg(F.sum("tickets").alias("tickets"))
    out = att.join(tickets, "season", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("bigint"))
    return out.select(
        "season",
        F.col("attendance").cast("bigint").alias("attendance"),
        F.col("no_shows").cast("bigint").alias("no_shows"),
        "attendance_rate",
        "tickets",
        ratio("attendance", "tickets").alias("show_rate"),
    )


ATTENDANCE_KPIS_BY_SEASON_SQL = TICKET_FACT_CTE + """,
att AS (
  SELECT g.season, sum(a.scanned_count) AS attendance, sum(a.no_show_count) AS no_shows
  FROM dgames g LEFT JOIN datt a USING (game_id) GROUP BY g.season
),
tk AS (
  SELECT g.season, count(*) AS tickets FROM fact f JOIN dgames g USING (game_id) GROUP BY g.season
)
SELECT att.season, att.attendance::BIGINT AS attendance, att.no_shows::BIGINT AS no_shows,
       CASE WHEN attendance IS NULL AND no_shows IS NULL THEN NULL
            WHEN coalesce(attendance, 0) + coalesce(no_shows, 0) = 0 THEN NULL
            ELSE attendance::DOUBLE / (coalesce(attendance, 0) + coalesce(no_shows, 0)) END AS attendance_rate,
       coalesce(tk.tickets, 0)::BIGINT AS tickets,
       CASE WHEN coalesce(tk.tickets, 0) = 0 THEN NULL ELSE attendance::DOUBLE / tk.tickets END AS show_rate
FROM att LEFT JOIN tk ON att.season IS NOT DISTINCT FROM tk.season
"""


def renewal_kpis_by_season_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewal KPIs per season and plan, every feed row counted as loaded."""
    t = tables(spark, tables_dir)
    return renewal_measures(t.renewals, ["season", "plan_id"])


RENEWAL_KPIS_BY_SEASON_PLAN_SQL = """
SELECT season, plan_id, renewal_accounts, renewed_accounts,
       CASE WHEN renewal_accounts = 0 THEN NULL ELSE renewed_accounts::DOUBLE / renewal_accounts END AS renewal_rate,
       CASE WHEN renewal_accounts = 0 THEN NULL ELSE (renewal_accounts - renewed_accounts)::DOUBLE / renewal_accounts END AS churn_rate,
       renewal_amount, plan_buyers,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL ELSE (amount - prior)::DOUBLE / prior::DOUBLE END AS upsell
FROM (
  SELECT season, plan_id,
         count(DISTINCT account_id) AS renewal_accounts,
         count(DISTINCT CASE WHEN renewed_flag THEN account_id END) AS renewed_accounts,
         CAST(sum(renewal_amount) AS DECIMAL(38,2)) AS renewal_amount,
         count(DISTINCT CASE WHEN plan_id IS NOT NULL THEN account_id END) AS plan_buyers,
         sum(CASE WHEN renewed_flag AND renewal_amount IS NOT NULL AND prior_spend IS NOT NULL THEN renewal_amount END) AS amount,
         sum(CASE WHEN renewed_flag AND renewal_amount IS NOT NULL AND prior_spend IS NOT NULL THEN prior_spend END) AS prior
  FROM renewals GROUP BY season, plan_id
)
"""


def weeknight_price_flag_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average weeknight price and the underpriced-weeknight flag per game.

    The benchmark keeps the game filter, so for one game it equals that
    game's own price and the flag can only fire for a negative average.
    """
    t = tables(spark, tables_dir)
    games = games_dim(t.games).select("game_id", "day_type")
    per_game = fact(t, "game_id", "price_paid", "discount").groupBy("game_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("tickets")
    )
    j = per_game.join(games, "game_id")
    weeknight = F.col("day_type") == "Weeknight"
    wk_rev = F.when(weeknight, F.col("revenue"))
    wk_tk = F.when(weeknight, F.col("tickets"))
    flag = F.when(
        weeknight
        & exact_below(F.col("revenue"), F.col("tickets"), wk_rev, wk_tk, UNDERPRICED_RATIO_NUM, UNDERPRICED_RATIO_DEN),
        F.lit(1),
    ).otherwise(F.lit(0))
    return j.select(
        "game_id",
        "day_type",
        ratio("revenue", "tickets").alias("avg_ticket_price"),
        ratio(wk_rev, wk_tk).alias("avg_weeknight_price"),
        flag.cast("int").alias("underpriced_flag"),
    )


WEEKNIGHT_PRICE_FLAG_BY_GAME_SQL = TICKET_FACT_CTE + """,
g AS (SELECT game_id, CASE WHEN isodow(game_date) <= 4 THEN 'Weeknight' ELSE 'Other' END AS day_type FROM dgames),
pg AS (SELECT game_id, sum(revenue) AS revenue, count(*) AS tickets FROM fact GROUP BY game_id)
SELECT game_id, day_type, revenue::DOUBLE / tickets AS avg_ticket_price,
       CASE WHEN day_type = 'Weeknight' THEN revenue::DOUBLE / tickets END AS avg_weeknight_price,
       CASE WHEN day_type = 'Weeknight' AND revenue * 10 < revenue * 9 THEN 1 ELSE 0 END::INTEGER AS underpriced_flag
FROM pg JOIN g USING (game_id)
"""


def forecast_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecast totals per forecast month, every row of every run counted."""
    t = tables(spark, tables_dir)
    return forecast_measures(t.forecasts, [month_key("forecast_date").alias("forecast_month")])


FORECAST_TOTALS_BY_MONTH_SQL = """
SELECT strftime(forecast_date, '%Y-%m') AS forecast_month,
       CAST(sum(CASE WHEN metric = 'Attendance' THEN forecast_value END) AS DECIMAL(38,2)) AS forecast_attendance,
       CAST(sum(CASE WHEN metric = 'Revenue' THEN forecast_value END) AS DECIMAL(38,2)) AS forecast_revenue,
       CAST(sum(CASE WHEN metric = 'Attendance' AND game_id = 0 THEN forecast_value END) AS DECIMAL(38,2)) AS forecast_attendance_aggregate
FROM forecasts GROUP BY 1
"""


def mape_attendance_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of total forecast attendance against total scans, per season."""
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games).select("game_id", "season")
    actual = _season_attendance(t).groupBy("season").agg(F.sum("scanned_count").cast("bigint").alias("actual"))
    fc = (
        t.forecasts.filter(F.col("metric") == "Attendance")
        .groupBy("game_id")
        .agg(F.sum("forecast_value").alias("fv"))
        .join(games, "game_id")
        .groupBy("season")
        .agg(F.sum("fv").cast("decimal(38,2)").alias("forecast"))
    )
    out = actual.join(fc, "season", "left")
    return out.select("season", "actual", "forecast", mape_of_totals(F.col("actual"), F.col("forecast")).alias("mape"))


MAPE_ATTENDANCE_BY_SEASON_SQL = TICKET_FACT_CTE + """,
act AS (SELECT g.season, sum(a.scanned_count)::BIGINT AS actual FROM dgames g LEFT JOIN datt a USING (game_id) GROUP BY 1),
fc AS (
  SELECT g.season, CAST(sum(f.forecast_value) AS DECIMAL(38,2)) AS forecast
  FROM forecasts f JOIN dgames g USING (game_id) WHERE f.metric = 'Attendance' GROUP BY 1
)
SELECT act.season, actual, forecast,
       CASE WHEN actual IS NULL OR actual = 0 THEN NULL
            ELSE abs((actual - coalesce(forecast, 0))::DOUBLE / actual::DOUBLE) END AS mape
FROM act LEFT JOIN fc ON act.season IS NOT DISTINCT FROM fc.season
"""


def revenue_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue repeated on every territory, as the reporting model's measure computes it.

    No fact carries a territory, so the measure is the same total on each
    territory row.  The total is a scalar subquery, not a join.
    """
    t = tables(spark, tables_dir)
    total = fact(t, "price_paid", "discount").agg(F.sum("revenue").cast("decimal(38,2)")).scalar()
    return distinct_rows(t.territories).select("territory_id", "territory_name", total.alias("revenue_by_territory"))


REVENUE_BY_TERRITORY_SQL = TICKET_FACT_CTE + """
SELECT territory_id, territory_name, (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM fact) AS revenue_by_territory
FROM (SELECT DISTINCT * FROM territories)
"""


def new_buyers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per calendar year of sale (not first-time buyers)."""
    t = tables(spark, tables_dir)
    return distinct_buyers(fact(t, "sale_date"), [F.year("sale_date").alias("year")], "new_buyers")


NEW_BUYERS_BY_YEAR_SQL = TICKET_FACT_CTE + """
SELECT year(sale_date)::INTEGER AS year, count(DISTINCT customer_id) AS new_buyers FROM fact GROUP BY 1
"""


def multi_game_buyers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than two tickets per season, counted by tickets."""
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games).select("game_id", "season")
    f = fact(t, "game_id").join(games, "game_id")
    return multi_game_buyers(f, ["season"])


MULTI_GAME_BUYERS_BY_SEASON_SQL = TICKET_FACT_CTE + """
SELECT season, count(*) AS multi_game_buyers FROM (
  SELECT g.season, f.customer_id FROM fact f JOIN dgames g USING (game_id)
  GROUP BY 1, 2 HAVING count(*) > 2
) GROUP BY season
"""


def period_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and yearly ticket summary with subtotals and a grand total.

    Tickets are first summed per (year, month, customer), which shrinks
    the data and absorbs a hot customer map-side; the rollup then works on
    that summary and recounts distinct buyers at every level.
    """
    t = tables(spark, tables_dir)
    f = fact(t, "sale_date", "price_paid", "discount")
    per = f.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "customer_id"
    ).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("tickets"))
    r = per.rollup("year", "month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all")
    return r.select(
        level.alias("level"), "year", "month", "revenue", "tickets", "buyers",
        ratio("revenue", "tickets").alias("avg_ticket_price"),
    )


PERIOD_ROLLUP_SQL = TICKET_FACT_CTE + """
SELECT CASE WHEN grouping(year, month) = 0 THEN 'month' WHEN grouping(year, month) = 1 THEN 'year' ELSE 'all' END AS level,
       year, month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS tickets,
       count(DISTINCT customer_id) AS buyers, sum(revenue)::DOUBLE / count(*) AS avg_ticket_price
FROM (SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, customer_id, revenue FROM fact)
GROUP BY ROLLUP (year, month)
"""


def game_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend flag, weeknight day type and non-NULL promo flag of every game."""
    t = tables(spark, tables_dir)
    return games_dim(t.games).select(
        "game_id", "game_date", "is_weekend", "day_type", F.col("promo_flag").alias("promo")
    )


GAME_DAY_FLAGS_SQL = """
SELECT DISTINCT game_id, game_date, coalesce(isodow(game_date) >= 6, false) AS is_weekend,
       CASE WHEN isodow(game_date) <= 4 THEN 'Weeknight' ELSE 'Other' END AS day_type,
       coalesce(promo_flag, false) AS promo
FROM games
"""


def dimension_feed_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the customer feed, as staged for the dimension load."""
    return distinct_rows(tables(spark, tables_dir).customers)


DIMENSION_FEED_DISTINCT_SQL = "SELECT DISTINCT * FROM customers"


# Half-open sale-date range of the range filter job.
RANGE_START = "2025-07-01 00:00:00"
RANGE_END = "2026-01-01 00:00:00"


def sale_date_range_filter(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Current tickets sold in [start, end)."""
    t = tables(spark, tables_dir)
    f = fact(t, "game_id", "sale_date")
    return filter_date_range(f, "sale_date", start, end).select("ticket_id", "game_id", "sale_date")


SALE_DATE_RANGE_FILTER_SQL = TICKET_FACT_CTE + """
SELECT ticket_id, game_id, sale_date FROM fact
WHERE sale_date >= TIMESTAMP '2025-07-01 00:00:00' AND sale_date < TIMESTAMP '2026-01-01 00:00:00'
"""

# Run date of the jobs that look at "today".
AS_OF = dt.date(2026, 1, 15)


def future_games(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Games on or after the run date; games without a date drop out."""
    t = tables(spark, tables_dir)
    return scheduled_after(t.games, as_of).select(
        "game_id", "game_date", "is_weekend", F.col("promo_flag").alias("promo")
    )


FUTURE_GAMES_SQL = """
SELECT DISTINCT game_id, game_date, isodow(game_date) >= 6 AS is_weekend, coalesce(promo_flag, false) AS promo
FROM games WHERE game_date >= DATE '2026-01-15'
"""


def fact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three loaded facts, labelled."""
    t = tables(spark, tables_dir)
    tickets = t.tickets.filter(F.col("customer_id").isNotNull()).agg(F.count_distinct("ticket_id").alias("row_count"))
    renewals = t.renewals.agg(F.count(F.lit(1)).alias("row_count"))
    attendance = t.attendance.agg(F.count_distinct("game_id").alias("row_count"))
    return (
        tickets.select(F.lit("FactTicketSales").alias("fact"), "row_count")
        .unionByName(renewals.select(F.lit("FactRenewals").alias("fact"), "row_count"))
        .unionByName(attendance.select(F.lit("FactAttendance").alias("fact"), "row_count"))
    )


FACT_COUNTS_SQL = """
SELECT 'FactTicketSales' AS fact, count(DISTINCT ticket_id) AS row_count FROM tickets WHERE customer_id IS NOT NULL
UNION ALL SELECT 'FactRenewals', count(*) FROM renewals
UNION ALL SELECT 'FactAttendance', count(DISTINCT game_id) FROM attendance
"""

PRESENCE_AS_OF = dt.date(2025, 12, 20)


def forecast_presence(spark: SparkSession, tables_dir: str, as_of: dt.date = PRESENCE_AS_OF) -> DataFrame:
    """Stored forecast rows per metric dated from as_of to as_of + 7 days."""
    t = tables(spark, tables_dir)
    lo = F.lit(as_of)
    return (
        t.forecasts.filter(F.col("forecast_date").between(lo, F.date_add(lo, 7)))
        .groupBy("metric")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


FORECAST_PRESENCE_SQL = """
SELECT metric, count(*) AS rows FROM forecasts
WHERE forecast_date BETWEEN DATE '2025-12-20' AND DATE '2025-12-27' GROUP BY metric
"""

# Sketch size of the approximate distinct counts: 2^16 buckets keep the
# relative error near 0.4%, and small groups are counted exactly.
HLL_LG_K = 16


def approx_buyers_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tickets and approximate distinct buyers per game.

    Each task builds one HLL sketch per game and only sketches cross the
    shuffle, so the cost does not grow with the number of distinct buyers.
    Below a few hundred buyers the sketch still holds every hash, so small
    games are counted exactly.
    """
    t = tables(spark, tables_dir)
    return fact(t, "game_id").groupBy("game_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("buyers_estimate"),
    )


def renewal_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewal accounts, renewed accounts and renewal rate per season and customer segment.

    Segment comes from the customer dimension (one row per customer; NULL
    for a customer the CRM does not know).  Renewal rows count as loaded.
    """
    t = tables(spark, tables_dir)
    cust = distinct_rows(t.customers.select("customer_id", "segment"))
    r = t.renewals.join(cust, "customer_id", "left")
    m = renewal_measures(r, ["season", "segment"])
    return m.select("season", "segment", "renewal_accounts", "renewed_accounts", "renewal_rate", "churn_rate")


RENEWAL_RATE_BY_SEGMENT_SQL = """
SELECT season, segment, ra AS renewal_accounts, rd AS renewed_accounts,
       CASE WHEN ra = 0 THEN NULL ELSE rd::DOUBLE / ra END AS renewal_rate,
       CASE WHEN ra = 0 THEN NULL ELSE (ra - rd)::DOUBLE / ra END AS churn_rate
FROM (
  SELECT r.season, c.segment, count(DISTINCT r.account_id) AS ra,
         count(DISTINCT CASE WHEN r.renewed_flag THEN r.account_id END) AS rd
  FROM renewals r LEFT JOIN (SELECT DISTINCT customer_id, segment FROM customers) c USING (customer_id)
  GROUP BY 1, 2
)
"""


def zone_kpis_by_sale_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket KPIs per seat zone and sale month, through the star model.

    Zone comes from the seat map (NULL for an unknown seat); the month is
    'yyyy-MM' of the sale date.
    """
    t = tables(spark, tables_dir)
    out = ticket_kpis(t, ["zone", "month_key"])
    return out.select(
        "zone", F.col("month_key").alias("sale_month"), "revenue", "tickets", "avg_ticket_price", "discounts", "discount_rate"
    )


ZONE_KPIS_BY_SALE_MONTH_SQL = TICKET_FACT_CTE + """
SELECT s.zone, strftime(f.sale_date, '%Y-%m') AS sale_month, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue,
       count(*) AS tickets, sum(f.revenue)::DOUBLE / count(*) AS avg_ticket_price,
       CAST(sum(f.discount) AS DECIMAL(38,2)) AS discounts,
       CASE WHEN sum(f.price_paid) IS NULL OR sum(f.price_paid) = 0 THEN NULL
            ELSE sum(f.discount)::DOUBLE / sum(f.price_paid)::DOUBLE END AS discount_rate
FROM fact f LEFT JOIN (SELECT DISTINCT seat_id, zone FROM seats) s USING (seat_id)
GROUP BY 1, 2
"""


def season_start_year(season: Column | str) -> Column:
    """Start year of a season label: its first four digits in a row ('2024-25' and 'Season 2024-2025' give 2024), else NULL."""
    return F.regexp_extract(season, r"(\d{4})", 1).try_cast("int")


def renewal_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each plan cohort's accounts that renew in each season.

    An account's cohort is the first season (by start year, so '2023-24'
    and '2023-2024' are one season) in which it holds a plan.  For every
    later or equal season the job counts the cohort's accounts with a
    renewed row, 0 if none renewed.  Rows whose season is missing or holds no
    year form a season (and cohort) of their own, NULL.  Accounts are reduced
    to one row per account and season before the cohorts meet the renewals,
    so no account's rows are joined more than once per season.
    """
    t = tables(spark, tables_dir)
    r = t.renewals.select("account_id", season_start_year("season").alias("season_year"), "plan_id", "renewed_flag")
    per_season = r.groupBy("account_id", "season_year").agg(
        F.max(F.col("plan_id").isNotNull()).alias("has_plan"), F.max(F.coalesce("renewed_flag", F.lit(False))).alias("renewed")
    )
    cohorts = per_season.filter("has_plan").groupBy("account_id").agg(F.min("season_year").alias("cohort_year"))
    sizes = cohorts.groupBy(F.col("cohort_year").alias("of_year")).agg(F.count(F.lit(1)).alias("cohort_accounts"))
    renewed = (
        per_season.join(cohorts, "account_id")
        .filter(F.coalesce(F.col("season_year") >= F.col("cohort_year"), F.lit(True)))
        .groupBy("cohort_year", "season_year")
        .agg(F.count(F.when(F.col("renewed"), 1)).alias("renewed_accounts"))
    )
    out = renewed.join(sizes, F.col("cohort_year").eqNullSafe(F.col("of_year")))
    return out.select(
        "cohort_year", "season_year", "cohort_accounts", "renewed_accounts",
        ratio("renewed_accounts", "cohort_accounts").alias("retention"),
    )


RENEWAL_COHORT_RETENTION_SQL = """
WITH r AS (
  SELECT account_id, TRY_CAST(regexp_extract(season, '[0-9]{4}') AS INTEGER) AS season_year, plan_id, renewed_flag
  FROM renewals
),
ps AS (
  SELECT account_id, season_year, bool_or(plan_id IS NOT NULL) AS has_plan, bool_or(coalesce(renewed_flag, false)) AS renewed
  FROM r GROUP BY 1, 2
),
c AS (SELECT account_id, min(season_year) AS cohort_year FROM ps WHERE has_plan GROUP BY 1),
sz AS (SELECT cohort_year, count(*) AS cohort_accounts FROM c GROUP BY 1),
rn AS (
  SELECT c.cohort_year, ps.season_year, count(*) FILTER (WHERE ps.renewed) AS renewed_accounts
  FROM ps JOIN c USING (account_id) WHERE coalesce(ps.season_year >= c.cohort_year, true) GROUP BY 1, 2
)
SELECT rn.cohort_year, rn.season_year, sz.cohort_accounts, rn.renewed_accounts,
       rn.renewed_accounts::DOUBLE / sz.cohort_accounts AS retention
FROM rn JOIN sz ON rn.cohort_year IS NOT DISTINCT FROM sz.cohort_year
"""
