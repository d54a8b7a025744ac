"""Jobs for planning sales: restated months, booking pace, quarters by type of game day, account profiles, renewal lift."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import day_type, month_key, ratio, revenue
from turnstile.operators.facts import attendance_rows, distinct_rows, games_dim, reuse
from turnstile.plans.common import TICKET_FACT_CTE, fact, tables

AS_OF = dt.date(2026, 1, 15)


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def restatement_by_month(tickets: DataFrame) -> DataFrame:
    """Revenue of each sale month when it closed, at 00:00 on the 2nd of the next month, and as it stands now.

    A ticket's versions follow each other in extract order, so a version was
    the ticket's state at its month's close if it came before and the next
    one did not.  One pass over the versions thus gives every month as of its
    own close, beside the latest state.  Revenue added since comes from
    tickets that had no version at all then, or from revised ones.
    """
    # Replayed rows collapse before the shuffle by ticket.
    versions = distinct_rows(tickets.select("ticket_id", "extracted_at", "sale_date", "customer_id", revenue().alias("revenue")))
    by_time = Window.partitionBy("ticket_id").orderBy("extracted_at")
    close = F.date_add(F.add_months(F.trunc("sale_date", "month"), 1), 1).cast("timestamp_ntz")
    seen = versions.select(
        "*", F.lead("extracted_at").over(by_time).alias("next"), F.min("extracted_at").over(by_time).alias("first"), close.alias("close")
    ).filter("customer_id is not null")
    at_close = (F.col("extracted_at") < F.col("close")) & (F.col("next").isNull() | (F.col("next") >= F.col("close")))
    now = F.col("next").isNull()
    late = now & (F.col("first") >= F.col("close"))
    part = lambda when: _money(F.when(when, F.col("revenue")))
    totals = seen.filter(at_close | now).groupBy(month_key("sale_date").alias("sale_month")).agg(
        part(at_close).alias("revenue_at_close"), part(late).alias("late_revenue"), part(now).alias("revenue_now"), F.count_if(late).alias("late_tickets")
    )
    revised = (F.col("revenue_now") - F.col("revenue_at_close") - F.col("late_revenue")).cast("decimal(38,2)")
    return totals.select("sale_month", "revenue_at_close", "late_revenue", revised.alias("revised_revenue"), "revenue_now", "late_tickets")


def revenue_restatement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a closed month's revenue changed since."""
    return restatement_by_month(tables(spark, tables_dir).tickets)


REVENUE_RESTATEMENT_BY_MONTH_SQL = """
WITH months AS (
  SELECT DISTINCT strftime(sale_date, '%Y-%m') AS m, CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AS close
  FROM tickets
),
t AS (SELECT ticket_id, extracted_at, sale_date, customer_id, coalesce(price_paid, 0) - coalesce(discount, 0) AS revenue FROM tickets),
at_close AS (
  SELECT m, ticket_id, revenue FROM (
    SELECT months.m, t.* FROM months JOIN t ON extracted_at < close
    WHERE ticket_id IN (SELECT ticket_id FROM t x WHERE strftime(x.sale_date, '%Y-%m') = months.m)
    QUALIFY row_number() OVER (PARTITION BY months.m, ticket_id ORDER BY extracted_at DESC) = 1
  ) WHERE customer_id IS NOT NULL AND strftime(sale_date, '%Y-%m') = m
),
latest AS (
  SELECT m, ticket_id, revenue, ticket_id NOT IN (SELECT ticket_id FROM t x WHERE x.extracted_at < close) AS late FROM (
    SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC) = 1
  ) JOIN months ON m = strftime(sale_date, '%Y-%m') WHERE customer_id IS NOT NULL
),
both_states AS (
  SELECT m, revenue AS r, 0 AS l, 0 AS n, 0 AS c FROM at_close
  UNION ALL SELECT m, 0, CASE WHEN late THEN revenue ELSE 0 END, revenue, CASE WHEN late THEN 1 ELSE 0 END FROM latest
)
SELECT m AS sale_month, sum(r)::DECIMAL(38,2), sum(l)::DECIMAL(38,2), (sum(n) - sum(r) - sum(l))::DECIMAL(38,2), sum(n)::DECIMAL(38,2), sum(c)::BIGINT
FROM both_states GROUP BY 1
"""


def sales_pace(games: DataFrame, sold: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickets sold for each coming game against past games of its day type at the same distance from game day.

    ``games`` has game_id, game_date and day_type, ``sold`` the current
    tickets' game_id and sale_date.  Past sales become one booking curve per
    day type: tickets by days between sale and game.
    """
    games = games.filter("game_date is not null").select("game_id", "game_date", "day_type", (F.col("game_date") >= F.lit(as_of)).alias("coming"))
    daily = sold.groupBy("game_id", F.to_date("sale_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # One row for each game and day with sales, read twice.
    daily = reuse(daily.join(games, "game_id"))
    peers = games.filter("not coming").groupBy("day_type").agg(F.count(F.lit(1)).alias("peers"))
    curve = daily.filter("not coming").groupBy("day_type", F.datediff("game_date", "day").alias("lead")).agg(F.sum("n").alias("n"))
    so_far = daily.filter(F.col("coming") & (F.col("day") < F.lit(as_of))).groupBy("game_id").agg(F.sum("n").alias("so_far"))
    ahead = games.filter("coming").withColumn("days_out", F.datediff("game_date", F.lit(as_of)))
    typical = ahead.select("game_id", "day_type", "days_out").join(curve, "day_type").groupBy("game_id").agg(
        F.sum(F.when(F.col("lead") > F.col("days_out"), F.col("n")).otherwise(0)).alias("by_then"), F.sum("n").alias("in_all")
    )
    mean = lambda total: F.when(F.col("peers") > 0, F.coalesce(F.col(total), F.lit(0)) / F.col("peers"))
    out = ahead.join(so_far, "game_id", "left").join(typical, "game_id", "left").join(peers, "day_type", "left").select(
        "game_id", "game_date", "day_type", "days_out", F.coalesce("so_far", F.lit(0)).alias("tickets_sold"),
        mean("by_then").alias("typical_sold"), mean("in_all").alias("typical_final"),
    )
    return out.select(
        "*", ratio("tickets_sold", "typical_sold").alias("pace"),
        (F.col("tickets_sold") + F.col("typical_final") - F.col("typical_sold")).alias("projected_tickets"),
    )


def sales_pace_future_games(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Booking pace and projected sales of every coming game."""
    t = tables(spark, tables_dir)
    return sales_pace(games_dim(t.games), fact(t, "game_id", "sale_date"), as_of)


SALES_PACE_FUTURE_GAMES_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, game_date, CASE WHEN isodow(game_date) <= 4 THEN 'Weeknight' ELSE 'Other' END AS day_type
      FROM games WHERE game_date IS NOT NULL),
f AS (SELECT *, CAST(game_date - DATE '2026-01-15' AS INTEGER) AS days_out FROM g WHERE game_date >= DATE '2026-01-15'),
p AS (
  SELECT f.game_id, count(DISTINCT peer.game_id) AS peers, count(t.ticket_id) AS in_all,
         count(t.ticket_id) FILTER (WHERE CAST(t.sale_date AS DATE) < peer.game_date - f.days_out) AS by_then
  FROM f JOIN g peer ON peer.day_type = f.day_type AND peer.game_date < DATE '2026-01-15' LEFT JOIN fact t ON t.game_id = peer.game_id
  GROUP BY 1
),
s AS (SELECT game_id, count(*) AS n FROM fact WHERE CAST(sale_date AS DATE) < DATE '2026-01-15' GROUP BY 1)
SELECT f.game_id, game_date, day_type, days_out, coalesce(s.n, 0) AS tickets_sold, by_then / peers AS typical_sold, in_all / peers AS typical_final,
       coalesce(s.n, 0) / nullif(by_then / peers, 0) AS pace, coalesce(s.n, 0) + in_all / peers - by_then / peers AS projected_tickets
FROM f LEFT JOIN p USING (game_id) LEFT JOIN s USING (game_id)
"""


def measures_by_quarter_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, attendance and forecasts side by side per calendar quarter and type of game day, with the change on last year.

    Each fact is summed to quarters first, so no row of one multiplies
    another's; last year's revenue is the same sums moved on by a year.
    """
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games).select("game_id", "game_date", day_type("game_date").alias("day_type"))

    def quarters(rows: DataFrame, date: str, **sums: Column) -> DataFrame:
        # Summed per game before games are looked up: a hot game is then one row a quarter.
        per_game = rows.groupBy("game_id", F.year(date).alias("year"), F.quarter(date).alias("quarter")).agg(*[v.alias(k) for k, v in sums.items()])
        known = games.select("game_id", "day_type")
        return per_game.join(known, "game_id", "left").groupBy("year", "quarter", "day_type").agg(*[F.sum(k).alias(k) for k in sums])

    sales = reuse(quarters(fact(t, "game_id", "sale_date", "price_paid", "discount"), "sale_date", revenue=F.sum("revenue"), tickets=F.count(F.lit(1))))
    scans = attendance_rows(t.attendance).join(games.select("game_id", "game_date"), "game_id", "left")
    of = lambda metric: F.sum(F.when(F.col("metric") == metric, F.col("forecast_value")))
    facts = [
        sales.withColumn("found", F.lit(True)),
        sales.select((F.col("year") + 1).alias("year"), "quarter", "day_type", F.col("revenue").alias("revenue_ly")),
        quarters(scans, "game_date", attendance=F.sum("scanned_count")).withColumn("found", F.lit(True)),
        quarters(t.forecasts, "forecast_date", forecast_attendance=of("Attendance"), forecast_revenue=of("Revenue")).withColumn("found", F.lit(True)),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    money = lambda c: F.sum(c).cast("decimal(38,2)").alias(c)
    out = together.groupBy("year", "quarter", "day_type").agg(
        money("revenue"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"), F.sum("attendance").alias("attendance"),
        money("forecast_attendance"), money("forecast_revenue"), money("revenue_ly"), F.max("found").alias("found"),
    ).filter("found")
    gap = lambda a, b: F.coalesce(F.col(a), F.lit(0)) - F.coalesce(F.col(b), F.lit(0))
    return out.drop("found").select(
        "*", ratio(gap("revenue", "revenue_ly"), "revenue_ly").alias("revenue_yoy_pct"),
        F.abs(ratio(gap("attendance", "forecast_attendance"), "attendance")).alias("mape_attendance"),
    )


MEASURES_BY_QUARTER_DAY_TYPE_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, game_date, CASE WHEN isodow(game_date) <= 4 THEN 'Weeknight' ELSE 'Other' END AS day_type FROM games),
s AS (SELECT year(sale_date) AS y, quarter(sale_date) AS q, day_type AS d, sum(revenue) AS revenue, count(*) AS tickets
      FROM fact LEFT JOIN g USING (game_id) GROUP BY ALL),
a AS (SELECT year(game_date) AS y, quarter(game_date) AS q, day_type AS d, sum(scanned_count) AS attendance
      FROM datt LEFT JOIN g USING (game_id) GROUP BY ALL),
f AS (SELECT year(forecast_date) AS y, quarter(forecast_date) AS q, day_type AS d, sum(forecast_value) FILTER (WHERE metric = 'Attendance') AS fa,
             sum(forecast_value) FILTER (WHERE metric = 'Revenue') AS fr FROM forecasts LEFT JOIN g USING (game_id) GROUP BY ALL),
k AS (SELECT y, q, d FROM s UNION SELECT y, q, d FROM a UNION SELECT y, q, d FROM f)
SELECT k.y AS year, k.q AS quarter, k.d AS day_type, s.revenue::DECIMAL(38,2), coalesce(s.tickets, 0), a.attendance::BIGINT, f.fa::DECIMAL(38,2), f.fr::DECIMAL(38,2),
       l.revenue::DECIMAL(38,2) AS revenue_ly, (coalesce(s.revenue, 0) - l.revenue)::DOUBLE / nullif(l.revenue, 0)::DOUBLE,
       abs((a.attendance - coalesce(f.fa, 0))::DOUBLE / nullif(a.attendance, 0)::DOUBLE)
FROM k LEFT JOIN s ON s.y IS NOT DISTINCT FROM k.y AND s.q IS NOT DISTINCT FROM k.q AND s.d IS NOT DISTINCT FROM k.d
       LEFT JOIN a ON a.y IS NOT DISTINCT FROM k.y AND a.q IS NOT DISTINCT FROM k.q AND a.d IS NOT DISTINCT FROM k.d
       LEFT JOIN f ON f.y IS NOT DISTINCT FROM k.y AND f.q IS NOT DISTINCT FROM k.q AND f.d IS NOT DISTINCT FROM k.d
       LEFT JOIN s l ON l.y = k.y - 1 AND l.q = k.q AND l.d IS NOT DISTINCT FROM k.d
"""


def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account with its customers, purchases and plan history, and whether to offer it a plan.

    Tickets of customers without an account, or unknown to CRM, are on the
    row of the NULL account, so revenue adds up to the whole fact's.
    """
    t = tables(spark, tables_dir)
    customers = distinct_rows(t.customers.select("customer_id", "account_id"))
    # One row per customer and game, then per account and game: neither a hot customer nor the NULL account is one group of tickets.
    bought = fact(t, "game_id", "sale_date", "price_paid", "discount").groupBy("customer_id", "game_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("revenue").alias("revenue"), F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    bought = bought.join(customers, "customer_id", "left").groupBy("account_id", "game_id").agg(
        F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    plans = F.when(F.col("plan_id").isNotNull(), F.coalesce(F.regexp_extract("season", "([0-9]{4})", 1), F.lit("")))
    parts = [
        customers.groupBy("account_id").agg(F.count("customer_id").alias("customers")),
        bought.groupBy("account_id").agg(
            F.sum("tickets").alias("tickets"), F.count("game_id").alias("games"), F.sum("revenue").alias("revenue"),
            F.min("first").alias("first"), F.max("last").alias("last"),
        ),
        t.renewals.groupBy("account_id").agg(
            F.count_distinct(F.when(plans != "", plans)).alias("plan_seasons"), F.max(F.col("plan_id").isNotNull()).alias("has_plan")
        ),
    ]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("account_id")
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    out = whole.agg(
        count("customers"), count("tickets"), count("games"), _money(F.col("revenue")).alias("revenue"),
        F.to_date(F.min("first")).alias("first_sale"), F.to_date(F.max("last")).alias("last_sale"), count("plan_seasons"), F.max("has_plan").alias("has_plan"),
    )
    target = F.col("account_id").isNotNull() & (F.col("games") > 2) & ~F.coalesce("has_plan", F.lit(False))
    return out.withColumn("upsell_target", target).drop("has_plan")


ACCOUNT_PROFILE_SQL = TICKET_FACT_CTE + """,
c AS (SELECT DISTINCT customer_id, account_id FROM customers),
b AS (SELECT account_id, count(*) AS tickets, count(DISTINCT game_id) AS games, sum(revenue) AS revenue, min(sale_date)::DATE AS first_sale, max(sale_date)::DATE AS last_sale
      FROM fact LEFT JOIN c USING (customer_id) GROUP BY 1),
n AS (SELECT account_id, count(*) AS customers FROM c GROUP BY 1),
r AS (SELECT account_id, count(DISTINCT CASE WHEN plan_id IS NOT NULL THEN nullif(regexp_extract(season, '[0-9]{4}'), '') END) AS seasons,
             count(plan_id) > 0 AS has_plan FROM renewals GROUP BY 1),
k AS (SELECT account_id FROM n UNION SELECT account_id FROM r UNION SELECT account_id FROM b)
SELECT k.account_id, coalesce(customers, 0), coalesce(tickets, 0), coalesce(games, 0), coalesce(revenue, 0)::DECIMAL(38,2), first_sale, last_sale,
       coalesce(seasons, 0), k.account_id IS NOT NULL AND coalesce(games, 0) > 2 AND NOT coalesce(has_plan, false)
FROM k LEFT JOIN n ON n.account_id IS NOT DISTINCT FROM k.account_id LEFT JOIN b ON b.account_id IS NOT DISTINCT FROM k.account_id
       LEFT JOIN r ON r.account_id IS NOT DISTINCT FROM k.account_id
"""


def renewal_lift(renewals: DataFrame, customers: DataFrame) -> DataFrame:
    """What next season would gain if each plan and customer segment below the overall renewal rate reached it.

    Seasons go by the first year in their label.  An account renewed a season
    if any of its rows for it says so.
    """
    segment = distinct_rows(customers.select("customer_id", F.lower(F.btrim("segment")).alias("segment")))
    year = F.regexp_extract(F.coalesce("season", F.lit("")), "([0-9]{4})", 1)
    rows = distinct_rows(renewals).withColumn("year", F.when(year != "", year)).join(segment, "customer_id", "left")
    renewed = F.coalesce("renewed_flag", F.lit(False))

    def held(*by: str) -> DataFrame:
        return rows.groupBy(*by, "account_id", "year").agg(F.max(renewed).alias("renewed"))

    rate = F.avg(F.col("renewed").cast("double"))
    overall = held().agg(rate).scalar()
    latest = rows.agg(F.max("year")).scalar()
    groups = held("plan_id", "segment").groupBy("plan_id", "segment").agg(
        F.count(F.lit(1)).alias("account_seasons"), rate.alias("renewal_rate"), F.count_if(F.col("year") == latest).alias("base_accounts")
    )
    paid = F.when(renewed, F.col("renewal_amount"))
    amounts = rows.groupBy("plan_id", "segment").agg(ratio(F.sum(paid), F.count(paid)).alias("mean_amount"))
    amounts = amounts.withColumnsRenamed({"plan_id": "of_plan", "segment": "of_segment"})
    same = F.col("plan_id").eqNullSafe(F.col("of_plan")) & F.col("segment").eqNullSafe(F.col("of_segment"))
    lift = F.greatest(F.lit(0.0), F.col("base_accounts") * (F.col("target_rate") - F.col("renewal_rate")))
    out = groups.join(amounts, same).withColumn("target_rate", overall).withColumn("lift_accounts", lift)
    return out.select(
        "plan_id", "segment", "account_seasons", "renewal_rate", "target_rate", "base_accounts", "lift_accounts",
        (F.col("lift_accounts") * F.col("mean_amount")).alias("lift_amount"),
    )


def renewal_lift_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewals and money to gain per plan and customer segment."""
    t = tables(spark, tables_dir)
    return renewal_lift(t.renewals, t.customers)


RENEWAL_LIFT_PROJECTION_SQL = """
WITH c AS (SELECT DISTINCT customer_id, lower(trim(segment)) AS segment FROM customers),
r AS (SELECT *, nullif(regexp_extract(season, '[0-9]{4}'), '') AS y, coalesce(renewed_flag, false) AS ok
      FROM (SELECT DISTINCT * FROM renewals) LEFT JOIN c USING (customer_id)),
o AS (SELECT avg(ok::INTEGER) AS target FROM (SELECT bool_or(ok) AS ok FROM r GROUP BY account_id, y)),
g AS (SELECT plan_id, segment, count(*) AS n, avg(ok::INTEGER) AS rate, count(*) FILTER (WHERE y = (SELECT max(y) FROM r)) AS base
      FROM (SELECT plan_id, segment, account_id, y, bool_or(ok) AS ok FROM r GROUP BY ALL) GROUP BY 1, 2),
m AS (SELECT plan_id, segment, avg(renewal_amount) FILTER (WHERE ok) AS amount FROM r GROUP BY 1, 2)
SELECT g.plan_id, g.segment, n, rate, target, base, greatest(0, base * (target - rate)), greatest(0, base * (target - rate)) * amount
FROM g JOIN m ON m.plan_id IS NOT DISTINCT FROM g.plan_id AND m.segment IS NOT DISTINCT FROM g.segment, o
"""
