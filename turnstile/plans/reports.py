"""Report tables: the data behind the executive, pricing, attendance,
renewal, forecast and drill-through pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import month_key, ratio, rows_of
from turnstile.operators.facts import attendance_rows, distinct_rows, games_dim
from turnstile.operators.measures import (
    UNDERPRICED_RATIO_DEN,
    UNDERPRICED_RATIO_NUM,
    attendance_measures,
    drill_across,
    exact_below,
)
from turnstile.operators.star import (
    attendance_with_date,
    fact_for_games,
    game_totals,
    history_by_game_date,
    star_view,
)
from turnstile.plans.common import TICKET_FACT_CTE, fact, tables


def attendance_with_game_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance rows with their game date; unknown games drop out."""
    t = tables(spark, tables_dir)
    return attendance_with_date(t.attendance, t.games)


ATTENDANCE_WITH_GAME_DATE_SQL = TICKET_FACT_CTE + """
SELECT a.game_id, g.game_date, a.scanned_count, a.no_show_count, a.gate_open_time
FROM datt a JOIN (SELECT DISTINCT game_id, game_date FROM games) g USING (game_id)
"""


def attendance_by_game_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total scans per game date over the schedule; dates without scans stay, NULL."""
    t = tables(spark, tables_dir)
    g = distinct_rows(t.games.select("game_id", "game_date"))
    att = attendance_rows(t.attendance).select("game_id", "scanned_count")
    return g.join(att, "game_id", "left").groupBy("game_date").agg(
        F.sum("scanned_count").cast("bigint").alias("attendance")
    )


ATTENDANCE_BY_GAME_DATE_SQL = TICKET_FACT_CTE + """
SELECT g.game_date, sum(a.scanned_count)::BIGINT AS attendance
FROM (SELECT DISTINCT game_id, game_date FROM games) g LEFT JOIN datt a USING (game_id) GROUP BY g.game_date
"""


def revenue_by_game_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket revenue per game date over the schedule; dates without tickets stay, NULL."""
    t = tables(spark, tables_dir)
    g = distinct_rows(t.games.select("game_id", "game_date"))
    rev = game_totals(fact(t, "game_id", "price_paid", "discount")).select("game_id", "revenue")
    return g.join(rev, "game_id", "left").groupBy("game_date").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


REVENUE_BY_GAME_DATE_SQL = TICKET_FACT_CTE + """
SELECT g.game_date, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT game_id, game_date FROM games) g LEFT JOIN fact f USING (game_id) GROUP BY g.game_date
"""


def forecast_history_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans and revenue per game date: the history the forecasts read."""
    t = tables(spark, tables_dir)
    return history_by_game_date(t.games, t.attendance, fact(t, "game_id", "price_paid", "discount"))


FORECAST_HISTORY_SERIES_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, game_date FROM games),
a AS (SELECT g.game_date, sum(a.scanned_count)::BIGINT AS attendance FROM g LEFT JOIN datt a USING (game_id) GROUP BY 1),
r AS (SELECT g.game_date, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue FROM g LEFT JOIN fact f USING (game_id) GROUP BY 1)
SELECT a.game_date, a.attendance, r.revenue FROM a JOIN r ON a.game_date IS NOT DISTINCT FROM r.game_date
"""


def ticket_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ticket with game, seat, customer and channel attributes."""
    t = tables(spark, tables_dir)
    f = fact(t, "game_id", "seat_id", "sales_channel_id", "price_paid", "discount")
    v = star_view(f, t.games, t.seats, t.customers, t.channels)
    return v.select("ticket_id", "game_date", "opponent", "day_type", "zone", "segment", "channel_name", "revenue")


TICKET_STAR_VIEW_SQL = TICKET_FACT_CTE + """
SELECT f.ticket_id, g.game_date, g.opponent,
       CASE WHEN g.game_id IS NULL THEN NULL WHEN isodow(g.game_date) <= 4 THEN 'Weeknight' ELSE 'Other' END AS day_type,
       s.zone, c.segment, ch.channel_name, f.revenue
FROM fact f
LEFT JOIN dgames g USING (game_id)
LEFT JOIN (SELECT DISTINCT seat_id, zone FROM seats) s USING (seat_id)
LEFT JOIN (SELECT DISTINCT customer_id, segment FROM customers) c USING (customer_id)
LEFT JOIN (SELECT DISTINCT sales_channel_id, channel_name FROM channels) ch USING (sales_channel_id)
"""


def game_drill_across(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket and attendance measures per game side by side, each fact summed first."""
    t = tables(spark, tables_dir)
    tk = game_totals(fact(t, "game_id", "price_paid", "discount"))
    att = attendance_rows(t.attendance).select(
        "game_id", F.col("scanned_count").cast("bigint").alias("scanned"), F.col("no_show_count").cast("bigint").alias("no_shows")
    )
    j = drill_across(tk, att, ["game_id"])
    return j.select(
        "game_id",
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        "scanned",
        "no_shows",
    )


GAME_DRILL_ACROSS_SQL = TICKET_FACT_CTE + """,
tk AS (SELECT game_id, count(*) AS tickets, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY 1)
SELECT coalesce(tk.game_id, a.game_id) AS game_id, coalesce(tk.tickets, 0)::BIGINT AS tickets, tk.revenue,
       a.scanned_count::BIGINT AS scanned, a.no_show_count::BIGINT AS no_shows
FROM tk FULL JOIN datt a ON tk.game_id = a.game_id
"""


def gross_to_net_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, less discounts, plus fees with a running total, beside the reporting model's net revenue measure.

    One aggregate row over the fact is turned into the ordered steps; the
    running total is arithmetic on that row, not a window.
    """
    t = tables(spark, tables_dir)
    f = fact(t, "price_paid", "discount", "fees")
    zero = F.lit(0).cast("decimal(38,2)")
    tot = f.agg(
        F.coalesce(F.sum("price_paid").cast("decimal(38,2)"), zero).alias("g"),
        F.coalesce(F.sum("discount").cast("decimal(38,2)"), zero).alias("d"),
        F.coalesce(F.sum("fees").cast("decimal(38,2)"), zero).alias("fe"),
        F.coalesce(F.sum("revenue").cast("decimal(38,2)"), zero).alias("rev"),
    )
    g, d, fe, rev = F.col("g"), F.col("d"), F.col("fe"), F.col("rev")
    money = "decimal(38,2)"
    steps = rows_of(
        ["step_order", "step", "amount", "running_total"],
        ["int", "string", money, money],
        [F.lit(1), F.lit("Gross"), g, g],
        [F.lit(2), F.lit("Less discounts"), -d, g - d],
        [F.lit(3), F.lit("Plus fees"), fe, g - d + fe],
        [F.lit(4), F.lit("Reference net revenue"), rev - d + fe, F.lit(None)],
    )
    return tot.select(steps)


GROSS_TO_NET_WATERFALL_SQL = TICKET_FACT_CTE + """,
t AS (SELECT coalesce(sum(price_paid), 0) AS g, coalesce(sum(discount), 0) AS d, coalesce(sum(fees), 0) AS fe,
             coalesce(sum(revenue), 0) AS rev FROM fact)
SELECT 1 AS step_order, 'Gross' AS step, CAST(g AS DECIMAL(38,2)) AS amount, CAST(g AS DECIMAL(38,2)) AS running_total FROM t
UNION ALL SELECT 2, 'Less discounts', CAST(-d AS DECIMAL(38,2)), CAST(g - d AS DECIMAL(38,2)) FROM t
UNION ALL SELECT 3, 'Plus fees', CAST(fe AS DECIMAL(38,2)), CAST(g - d + fe AS DECIMAL(38,2)) FROM t
UNION ALL SELECT 4, 'Reference net revenue', CAST(rev - d + fe AS DECIMAL(38,2)), NULL FROM t
"""


def channel_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, share of the month and discount rate per sales channel and sale month."""
    t = tables(spark, tables_dir)
    f = fact(t, "sale_date", "sales_channel_id", "price_paid", "discount")
    ch = distinct_rows(t.channels.select("sales_channel_id", "channel_name"))
    per = (
        f.join(ch, "sales_channel_id", "left")
        .groupBy(month_key("sale_date").alias("sale_month"), "channel_name")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("discount").alias("_d"),
            F.sum("price_paid").alias("_g"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("sale_month"))
    return per.select(
        "sale_month",
        "channel_name",
        "revenue",
        ratio("revenue", month_total).alias("revenue_share"),
        ratio("_d", "_g").alias("discount_rate"),
    )


CHANNEL_MIX_MONTHLY_SQL = TICKET_FACT_CTE + """,
per AS (
  SELECT strftime(f.sale_date, '%Y-%m') AS sale_month, c.channel_name,
         CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue, sum(f.discount) AS d, sum(f.price_paid) AS g
  FROM fact f LEFT JOIN (SELECT DISTINCT sales_channel_id, channel_name FROM channels) c USING (sales_channel_id)
  GROUP BY 1, 2
)
SELECT sale_month, channel_name, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY sale_month) = 0 THEN NULL
            ELSE revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY sale_month))::DOUBLE END AS revenue_share,
       CASE WHEN g IS NULL OR g = 0 THEN NULL ELSE d::DOUBLE / g::DOUBLE END AS discount_rate
FROM per
"""


def atp_by_zone_opponent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average ticket price and discount rate per seat zone and opponent."""
    t = tables(spark, tables_dir)
    f = fact(t, "game_id", "seat_id", "price_paid", "discount")
    seats = distinct_rows(t.seats.select("seat_id", "zone"))
    games = distinct_rows(t.games.select("game_id", "opponent"))
    per = (
        f.join(seats, "seat_id", "left")
        .join(games, "game_id", "left")
        .groupBy("zone", "opponent")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum("revenue").alias("_r"),
            F.sum("discount").alias("_d"),
            F.sum("price_paid").alias("_g"),
        )
    )
    return per.select(
        "zone", "opponent", "tickets", ratio("_r", "tickets").alias("avg_ticket_price"), ratio("_d", "_g").alias("discount_rate")
    )


ATP_BY_ZONE_OPPONENT_SQL = TICKET_FACT_CTE + """
SELECT s.zone, g.opponent, count(*) AS tickets, sum(f.revenue)::DOUBLE / count(*) AS avg_ticket_price,
       CASE WHEN sum(f.price_paid) IS NULL OR sum(f.price_paid) = 0 THEN NULL
            ELSE sum(f.discount)::DOUBLE / sum(f.price_paid)::DOUBLE END AS discount_rate
FROM fact f
LEFT JOIN (SELECT DISTINCT seat_id, zone FROM seats) s USING (seat_id)
LEFT JOIN (SELECT DISTINCT game_id, opponent FROM games) g USING (game_id)
GROUP BY 1, 2
"""


def underpriced_weeknight_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeknight games whose average ticket price is below 90% of the weeknight benchmark.

    Tickets are summed per game first; the benchmark (all weeknight
    revenue over all weeknight tickets) is a one-row scalar subquery.  The
    test cross-multiplies exact decimal totals, so rounding never moves a
    game across the line.
    """
    t = tables(spark, tables_dir)
    g = games_dim(t.games).filter(F.col("day_type") == "Weeknight").select("game_id", "game_date", "opponent", "day_type")
    per = game_totals(fact(t, "game_id", "price_paid", "discount")).join(g, "game_id")
    # The benchmark is the average over all games of the day type; the frame
    # holds one row per scheduled game.
    same_type = Window.partitionBy("day_type")
    per = per.withColumn("_br", F.sum("revenue").over(same_type)).withColumn("_bn", F.sum("tickets").over(same_type))
    under = exact_below(
        F.col("revenue"), F.col("tickets"), F.col("_br"), F.col("_bn"), UNDERPRICED_RATIO_NUM, UNDERPRICED_RATIO_DEN
    )
    return per.filter(under).select(
        "game_id",
        "game_date",
        "opponent",
        "tickets",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        ratio("revenue", "tickets").alias("avg_ticket_price"),
        ratio("_br", "_bn").alias("benchmark_atp"),
    )


UNDERPRICED_WEEKNIGHT_GAMES_SQL = TICKET_FACT_CTE + """,
per AS (
  SELECT g.game_id, g.game_date, g.opponent, count(*) AS tickets, sum(f.revenue) AS revenue
  FROM fact f JOIN dgames g USING (game_id) WHERE isodow(g.game_date) <= 4 GROUP BY 1, 2, 3
),
b AS (SELECT sum(revenue) AS r, sum(tickets) AS n FROM per)
SELECT game_id, game_date, opponent, tickets, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       revenue::DOUBLE / tickets AS avg_ticket_price, b.r::DOUBLE / b.n AS benchmark_atp
FROM per, b WHERE revenue * 10 * b.n < b.r * 9 * tickets
"""

# Lead-time bins: label and inclusive day bounds (NULL = open end), in order.
LEAD_TIME_BINS = (
    ("negative", None, -1),
    ("0", 0, 0),
    ("1-7", 1, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-60", 31, 60),
    ("61+", 61, None),
)


def lead_time_distribution(spark: SparkSession, tables_dir: str, bins=LEAD_TIME_BINS) -> DataFrame:
    """Tickets and revenue by days between sale and game.

    ``bins`` lists (label, first day, last day) in order, an open end as
    None; days are game date minus the date of sale.
    """
    t = tables(spark, tables_dir)
    g = distinct_rows(t.games.select("game_id", "game_date")).filter(F.col("game_date").isNotNull())
    f = fact(t, "game_id", "sale_date", "price_paid", "discount").join(g, "game_id")
    lead = F.datediff("game_date", F.to_date("sale_date"))
    order = None
    label = None
    for i, (name, lo, hi) in enumerate(bins, start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lead >= lo)
        if hi is not None:
            cond = cond & (lead <= hi)
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return f.groupBy(order.alias("bin_order"), label.alias("lead_bin")).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


LEAD_TIME_DISTRIBUTION_SQL = TICKET_FACT_CTE + """,
l AS (SELECT f.revenue, datediff('day', CAST(f.sale_date AS DATE), g.game_date) AS d
      FROM fact f JOIN dgames g USING (game_id) WHERE g.game_date IS NOT NULL)
SELECT CASE WHEN d < 0 THEN 1 WHEN d = 0 THEN 2 WHEN d <= 7 THEN 3 WHEN d <= 14 THEN 4 WHEN d <= 30 THEN 5 WHEN d <= 60 THEN 6 ELSE 7 END::INTEGER AS bin_order,
       CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN '0' WHEN d <= 7 THEN '1-7' WHEN d <= 14 THEN '8-14' WHEN d <= 30 THEN '15-30' WHEN d <= 60 THEN '31-60' ELSE '61+' END AS lead_bin,
       count(*) AS tickets, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM l GROUP BY 1, 2
"""


def arpa_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per buying account and per attendee for each season.

    Buyers are reduced to distinct (season, customer) pairs before the
    join to customers, so a customer holding a large share of tickets
    crosses that join once per season, not once per ticket.
    """
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games.select("game_id", "season"))
    per_game_cust = fact(t, "game_id", "price_paid", "discount").groupBy("game_id", "customer_id").agg(
        F.sum("revenue").alias("revenue")
    )
    per_season_cust = per_game_cust.join(games, "game_id").groupBy("season", "customer_id").agg(
        F.sum("revenue").alias("revenue")
    )
    cust = distinct_rows(t.customers.select("customer_id", "account_id"))
    sales = per_season_cust.join(cust, "customer_id", "left").groupBy("season").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("account_id").alias("buying_accounts"),
    )
    att = games.join(attendance_rows(t.attendance).select("game_id", "scanned_count"), "game_id", "left").groupBy("season").agg(
        F.sum("scanned_count").cast("bigint").alias("attendance")
    )
    out = att.join(sales, "season", "left")
    return out.select(
        "season",
        "revenue",
        F.coalesce("buying_accounts", F.lit(0)).cast("bigint").alias("buying_accounts"),
        "attendance",
        ratio("revenue", "buying_accounts").alias("revenue_per_account"),
        ratio("revenue", "attendance").alias("revenue_per_attendee"),
    )


ARPA_BY_SEASON_SQL = TICKET_FACT_CTE + """,
s AS (SELECT DISTINCT season FROM games),
r AS (SELECT g.season, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT c.account_id) AS accounts
      FROM fact f JOIN (SELECT DISTINCT game_id, season FROM games) g USING (game_id)
      LEFT JOIN (SELECT DISTINCT customer_id, account_id FROM customers) c USING (customer_id)
      GROUP BY 1),
a AS (SELECT g.season, sum(a.scanned_count)::BIGINT AS attendance
      FROM (SELECT DISTINCT game_id, season FROM games) g LEFT JOIN datt a USING (game_id) GROUP BY 1)
SELECT s.season, r.revenue, coalesce(r.accounts, 0)::BIGINT AS buying_accounts, a.attendance,
       CASE WHEN coalesce(r.accounts, 0) = 0 THEN NULL ELSE r.revenue::DOUBLE / r.accounts END AS revenue_per_account,
       CASE WHEN a.attendance IS NULL OR a.attendance = 0 THEN NULL ELSE r.revenue::DOUBLE / a.attendance END AS revenue_per_attendee
FROM s LEFT JOIN r ON s.season IS NOT DISTINCT FROM r.season LEFT JOIN a ON s.season IS NOT DISTINCT FROM a.season
"""


def attendance_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans, no-shows, attendance rate, tickets and show rate per game-date month."""
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games.select("game_id", "game_date")).filter(F.col("game_date").isNotNull())
    games = games.withColumn("game_month", month_key("game_date"))
    att = games.join(attendance_rows(t.attendance), "game_id", "left")
    m = attendance_measures(att, ["game_month"]).withColumnRenamed("attendance", "scanned")
    tk = (
        fact(t, "game_id").groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
        .join(games, "game_id")
        .groupBy("game_month")
        .agg(F.sum("n").alias("tickets"))
    )
    out = m.join(tk, "game_month", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("bigint"))
    return out.select(
        "game_month",
        F.col("scanned").cast("bigint").alias("scanned"),
        F.col("no_shows").cast("bigint").alias("no_shows"),
        "attendance_rate",
        "tickets",
        ratio("scanned", "tickets").alias("show_rate"),
    )


ATTENDANCE_TREND_MONTHLY_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, strftime(game_date, '%Y-%m') AS game_month FROM games WHERE game_date IS NOT NULL),
a AS (SELECT g.game_month, sum(a.scanned_count) AS scanned, sum(a.no_show_count) AS no_shows FROM g LEFT JOIN datt a USING (game_id) GROUP BY 1),
tk AS (SELECT g.game_month, count(*) AS tickets FROM fact f JOIN g USING (game_id) GROUP BY 1)
SELECT a.game_month, scanned::BIGINT AS scanned, no_shows::BIGINT AS no_shows,
       CASE WHEN coalesce(scanned, 0) + coalesce(no_shows, 0) = 0 THEN NULL
            ELSE scanned::DOUBLE / (coalesce(scanned, 0) + coalesce(no_shows, 0)) END AS attendance_rate,
       coalesce(tk.tickets, 0)::BIGINT AS tickets,
       CASE WHEN coalesce(tk.tickets, 0) = 0 THEN NULL ELSE scanned::DOUBLE / tk.tickets END AS show_rate
FROM a LEFT JOIN tk USING (game_month)
"""


def weekend_promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean attendance and revenue per game with and without the weekend and promo flags."""
    t = tables(spark, tables_dir)
    g = games_dim(t.games).filter(F.col("game_date").isNotNull()).select("game_id", "is_weekend", "promo_flag")
    att = attendance_rows(t.attendance).select(
        "game_id", F.lit("attendance").alias("metric"), F.col("scanned_count").cast("decimal(38,2)").alias("value")
    ).filter(F.col("value").isNotNull())
    rev = game_totals(fact(t, "game_id", "price_paid", "discount")).select(
        "game_id", F.lit("revenue").alias("metric"), F.col("revenue").cast("decimal(38,2)").alias("value")
    )
    per = att.unionByName(rev).join(g, "game_id")
    flags = per.select(
        "metric",
        "value",
        rows_of(
            ["flag", "on"],
            ["string", "boolean"],
            [F.lit("weekend"), F.col("is_weekend")],
            [F.lit("promo"), F.col("promo_flag")],
        ),
    )
    m = flags.groupBy("flag", "metric").agg(
        ratio(F.sum(F.when(F.col("on"), F.col("value"))), F.count(F.when(F.col("on"), F.col("value")))).alias("mean_with"),
        ratio(F.sum(F.when(~F.col("on"), F.col("value"))), F.count(F.when(~F.col("on"), F.col("value")))).alias("mean_without"),
    )
    return m.select("flag", "metric", "mean_with", "mean_without", (ratio("mean_with", "mean_without") - 1).alias("uplift"))


WEEKEND_PROMO_UPLIFT_SQL = TICKET_FACT_CTE + """,
g AS (SELECT game_id, isodow(game_date) >= 6 AS wk, coalesce(promo_flag, false) AS pr FROM dgames WHERE game_date IS NOT NULL),
v AS (
  SELECT game_id, 'attendance' AS metric, scanned_count::DECIMAL(38,2) AS value FROM datt WHERE scanned_count IS NOT NULL
  UNION ALL SELECT game_id, 'revenue', CAST(sum(revenue) AS DECIMAL(38,2)) FROM fact GROUP BY game_id
),
p AS (SELECT v.metric, v.value, g.wk, g.pr FROM v JOIN g USING (game_id)),
f AS (SELECT 'weekend' AS flag, metric, value, wk AS on_ FROM p UNION ALL SELECT 'promo', metric, value, pr FROM p),
m AS (
  SELECT flag, metric,
         CASE WHEN count(CASE WHEN on_ THEN value END) = 0 THEN NULL
              ELSE sum(CASE WHEN on_ THEN value END)::DOUBLE / count(CASE WHEN on_ THEN value END) END AS mean_with,
         CASE WHEN count(CASE WHEN NOT on_ THEN value END) = 0 THEN NULL
              ELSE sum(CASE WHEN NOT on_ THEN value END)::DOUBLE / count(CASE WHEN NOT on_ THEN value END) END AS mean_without
  FROM f GROUP BY 1, 2
)
SELECT flag, metric, mean_with, mean_without,
       CASE WHEN mean_without IS NULL OR mean_without = 0 THEN NULL ELSE mean_with / mean_without - 1 END AS uplift
FROM m
"""


def tickets_vs_revenue_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and revenue of every scheduled game with at least one ticket."""
    t = tables(spark, tables_dir)
    g = distinct_rows(t.games.select("game_id", "game_date", "opponent"))
    per = game_totals(fact(t, "game_id", "price_paid", "discount"))
    return per.join(g, "game_id").select(
        "game_id", "game_date", "opponent", "tickets", F.col("revenue").cast("decimal(38,2)").alias("revenue")
    )


TICKETS_VS_REVENUE_PER_GAME_SQL = TICKET_FACT_CTE + """
SELECT g.game_id, g.game_date, g.opponent, count(*) AS tickets, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN (SELECT DISTINCT game_id, game_date, opponent FROM games) g USING (game_id) GROUP BY 1, 2, 3
"""


def buyer_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New buyers, multi-game buyers, plan buyers and renewed accounts as ordered stages.

    Tickets are reduced once to one row per customer (first sale year,
    ticket count) and then per first year, which yields both ticket
    stages; the renewal stages are one scalar subquery over the renewals.
    The counts are laid out as rows with the change from the previous stage.
    """
    t = tables(spark, tables_dir)
    per_customer = fact(t, "sale_date").groupBy("customer_id").agg(
        F.min(F.year("sale_date")).alias("first_year"), F.count(F.lit(1)).alias("tickets")
    )
    per_year = per_customer.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("tickets") > 2).alias("multi")
    )
    r = t.renewals
    plans = r.agg(
        F.struct(
            F.count_distinct(F.when(F.col("plan_id").isNotNull(), F.col("account_id"))).alias("plan"),
            F.count_distinct(F.when(F.col("renewed_flag"), F.col("account_id"))).alias("renewed"),
        )
    ).scalar()
    one = per_year.agg(
        F.min_by("buyers", "first_year").alias("c1"), F.coalesce(F.sum("multi"), F.lit(0)).alias("c2")
    ).select("c1", "c2", plans.alias("_r")).select("c1", "c2", F.col("_r.plan").alias("c3"), F.col("_r.renewed").alias("c4"))
    c1, c2, c3, c4 = F.coalesce(F.col("c1"), F.lit(0)), F.col("c2"), F.col("c3"), F.col("c4")
    stages = rows_of(
        ["stage_order", "stage", "count", "change"],
        ["int", "string", "bigint", "bigint"],
        [F.lit(1), F.lit("New buyers"), c1, F.lit(None)],
        [F.lit(2), F.lit("Multi-game buyers"), c2, c2 - c1],
        [F.lit(3), F.lit("Plan buyers"), c3, c3 - c2],
        [F.lit(4), F.lit("Renewed accounts"), c4, c4 - c3],
    )
    return one.select(stages)


BUYER_FUNNEL_SQL = TICKET_FACT_CTE + """,
c AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM fact WHERE year(sale_date) = (SELECT min(year(sale_date)) FROM fact)) AS c1,
         (SELECT count(*) FROM (SELECT customer_id FROM fact GROUP BY 1 HAVING count(*) > 2)) AS c2,
         (SELECT count(DISTINCT account_id) FROM renewals WHERE plan_id IS NOT NULL) AS c3,
         (SELECT count(DISTINCT account_id) FROM renewals WHERE renewed_flag) AS c4
)
SELECT 1 AS stage_order, 'New buyers' AS stage, c1 AS count, NULL::BIGINT AS change FROM c
UNION ALL SELECT 2, 'Multi-game buyers', c2, c2 - c1 FROM c
UNION ALL SELECT 3, 'Plan buyers', c3, c3 - c2 FROM c
UNION ALL SELECT 4, 'Renewed accounts', c4, c4 - c3 FROM c
"""


def territory_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and renewal measures attributed to customers' territories via the bridge.

    Tickets are summed per customer before they meet the bridge, so the
    join sees one row per customer however many tickets a customer holds.
    """
    t = tables(spark, tables_dir)
    bridge = distinct_rows(t.customer_territory.select("customer_id", "territory_id"))
    per_cust = fact(t, "price_paid", "discount").groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    rev = bridge.join(per_cust, "customer_id").groupBy("territory_id").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    ren = (
        t.renewals.select("customer_id", "account_id", "renewed_flag").distinct()
        .join(bridge, "customer_id")
        .groupBy("territory_id")
        .agg(
            F.count_distinct("account_id").alias("renewal_accounts"),
            F.count_distinct(F.when(F.col("renewed_flag"), F.col("account_id"))).alias("renewed_accounts"),
        )
    )
    terr = bridge.select("territory_id").distinct()
    names = distinct_rows(t.territories.select("territory_id", "territory_name"))
    out = terr.join(names, "territory_id", "left").join(rev, "territory_id", "left").join(ren, "territory_id", "left")
    return out.select(
        "territory_id",
        "territory_name",
        "revenue",
        F.coalesce("renewal_accounts", F.lit(0)).cast("bigint").alias("renewal_accounts"),
        F.coalesce("renewed_accounts", F.lit(0)).cast("bigint").alias("renewed_accounts"),
        ratio("renewed_accounts", "renewal_accounts").alias("renewal_rate"),
    )


TERRITORY_BREAKDOWN_SQL = TICKET_FACT_CTE + """,
b AS (SELECT DISTINCT customer_id, territory_id FROM customer_territory),
rev AS (SELECT b.territory_id, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue FROM fact f JOIN b USING (customer_id) GROUP BY 1),
ren AS (SELECT b.territory_id, count(DISTINCT r.account_id) AS ra,
               count(DISTINCT CASE WHEN r.renewed_flag THEN r.account_id END) AS rd
        FROM renewals r JOIN b USING (customer_id) GROUP BY 1)
SELECT t.territory_id, n.territory_name, rev.revenue, coalesce(ren.ra, 0)::BIGINT AS renewal_accounts,
       coalesce(ren.rd, 0)::BIGINT AS renewed_accounts,
       CASE WHEN coalesce(ren.ra, 0) = 0 THEN NULL ELSE ren.rd::DOUBLE / ren.ra END AS renewal_rate
FROM (SELECT DISTINCT territory_id FROM b) t
LEFT JOIN (SELECT DISTINCT territory_id, territory_name FROM territories) n USING (territory_id)
LEFT JOIN rev USING (territory_id) LEFT JOIN ren USING (territory_id)
"""


def upsell_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers by first-purchase year and segment, and multi-game buyers without a plan account."""
    t = tables(spark, tables_dir)
    per = fact(t, "game_id", "sale_date").groupBy("customer_id").agg(
        F.year(F.min("sale_date")).alias("cohort_year"), F.count_distinct("game_id").alias("games")
    )
    cust = distinct_rows(t.customers.select("customer_id", "account_id", "segment"))
    plan_accounts = t.renewals.filter(F.col("plan_id").isNotNull()).select("account_id").distinct().withColumn("_plan", F.lit(True))
    j = per.join(cust, "customer_id", "left").join(plan_accounts, "account_id", "left")
    target = (F.col("games") > 2) & F.col("_plan").isNull()
    return j.groupBy("cohort_year", "segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(target, F.lit(1))).alias("upsell_targets")
    )


UPSELL_COHORTS_SQL = TICKET_FACT_CTE + """,
per AS (SELECT customer_id, year(min(sale_date))::INTEGER AS cohort_year, count(DISTINCT game_id) AS games FROM fact GROUP BY 1),
pa AS (SELECT DISTINCT account_id FROM renewals WHERE plan_id IS NOT NULL)
SELECT per.cohort_year, c.segment, count(*) AS buyers,
       count(CASE WHEN per.games > 2 AND pa.account_id IS NULL THEN 1 END) AS upsell_targets
FROM per LEFT JOIN (SELECT DISTINCT customer_id, account_id, segment FROM customers) c USING (customer_id)
LEFT JOIN pa ON pa.account_id = c.account_id
GROUP BY 1, 2
"""


def forecast_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against the latest stored attendance forecast per game date, per series,
    with a summary row holding each series' mean absolute percentage error."""
    t = tables(spark, tables_dir)
    games = distinct_rows(t.games.select("game_id", "game_date"))
    actual = (
        games.filter(F.col("game_date").isNotNull())
        .join(attendance_rows(t.attendance).select("game_id", "scanned_count"), "game_id")
        .groupBy("game_date")
        .agg(F.sum("scanned_count").cast("bigint").alias("actual"))
        .filter(F.col("actual") > 0)
    )
    w = Window.partitionBy("game_id", "forecast_date").orderBy(F.col("created_at").desc(), F.col("forecast_id").desc())
    latest = (
        t.forecasts.filter(F.col("metric") == "Attendance")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("game_id", "forecast_date", "forecast_value")
    )
    agg_series = latest.filter(F.col("game_id") == 0).select(
        F.lit("aggregate").alias("series"), F.col("forecast_date").alias("game_date"), F.col("forecast_value").alias("forecast")
    )
    per_game = (
        latest.filter(F.col("game_id") != 0)
        .join(games, (latest["game_id"] == games["game_id"]) & (latest["forecast_date"] == games["game_date"]))
        .groupBy(games["game_date"])
        .agg(F.sum("forecast_value").alias("forecast"))
        .select(F.lit("per_game").alias("series"), "game_date", "forecast")
    )
    rows = agg_series.unionByName(per_game).join(actual, "game_date").select(
        "series",
        "game_date",
        "actual",
        F.col("forecast").cast("decimal(38,2)").alias("forecast"),
        (F.col("forecast") - F.col("actual")).cast("decimal(38,2)").alias("variance"),
    ).withColumn("ape", ratio(F.abs("variance"), "actual"))
    # The mean adds the per-date errors in date order (one row per game date
    # of the series), so it does not depend on partitioning.
    in_order = F.array_sort(F.collect_list(F.struct("game_date", "ape")))
    mean_ape = F.aggregate(in_order, F.lit(0.0), lambda acc, r: acc + r["ape"]) / F.size(in_order)
    summary = rows.groupBy("series").agg(mean_ape.alias("ape")).select(
        "series",
        F.lit(None).cast("date").alias("game_date"),
        F.lit(None).cast("bigint").alias("actual"),
        F.lit(None).cast("decimal(38,2)").alias("forecast"),
        F.lit(None).cast("decimal(38,2)").alias("variance"),
        "ape",
    )
    return rows.unionByName(summary)


FORECAST_VARIANCE_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, game_date FROM games),
act AS (SELECT g.game_date, sum(a.scanned_count)::BIGINT AS actual FROM g JOIN datt a USING (game_id)
        WHERE g.game_date IS NOT NULL GROUP BY 1 HAVING sum(a.scanned_count) > 0),
lt AS (SELECT game_id, forecast_date, forecast_value FROM forecasts WHERE metric = 'Attendance'
       QUALIFY row_number() OVER (PARTITION BY game_id, forecast_date ORDER BY created_at DESC, forecast_id DESC) = 1),
fc AS (SELECT 'aggregate' AS series, forecast_date AS game_date, forecast_value AS forecast FROM lt WHERE game_id = 0
       UNION ALL
       SELECT 'per_game', g.game_date, sum(lt.forecast_value) FROM lt JOIN g ON lt.game_id = g.game_id AND lt.forecast_date = g.game_date
       WHERE lt.game_id <> 0 GROUP BY g.game_date),
r AS (SELECT fc.series, fc.game_date, act.actual, CAST(fc.forecast AS DECIMAL(38,2)) AS forecast,
             CAST(fc.forecast - act.actual AS DECIMAL(38,2)) AS variance,
             abs(fc.forecast - act.actual)::DOUBLE / act.actual AS ape
      FROM fc JOIN act USING (game_date))
SELECT * FROM r
UNION ALL SELECT series, NULL, NULL, NULL, NULL, sum(ape ORDER BY game_date) / count(*) FROM r GROUP BY series
"""

# Games of the drill-through page.
DRILL_GAMES = (24001, 24002, 24003, 24004, 24005)


def game_drillthrough(spark: SparkSession, tables_dir: str, game_ids=DRILL_GAMES) -> DataFrame:
    """Game facts plus average price and discount rate per seat zone, for chosen games."""
    t = tables(spark, tables_dir)
    f = fact_for_games(t.tickets, game_ids, ["seat_id", "price_paid", "discount"])
    seats = distinct_rows(t.seats.select("seat_id", "zone"))
    g = games_dim(t.games).filter(F.col("game_id").isin(list(game_ids))).select("game_id", "opponent", "game_date", F.col("promo_flag").alias("promo"))
    att = attendance_rows(t.attendance).filter(F.col("game_id").isin(list(game_ids))).select(
        "game_id", F.col("scanned_count").alias("scanned"), F.col("no_show_count").alias("no_shows")
    )
    zone = f.join(seats, "seat_id", "left").groupBy("game_id", "zone").agg(
        F.count(F.lit(1)).alias("zone_tickets"),
        F.sum("revenue").alias("_r"),
        F.sum("discount").alias("_d"),
        F.sum("price_paid").alias("_g"),
    )
    game_rev = F.sum("_r").over(Window.partitionBy("game_id"))
    out = zone.withColumn("game_revenue", game_rev.cast("decimal(38,2)")).join(g, "game_id").join(att, "game_id", "left")
    return out.select(
        "game_id",
        "zone",
        "opponent",
        "game_date",
        "promo",
        "game_revenue",
        "scanned",
        "no_shows",
        "zone_tickets",
        ratio("_r", "zone_tickets").alias("zone_atp"),
        ratio("_d", "_g").alias("zone_discount_rate"),
    )


GAME_DRILLTHROUGH_SQL = TICKET_FACT_CTE + """,
f AS (SELECT * FROM fact WHERE game_id IN (24001, 24002, 24003, 24004, 24005)),
z AS (SELECT f.game_id, s.zone, count(*) AS zone_tickets, sum(f.revenue) AS r, sum(f.discount) AS d, sum(f.price_paid) AS g
      FROM f LEFT JOIN (SELECT DISTINCT seat_id, zone FROM seats) s USING (seat_id) GROUP BY 1, 2),
gr AS (SELECT game_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS game_revenue FROM f GROUP BY 1)
SELECT z.game_id, z.zone, g.opponent, g.game_date, coalesce(g.promo_flag, false) AS promo, gr.game_revenue,
       a.scanned_count AS scanned, a.no_show_count AS no_shows, z.zone_tickets,
       z.r::DOUBLE / z.zone_tickets AS zone_atp,
       CASE WHEN z.g IS NULL OR z.g = 0 THEN NULL ELSE z.d::DOUBLE / z.g::DOUBLE END AS zone_discount_rate
FROM z JOIN gr USING (game_id) JOIN dgames g USING (game_id) LEFT JOIN datt a USING (game_id)
"""


def zone_sell_through_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets sold against seats available per game and seat zone, with 0 where a zone sold nothing.

    Capacity is the number of seats of the zone in the seat map; tickets
    are the current tickets of scheduled games on known seats.  A low
    sell-through next to a high average price points at overpriced
    inventory, a full zone at a low price at underpriced inventory.
    """
    t = tables(spark, tables_dir)
    seats = distinct_rows(t.seats.select("seat_id", "zone"))
    capacity = seats.groupBy("zone").agg(F.count_distinct("seat_id").alias("capacity"))
    games = distinct_rows(t.games.select("game_id", "game_date"))
    sold = (
        fact(t, "game_id", "seat_id", "price_paid", "discount")
        .join(seats, "seat_id")
        .groupBy("game_id", "zone")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    # The few zones as one array, so every game gets a row for each.
    zones = capacity.agg(F.collect_list(F.struct("zone", "capacity"))).scalar()
    offered = games.select("game_id", "game_date", F.explode(zones).alias("z")).select("game_id", "game_date", "z.zone", "z.capacity")
    same = (offered["game_id"] == sold["game_id"]) & offered["zone"].eqNullSafe(sold["zone"])
    out = offered.join(sold, same, "left").select(
        offered["game_id"],
        "game_date",
        offered["zone"],
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        "capacity",
        F.when(F.col("tickets").isNull(), F.lit(0).cast("decimal(38,2)")).otherwise(F.col("revenue")).alias("revenue"),
    )
    return out.withColumn("sell_through", ratio("tickets", "capacity"))


ZONE_SELL_THROUGH_BY_GAME_SQL = TICKET_FACT_CTE + """,
s AS (SELECT DISTINCT seat_id, zone FROM seats),
cap AS (SELECT zone, count(DISTINCT seat_id) AS capacity FROM s GROUP BY zone),
sold AS (SELECT f.game_id, s.zone, count(*) AS tickets, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
         FROM fact f JOIN s USING (seat_id) GROUP BY 1, 2)
SELECT g.game_id, g.game_date, cap.zone, coalesce(sold.tickets, 0) AS tickets, cap.capacity,
       CASE WHEN sold.tickets IS NULL THEN 0 ELSE sold.revenue END AS revenue,
       coalesce(sold.tickets, 0)::DOUBLE / cap.capacity AS sell_through
FROM (SELECT DISTINCT game_id, game_date FROM games) g CROSS JOIN cap
LEFT JOIN sold ON sold.game_id = g.game_id AND sold.zone IS NOT DISTINCT FROM cap.zone
"""
