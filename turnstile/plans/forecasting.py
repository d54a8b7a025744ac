"""Forecast jobs: history series, moving-average, trend and per-game forecasts,
and the whole forecast run that replaces future rows of the forecast table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import is_weekend
from turnstile.operators import forecast as fc
from turnstile.operators.facts import distinct_rows, games_dim, reuse
from turnstile.operators.ids import assign_ids
from turnstile.operators.star import attach, history_by_game_date
from turnstile.plans.common import TICKET_FACT_CTE, fact, tables
from turnstile.sources.sinks import run_dir, write_table
from turnstile.sources.tables import read_sql_table

AS_OF = dt.date(2026, 1, 15)
RUN_AT = "2026-01-15 09:30:00"


def _history(t) -> DataFrame:
    """Scans and revenue per game date, materialized once (one row per game date):
    the forecasts read it several times."""
    return reuse(history_by_game_date(t.games, t.attendance, fact(t, "game_id", "price_paid", "discount")))


def _anchor(t):
    """Greatest scheduled game date, played or not, as a scalar subquery."""
    return t.games.agg(F.max("game_date")).scalar()


def forecast_horizon_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 56 forecast dates after the last scheduled game."""
    t = tables(spark, tables_dir)
    days = F.sequence(F.lit(1), F.lit(fc.HORIZON_DAYS))
    out = spark.range(1).select(F.explode(days).alias("horizon_day")).select(
        F.col("horizon_day").cast("int"), F.date_add(_anchor(t), F.col("horizon_day")).alias("forecast_date")
    )
    return out.withColumn("is_weekend", is_weekend("forecast_date"))


FORECAST_HORIZON_DATES_SQL = """
SELECT h::INTEGER AS horizon_day, CAST(m + h * INTERVAL 1 DAY AS DATE) AS forecast_date,
       isodow(m + h * INTERVAL 1 DAY) >= 6 AS is_weekend
FROM (SELECT max(game_date) AS m FROM games), range(1, 57) r(h)
"""

# History of the forecasts in SQL: per non-NULL game date, summed scans and revenue.
_HISTORY_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, game_date FROM games),
ga AS (SELECT game_id, scanned_count FROM datt),
gr AS (SELECT game_id, sum(revenue) AS revenue FROM fact GROUP BY 1),
hist AS (
  SELECT g.game_date AS date, sum(ga.scanned_count)::DECIMAL(38,2) AS attendance, sum(gr.revenue)::DECIMAL(38,2) AS revenue
  FROM g LEFT JOIN ga USING (game_id) LEFT JOIN gr USING (game_id)
  WHERE g.game_date IS NOT NULL GROUP BY 1
),
long AS (
  SELECT 'Attendance' AS metric, date, attendance AS value FROM hist WHERE attendance IS NOT NULL
  UNION ALL SELECT 'Revenue', date, revenue FROM hist WHERE revenue IS NOT NULL
),
stats AS (
  SELECT metric,
         sum(CASE WHEN rn <= 28 THEN value END)::DOUBLE / count(CASE WHEN rn <= 28 THEN value END) AS avg28,
         sum(CASE WHEN isodow(date) >= 6 THEN value END)::DOUBLE / nullif(count(CASE WHEN isodow(date) >= 6 THEN value END), 0) AS wk,
         sum(CASE WHEN isodow(date) < 6 THEN value END)::DOUBLE / nullif(count(CASE WHEN isodow(date) < 6 THEN value END), 0) AS wd,
         count(*) AS points, max(date) AS last_date
  FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY date DESC) AS rn FROM long) GROUP BY metric
),
mult AS (
  SELECT metric, avg28,
         CASE WHEN avg28 = 0 OR wk IS NULL THEN 1.05 ELSE wk / avg28 END AS weekend_mult,
         CASE WHEN avg28 = 0 OR wd IS NULL THEN 0.95 ELSE wd / avg28 END AS weekday_mult
  FROM stats
),
ma AS (
  SELECT 0 AS game_id, CAST(a.m + h * INTERVAL 1 DAY AS DATE) AS forecast_date, mult.metric,
         avg28 * CASE WHEN isodow(a.m + h * INTERVAL 1 DAY) >= 6 THEN weekend_mult ELSE weekday_mult END AS forecast_value,
         'RuleBased-MA28' AS model
  FROM mult, (SELECT max(game_date) AS m FROM games) a, range(1, 57) r(h)
),
pts AS (
  SELECT date, value, datediff('day', min(date) OVER (), date)::BIGINT AS x, isodow(date) AS wd
  FROM long WHERE metric = 'Attendance'
),
per_wd AS (
  SELECT wd, count(*) AS n, sum(x) AS sx, sum(value) AS sy, sum(x * x) AS sxx, sum(x * value) AS sxy FROM pts GROUP BY wd
),
terms AS (
  SELECT wd, (n * sxy - sx * sy)::DOUBLE / n AS t, (n * sxx - sx * sx)::DOUBLE / n AS dx,
         sy::DOUBLE / n AS my, sx::DOUBLE / n AS mx
  FROM per_wd
),
fit AS (SELECT sum(t ORDER BY wd) / sum(dx ORDER BY wd) AS b FROM terms),
ov AS (SELECT count(*) AS points, min(date) AS first_date, max(date) AS last_date,
              sum(value)::DOUBLE / count(*) AS mean_y, sum(x)::DOUBLE / count(*) AS mean_x FROM pts),
trend AS (
  SELECT 0 AS game_id, d AS forecast_date, 'Attendance' AS metric,
         coalesce(per_wd.my - fit.b * per_wd.mx, ov.mean_y - fit.b * ov.mean_x) + fit.b * datediff('day', ov.first_date, d)::DOUBLE AS forecast_value,
         'TrendWeekly' AS model
  FROM ov, fit, (SELECT CAST(o.last_date + h * INTERVAL 1 DAY AS DATE) AS d FROM (SELECT max(date) AS last_date FROM pts) o, range(1, 57) r(h)) dd
  LEFT JOIN terms per_wd ON per_wd.wd = isodow(dd.d)
  WHERE ov.points >= 10
)
"""

TRAILING_MEAN_28_SQL = _HISTORY_SQL + """
SELECT metric, date AS game_date, value::DOUBLE AS value,
       (sum(value) OVER (PARTITION BY metric ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))::DOUBLE
         / count(value) OVER (PARTITION BY metric ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS trailing_mean_28,
       count(value) OVER (PARTITION BY metric ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)::INTEGER AS rows_used
FROM long
"""


def trailing_mean_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the last 28 observed history rows at each game date, per metric."""
    t = tables(spark, tables_dir)
    series = fc.history_long(_history(t))
    out = fc.trailing_mean(series)
    return out.select(
        "metric",
        F.col("date").alias("game_date"),
        F.col("value").cast("double").alias("value"),
        F.col("trailing_mean").alias("trailing_mean_28"),
        "rows_used",
    )


def weekend_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 28-row mean and the weekend and weekday multipliers per metric."""
    t = tables(spark, tables_dir)
    stats = fc.series_stats(fc.history_long(_history(t)))
    return stats.select("metric", "avg28", "weekend_mult", "weekday_mult")


WEEKEND_MULTIPLIERS_SQL = _HISTORY_SQL + "SELECT metric, avg28, weekend_mult, weekday_mult FROM mult"


def _ma28(t, metric: str) -> DataFrame:
    series = fc.history_long(_history(t)).filter(F.col("metric") == metric)
    return fc.forecast_ma28(fc.series_stats(series), _anchor(t))


def forecast_attendance_ma28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate attendance for the 56 days after the last scheduled game, by moving average."""
    return _ma28(tables(spark, tables_dir), "Attendance")


FORECAST_ATTENDANCE_MA28_SQL = _HISTORY_SQL + "SELECT * FROM ma WHERE metric = 'Attendance'"


def forecast_revenue_ma28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate revenue for the 56 days after the last scheduled game, by moving average."""
    return _ma28(tables(spark, tables_dir), "Revenue")


FORECAST_REVENUE_MA28_SQL = _HISTORY_SQL + "SELECT * FROM ma WHERE metric = 'Revenue'"


def forecast_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate attendance from a linear trend plus weekday effects, after the last observation."""
    t = tables(spark, tables_dir)
    series = fc.history_long(_history(t)).filter(F.col("metric") == "Attendance")
    return fc.forecast_trend_weekly(series)


FORECAST_TREND_WEEKLY_SQL = _HISTORY_SQL + "SELECT * FROM trend"


def forecast_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate daily forecasts: trend or moving average for attendance, moving average for revenue."""
    t = tables(spark, tables_dir)
    return fc.forecast_aggregate(fc.history_long(_history(t)), _anchor(t))


FORECAST_AGGREGATE_SQL = _HISTORY_SQL + """
SELECT * FROM trend
UNION ALL SELECT * FROM ma WHERE metric = 'Revenue'
UNION ALL SELECT * FROM ma WHERE metric = 'Attendance' AND (SELECT count(*) FROM pts) < 10
"""


def _future_games(t, as_of: dt.date | None) -> DataFrame:
    """Games on or after ``as_of``, or all that have a date."""
    g = games_dim(t.games).filter(F.col("game_date").isNotNull() if as_of is None else F.col("game_date") >= F.lit(as_of))
    return g.select("game_id", "game_date", "is_weekend", F.col("promo_flag").alias("promo"))


def _per_game(t, as_of) -> DataFrame:
    stats = fc.per_game_stats(_history(t))
    return fc.forecast_per_game(_future_games(t, as_of), stats)


def forecast_per_game(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Attendance and revenue for each game on or after the run date."""
    return _per_game(tables(spark, tables_dir), as_of)


FORECAST_PER_GAME_SQL = _HISTORY_SQL + """,
h AS (SELECT * FROM hist WHERE attendance IS NOT NULL AND revenue IS NOT NULL),
hl AS (SELECT 'Attendance' AS metric, date, attendance AS value FROM h UNION ALL SELECT 'Revenue', date, revenue FROM h),
ps AS (
  SELECT metric, sum(value)::DOUBLE / count(value) AS mean,
         sum(CASE WHEN rn <= 28 THEN value END)::DOUBLE / count(CASE WHEN rn <= 28 THEN value END) AS trail, count(*) AS points,
         sum(CASE WHEN isodow(date) >= 6 THEN value END)::DOUBLE / nullif(count(CASE WHEN isodow(date) >= 6 THEN value END), 0) AS wk,
         sum(CASE WHEN isodow(date) < 6 THEN value END)::DOUBLE / nullif(count(CASE WHEN isodow(date) < 6 THEN value END), 0) AS wd
  FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY date DESC) AS rn FROM hl) GROUP BY metric
),
pm AS (
  SELECT metric,
         CASE WHEN points >= 7 THEN trail WHEN mean <> 0 THEN mean
              WHEN metric = 'Attendance' THEN 10000.0 ELSE 300000.0 END AS base,
         CASE WHEN mean = 0 OR wk IS NULL THEN 1.05 ELSE wk / mean END AS weekend_mult,
         CASE WHEN mean = 0 OR wd IS NULL THEN 0.95 ELSE wd / mean END AS weekday_mult
  FROM ps
),
fg AS (SELECT DISTINCT game_id, game_date, isodow(game_date) >= 6 AS wkd, coalesce(promo_flag, false) AS promo
       FROM games WHERE game_date >= DATE '2026-01-15')
SELECT fg.game_id, fg.game_date AS forecast_date, pm.metric,
       pm.base * CASE WHEN fg.promo THEN (CASE WHEN fg.wkd THEN weekend_mult ELSE weekday_mult END)
                                       * (CASE WHEN pm.metric = 'Attendance' THEN 1.10 ELSE 1.08 END)
                      ELSE (CASE WHEN fg.wkd THEN weekend_mult ELSE weekday_mult END) END AS forecast_value,
       'RuleBased' AS model
FROM fg, pm
"""


def forecast_by_zone_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue forecast for every (seat zone, sales channel) series at once.

    Tickets are summed per game and series before meeting the schedule, so
    the big side of every join is one row per game and series.
    """
    t = tables(spark, tables_dir)
    f = fact(t, "game_id", "seat_id", "sales_channel_id", "price_paid", "discount")
    f = attach(f, t.seats, "seat_id", ["zone"])
    known = distinct_rows(t.channels.select("sales_channel_id")).withColumn("_known", F.lit(True))
    f = f.join(known, "sales_channel_id", "left").withColumn(
        "sales_channel_id", F.when(F.col("_known"), F.col("sales_channel_id"))
    )
    keys = ["zone", "sales_channel_id"]
    per_game = f.groupBy(*keys, "game_id").agg(F.sum("revenue").alias("revenue"))
    games = distinct_rows(t.games.select("game_id", "game_date")).filter(F.col("game_date").isNotNull())
    daily = per_game.join(games, "game_id").groupBy(*keys, "game_date").agg(F.sum("revenue").alias("revenue"))
    series = fc.history_long(daily, keys, metrics={"Revenue": "revenue"})
    out = fc.forecast_ma28(fc.series_stats(series, keys), _anchor(t), keys)
    return out.select(*keys, "forecast_date", "forecast_value", "model")


FORECAST_BY_ZONE_CHANNEL_SQL = TICKET_FACT_CTE + """,
f AS (
  SELECT s.zone, CASE WHEN c.sales_channel_id IS NOT NULL THEN fact.sales_channel_id END AS sales_channel_id,
         fact.game_id, fact.revenue
  FROM fact LEFT JOIN (SELECT DISTINCT seat_id, zone FROM seats) s USING (seat_id)
  LEFT JOIN (SELECT DISTINCT sales_channel_id FROM channels) c ON c.sales_channel_id = fact.sales_channel_id
),
d AS (
  SELECT f.zone, f.sales_channel_id, g.game_date AS date, sum(f.revenue) AS value
  FROM f JOIN (SELECT DISTINCT game_id, game_date FROM games WHERE game_date IS NOT NULL) g USING (game_id)
  GROUP BY 1, 2, 3
),
s AS (
  SELECT zone, sales_channel_id,
         sum(CASE WHEN rn <= 28 THEN value END)::DOUBLE / count(CASE WHEN rn <= 28 THEN value END) AS avg28,
         sum(CASE WHEN isodow(date) >= 6 THEN value END)::DOUBLE / nullif(count(CASE WHEN isodow(date) >= 6 THEN value END), 0) AS wk,
         sum(CASE WHEN isodow(date) < 6 THEN value END)::DOUBLE / nullif(count(CASE WHEN isodow(date) < 6 THEN value END), 0) AS wd
  FROM (SELECT *, row_number() OVER (PARTITION BY zone, sales_channel_id ORDER BY date DESC) AS rn FROM d)
  GROUP BY 1, 2
)
SELECT zone, sales_channel_id, CAST(a.m + h * INTERVAL 1 DAY AS DATE) AS forecast_date,
       avg28 * CASE WHEN isodow(a.m + h * INTERVAL 1 DAY) >= 6
                    THEN (CASE WHEN avg28 = 0 OR wk IS NULL THEN 1.05 ELSE wk / avg28 END)
                    ELSE (CASE WHEN avg28 = 0 OR wd IS NULL THEN 0.95 ELSE wd / avg28 END) END AS forecast_value,
       'RuleBased-MA28' AS model
FROM s, (SELECT max(game_date) AS m FROM games) a, range(1, 57) r(h)
"""


def backtest(history: DataFrame, games: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast from the first day of every past month as if it were today, and score against what happened.

    ``history`` has a row per game date (game_date, attendance, revenue) and
    ``games`` a row per game as ``forecast_per_game`` takes them.  The
    starting day is one more key of the series: each gets the history before
    it, so all are fitted at once.  Both tables are bounded by the calendar.
    Forecast dates from ``as_of`` on, and those whose actual value is missing
    or 0, are not scored.
    """
    span = games.agg(F.add_months(F.trunc(F.min("game_date"), "month"), 1).alias("first"), F.trunc(F.lit(as_of), "month").alias("last"))
    # Without a whole month after the first game there is no starting day.
    origins = span.filter("first <= last").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("origin"))
    known = reuse(origins.join(history, F.col("game_date") < F.col("origin")))
    keys, day_before = ["origin"], F.date_sub("origin", 1)
    series = fc.history_long(known, keys)
    ahead = games.join(origins, (F.col("game_date") >= F.col("origin")) & (F.col("game_date") < F.date_add("origin", fc.HORIZON_DAYS)))
    columns = ["origin", "model", "metric", "forecast_date", "forecast_value"]
    made = [
        fc.forecast_ma28(fc.series_stats(series, keys), day_before, keys),
        fc.forecast_trend_weekly(series.filter(F.col("metric") == "Attendance"), keys, anchor=day_before),
        fc.forecast_per_game(ahead, fc.per_game_stats(known, keys), keys),
    ]
    daily = reduce(DataFrame.unionByName, [m.select(*columns) for m in made]).groupBy(*columns[:4]).agg(F.sum("forecast_value").alias("forecast"))
    actual = fc.history_long(history).filter((F.col("value") != 0) & (F.col("date") < F.lit(as_of)))
    actual = actual.select("metric", F.col("date").alias("forecast_date"), F.col("value").cast("double").alias("actual"))
    miss = F.col("forecast") - F.col("actual")
    return daily.join(actual, ["metric", "forecast_date"]).groupBy("origin", "model", "metric").agg(
        F.count(F.lit(1)).alias("dates"), F.avg(F.abs(miss / F.col("actual"))).alias("mape"), F.avg(miss).alias("bias")
    )


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Error and bias of every forecast model from each past month on."""
    t = tables(spark, tables_dir)
    return backtest(_history(t), _future_games(t, None), as_of)


FORECAST_BACKTEST_SQL = TICKET_FACT_CTE + """,
g AS (SELECT DISTINCT game_id, game_date, isodow(game_date) >= 6 AS wkd, coalesce(promo_flag, false) AS promo FROM games WHERE game_date IS NOT NULL),
hist AS (
  SELECT game_date AS date, sum(scanned_count)::DOUBLE AS attendance, sum(revenue)::DOUBLE AS revenue
  FROM g LEFT JOIN datt USING (game_id) LEFT JOIN (SELECT game_id, sum(revenue) AS revenue FROM fact GROUP BY 1) USING (game_id) GROUP BY 1
),
origins AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(game_date)) + INTERVAL 1 MONTH, TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS origin
  FROM g
),
known AS (SELECT * FROM origins JOIN hist ON date < origin),
days AS (SELECT origin, CAST(origin + h * INTERVAL 1 DAY AS DATE) AS d FROM origins, range(0, 56) r(h)),
long AS (
  SELECT origin, 'Attendance' AS metric, date, attendance AS value, revenue IS NOT NULL AS whole FROM known WHERE attendance IS NOT NULL
  UNION ALL SELECT origin, 'Revenue', date, revenue, attendance IS NOT NULL FROM known WHERE revenue IS NOT NULL
),
ma AS (
  SELECT origin, metric, avg(value) FILTER (WHERE rn <= 28) AS base, avg(value) FILTER (WHERE isodow(date) >= 6) AS wk,
         avg(value) FILTER (WHERE isodow(date) < 6) AS wd
  FROM (SELECT *, row_number() OVER (PARTITION BY origin, metric ORDER BY date DESC) AS rn FROM long) GROUP BY 1, 2
),
game AS (
  SELECT origin, metric, avg(value) AS mean, avg(value) FILTER (WHERE rn <= 28) AS trail, count(*) AS n,
         avg(value) FILTER (WHERE isodow(date) >= 6) AS wk, avg(value) FILTER (WHERE isodow(date) < 6) AS wd
  FROM (SELECT *, row_number() OVER (PARTITION BY origin, metric ORDER BY date DESC) AS rn FROM long WHERE whole) GROUP BY 1, 2
),
pts AS (
  SELECT *, datediff('day', min(date) OVER (PARTITION BY origin), date) AS x, isodow(date) AS dow, count(*) OVER (PARTITION BY origin) AS n,
         min(date) OVER (PARTITION BY origin) AS first_date
  FROM long WHERE metric = 'Attendance'
),
dev AS (SELECT *, x - avg(x) OVER (PARTITION BY origin, dow) AS dx, value - avg(value) OVER (PARTITION BY origin, dow) AS dy FROM pts WHERE n >= 10),
slope AS (SELECT origin, any_value(first_date) AS first_date, coalesce(sum(dx * dy) / nullif(sum(dx * dx), 0), 0) AS b, avg(value) AS my, avg(x) AS mx FROM dev GROUP BY 1),
level AS (SELECT origin, dow, avg(value) AS my, avg(x) AS mx FROM dev GROUP BY 1, 2),
forecast AS (
  SELECT origin, 'RuleBased-MA28' AS model, metric, d,
         base * CASE WHEN isodow(d) >= 6 THEN CASE WHEN base = 0 OR wk IS NULL THEN 1.05 ELSE wk / base END
                     ELSE CASE WHEN base = 0 OR wd IS NULL THEN 0.95 ELSE wd / base END END AS f
  FROM ma JOIN days USING (origin)
  UNION ALL
  SELECT origin, 'TrendWeekly', 'Attendance', d, coalesce(l.my - b * l.mx, s.my - b * s.mx) + b * datediff('day', first_date, d)
  FROM slope s JOIN days USING (origin) LEFT JOIN level l ON l.origin = s.origin AND l.dow = isodow(d)
  UNION ALL
  SELECT origin, 'RuleBased', metric, game_date,
         sum(CASE WHEN n >= 7 THEN trail WHEN mean <> 0 THEN mean WHEN metric = 'Attendance' THEN 10000.0 ELSE 300000.0 END
             * CASE WHEN wkd THEN CASE WHEN mean = 0 OR wk IS NULL THEN 1.05 ELSE wk / mean END
                    ELSE CASE WHEN mean = 0 OR wd IS NULL THEN 0.95 ELSE wd / mean END END
             * CASE WHEN NOT promo THEN 1.0 WHEN metric = 'Attendance' THEN 1.10 ELSE 1.08 END)
  FROM game JOIN g ON game_date >= origin AND game_date < origin + INTERVAL 56 DAY GROUP BY 1, 2, 3, 4
),
actual AS (
  SELECT date AS d, 'Attendance' AS metric, attendance AS a FROM hist UNION ALL SELECT date, 'Revenue', revenue FROM hist
)
SELECT origin, model, metric, count(*) AS dates, avg(abs((f - a) / a)) AS mape, avg(f - a) AS bias
FROM forecast JOIN actual USING (d, metric) WHERE a <> 0 AND d < DATE '2026-01-15' GROUP BY 1, 2, 3
"""


def to_stored_rows(new: DataFrame, start_after, created_at: str) -> DataFrame:
    """Shape new forecast rows for the forecast table.

    Ids above ``start_after``, the run time as ``created_at``, values
    rounded half up to two places, and a blank model where it is missing.
    """
    shaped = new.select(
        F.col("game_id").cast("int"),
        "forecast_date",
        "metric",
        F.round(F.col("forecast_value").cast("double"), 2).cast("decimal(18,2)").alias("forecast_value"),
        F.coalesce(F.col("model"), F.lit("")).alias("model"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )
    return assign_ids(shaped, "forecast_id", start_after)


def run_forecasts(spark: SparkSession, stored: DataFrame, t, as_of: dt.date, now: str, use_trend: bool = True) -> DataFrame:
    """The whole forecast run over the feed tables ``t``: the new forecast table.

    Aggregate and per-game forecasts get ids above every stored id; stored
    rows dated on or after ``as_of`` are removed and the new rows added.
    The caller writes the result in one write.
    """
    history = _history(t)
    new = fc.forecast_aggregate(fc.history_long(history), _anchor(t), use_trend=use_trend).unionByName(
        fc.forecast_per_game(_future_games(t, as_of), fc.per_game_stats(history))
    )
    max_id = stored.agg(F.coalesce(F.max("forecast_id"), F.lit(0))).scalar()
    rows = to_stored_rows(new, max_id, now)
    return fc.replace_future_forecasts(stored, rows, as_of)


def forecast_job(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, now: str = RUN_AT) -> DataFrame:
    """Run the forecasts and write the new forecast table in one write; return it read back."""
    t = tables(spark, tables_dir)
    table = run_forecasts(spark, t.forecasts, t, as_of, now)
    path = f"{run_dir(spark, 'forecast_job')}/fact_forecast"
    write_table(table, path)
    return spark.read.parquet(path)


def append_forecast_rows(spark: SparkSession, table_path: str, new: DataFrame, now: str) -> DataFrame:
    """Append new forecast rows to the forecast table in one write.

    New rows get ids above every stored id, ``now`` as creation time,
    values rounded half up to two places and a blank model where missing.
    Stored rows are never updated.
    """
    stored = spark.read.parquet(table_path)
    max_id = stored.agg(F.coalesce(F.max("forecast_id"), F.lit(0))).scalar()
    rows = to_stored_rows(new, max_id, now).select(*stored.columns)
    rows.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def replace_forecast_table(spark: SparkSession, stored: DataFrame, new_rows: DataFrame, as_of: dt.date, out_path: str) -> DataFrame:
    """Write the forecast table with future-dated rows replaced, in one write to a new path.

    ``new_rows`` are complete forecast rows (ids and creation time set).
    The old table stays untouched until the new one is fully written.
    """
    table = fc.replace_future_forecasts(stored, new_rows, as_of)
    write_table(table, out_path)
    return spark.read.parquet(out_path)


def append_forecast_rows_jdbc(spark: SparkSession, url: str, table: str, new: DataFrame, now: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Append new forecast rows to a forecast table in a warehouse reached over JDBC.

    Same shaping as ``append_forecast_rows``: ids above the stored maximum,
    creation time, values rounded half up to two places, blank model for a
    missing one.  The rows go in with one batched append.
    """
    props = dict(properties or {})
    stored = read_sql_table(spark, url, table, properties=props)
    max_id = stored.agg(F.coalesce(F.max("forecast_id"), F.lit(0))).scalar()
    rows = to_stored_rows(new, max_id, now)
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.save()
    return read_sql_table(spark, url, table, properties=props)
