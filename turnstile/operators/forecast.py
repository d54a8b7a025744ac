"""Rule-based and trend forecasts of attendance and revenue, for many series at once.

Every operator takes ``keys``, the columns naming a series (team, seat
zone, channel, ...); an empty ``keys`` is the single season-aggregate
series.  Statistics are grouped by series, so Spark fits all series in
parallel and nothing is gathered on the driver.  Windows are partitioned
by series and metric and run over one row per series and date.

A history frame is long: ``keys..., metric, date, value`` with one row per
series, metric and date holding a non-NULL value.  Values stay exact
decimals, and every mean is an exact sum divided once as a double, so a
mean does not depend on the order in which partitions are added up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import is_weekend, rows_of

# Forecast horizon of the aggregate series, in days.
HORIZON_DAYS = 56
# Trailing window of the moving average, in rows (game dates), not days.
TRAILING_ROWS = 28
# Rows the per-game base needs before it uses the trailing mean.
PER_GAME_MIN_ROWS = 7
# Weekend and weekday multipliers used when the base is 0 or a class has no history.
DEFAULT_WEEKEND_MULT = 1.05
DEFAULT_WEEKDAY_MULT = 0.95
# Per-game base when the history mean is 0, per metric.
DEFAULT_BASE = {"Attendance": 10000.0, "Revenue": 300000.0}
# Promotion uplift applied to per-game forecasts, per metric.
PROMO_UPLIFT = {"Attendance": 1.10, "Revenue": 1.08}
# Points the weekly trend needs before it replaces the moving average.
TREND_MIN_POINTS = 10

MODEL_MA28 = "RuleBased-MA28"
MODEL_PER_GAME = "RuleBased"
MODEL_TREND = "TrendWeekly"

METRICS = {"Attendance": "attendance", "Revenue": "revenue"}


def history_long(history: DataFrame, keys: Sequence[str] = (), date: str = "game_date", metrics: dict[str, str] = METRICS) -> DataFrame:
    """Unpivot a wide history (one column per metric) to ``keys, metric, date, value``.

    Rows with a NULL date or a NULL value drop, so each metric keeps only
    the dates where it was observed.
    """
    rows = rows_of(
        ["metric", "value"],
        ["string", "decimal(38,2)"],
        *[[F.lit(m), F.col(c)] for m, c in metrics.items()],
    )
    return (
        history.filter(F.col(date).isNotNull())
        .select(*keys, F.col(date).alias("date"), rows)
        .filter(F.col("value").isNotNull())
    )


def exact_mean(c: Column) -> Column:
    """Mean of the non-NULL values: exact decimal sum divided once as a double."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def trailing_mean(series: DataFrame, keys: Sequence[str] = (), n: int = TRAILING_ROWS) -> DataFrame:
    """Mean of each value and the previous ``n - 1`` values of its series, by date.

    A row frame, not a range frame: 28 rows are 28 observed dates however
    far apart.  ``rows_used`` tells how many rows the mean covers.
    """
    w = Window.partitionBy(*keys, "metric").orderBy("date").rowsBetween(-(n - 1), Window.currentRow)
    mean = F.try_divide(F.sum("value").over(w).cast("double"), F.count("value").over(w).cast("double"))
    return series.withColumn("trailing_mean", mean).withColumn("rows_used", F.count("value").over(w).cast("int"))


def _multiplier(class_mean: Column, base: Column, default: float) -> Column:
    return F.when((base == 0) | base.isNull() | class_mean.isNull(), F.lit(default)).otherwise(class_mean / base)


def series_stats(series: DataFrame, keys: Sequence[str] = (), n: int = TRAILING_ROWS) -> DataFrame:
    """Per series and metric: trailing mean of the last ``n`` rows, class means,
    weekend and weekday multipliers relative to that trailing mean, count of
    points and last date."""
    rn = F.row_number().over(Window.partitionBy(*keys, "metric").orderBy(F.col("date").desc()))
    wk = is_weekend("date")
    s = series.withColumn("_rn", rn).groupBy(*keys, "metric").agg(
        exact_mean(F.when(F.col("_rn") <= n, F.col("value"))).alias("avg28"),
        exact_mean(F.when(wk, F.col("value"))).alias("weekend_mean"),
        exact_mean(F.when(~wk, F.col("value"))).alias("weekday_mean"),
        F.count(F.lit(1)).alias("points"),
        F.max("date").alias("last_date"),
    )
    return s.withColumn(
        "weekend_mult", _multiplier(F.col("weekend_mean"), F.col("avg28"), DEFAULT_WEEKEND_MULT)
    ).withColumn("weekday_mult", _multiplier(F.col("weekday_mean"), F.col("avg28"), DEFAULT_WEEKDAY_MULT))


def horizon(anchor: Column, days: int = HORIZON_DAYS) -> Column:
    """The ``days`` consecutive dates after ``anchor`` (use in ``select``; explodes)."""
    return F.explode(F.sequence(F.date_add(anchor, 1), F.date_add(anchor, days)))


def forecast_ma28(stats: DataFrame, anchor: Column, keys: Sequence[str] = (), days: int = HORIZON_DAYS) -> DataFrame:
    """Daily forecast after ``anchor``: trailing mean × the date's class multiplier.

    ``anchor`` is a column (a scalar subquery or a per-series column).
    """
    anchored = stats.withColumn("_anchor", anchor)
    out = anchored.select(
        *keys, "metric", "avg28", "weekend_mult", "weekday_mult", horizon(F.col("_anchor"), days).alias("forecast_date")
    )
    mult = F.when(is_weekend("forecast_date"), F.col("weekend_mult")).otherwise(F.col("weekday_mult"))
    return out.select(
        *keys,
        F.lit(0).alias("game_id"),
        "forecast_date",
        "metric",
        (F.col("avg28") * mult).alias("forecast_value"),
        F.lit(MODEL_MA28).alias("model"),
    )


def _join_series(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the keys of a series, where NULL (an unknown zone, say) is a key like any other."""
    renamed = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])


def forecast_trend_weekly(
    series: DataFrame, keys: Sequence[str] = (), days: int = HORIZON_DAYS, min_points: int = TREND_MIN_POINTS, anchor: Column | None = None
) -> DataFrame:
    """Linear trend plus one intercept per weekday, fitted by least squares per series.

    ``y = a[weekday] + b·x`` with ``x`` the days since the series' first
    point.  With the weekday intercepts the slope is the pooled
    within-weekday slope ``b = Σ_w n·covar_w(x, y) / Σ_w n·var_w(x)`` and
    ``a[w] = avg_w(y) − b·avg_w(x)``; a weekday never seen takes
    ``avg(y) − b·avg(x)``.  Only series with at least ``min_points`` points
    are fitted; forecasts cover the ``days`` days after the last point, or
    after ``anchor``, a column of the keys, and are not clipped at 0.

    The per-weekday moments come from exact sums (``n·Σxy − Σx·Σy`` and
    ``n·Σx² − (Σx)²``), and the seven weekday terms are added in weekday
    order, so the fit does not depend on how rows are partitioned.
    """
    first = Window.partitionBy(*keys, "metric")
    long_enough = series.withColumn("_points", F.count(F.lit(1)).over(first)).filter(F.col("_points") >= min_points).drop("_points")
    pts = long_enough.withColumn("_x", F.datediff("date", F.min("date").over(first)).cast("bigint")).withColumn(
        "_wd", F.weekday("date")
    )
    per_wd = pts.groupBy(*keys, "metric", "_wd").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_x").alias("_sx"),
        F.sum("value").alias("_sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum(F.col("_x") * F.col("value")).alias("_sxy"),
    )
    n = F.col("_n")
    terms = per_wd.select(
        *keys,
        "metric",
        "_wd",
        ((n * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double") / n).alias("_t"),
        ((n * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double") / n).alias("_d"),
        (F.col("_sy").cast("double") / n).alias("_my"),
        (F.col("_sx").cast("double") / n).alias("_mx"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("_wd", "_t", "_d")))
    fit = terms.groupBy(*keys, "metric").agg(ordered.alias("_terms")).select(
        *keys,
        "metric",
        # Without two dates on any weekday there is no trend to see.
        F.coalesce(
            F.try_divide(
                F.aggregate("_terms", F.lit(0.0), lambda acc, s: acc + s["_t"]),
                F.aggregate("_terms", F.lit(0.0), lambda acc, s: acc + s["_d"]),
            ),
            F.lit(0.0),
        ).alias("b"),
    )
    overall = pts.groupBy(*keys, "metric").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("mean_y"),
        (F.sum("_x").cast("double") / F.count(F.lit(1))).alias("mean_x"),
    )
    model = _join_series(overall, fit, [*keys, "metric"])
    days_out = model.select(*keys, "metric", "first_date", "b", "mean_y", "mean_x", horizon(F.col("last_date") if anchor is None else anchor, days).alias("forecast_date"))
    days_out = days_out.withColumn("_wd", F.weekday("forecast_date"))
    intercepts = _join_series(terms, fit, [*keys, "metric"]).select(
        *keys, "metric", "_wd", (F.col("_my") - F.col("b") * F.col("_mx")).alias("_a")
    )
    j = _join_series(days_out, intercepts, [*keys, "metric", "_wd"], "left")
    a = F.coalesce(F.col("_a"), F.col("mean_y") - F.col("b") * F.col("mean_x"))
    x = F.datediff("forecast_date", "first_date").cast("double")
    return j.select(
        *keys,
        F.lit(0).alias("game_id"),
        "forecast_date",
        "metric",
        (a + F.col("b") * x).alias("forecast_value"),
        F.lit(MODEL_TREND).alias("model"),
    )


def per_game_stats(history: DataFrame, keys: Sequence[str] = (), date: str = "game_date") -> DataFrame:
    """Per-game forecast parameters from dates where every metric was observed.

    Per series and metric: ``mean`` over those dates, class multipliers
    relative to ``mean``, and ``base``: the mean of the last 28 rows when
    there are at least 7, otherwise ``mean``, or the metric's default
    when ``mean`` is 0.
    """
    complete = history.filter(F.col(date).isNotNull())
    for c in METRICS.values():
        complete = complete.filter(F.col(c).isNotNull())
    long = history_long(complete, keys, date)
    rn = F.row_number().over(Window.partitionBy(*keys, "metric").orderBy(F.col("date").desc()))
    wk = is_weekend("date")
    s = long.withColumn("_rn", rn).groupBy(*keys, "metric").agg(
        exact_mean(F.col("value")).alias("mean"),
        exact_mean(F.when(F.col("_rn") <= TRAILING_ROWS, F.col("value"))).alias("trail"),
        F.count(F.lit(1)).alias("points"),
        exact_mean(F.when(wk, F.col("value"))).alias("weekend_mean"),
        exact_mean(F.when(~wk, F.col("value"))).alias("weekday_mean"),
    )
    default = F.lit(None).cast("double")
    for m, v in DEFAULT_BASE.items():
        default = F.when(F.col("metric") == m, F.lit(v)).otherwise(default)
    base = F.when(F.col("points") >= PER_GAME_MIN_ROWS, F.col("trail")).when(
        F.col("mean") != 0, F.col("mean")
    ).otherwise(default)
    return s.select(
        *keys,
        "metric",
        "mean",
        base.alias("base"),
        _multiplier(F.col("weekend_mean"), F.col("mean"), DEFAULT_WEEKEND_MULT).alias("weekend_mult"),
        _multiplier(F.col("weekday_mean"), F.col("mean"), DEFAULT_WEEKDAY_MULT).alias("weekday_mult"),
    )


def forecast_per_game(future: DataFrame, stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two rows per future game: base × weekend or weekday multiplier, × promo uplift.

    ``future`` has ``keys, game_id, game_date, is_weekend, promo``.
    """
    promo = F.lit(1.0)
    for m, v in PROMO_UPLIFT.items():
        promo = F.when(F.col("metric") == m, F.lit(v)).otherwise(promo)
    metric_rows = rows_of(["metric"], ["string"], *[[F.lit(m)] for m in METRICS])
    games = future.select(*keys, "game_id", "game_date", "is_weekend", "promo", metric_rows)
    j = _join_series(games, stats, [*keys, "metric"])
    mult = F.when(F.col("is_weekend"), F.col("weekend_mult")).otherwise(F.col("weekday_mult"))
    mult = F.when(F.col("promo"), mult * promo).otherwise(mult)
    return j.select(
        *keys,
        "game_id",
        F.col("game_date").alias("forecast_date"),
        "metric",
        (F.col("base") * mult).alias("forecast_value"),
        F.lit(MODEL_PER_GAME).alias("model"),
    )


def forecast_aggregate(series: DataFrame, anchor: Column, keys: Sequence[str] = (), use_trend: bool = True) -> DataFrame:
    """Aggregate daily forecasts of every series.

    Attendance comes from the weekly trend when enabled and the series has
    at least ten points, otherwise from the moving average; revenue always
    from the moving average.  A metric without history gives no rows.
    """
    stats = series_stats(series, keys)
    ma = forecast_ma28(stats, anchor, keys)
    if not use_trend:
        return ma
    att = series.filter(F.col("metric") == "Attendance")
    trend = forecast_trend_weekly(att, keys)
    counts = stats.filter(F.col("metric") == "Attendance").select(*keys, "metric", "points")
    fitted = counts.filter(F.col("points") >= TREND_MIN_POINTS).select(*keys, "metric")
    cols = [*keys, "game_id", "forecast_date", "metric", "forecast_value", "model"]
    return _join_series(ma, fitted, [*keys, "metric"], "left_anti").select(*cols).unionByName(trend.select(*cols))


def replace_future_forecasts(existing: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """Stored rows dated before ``as_of`` plus every new row.

    Past-dated rows are never replaced, so repeated runs pile them up; a
    new row equal in game, date and metric to a kept row does not remove it.
    """
    kept = existing.filter(F.col("forecast_date") < F.lit(as_of))
    return kept.unionByName(new.select(*existing.columns))
