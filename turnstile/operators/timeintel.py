"""Calendar and time intelligence: day spans, month-to-date, same period last year.

Facts are first summed to day (or month) grain, the result is completed
with every period of the span, and only then are running totals and year
shifts applied, so gaps never shift a value onto the wrong date.  Windows
run on those small period series, partitioned by month or series keys,
never over raw fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import is_weekend


def date_span(dates: DataFrame, col: str, whole_years: bool = False) -> DataFrame:
    """Every date from the least to the greatest non-NULL ``col``, as column ``day``.

    With ``whole_years`` the span widens to 1 January of the first year and
    31 December of the last.  The span is generated from one min/max row, so
    its size is bounded by the calendar, not by the data.
    """
    bounds = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    if whole_years:
        bounds = bounds.select(
            F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("lo"),
            F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("hi"),
        )
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def month_span(months: DataFrame, col: str) -> DataFrame:
    """Every (year, month) from January of the first year to December of the last."""
    bounds = months.agg(F.year(F.min(col)).alias("y0"), F.year(F.max(col)).alias("y1"))
    return (
        bounds.filter(F.col("y0").isNotNull())
        .select(F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(1)), F.expr("interval 1 month"))).alias("m"))
        .select(F.year("m").alias("year"), F.month("m").alias("month"))
    )


def calendar(days: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Date dimension rows for a frame of ``day`` values.

    ``holidays`` is an optional frame with a ``day`` column; without it no
    day is a holiday.
    """
    cal = days.select(
        F.date_format("day", "yyyyMMdd").cast("int").alias("date_key"),
        F.col("day").alias("date"),
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day"),
        F.date_format("day", "EEEE").alias("day_name"),
        is_weekend("day").alias("is_weekend"),
    )
    if holidays is None:
        return cal.withColumn("is_holiday", F.lit(False))
    hol = holidays.select(F.col("day").alias("date")).distinct().withColumn("is_holiday", F.lit(True))
    return cal.join(hol, "date", "left").select(*cal.columns, F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"))


def month_to_date(daily: DataFrame, value: str, out: str, keys: Sequence[str] = (), day: str = "day") -> DataFrame:
    """Add the running total of ``value`` from the 1st of the month through each day.

    NULL until the month has a non-NULL value; the last day of a month
    carries the month's total.
    """
    w = (
        Window.partitionBy(*keys, F.trunc(day, "month"))
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(out, F.sum(value).over(w))


def same_day_last_year(d: Column | str) -> Column:
    """The same calendar date a year earlier; 29 February maps to 28 February."""
    return F.add_months(F.col(d) if isinstance(d, str) else d, -12)


def with_prior_year(series: DataFrame, keys: Sequence[str], period: str, values: Sequence[str], suffix: str = "_ly") -> DataFrame:
    """Add, for each period, ``values`` of the same period a year earlier.

    ``period`` is a date column (29 February meets 28 February) or
    ``'year'`` for a (year, month) series.  The prior values arrive as
    ``<value><suffix>``, NULL when that period is absent.

    Each row is emitted once under its own period and once under every
    period whose prior year it is, and the copies are regrouped: one pass
    over the series, no self join (which would compute the series twice)
    and no ``lag`` (which would pair the wrong periods across a gap).
    """
    key_cols = [*keys, period, *(["month"] if period == "year" else [])]
    others = [c for c in series.columns if c not in key_cols]
    if period == "year":
        tags = F.array(
            F.struct(F.col("year").alias("_k"), F.lit(True).alias("_cur")),
            F.struct((F.col("year") + 1).alias("_k"), F.lit(False).alias("_cur")),
        )
    else:
        nxt = F.add_months(F.col(period), 12)
        targets = F.filter(F.array(nxt, F.date_add(nxt, 1)), lambda d: same_day_last_year(d) == F.col(period))
        tags = F.concat(
            F.array(F.struct(F.col(period).alias("_k"), F.lit(True).alias("_cur"))),
            F.transform(targets, lambda d: F.struct(d.alias("_k"), F.lit(False).alias("_cur"))),
        )
    rest = [c for c in key_cols if c != period]
    spread = series.select(*rest, *others, F.explode(tags).alias("_t")).select(
        *rest, F.col("_t._k").alias(period), F.col("_t._cur").alias("_cur"), *others
    )
    cur, prev = F.col("_cur"), ~F.col("_cur")
    out = spread.groupBy(*key_cols).agg(
        F.max("_cur").alias("_is_cur"),
        *[F.max_by(F.when(cur, F.col(c)), cur).alias(c) for c in others],
        *[F.max_by(F.when(prev, F.col(v)), prev).alias(v + suffix) for v in values],
    )
    return out.filter(F.col("_is_cur")).select(*series.columns, *[v + suffix for v in values])
