"""Incremental refresh of a stored copy partitioned by day.

A period (day) is refreshed when its latest change time differs between
the stored copy and the source, or when one side has no rows for it.  The
policy keeps five years and reloads changed days among the last 60; edits
to older days are not picked up, as with the reporting model's policy.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Years of history the refreshed copy keeps, and days it re-checks.
KEEP_MONTHS = 60
REFRESH_DAYS = 60


def change_times(df: DataFrame, period: str, modified: str) -> DataFrame:
    """Latest change time per period."""
    return df.groupBy(period).agg(F.max(modified).alias("_max"))


def changed_partitions(stored: DataFrame, source: DataFrame, period: str, modified: str = "modified_at") -> DataFrame:
    """Periods whose latest change time differs between the stored copy and the source,
    or that only one side has; with both maxima (NULL where absent)."""
    s = change_times(stored, period, modified).withColumnRenamed("_max", "stored_max")
    src = change_times(source, period, modified).withColumnRenamed("_max", "source_max")
    j = s.join(src, period, "full")
    return j.filter(~F.col("stored_max").eqNullSafe(F.col("source_max"))).select(period, "stored_max", "source_max")


def refresh_window(as_of: dt.date, keep_months: int = KEEP_MONTHS, refresh_days: int = REFRESH_DAYS) -> tuple[dt.date, dt.date]:
    """(first kept day, first reloaded day): keep day >= the first, reload
    days after ``as_of - refresh_days`` through ``as_of``."""
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - keep_months, 12)
    keep_from = dt.date(y, m + 1, min(as_of.day, calendar.monthrange(y, m + 1)[1]))
    reload_from = as_of - dt.timedelta(days=refresh_days - 1)
    return keep_from, reload_from


def incremental_refresh(stored: DataFrame, source: DataFrame, as_of: dt.date, period: str = "sale_day", modified: str = "modified_at") -> tuple[DataFrame, DataFrame]:
    """The refreshed copy, and the reloaded days.

    Stored rows older than the kept window drop; days in the refresh window
    whose change time differs are replaced by the source rows of that day;
    every other stored day is kept as stored.
    """
    keep_from, reload_from = refresh_window(as_of)
    lo, hi, start = F.lit(reload_from), F.lit(as_of), F.lit(keep_from)
    in_window = (F.col(period) >= lo) & (F.col(period) <= hi)
    changed = changed_partitions(stored.filter(in_window), source.filter(in_window), period, modified).select(period)
    kept = stored.filter(F.col(period) >= start).join(changed, period, "left_anti")
    reloaded = source.filter(in_window).join(changed, period, "left_semi")
    return kept.unionByName(reloaded.select(*stored.columns)), changed
