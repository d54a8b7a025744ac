"""KPI measures evaluated at any grain.

Each function takes the fact it reads and a list of grouping columns
``by`` and returns ``by`` plus the measure columns.  Measures of one fact
share one ``agg`` so Spark scans and shuffles once; measures of different
facts are aggregated per fact first and then put side by side
(``drill_across``) so no fact row is ever multiplied by another fact.

A ratio is a ratio of totals, NULL when its divisor is 0 or NULL.  Money
sums stay decimal; ratios are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import blank_add, blank_sub, ratio

# Multiplier of the underpriced-weeknight test: a price below 90% of the benchmark.
UNDERPRICED_RATIO_NUM, UNDERPRICED_RATIO_DEN = 9, 10


def _money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def ticket_measures(fact: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Revenue, tickets, average ticket price, fees, discounts, net revenue,
    gross box office and discount rate.

    ``net_revenue`` is revenue − discounts + fees with blanks as 0, the
    reporting model's definition: revenue is already net of discount, so discounts
    are taken off twice.  ``discount_rate`` is discounts / gross box office.
    """
    agg = fact.groupBy(*by).agg(
        _money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("tickets"),
        _money_sum("fees").alias("fees"),
        _money_sum("discount").alias("discounts"),
        _money_sum("price_paid").alias("gross_box_office"),
    )
    return agg.select(
        *agg.columns[: len(by)],
        "revenue",
        "tickets",
        ratio("revenue", "tickets").alias("avg_ticket_price"),
        "fees",
        "discounts",
        blank_add(blank_sub("revenue", "discounts"), "fees").cast("decimal(38,2)").alias("net_revenue"),
        "gross_box_office",
        ratio("discounts", "gross_box_office").alias("discount_rate"),
    )


def attendance_measures(att: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Scans, no-shows and attendance rate = scans / (scans + no-shows), blanks as 0."""
    agg = att.groupBy(*by).agg(
        F.sum("scanned_count").alias("attendance"),
        F.sum("no_show_count").alias("no_shows"),
    )
    return agg.withColumn("attendance_rate", ratio("attendance", blank_add("attendance", "no_shows")))


def renewal_measures(renewals: DataFrame, by: Sequence[str] = (), own_filter_replaces_group: bool = False) -> DataFrame:
    """Renewal accounts, renewed accounts, renewal and churn rates, renewal
    amount, plan buyers and upsell.

    Renewed accounts and plan buyers carry their own filter (renewed flag,
    plan present) as conditional distinct counts within each group.  With
    ``own_filter_replaces_group`` they follow the reporting model's rule
    instead: a measure's own filter replaces a grouping on that same
    column, so when ``by`` holds ``renewed_flag`` (or ``plan_id``) the
    measure is counted without that column and repeats on each of its rows.  Upsell is
    (Σ renewal amount − Σ prior spend) / Σ prior spend over renewed rows
    with both amounts.
    """
    by = list(by)
    both = F.col("renewed_flag") & F.col("renewal_amount").isNotNull() & F.col("prior_spend").isNotNull()
    renewed = F.count_distinct(F.when(F.col("renewed_flag"), F.col("account_id"))).alias("renewed_accounts")
    plan = F.count_distinct(F.when(F.col("plan_id").isNotNull(), F.col("account_id"))).alias("plan_buyers")
    own = {"renewed_accounts": ("renewed_flag", renewed), "plan_buyers": ("plan_id", plan)}
    replaced = {name for name, (col, _) in own.items() if own_filter_replaces_group and col in by}
    inline = [expr for name, (_, expr) in own.items() if name not in replaced]
    agg = renewals.groupBy(*by).agg(
        F.count_distinct("account_id").alias("renewal_accounts"),
        *inline,
        _money_sum("renewal_amount").alias("renewal_amount"),
        F.sum(F.when(both, F.col("renewal_amount"))).alias("_amount"),
        F.sum(F.when(both, F.col("prior_spend"))).alias("_prior"),
    )
    for name, (col, expr) in own.items():
        if name in replaced:
            rest = [c for c in by if c != col]
            other = renewals.groupBy(*rest).agg(expr)
            agg = _attach_total(agg, other, rest)
    return agg.select(
        *by,
        "renewal_accounts",
        "renewed_accounts",
        ratio("renewed_accounts", "renewal_accounts").alias("renewal_rate"),
        ratio(F.col("renewal_accounts") - F.col("renewed_accounts"), "renewal_accounts").alias("churn_rate"),
        "renewal_amount",
        "plan_buyers",
        ratio(F.col("_amount") - F.col("_prior"), "_prior").alias("upsell"),
    )


def _attach_total(agg: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a measure computed over fewer grouping columns back onto ``agg``."""
    if keys:
        cond = None
        for k in keys:
            c = agg[k].eqNullSafe(other[k])
            cond = c if cond is None else cond & c
        return agg.join(other, cond, "left").select(agg["*"], *[other[c] for c in other.columns if c not in keys])
    value = other.columns[0]
    return agg.withColumn(value, other.select(value).scalar())


def forecast_measures(forecasts: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Stored forecast totals as the 8-week measures add them.

    No date limit; aggregate (game 0) and per-game rows add together.
    ``forecast_attendance_aggregate`` keeps the aggregate series only.
    """
    att = F.col("metric") == "Attendance"
    return forecasts.groupBy(*by).agg(
        F.sum(F.when(att, F.col("forecast_value"))).cast("decimal(38,2)").alias("forecast_attendance"),
        F.sum(F.when(F.col("metric") == "Revenue", F.col("forecast_value"))).cast("decimal(38,2)").alias("forecast_revenue"),
        F.sum(F.when(att & (F.col("game_id") == 0), F.col("forecast_value")))
        .cast("decimal(38,2)")
        .alias("forecast_attendance_aggregate"),
    )


def mape_of_totals(actual: Column, forecast: Column) -> Column:
    """abs((actual − forecast) / actual), forecast blank as 0; NULL when actual is NULL or 0."""
    return F.abs(ratio(actual - F.coalesce(forecast, F.lit(0)), actual))


def multi_game_buyers(fact: DataFrame, by: Sequence[str] = (), min_tickets: int = 3) -> DataFrame:
    """Customers holding more than two tickets in the group (tickets, not games); 0 where there are none."""
    per = fact.groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(*by).agg(F.count(F.when(F.col("_n") >= min_tickets, 1)).alias("multi_game_buyers"))


def distinct_buyers(fact: DataFrame, by: Sequence[str | Column] = (), name: str = "buyers") -> DataFrame:
    """Distinct customers per group, counted exactly."""
    return fact.groupBy(*by).agg(F.count_distinct("customer_id").alias(name))


def drill_across(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put per-key measures of two facts side by side (null-safe full join).

    Each side is aggregated to one row per key beforehand, so the join never
    multiplies fact rows.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full")
    key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def exact_below(num_a: Column, den_a: Column, num_b: Column, den_b: Column, p: int, q: int) -> Column:
    """True when num_a/den_a < (p/q)·num_b/den_b, compared exactly by cross-multiplying.

    Denominators must be positive; decimals keep every digit so rounding can
    never move a value across the threshold.
    """
    dec = "decimal(38,2)"
    return (num_a.cast(dec) * F.lit(q) * den_b) < (num_b.cast(dec) * F.lit(p) * den_a)
