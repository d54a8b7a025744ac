"""KPIs at any grain: the star model behind the reports.

A report asks for measures grouped by any attributes of the dimensions
that filter a fact, optionally under filters on those tables.  This module
knows which dimension carries which attribute and how each fact reaches
it, attaches only the dimensions a request needs (left joins, so facts with
unknown keys keep their rows under NULL attributes), applies the filters,
and evaluates the fact's measures in one aggregate:

* tickets reach games, seats, customers, channels and the sale date;
* attendance reaches games and, through them, the game date;
* renewals reach plans.

``where`` maps a table name (``tickets``, ``attendance``, ``renewals``,
``games``, ``seats``, ``customers``, ``channels``, ``plans``) to a Column
predicate on that table.  Filters on a dimension act like a report slicer:
they keep the fact rows whose dimension row passes.  A dimension with no
path to a fact does not filter it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import day_type, is_weekend, month_key
from turnstile.operators.facts import attendance_rows, distinct_rows, ticket_fact
from turnstile.operators.measures import attendance_measures, drill_across, renewal_measures, ticket_measures

# Dimension attributes and the key that reaches them.
DIMENSIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "games": ("game_id", ("season", "opponent", "game_date", "day_type", "is_weekend", "promo_flag")),
    "seats": ("seat_id", ("section", "row", "seat", "zone", "price_tier")),
    "customers": ("customer_id", ("account_id", "segment", "tenure", "zip", "income_band")),
    "channels": ("sales_channel_id", ("channel_name",)),
    "plans": ("plan_id", ("plan_type", "game_count", "price_tier")),
}

# Which dimensions filter which fact.
PATHS: dict[str, tuple[str, ...]] = {
    "tickets": ("games", "seats", "customers", "channels"),
    "attendance": ("games",),
    "renewals": ("plans",),
}

# Calendar attributes derived from a fact's date.
CALENDAR = {
    "year": lambda d: F.year(d),
    "quarter": lambda d: F.quarter(d),
    "month": lambda d: F.month(d),
    "month_key": lambda d: month_key(d),
    "day": lambda d: F.to_date(d),
}


def _dimension(t, name: str) -> DataFrame:
    if name == "games":
        g = distinct_rows(t.games)
        return g.select(
            "game_id", "season", "opponent", "game_date",
            day_type("game_date").alias("day_type"), is_weekend("game_date").alias("is_weekend"),
            F.coalesce("promo_flag", F.lit(False)).alias("promo_flag"),
        )
    return distinct_rows(t[name])


def _owner(fact: str, attribute: str) -> str | None:
    for dim in PATHS[fact]:
        if attribute in DIMENSIONS[dim][1]:
            return dim
    return None


def star_join(t, fact_name: str, fact: DataFrame, columns: Sequence[str], where: Mapping[str, Column] | None = None) -> DataFrame:
    """Attach the dimension attributes in ``columns`` (and those ``where`` filters) to a fact.

    Only the dimensions needed are joined.  Calendar attributes (``year``,
    ``quarter``, ``month``, ``month_key``, ``day``) come from the fact's
    date: sale date for tickets, game date for attendance.
    """
    where = dict(where or {})
    needed = {}
    for c in columns:
        if c in fact.columns or c in CALENDAR:
            continue
        owner = _owner(fact_name, c)
        if owner is None:
            raise ValueError(f"{c} does not reach the {fact_name} fact")
        needed.setdefault(owner, []).append(c)
    for dim in where:
        if dim != fact_name and dim in PATHS[fact_name]:
            needed.setdefault(dim, [])
    out = fact.filter(where[fact_name]) if fact_name in where else fact
    for dim, attrs in needed.items():
        key, _ = DIMENSIONS[dim]
        d = _dimension(t, dim)
        if dim in where:
            d = d.filter(where[dim])
            out = out.join(d.select(key), key, "left_semi")
        if attrs:
            out = out.join(d.select(key, *attrs), key, "left")
    return out


def _grouping(fact: DataFrame, columns: Sequence[str], date: str) -> list[Column]:
    return [CALENDAR[c](F.col(date)).alias(c) if c in CALENDAR and c not in fact.columns else F.col(c) for c in columns]


def ticket_kpis(t, by: Sequence[str] = (), where: Mapping[str, Column] | None = None) -> DataFrame:
    """Revenue, tickets, average price, fees, discounts, net revenue, gross box office
    and discount rate at the grain ``by``."""
    f = ticket_fact(t.tickets, ["game_id", "seat_id", "sales_channel_id", "sale_date", "price_paid", "discount", "fees"])
    f = star_join(t, "tickets", f, by, where)
    return ticket_measures(f, _grouping(f, by, "sale_date"))


def attendance_kpis(t, by: Sequence[str] = (), where: Mapping[str, Column] | None = None) -> DataFrame:
    """Scans, no-shows and attendance rate at the grain ``by`` (game attributes or game-date calendar)."""
    a = attendance_rows(t.attendance)
    needs_date = any(c in CALENDAR for c in by)
    cols = [*by, *(["game_date"] if needs_date else [])]
    a = star_join(t, "attendance", a, [c for c in cols if c not in CALENDAR], where)
    return attendance_measures(a, _grouping(a, by, "game_date"))


def renewal_kpis(t, by: Sequence[str] = (), where: Mapping[str, Column] | None = None, own_filter_replaces_group: bool = False) -> DataFrame:
    """Renewal accounts, renewed accounts, rates, amounts, plan buyers and upsell at the grain ``by``."""
    r = star_join(t, "renewals", t.renewals, by, where)
    return renewal_measures(r, list(by), own_filter_replaces_group)


def game_kpis(t, by: Sequence[str], where: Mapping[str, Column] | None = None) -> DataFrame:
    """Ticket and attendance measures side by side at a grain both facts reach
    (game attributes), each fact aggregated on its own first."""
    tk = ticket_kpis(t, by, where)
    at = attendance_kpis(t, by, where)
    return drill_across(tk, at, list(by))
