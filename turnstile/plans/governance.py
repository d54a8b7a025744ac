"""Security, validation and refresh jobs."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import quality, refresh, security
from turnstile.operators.facts import reuse
from turnstile.plans.common import TICKET_FACT_CTE, fact, tables
from turnstile.sources.schemas import KEYS, MAX_LENGTH, REQUIRED
from turnstile.sources.sinks import overwrite_partitions, run_dir, write_table


def visible_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report user's granted, existing territories; user names compared without case."""
    t = tables(spark, tables_dir)
    return security.visible_territories(t.security_user_map, t.territories)


VISIBLE_TERRITORIES_SQL = """
SELECT DISTINCT lower(trim(g.upn)) AS upn, g.territory_id, t.territory_name
FROM security_user_map g JOIN (SELECT DISTINCT territory_id, territory_name FROM territories) t USING (territory_id)
"""

# Report user whose view of the tickets the secure-facts job returns.
REPORT_USER = "jordan.paz@example.org"


def secure_ticket_facts(spark: SparkSession, tables_dir: str, user: str = REPORT_USER) -> DataFrame:
    """Current tickets the report user may see through their customers' territories."""
    t = tables(spark, tables_dir)
    f = fact(t, "game_id", "price_paid", "discount")
    visible = security.secure_facts(f, t.customer_territory, t.security_user_map, t.territories, user)
    return visible.select("ticket_id", "customer_id", "game_id", "revenue")


SECURE_TICKET_FACTS_SQL = TICKET_FACT_CTE + """,
terr AS (SELECT DISTINCT g.territory_id FROM security_user_map g JOIN territories t USING (territory_id)
         WHERE lower(trim(g.upn)) = 'jordan.paz@example.org'),
cust AS (SELECT DISTINCT customer_id FROM customer_territory WHERE territory_id IN (SELECT territory_id FROM terr))
SELECT ticket_id, customer_id, game_id, revenue FROM fact WHERE customer_id IN (SELECT customer_id FROM cust)
"""

# Feeds checked by the constraint report, in report order.
CHECKED_FEEDS = ("games", "seats", "customers", "channels", "plans", "territories", "security_user_map")


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, NULL and length violations of each dimension feed and the access map.

    Violating rows are quarantined with the rule they break.
    """
    t = tables(spark, tables_dir)
    summaries, bad = [], None
    for feed in CHECKED_FEEDS:
        s, b = quality.constraint_report(t[feed], feed, KEYS.get(feed), REQUIRED[feed], MAX_LENGTH.get(feed, {}))
        summaries.append(s)
        bad = b if bad is None else bad.unionByName(b)
    write_table(bad, f"{run_dir(spark, 'constraint_violations')}/quarantine")
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _constraint_sql(table: str, key: str | None, required: tuple, limits: dict) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in required)
    longs = " OR ".join(f"length({c}) > {n}" for c, n in limits.items()) or "false"
    dup = (
        f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL "
        f"GROUP BY 1 HAVING count(*) > 1))"
        if key
        else "0"
    )
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, {dup}::BIGINT AS duplicate_key, "
        f"count(CASE WHEN {nulls} THEN 1 END) AS null_required, count(CASE WHEN {longs} THEN 1 END) AS too_long FROM {table}"
    )


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _constraint_sql(f, KEYS.get(f), REQUIRED[f], MAX_LENGTH.get(f, {})) for f in CHECKED_FEEDS
)


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no dimension row, per relationship; forecast game 0 is exempt."""
    t = tables(spark, tables_dir)
    f = fact(t, "game_id", "seat_id", "sales_channel_id")
    att = t.attendance.select("game_id").distinct()
    tickets = quality.orphans_of(
        f,
        [
            ("tickets->games", "game_id", t.games, "game_id", ()),
            ("tickets->seats", "seat_id", t.seats, "seat_id", ()),
            ("tickets->customers", "customer_id", t.customers, "customer_id", ()),
            ("tickets->channels", "sales_channel_id", t.channels, "sales_channel_id", ()),
        ],
    )
    renewals = quality.orphans_of(
        t.renewals,
        [
            ("renewals->plans", "plan_id", t.plans, "plan_id", ()),
            ("renewals->customers", "customer_id", t.customers, "customer_id", ()),
        ],
    )
    attendance = quality.orphans(att, "game_id", t.games, "game_id", "attendance->games")
    forecasts = quality.orphans(t.forecasts, "game_id", t.games, "game_id", "forecasts->games", exempt=(0,))
    return tickets.unionByName(renewals).unionByName(attendance).unionByName(forecasts)


def _orphan_sql(fact_sql: str, fk: str, dim: str, dk: str, name: str, exempt: str = "") -> str:
    return (
        f"SELECT '{name}' AS relationship, {fk}::BIGINT AS key_value, count(*) AS rows FROM {fact_sql} "
        f"WHERE {fk} IS NOT NULL {exempt} AND {fk} NOT IN (SELECT {dk} FROM {dim} WHERE {dk} IS NOT NULL) GROUP BY {fk}"
    )


ORPHAN_KEYS_SQL = TICKET_FACT_CTE + "\n" + "\nUNION ALL\n".join(
    [
        _orphan_sql("fact", "game_id", "games", "game_id", "tickets->games"),
        _orphan_sql("fact", "seat_id", "seats", "seat_id", "tickets->seats"),
        _orphan_sql("fact", "customer_id", "customers", "customer_id", "tickets->customers"),
        _orphan_sql("fact", "sales_channel_id", "channels", "sales_channel_id", "tickets->channels"),
        _orphan_sql("renewals", "plan_id", "plans", "plan_id", "renewals->plans"),
        _orphan_sql("renewals", "customer_id", "customers", "customer_id", "renewals->customers"),
        _orphan_sql("(SELECT DISTINCT game_id FROM attendance)", "game_id", "games", "game_id", "attendance->games"),
        _orphan_sql("forecasts", "game_id", "games", "game_id", "forecasts->games", "AND game_id <> 0"),
    ]
)


def refresh_partitioned_copy(spark: SparkSession, stored_path: str, source: DataFrame, as_of: dt.date, period: str = "sale_day", modified: str = "modified_at") -> DataFrame:
    """Refresh a copy stored at ``stored_path`` partitioned by ``period`` from ``source``.

    Only changed days of the refresh window are rewritten (dynamic
    partition overwrite); days older than the kept window are replaced by
    empty partitions.  ``source`` must carry the stored columns.  The
    changed days and the expired days are lists bounded by the calendar
    (at most the window's 60 days, and the days stored), so they may be
    gathered on the driver.  ``source`` is computed once: its rows of the
    refresh window are written as a table that every step reads.
    """
    stored = spark.read.parquet(stored_path)
    keep_from, reload_from = refresh.refresh_window(as_of)
    in_window = (F.col(period) >= F.lit(reload_from)) & (F.col(period) <= F.lit(as_of))
    recent = reuse(source.filter(in_window).select(*stored.columns))
    changed = refresh.changed_partitions(stored.filter(in_window), recent, period, modified)
    changed_days = [r[0] for r in changed.select(period).collect()]
    reload = recent.filter(F.col(period).isin(changed_days))
    source_days = {r[0] for r in reload.select(period).distinct().collect()}
    expired = [r[0] for r in stored.select(period).distinct().filter(F.col(period) < F.lit(keep_from)).collect()]
    emptied = [d for d in changed_days if d not in source_days] + expired
    if changed_days and source_days:
        overwrite_partitions(reload, stored_path, period, [], sort_by=("ticket_id",) if "ticket_id" in reload.columns else ())
    _empty_partitions(spark, stored, stored_path, period, emptied)
    return spark.read.parquet(stored_path)


def _empty_partitions(spark: SparkSession, like: DataFrame, path: str, period: str, values: list) -> None:
    """Replace each listed partition by an empty one, a few writes at a time."""
    if not values:
        return
    empty = like.limit(0).drop(period)

    def clear(v) -> None:
        empty.write.mode("overwrite").parquet(f"{path}/{period}={v}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(clear, values))
