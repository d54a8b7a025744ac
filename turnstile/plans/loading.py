"""Load jobs: typed feed reads, dimension and fact loads, and the daily star load.

Every job writes what it loads under its own run folder in the shared
folder and returns the written table read back, so the result shows what
storage holds.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import month_key
from turnstile.operators import loads
from turnstile.operators.facts import distinct_rows, ticket_fact
from turnstile.operators.ids import assign_ids
from turnstile.plans.common import tables
from turnstile.sources.sinks import (
    in_partitions,
    remove_own_folder,
    replace_partitions,
    run_dir,
    write_table,
    write_ticket_fact,
)
from turnstile.sources.tables import check_schema, split_rejects
from turnstile.sources.warehouse import LOAD_LOG, STAR_TABLES, star_table

RUN_AT = "2026-01-15 09:30:00"


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def _dim_job(spark: SparkSession, tables_dir: str, feed: str, table: str) -> DataFrame:
    t = tables(spark, tables_dir)
    staged = check_schema(t[feed], feed)
    target = empty_like(spark, staged)
    new = loads.load_dimension(target, staged, feed)
    return _write_read(spark, new, f"{run_dir(spark, 'load_' + table)}/{table}")


def load_dim_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the game dimension into an empty warehouse: flags derived, repeats dropped, upsert."""
    t = tables(spark, tables_dir)
    staged = check_schema(t.games, "games")
    target = empty_like(spark, staged)
    new = loads.load_dim_game(target, staged)
    return _write_read(spark, new, f"{run_dir(spark, 'load_dim_game')}/dim_game")


def load_dim_seat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the seat dimension into an empty warehouse."""
    return _dim_job(spark, tables_dir, "seats", "dim_seat")


def load_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the customer dimension into an empty warehouse."""
    return _dim_job(spark, tables_dir, "customers", "dim_customer")


def load_dim_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales channel dimension into an empty warehouse."""
    return _dim_job(spark, tables_dir, "channels", "dim_channel")


def load_dim_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ticket plan dimension into an empty warehouse."""
    return _dim_job(spark, tables_dir, "plans", "dim_plan")


def load_dim_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales territory dimension into an empty warehouse."""
    return _dim_job(spark, tables_dir, "territories", "dim_territory")


LOAD_DIM_GAME_SQL = """
SELECT DISTINCT game_id, season, opponent, game_date,
       CASE WHEN isodow(game_date) <= 4 THEN 'Weeknight' ELSE 'Other' END AS day_type,
       coalesce(isodow(game_date) >= 6, false) AS is_weekend, coalesce(promo_flag, false) AS promo_flag
FROM games
"""
LOAD_DIM_SEAT_SQL = "SELECT DISTINCT seat_id, section, row, seat, zone, price_tier FROM seats"
LOAD_DIM_CUSTOMER_SQL = "SELECT DISTINCT customer_id, account_id, segment, tenure, zip, income_band FROM customers"
LOAD_DIM_CHANNEL_SQL = "SELECT DISTINCT sales_channel_id, channel_name FROM channels"
LOAD_DIM_PLAN_SQL = "SELECT DISTINCT plan_id, plan_type, game_count, price_tier FROM plans"
LOAD_DIM_TERRITORY_SQL = "SELECT DISTINCT territory_id, territory_name, rep_id, region FROM territories"


def load_security_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the report access map with the staged grants (rejects quarantined)."""
    t = tables(spark, tables_dir)
    staged = check_schema(t.security_user_map, "security_user_map")
    grants, rejected = loads.load_security_map(staged)
    base = run_dir(spark, "load_security_map")
    write_table(rejected, f"{base}/quarantine/security_user_map")
    grants.write.mode("overwrite").parquet(f"{base}/security_user_map")
    return spark.read.parquet(f"{base}/security_user_map")


LOAD_SECURITY_MAP_SQL = "SELECT upn, territory_id FROM security_user_map WHERE upn IS NOT NULL AND territory_id IS NOT NULL"


def load_fact_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the renewal feed twice into an empty fact: the rerun adds only rows
    whose customer, season and date cannot match (a NULL season or date)."""
    t = tables(spark, tables_dir)
    staged = check_schema(t.renewals, "renewals")
    base = run_dir(spark, "load_fact_renewals")
    target = spark.createDataFrame([], T.StructType([T.StructField("renewal_id", T.LongType()), *staged.schema.fields]))
    first = _write_read(spark, loads.load_fact_renewals(target, staged), f"{base}/fact_renewals_v1")
    second = loads.load_fact_renewals(first, staged)
    return _write_read(spark, second, f"{base}/fact_renewals_v2")


# Current maximum of the renewal ids that the surrogate-id job continues from.
RENEWAL_ID_START = 1000


def assign_surrogate_ids(spark: SparkSession, tables_dir: str, start_after: int = RENEWAL_ID_START) -> DataFrame:
    """Give every renewal row a unique id above ``start_after``."""
    t = tables(spark, tables_dir)
    return assign_ids(t.renewals, "renewal_id", start_after)


def ticket_feed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated ticket feed; rows missing a required key go to quarantine."""
    t = tables(spark, tables_dir)
    feed = check_schema(t.tickets, "tickets")
    split = split_rejects(feed, "tickets")
    write_table(split.rejected, f"{run_dir(spark, 'ticket_feed_read')}/quarantine/tickets")
    return split.accepted


TICKET_FEED_READ_SQL = """
SELECT * FROM tickets
WHERE ticket_id IS NOT NULL AND seat_id IS NOT NULL AND game_id IS NOT NULL AND customer_id IS NOT NULL
"""


def file_lineage(feed: DataFrame) -> DataFrame:
    """Rows, distinct tickets and extract time range per source file."""
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def chunked_ticket_files_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage per extract file of the ticket feed, read as one feed."""
    t = tables(spark, tables_dir)
    return file_lineage(t.tickets)


CHUNKED_TICKET_FILES_READ_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT ticket_id) AS tickets,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM tickets GROUP BY source_file
"""


def write_ticket_fact_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current ticket fact partitioned by sale month, sorted by game and sale time."""
    t = tables(spark, tables_dir)
    f = ticket_fact(t.tickets, ["game_id", "sale_date", "price_paid", "discount"])
    path = f"{run_dir(spark, 'write_ticket_fact_layout')}/fact_ticket_sales"
    write_ticket_fact(f.select("ticket_id", "game_id", "sale_date", "revenue"), path)
    return spark.read.parquet(path).select("ticket_id", "game_id", "sale_date", "sale_month", "revenue")


WRITE_TICKET_FACT_LAYOUT_SQL = """
WITH fact AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC) = 1
)
SELECT ticket_id, game_id, sale_date, strftime(sale_date, '%Y-%m') AS sale_month,
       CAST(coalesce(price_paid, 0) - coalesce(discount, 0) AS DECIMAL(19,2)) AS revenue
FROM fact WHERE customer_id IS NOT NULL
"""


def load_ticket_batch(spark: SparkSession, fact_path: str, staged: DataFrame, now: str, scratch: str) -> DataFrame:
    """Upsert a staged ticket batch into the month-partitioned ticket fact at ``fact_path``.

    Only the sale months the batch touches are rewritten: the months of
    its tickets and the old months of the tickets it replaces; a month left
    without rows is replaced by an empty one.  A load that was stopped
    anywhere is finished by loading the batch again with the same
    ``scratch``, a path of this batch's own.
    """

    def new_months() -> tuple[DataFrame, list[str | None]]:
        target = spark.read.parquet(fact_path)
        cols = [c for c in target.columns if c != "sale_month"]
        months = [r[0] for r in loads.touched_months(target.select(*cols), staged).collect()]
        touched = target.filter(in_partitions("sale_month", months)).select(*cols)
        return loads.load_fact_ticket_sales(touched, staged, now).withColumn("sale_month", month_key("sale_date")), months

    replace_partitions(spark, new_months, fact_path, "sale_month", scratch, ("game_id", "sale_date"))
    return spark.read.parquet(fact_path)


def _clock() -> datetime:
    """The time in UTC, which never goes back an hour."""
    return datetime.now(UTC).replace(tzinfo=None)


def star_load(spark: SparkSession, t, warehouse: str, now: str) -> DataFrame:
    """Load all ten feeds into the star at ``warehouse``, in order: six dimensions,
    the access map, then the ticket, renewal and attendance facts.

    Each feed is checked against its declared schema, exact repeats are
    dropped (those of renewals and grants all go in), rows missing a required column
    are quarantined with a reason, and two different rows for one key stop
    the load.  Tickets arrive as one batch per extract; replaying them in
    extract order leaves each ticket's latest accepted version, which is
    computed here in one pass.

    The first load fills an empty warehouse.  Later ones upsert dimensions,
    tickets and attendance, replace the access map and insert renewals whose
    customer, season and date are not there yet; one without a season or a
    date equals no other and goes in each time.  Of the ticket fact, stored by sale month, only the
    months that the feed touches are rewritten; every other table is written
    anew beside its old version, and ``star_table`` reads the one that the
    load log names.  The log is written last, so a stopped load leaves these
    tables as they were; repeat it with the same ``now`` to finish the
    ticket fact too.  Loaded fact rows are stamped ``now``.

    Returns the load's log, a row per target, with the rows before and after
    the load, those rejected, and of the staged keys those ``inserted`` and
    those ``matched`` with stored ones.  The access map has no keys and
    renewals are never matched: for them, ``inserted`` counts rows.
    """
    base = f"{warehouse}/loads/{uuid.uuid4().hex[:12]}"
    stamp = F.lit(now).cast("timestamp_ntz")
    done = []
    found = {table: star_table(spark, warehouse, table) for table in STAR_TABLES.values()}
    before = {table: 0 if old is None else old.count() for table, old in found.items()}

    def finish(
        table: str, new: DataFrame | None, rejected: DataFrame, started: datetime, location: str | None = None, staged: DataFrame | None = None
    ) -> None:
        write_table(rejected, f"{base}/quarantine/{table}")
        if new is not None:
            location = f"{base}/{table}"
            write_table(new, location)
        n_rejected = spark.read.parquet(f"{base}/quarantine/{table}").count()
        rows = spark.read.parquet(location).count()
        inserted = rows if table == "security_user_map" else rows - before[table]
        # Stored rows stay, so staged keys that added no row were there before.
        matched = staged.count() - inserted if staged is not None and before[table] else 0
        done.append((table, "Succeeded", rows, n_rejected, started, _clock(), location, before[table], inserted, matched))

    def stored(table: str, like: DataFrame) -> DataFrame:
        return empty_like(spark, like) if found[table] is None else found[table]

    for feed in ("games", "seats", "customers", "channels", "plans", "territories"):
        table = STAR_TABLES[feed]
        started = _clock()
        staged = distinct_rows(check_schema(t[feed], feed))
        split = split_rejects(staged, feed)
        target = stored(table, staged)
        new = loads.load_dim_game(target, split.accepted) if feed == "games" else loads.load_dimension(target, split.accepted, feed)
        finish(table, new, split.rejected, started, staged=split.accepted)

    started = _clock()
    new, rejected = loads.load_security_map(check_schema(t.security_user_map, "security_user_map"))
    finish("security_user_map", new, rejected, started)

    started = _clock()
    feed = distinct_rows(check_schema(t.tickets, "tickets"))
    split = split_rejects(feed, "tickets")
    latest = loads.latest_of_extracts(split_rejects(check_schema(t.tickets, "tickets"), "tickets").accepted)
    fact_path = f"{warehouse}/fact_ticket_sales"
    if found["fact_ticket_sales"] is None:
        write_ticket_fact(latest, fact_path, lambda rows: loads.stage_tickets(rows, now))
        finish("fact_ticket_sales", None, split.rejected, started, fact_path)
    else:
        write_table(latest, f"{base}/staged_tickets")
        staged = spark.read.parquet(f"{base}/staged_tickets")
        batch = "".join(c for c in now if c.isdigit())
        load_ticket_batch(spark, fact_path, staged, now, f"{warehouse}/ticket_batches/{batch}")
        finish("fact_ticket_sales", None, split.rejected, started, fact_path, staged)
        remove_own_folder(spark, f"{base}/staged_tickets")

    started = _clock()
    split = split_rejects(check_schema(t.renewals, "renewals"), "renewals")
    target = stored("fact_renewals", split.accepted.select(F.lit(0).cast("bigint").alias("renewal_id"), "*", stamp.alias("modified_at")))
    finish("fact_renewals", loads.load_fact_renewals(target, split.accepted, now=now), split.rejected, started)

    started = _clock()
    split = split_rejects(distinct_rows(check_schema(t.attendance, "attendance")), "attendance")
    target = stored("fact_attendance", split.accepted.select(F.lit(0).cast("bigint").alias("attendance_id"), "*", stamp.alias("modified_at")))
    finish("fact_attendance", loads.load_fact_attendance(target, split.accepted, now), split.rejected, started, staged=split.accepted)

    log = spark.createDataFrame(done, LOAD_LOG)
    log.coalesce(1).write.mode("append").parquet(f"{warehouse}/load_audit")
    return log.withColumnsRenamed({"pipeline": "target", "rows_loaded": "row_count", "rows_rejected": "rejected"})


def star_load_daily(spark: SparkSession, tables_dir: str, now: str = RUN_AT) -> DataFrame:
    """Load the ten feeds into an empty star schema and report rows and rejects per target."""
    done = star_load(spark, tables(spark, tables_dir), run_dir(spark, "star_load_daily"), now)
    return done.select("target", "row_count", "rejected")


STAR_LOAD_DAILY_SQL = """
SELECT 'dim_game' AS target, (SELECT count(DISTINCT game_id) FROM games WHERE game_id IS NOT NULL) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM games) WHERE game_id IS NULL) AS rejected
UNION ALL SELECT 'dim_seat', (SELECT count(DISTINCT seat_id) FROM seats), (SELECT count(*) FROM (SELECT DISTINCT * FROM seats) WHERE seat_id IS NULL)
UNION ALL SELECT 'dim_customer', (SELECT count(DISTINCT customer_id) FROM customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NULL)
UNION ALL SELECT 'dim_channel', (SELECT count(DISTINCT sales_channel_id) FROM channels), (SELECT count(*) FROM (SELECT DISTINCT * FROM channels) WHERE sales_channel_id IS NULL)
UNION ALL SELECT 'dim_plan', (SELECT count(DISTINCT plan_id) FROM plans), (SELECT count(*) FROM (SELECT DISTINCT * FROM plans) WHERE plan_id IS NULL)
UNION ALL SELECT 'dim_territory', (SELECT count(DISTINCT territory_id) FROM territories), (SELECT count(*) FROM (SELECT DISTINCT * FROM territories) WHERE territory_id IS NULL)
UNION ALL SELECT 'security_user_map',
       (SELECT count(*) FROM security_user_map WHERE upn IS NOT NULL AND territory_id IS NOT NULL),
       (SELECT count(*) FROM security_user_map WHERE upn IS NULL OR territory_id IS NULL)
UNION ALL SELECT 'fact_ticket_sales',
       (SELECT count(DISTINCT ticket_id) FROM tickets WHERE ticket_id IS NOT NULL AND seat_id IS NOT NULL AND game_id IS NOT NULL AND customer_id IS NOT NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets) WHERE ticket_id IS NULL OR seat_id IS NULL OR game_id IS NULL OR customer_id IS NULL)
UNION ALL SELECT 'fact_renewals',
       (SELECT count(*) FROM renewals WHERE customer_id IS NOT NULL AND account_id IS NOT NULL),
       (SELECT count(*) FROM renewals WHERE customer_id IS NULL OR account_id IS NULL)
UNION ALL SELECT 'fact_attendance', (SELECT count(DISTINCT game_id) FROM attendance WHERE game_id IS NOT NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance) WHERE game_id IS NULL)
"""


def load_attendance_batch(spark: SparkSession, target: DataFrame, staged: DataFrame, now: str, path: str) -> DataFrame:
    """Upsert a staged attendance batch into ``target`` and write the new fact to ``path``."""
    new = loads.load_fact_attendance(target, distinct_rows(staged), now)
    return _write_read(spark, new, path)


# Columns compared to decide whether a staged ticket changed.
AUDIT_COLUMNS = (
    "seat_id",
    "game_id",
    "customer_id",
    "sales_channel_id",
    "price_paid",
    "discount",
    "sale_date",
    "fees",
    "is_renewal",
    "order_id",
)


def audit_ticket_load(spark: SparkSession, target: DataFrame, staged: DataFrame, log_path: str, pipeline: str = "load_fact_ticket_sales") -> DataFrame:
    """Count inserted, changed and unchanged tickets of one load and append the run-log row.

    The run-log row carries start and end times; the returned frame is the
    counts row without them.
    """
    started = datetime.now()
    counts = loads.audit_counts(target, staged, ["ticket_id"], AUDIT_COLUMNS)
    # One row, counted here so that the end time is taken after the work.
    counts = spark.createDataFrame([counts.first()], counts.schema)
    row = loads.audit_row(counts, pipeline, "Succeeded", F.lit(started), F.lit(datetime.now()))
    row.write.mode("append").parquet(log_path)
    log = spark.read.parquet(log_path)
    return log.filter(F.col("pipeline") == pipeline).orderBy(F.col("ended_at").desc()).limit(1).select(
        "pipeline", "status", "staged", "inserted", "changed", "unchanged"
    )
