"""Loads of the star schema: upserts of dimensions and facts, inserts of renewals.

A loader takes the current table and a staged batch and returns the new
table; the caller writes it to a new location, so a failed load leaves the
old table as it was.  **Upsert** means: a matched key takes every staged
value, NULLs included; a new key is inserted; a target-only row stays.

Exact repeated staged rows are dropped first.  Two *different* staged rows
for one key stop the load: the check is a ``raise_error`` inside the same
job that produces the new table, so it costs no extra pass and fires
before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import revenue
from turnstile.operators.facts import distinct_rows, games_dim
from turnstile.operators.ids import assign_ids
from turnstile.sources.schemas import FEEDS, KEYS, TICKET_VALUE_COLUMNS


def unique_on(staged: DataFrame, key: Sequence[str], table: str = "batch", drop_repeats: bool = True) -> DataFrame:
    """Drop exact repeats, then fail the job if a key still has two rows.

    Pass ``drop_repeats=False`` when the rows are already distinct.
    """
    key = list(key)
    d = distinct_rows(staged) if drop_repeats else staged
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    check = F.when(F.col("_n") > 1, F.raise_error(_two_rows(key, table))).otherwise(F.lit(True))
    return d.withColumn("_n", n).filter(check).drop("_n")


def _two_rows(key: Sequence[str], table: str) -> Column:
    return F.concat(
        F.lit(f"two different staged rows for one key of {table}: "),
        F.to_json(F.struct(*[F.col(k) for k in key])),
    )


def upsert(target: DataFrame, staged: DataFrame, key: Sequence[str], table: str = "table") -> DataFrame:
    """Merge a staged batch into a table on ``key`` (see module notes)."""
    key = list(key)
    src = unique_on(staged.select(*target.columns), key, table)
    kept = target.join(src.select(*key), key, "left_anti")
    return kept.unionByName(src)


def load_dim_game(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Game dimension: day type and weekend flag derived from the date, then upsert."""
    return upsert(target, games_dim(staged), ["game_id"], "dim_game")


def load_dimension(target: DataFrame, staged: DataFrame, feed: str) -> DataFrame:
    """Seat, customer, channel, plan or territory dimension: upsert on its key.

    Values are stored as given (no trimming or case folding).
    """
    cols = [f.name for f in FEEDS[feed].fields]
    return upsert(target.select(*cols), staged.select(*cols), [KEYS[feed]], f"dim {feed}")


def load_security_map(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New access map and its rejects.

    A full replace: the map is exactly the staged grants with both a user
    and a territory, repeats kept, values unchanged; territories need not
    exist.  An empty batch therefore revokes everyone.
    """
    ok = F.col("upn").isNotNull() & F.col("territory_id").isNotNull()
    rejected = staged.filter(~ok).withColumn(
        "reason", F.concat_ws("; ", F.when(F.col("upn").isNull(), F.lit("upn is null")), F.when(F.col("territory_id").isNull(), F.lit("territory_id is null")))
    )
    return staged.filter(ok).select("upn", "territory_id"), rejected


def load_fact_attendance(target: DataFrame, staged: DataFrame, now: str) -> DataFrame:
    """Upsert gate attendance per game, keeping surrogate ids and stamping changes.

    ``target`` has ``attendance_id, game_id, scanned_count, no_show_count,
    gate_open_time, modified_at``.  A staged game keeps its existing id and
    takes every staged value; a new game gets an id above the current
    maximum; every staged row is stamped ``now``; target-only rows stay.
    """
    values = ["scanned_count", "no_show_count", "gate_open_time"]
    src = unique_on(staged.select("game_id", *values), ["game_id"], "fact_attendance")
    src = src.withColumn("modified_at", F.lit(now).cast("timestamp_ntz"))
    ids = target.select("game_id", "attendance_id")
    matched = src.join(ids, "game_id")
    fresh = src.join(ids, "game_id", "left_anti")
    max_id = target.agg(F.coalesce(F.max("attendance_id"), F.lit(0))).scalar()
    fresh = assign_ids(fresh, "attendance_id", max_id, order_by=["game_id"])
    kept = target.join(src.select("game_id"), "game_id", "left_anti")
    cols = ["attendance_id", "game_id", *values, "modified_at"]
    return kept.select(*cols).unionByName(matched.select(*cols)).unionByName(fresh.select(*cols))


def stage_tickets(staged: DataFrame, now: str) -> DataFrame:
    """Staged ticket rows as fact rows: revenue computed, stamped ``now``."""
    return staged.select(
        "ticket_id", *TICKET_VALUE_COLUMNS, revenue().alias("revenue"), F.lit(now).cast("timestamp_ntz").alias("modified_at")
    )


def latest_of_extracts(feed: DataFrame) -> DataFrame:
    """Each ticket's latest version; two different rows for one ticket in one extract stop the load.

    One sort by ticket and extract brings copies of a row side by side, so
    each row is compared with the next one only.
    """
    columns = [f.name for f in FEEDS["tickets"].fields]
    in_order = Window.partitionBy("ticket_id").orderBy("extracted_at")
    rows = feed.select("*", F.lead(F.struct(*columns)).over(in_order).alias("_next"))
    differs = (F.col("_next.extracted_at") == F.col("extracted_at")) & ~F.col("_next").eqNullSafe(F.struct(*columns))
    message = _two_rows(["ticket_id", "extracted_at"], "ticket extract")
    return rows.filter(F.when(differs, F.raise_error(message)).otherwise(F.col("_next").isNull())).select("ticket_id", *TICKET_VALUE_COLUMNS)


def load_fact_ticket_sales(target: DataFrame, staged: DataFrame, now: str, only_changed: bool = False) -> DataFrame:
    """Upsert a staged ticket batch on ticket id; revenue recomputed; staged rows stamped.

    Every staged ticket is stamped ``now``, changed or not, unless
    ``only_changed`` keeps the old stamp of tickets whose values did not
    change.
    """
    src = unique_on(stage_tickets(staged, now), ["ticket_id"], "fact_ticket_sales")
    if only_changed:
        old = target.select("ticket_id", *[F.col(c).alias(f"_old_{c}") for c in TICKET_VALUE_COLUMNS], F.col("modified_at").alias("_old_mod"))
        same = F.lit(True)
        for c in TICKET_VALUE_COLUMNS:
            same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        src = src.join(old, "ticket_id", "left").withColumn(
            "modified_at", F.when(F.col("_old_mod").isNotNull() & same, F.col("_old_mod")).otherwise(F.col("modified_at"))
        ).select(*target.columns)
    kept = target.join(staged.select("ticket_id"), "ticket_id", "left_anti")
    return kept.unionByName(src.select(*target.columns))


def touched_months(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Sale months a ticket batch changes: new months of staged tickets and
    old months of the tickets they replace (a moved sale date empties one)."""
    month = F.date_format("sale_date", "yyyy-MM")
    new = staged.select(month.alias("sale_month"))
    old = target.join(staged.select("ticket_id"), "ticket_id", "left_semi").select(month.alias("sale_month"))
    return new.unionByName(old).distinct()


def load_fact_renewals(target: DataFrame, staged: DataFrame, null_safe: bool = False, now: str | None = None) -> DataFrame:
    """Insert staged renewals whose customer, season and renewal date are not in the fact.

    Never updates.  Matching uses plain equality, so a row with a NULL
    season or date never matches and goes in again on every run, and all
    rows of one batch go in, repeats included.  ``null_safe`` compares
    NULLs as equal instead, which makes replays of a batch harmless.  With
    ``now``, the fact has a change time (``modified_at``): inserted rows are
    stamped, the others keep theirs.
    """
    keys = ["customer_id", "season", "renewal_date"]
    cols = [f.name for f in FEEDS["renewals"].fields]
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_t_{k}")) if null_safe else F.col(k) == F.col(f"_t_{k}")
        cond = c if cond is None else cond & c
    new = staged.select(*cols).join(t, cond, "left_anti")
    max_id = target.agg(F.coalesce(F.max("renewal_id"), F.lit(0))).scalar()
    new = assign_ids(new, "renewal_id", max_id)
    if now is not None:
        new = new.withColumn("modified_at", F.lit(now).cast("timestamp_ntz"))
        cols.append("modified_at")
    return target.select("renewal_id", *cols).unionByName(new.select("renewal_id", *cols))


def audit_counts(target: DataFrame, staged: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Inserted, changed and unchanged counts of a staged batch against a table.

    A staged row is inserted when its key is absent, changed when any of
    ``values`` differs (NULL equal to NULL) and unchanged otherwise.
    """
    key = list(key)
    old = target.select(*key, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_present"))
    j = staged.select(*key, *values).join(old, key, "left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    present = F.col("_present").isNotNull()
    return j.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(~present).alias("inserted"),
        F.count_if(present & ~same).alias("changed"),
        F.count_if(present & same).alias("unchanged"),
    )


def audit_row(counts: DataFrame, pipeline: str, status: str, started_at: Column, ended_at: Column) -> DataFrame:
    """One run-log row: pipeline, status, counts and start and end times."""
    return counts.select(
        F.lit(pipeline).alias("pipeline"),
        F.lit(status).alias("status"),
        "staged",
        "inserted",
        "changed",
        "unchanged",
        started_at.cast("timestamp_ntz").alias("started_at"),
        ended_at.cast("timestamp_ntz").alias("ended_at"),
    )
