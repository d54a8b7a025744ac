"""The star's facts and dimensions as the reports see them.

The ticket feed is a change log: a ticket appears once per extract that
carried it, later extracts hold newer versions and replays repeat rows
exactly.  The *ticket fact* keeps one row per ticket, its latest version,
and leaves out tickets without a customer.  Dimension feeds repeat rows
exactly; their dimensions keep one row per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import day_type, is_weekend, revenue

TICKET_COLUMNS = (
    "ticket_id",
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
    "source_file",
    "extracted_at",
)

#: Columns up to which a ticket's latest version is picked by a hash aggregate.
MOST_AGGREGATED = 4


def latest_versions(tickets: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ticket_id: the values of its latest extract.

    Rows sharing ticket_id and extracted_at are identical, so the pick is
    unique.  Ask only for the columns you need: each one is shuffled.

    A few fixed-width columns (ids, money, times, flags) are a hash
    aggregate of ``max_by(column, extracted_at)``: versions of a ticket
    combine map-side before the shuffle on ticket_id and nothing is sorted.
    It holds and shuffles ``extracted_at`` again with each column, and a
    variable-width column (``source_file``) cannot live in its buffer, so
    wider rows use a ``row_number`` window per ticket, which also drops
    older versions before the shuffle.
    """
    order = list(dict.fromkeys(["ticket_id", *(columns or TICKET_COLUMNS)]))
    wanted = [c for c in order if c not in ("ticket_id", "extracted_at")]
    fixed = all(not isinstance(tickets.schema[c].dataType, (T.StringType, T.BinaryType)) for c in wanted)
    if not fixed or len(wanted) > MOST_AGGREGATED:
        w = Window.partitionBy("ticket_id").orderBy(F.col("extracted_at").desc())
        keep = list(dict.fromkeys([*order, "extracted_at"]))
        latest = tickets.select(*keep).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        return latest.select(*order)
    aggs = [F.max_by(c, "extracted_at").alias(c) for c in wanted]
    aggs.append(F.max("extracted_at").alias("extracted_at"))
    return tickets.groupBy("ticket_id").agg(*aggs).select(*order)


def ticket_fact(tickets: DataFrame, columns: Iterable[str] = ("game_id", "price_paid", "discount")) -> DataFrame:
    """Current tickets: latest version per ticket, tickets without a customer left out.

    Carries ticket_id, customer_id and ``columns``; adds ``revenue`` (price
    paid minus discount, NULL as 0) when both inputs are among ``columns``.
    """
    cols = list(dict.fromkeys(["ticket_id", "customer_id", *columns]))
    cur = latest_versions(tickets, cols).filter(F.col("customer_id").isNotNull())
    if "price_paid" in cols and "discount" in cols:
        cur = cur.withColumn("revenue", revenue())
    return cur


def reuse(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate that a plan reads more than once.

    Meant for results bounded by the calendar or the schedule (one row per
    day, month or game date) computed from the whole fact.  The result is
    computed once and written as a table under the shared folder named by
    ``spark.checkpoint.dir``; the returned frame reads that table, so the
    lineage is cut, the fact is not reduced again by a second reader, and
    the table survives the loss of an executor.  (An eager ``checkpoint()``
    would compute the fact twice: once to count, once to save.)  The table
    goes when the application ends.
    """
    from turnstile.sources.sinks import run_dir, until_exit

    path = f"{run_dir(df.sparkSession, 'intermediate')}/table"
    df.write.parquet(path)
    until_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def dedupe_tickets(staged: DataFrame, order_by: list) -> DataFrame:
    """One row per ticket id under a caller-given total order (first row wins)."""
    w = Window.partitionBy("ticket_id").orderBy(*order_by)
    return staged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_rows(staged: DataFrame) -> DataFrame:
    """Drop exact repeated rows, NULL equal to NULL (a hash aggregate on all columns)."""
    return staged.distinct()


def games_dim(games: DataFrame) -> DataFrame:
    """One row per game with the day flags derived from its date.

    The stored ``day_type`` and ``is_weekend`` are ignored: ``is_weekend`` is
    Saturday or Sunday, ``day_type`` is 'Weeknight' Monday to Thursday and
    'Other' otherwise (so Friday is neither), a NULL date gives False and
    'Other', and a NULL promo flag is False.
    """
    return distinct_rows(games).select(
        "game_id",
        "season",
        "opponent",
        "game_date",
        day_type("game_date").alias("day_type"),
        is_weekend("game_date").alias("is_weekend"),
        F.coalesce(F.col("promo_flag"), F.lit(False)).alias("promo_flag"),
    )


def attendance_rows(attendance: DataFrame) -> DataFrame:
    """One attendance row per game (repeats are exact copies)."""
    return distinct_rows(attendance)


def game_ticket_totals(fact: DataFrame, keys: Iterable[str] = ("game_id",)) -> DataFrame:
    """Tickets and revenue per game (or other keys) of the ticket fact.

    Aggregating before any join keeps joins to the schedule at one row per
    game; partial aggregation shrinks hot games map-side.
    """
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("tickets"), F.sum("revenue").alias("revenue"))


def filter_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose ``col`` lies in the half-open range [start, end).

    A plain comparison on the bare column, so Parquet row-group statistics
    and partition filters can skip what lies outside.
    """
    c = F.col(col)
    typ = df.schema[col].dataType.simpleString()
    return df.filter((c >= F.lit(start).cast(typ)) & (c < F.lit(end).cast(typ)))


def future_games(games: DataFrame, as_of) -> DataFrame:
    """Games on or after ``as_of``; games without a date drop out."""
    return games_dim(games).filter(F.col("game_date") >= F.lit(as_of))
