"""Joins of the star: facts to dimensions, and facts side by side.

Dimensions join to a fact with left joins, so a fact row with an unknown
or NULL key keeps its row and gets NULL attributes.  The schedule, seats,
channels, plans and territories have a fixed size; Spark broadcasts them
after checking their size (``autoBroadcastJoinThreshold``), and adaptive
execution switches any other join to a broadcast only when the data it
measured at run time is small.  Customers grow with the business, so they
are never broadcast by hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.facts import attendance_rows, distinct_rows, games_dim, ticket_fact


def attach(fact: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Left join one dimension's attributes onto a fact."""
    return fact.join(distinct_rows(dim.select(key, *attributes)), key, "left")


def attendance_with_date(attendance: DataFrame, games: DataFrame) -> DataFrame:
    """Attendance rows with their game date; attendance of unknown games drops out."""
    g = distinct_rows(games.select("game_id", "game_date"))
    return attendance_rows(attendance).join(g, "game_id").select(
        "game_id", "game_date", "scanned_count", "no_show_count", "gate_open_time"
    )


def game_totals(fact: DataFrame) -> DataFrame:
    """Tickets and revenue per game of the ticket fact."""
    return fact.groupBy("game_id").agg(F.count(F.lit(1)).alias("tickets"), F.sum("revenue").alias("revenue"))


def history_by_game_date(games: DataFrame, attendance: DataFrame, fact: DataFrame) -> DataFrame:
    """Scans and ticket revenue per game date over the schedule.

    Facts are summed per game before the join, so the join to the
    schedule has one row per game on each side.  A date whose games have no
    facts keeps its row with NULL; same-day games add up; a NULL date is
    its own row.
    """
    g = distinct_rows(games.select("game_id", "game_date"))
    att = attendance_rows(attendance).select("game_id", "scanned_count")
    rev = game_totals(fact).select("game_id", "revenue")
    return (
        g.join(att, "game_id", "left")
        .join(rev, "game_id", "left")
        .groupBy("game_date")
        .agg(
            F.sum("scanned_count").cast("bigint").alias("attendance"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


def fact_for_games(tickets: DataFrame, game_ids: Sequence[int], columns: Sequence[str]) -> DataFrame:
    """Current tickets of a few games without deduplicating the whole feed.

    The game filter reaches the scan; the ids of tickets that ever carried
    one of the games (a set bounded by those games' seats) then pick every
    version of just those tickets, which are deduplicated and filtered on
    their latest game.  Exact even if a later version moves a ticket to
    another game.
    """
    ids = list(game_ids)
    touched = tickets.filter(F.col("game_id").isin(ids)).select("ticket_id")
    versions = tickets.join(touched, "ticket_id", "left_semi")
    cols = list(dict.fromkeys(["game_id", *columns]))
    return ticket_fact(versions, cols).filter(F.col("game_id").isin(ids))


def star_view(fact: DataFrame, games: DataFrame, seats: DataFrame, customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Each ticket with game, seat, customer and channel attributes."""
    g = games_dim(games).select("game_id", "game_date", "opponent", "day_type")
    out = fact.join(g, "game_id", "left")
    out = attach(out, seats, "seat_id", ["zone"])
    out = attach(out, customers, "customer_id", ["segment"])
    out = attach(out, channels, "sales_channel_id", ["channel_name"])
    return out
