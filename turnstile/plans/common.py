"""Shared pieces of the jobs: table access and the SQL of the ticket fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.functions.columns import revenue
from turnstile.operators.facts import ticket_fact
from turnstile.sources.tables import Tables
from turnstile.sources.warehouse import StarTables


def tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder of feeds, or ``source`` itself if it is a loaded star."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def fact(t: Tables, *columns: str) -> DataFrame:
    """The ticket fact with the given columns (revenue added when priced).

    The feed's versions are reduced to the latest of each ticket; a loaded
    star has them already.  Its revenue is made again from the two columns it
    came from, which are read anyway: decimals of 19 digits are slow to read.
    """
    if isinstance(t, StarTables):
        rows = t.tickets.select(*dict.fromkeys(["ticket_id", "customer_id", *columns]))
        return rows.withColumn("revenue", revenue()) if {"price_paid", "discount"} <= set(columns) else rows
    return ticket_fact(t.tickets, columns)


# SQL of the ticket fact: the latest extract per ticket, tickets without a
# customer left out, with revenue = price paid - discount (NULL as 0).
TICKET_FACT_CTE = """
WITH fact AS (
  SELECT *, CAST(coalesce(price_paid, 0) - coalesce(discount, 0) AS DECIMAL(19,2)) AS revenue
  FROM (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC) = 1
  )
  WHERE customer_id IS NOT NULL
),
dgames AS (SELECT DISTINCT * FROM games),
datt AS (SELECT DISTINCT * FROM attendance)
"""
