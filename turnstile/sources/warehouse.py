"""The loaded star: where its tables are, and the same tables under the names of the feeds they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.schemas import FEEDS
from turnstile.sources.sinks import path_exists
from turnstile.sources.tables import Tables

LOAD_LOG = (
    "pipeline string, status string, rows_loaded bigint, rows_rejected bigint, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, location string, rows_before bigint, inserted bigint, matched bigint"
)

#: The star's tables by feed.
STAR_TABLES = {
    "games": "dim_game",
    "seats": "dim_seat",
    "customers": "dim_customer",
    "channels": "dim_channel",
    "plans": "dim_plan",
    "territories": "dim_territory",
    "security_user_map": "security_user_map",
    "tickets": "fact_ticket_sales",
    "renewals": "fact_renewals",
    "attendance": "fact_attendance",
}


def star_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """A table of the star as the last finished load left it; None before the first load."""
    log = f"{warehouse}/load_audit"
    if not path_exists(spark, log):
        return None
    newest = spark.read.schema(LOAD_LOG).parquet(log).filter(F.col("pipeline") == table)
    location = newest.agg(F.max_by("location", "ended_at")).first()[0]
    return spark.read.parquet(location) if location else None


class StarTables(Tables):
    """The tables of the star at ``warehouse``, for jobs that read feeds by name.

    ``tickets`` is the ticket fact: one row per ticket, with its revenue and
    without the columns of its extract.  Feeds that the star does not hold
    are read from ``tables_dir``.
    """

    def __init__(self, spark: SparkSession, warehouse: str, tables_dir: str):
        super().__init__(spark, tables_dir)
        self.warehouse = warehouse

    def __getitem__(self, name: str) -> DataFrame:
        if name in STAR_TABLES and name not in self._cache:
            stored = star_table(self.spark, self.warehouse, STAR_TABLES[name])
            if stored is None:
                raise LookupError(f"no load into {self.warehouse} has finished")
            # Without surrogate ids and change times, repeated rows are equal as they are in the feed.
            self._cache[name] = stored.select(*[c for c in stored.columns if c in FEEDS[name].fieldNames() or c == "revenue"])
        return super().__getitem__(name)
