"""Report each change to a ticket already sold, as its extracts arrive.

Every micro-batch stores the last version of each ticket it brings, and pairs
each new version with the one before it, from the batch itself or from what
earlier batches stored.  The batch's folders are named by its number: a batch
that is repeated after a failure reads only what came before it and replaces
its own folders, so every change is listed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.columns import revenue
from turnstile.sources.schemas import FEEDS, TICKET_VALUE_COLUMNS

VERSION = ["extracted_at", *TICKET_VALUE_COLUMNS]


def new_versions(tickets: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The versions that ``tickets`` adds to the ``known`` ones, each with the one before it as ``old``.

    Only those are given that a ticket ends with (``is_last``) or that have a
    previous version.  A row no later than the ticket's last known version is
    a replay and is passed over.
    """
    rows = tickets.select("ticket_id", *VERSION, F.lit(False).alias("is_known"))
    if known is not None:
        of_batch = known.join(tickets.select("ticket_id"), "ticket_id", "left_semi")
        rows = rows.unionByName(of_batch.select("ticket_id", *VERSION, F.lit(True).alias("is_known")))
    in_order = Window.partitionBy("ticket_id").orderBy("extracted_at")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_known = F.max(F.when(F.col("is_known"), F.col("extracted_at"))).over(whole)
    is_next = F.col("last_known").isNull() | (F.col("extracted_at") > F.col("last_known"))
    is_start = F.col("is_known") & (F.col("extracted_at") == F.col("last_known"))
    return (
        rows.withColumn("last_known", last_known)
        .filter(is_next | is_start)
        .withColumn("old", F.lag(F.struct(*VERSION)).over(in_order))
        .withColumn("next_at", F.lead("extracted_at").over(in_order))
        # Copies of a version stand side by side; only the first has an older version before it.
        .filter(~F.col("is_known") & ((F.col("old.extracted_at") < F.col("extracted_at")) | F.col("next_at").isNull()))
        .select("ticket_id", *VERSION, "old", F.col("next_at").isNull().alias("is_last"))
    )


def ticket_changes(versions: DataFrame) -> DataFrame:
    """One row per version that differs from the ``old`` one before it."""
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in TICKET_VALUE_COLUMNS]
    change = revenue() - revenue(F.col("old.price_paid"), F.col("old.discount"))
    return versions.filter(F.col("old.extracted_at") < F.col("extracted_at")).select(
        "ticket_id",
        "extracted_at",
        F.col("old.extracted_at").alias("previous_extracted_at"),
        F.array_compact(F.array(*differing)).alias("changed_columns"),
        F.col("old.seat_id").alias("old_seat_id"),
        F.col("seat_id").alias("new_seat_id"),
        F.col("old.price_paid").alias("old_price_paid"),
        F.col("price_paid").alias("new_price_paid"),
        change.cast("decimal(20,2)").alias("revenue_change"),
        F.coalesce((F.col("old.price_paid") > 0) & (F.col("price_paid") == 0), F.lit(False)).alias("refunded"),
    ).filter(F.size("changed_columns") > 0)


def report_batch(spark: SparkSession, batch: DataFrame, batch_id: int, changes_path: str, versions_path: str) -> None:
    """Store the new versions of one micro-batch, then list its changes."""
    known = spark.read.parquet(versions_path).filter((F.col("batch") < batch_id) & F.col("is_last")) if batch_id else None
    own = f"{versions_path}/batch={batch_id}"
    new_versions(batch, known).write.mode("overwrite").parquet(own)
    ticket_changes(spark.read.parquet(own)).write.mode("overwrite").parquet(f"{changes_path}/batch={batch_id}")


def watch_ticket_files(spark: SparkSession, landing_dir: str, changes_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Start a stream that adds the changes in the landed extracts to ``changes_path``, then stops; run it again for new files.

    Extracts must arrive in the order of ``extracted_at`` from batch to batch,
    in any order within one.  The last versions are kept in the checkpoint's
    folder; each checkpoint needs a ``changes_path`` of its own.
    """
    tickets = spark.readStream.schema(FEEDS["tickets"]).option("recursiveFileLookup", "true").parquet(landing_dir)
    return (
        tickets.writeStream.foreachBatch(
            lambda batch, batch_id: report_batch(spark, batch, batch_id, changes_path, f"{checkpoint_dir}/versions")
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
