"""Stream newly landed ticket extract files into the month-partitioned ticket fact.

The file source's checkpoint remembers which files were read, so a stopped
and restarted stream resumes with the files that landed since.  Each
micro-batch is merged into the fact with ``foreachBatch``:

* exact repeated rows are dropped and rows without a customer are
  quarantined (one folder per batch id, overwritten if the batch is
  replayed after a failure); the ticket stays as its other rows give it;
* per ticket, the latest extracted version of the batch and the fact is kept,
  so a replayed or late old file never rolls a ticket back;
* only the sale months the batch touches are rewritten, from a complete copy
  of their new rows, so a batch stopped half-way is published whole when it is
  replayed.

Replaying a batch therefore leaves the same table, which makes the sink
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.columns import month_key, revenue
from turnstile.operators.facts import distinct_rows, latest_versions
from turnstile.sources.schemas import FEEDS, TICKET_VALUE_COLUMNS
from turnstile.sources.sinks import in_partitions, path_exists, remove_own_folder, replace_partitions

VERSION_COLUMNS = ["ticket_id", *TICKET_VALUE_COLUMNS, "extracted_at"]


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, fact_path: str, quarantine_path: str, scratch_root: str) -> None:
    """Merge one micro-batch of ticket feed rows into the fact at ``fact_path``."""
    rows = batch.select(*[f.name for f in FEEDS["tickets"].fields])
    distinct_rows(rows.filter(F.col("customer_id").isNull())).withColumn("reason", F.lit("customer_id is null")).write.mode(
        "overwrite"
    ).parquet(f"{quarantine_path}/batch={batch_id}")
    accepted = rows.filter(F.col("customer_id").isNotNull()).select(*VERSION_COLUMNS, month_key("sale_date").alias("sale_month"))

    def merged_months() -> tuple[DataFrame, list[str | None]]:
        exists = path_exists(spark, fact_path)
        stored = spark.read.schema(accepted.schema).parquet(fact_path) if exists else spark.createDataFrame([], accepted.schema)
        return merged(stored, accepted)

    replace_partitions(spark, merged_months, fact_path, "sale_month", f"{scratch_root}/batch={batch_id}", ("game_id", "sale_date"))


def merged(stored: DataFrame, accepted: DataFrame) -> tuple[DataFrame, list[str | None]]:
    """The new rows of every sale month that these ticket versions touch, and those months.

    Stored and new versions are reduced together to the latest of each
    ticket, so repeats drop and every row is shuffled once.
    """
    moved = stored.join(accepted.select("ticket_id"), "ticket_id", "left_semi").select("sale_month")
    months = [r[0] for r in accepted.select("sale_month").unionByName(moved).distinct().collect()]
    versions = stored.filter(in_partitions("sale_month", months)).select(*VERSION_COLUMNS).unionByName(accepted.select(*VERSION_COLUMNS))
    latest = latest_versions(versions, VERSION_COLUMNS)
    return latest.select("ticket_id", *TICKET_VALUE_COLUMNS, revenue().alias("revenue"), "extracted_at", month_key("sale_date").alias("sale_month")), months


def ingest_ticket_files(
    spark: SparkSession,
    landing_dir: str,
    fact_path: str,
    checkpoint_dir: str,
    quarantine_path: str,
    scratch_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that loads every ticket file landed under ``landing_dir``.

    Files may land in any sub-folder of ``landing_dir``.  Runs until the
    files present at start are processed (``availableNow``), then stops;
    run it again to pick up new files.
    """
    schema = FEEDS["tickets"]
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: merge_batch(spark, df, batch_id, fact_path, quarantine_path, scratch_root)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The streamed ticket fact, without lineage columns."""
    return spark.read.parquet(fact_path).select("ticket_id", *TICKET_VALUE_COLUMNS, "revenue")


def merge_dimension_batch(spark: SparkSession, batch: DataFrame, batch_id: int, feed: str, table_path: str, scratch_root: str) -> None:
    """Upsert one micro-batch of a dimension feed into the dimension at ``table_path``.

    Exact repeats drop, two different rows for one key stop the batch, a
    matched key takes the new values.  Dimensions are small, so the new
    table is written whole to a scratch folder of this batch first (a table
    cannot be overwritten by a plan still reading it) and then copied over.
    """
    from turnstile.operators.loads import load_dim_game, load_dimension

    staged = batch.select(*[f.name for f in FEEDS[feed].fields])
    if path_exists(spark, table_path):
        target = spark.read.parquet(table_path)
    else:
        target = spark.createDataFrame([], staged.schema)
    new = load_dim_game(target, staged) if feed == "games" else load_dimension(target, staged, feed)
    scratch = f"{scratch_root}/batch={batch_id}"
    new.write.mode("overwrite").parquet(scratch)
    spark.read.parquet(scratch).write.mode("overwrite").parquet(table_path)
    remove_own_folder(spark, scratch)


def ingest_dimension_files(spark: SparkSession, landing_dir: str, feed: str, table_path: str, checkpoint_dir: str, scratch_root: str) -> StreamingQuery:
    """Start a stream that upserts every landed file of a dimension feed
    (games, seats, customers, channels, plans, territories) into its table.

    Like the ticket ingest it resumes from its checkpoint, and replaying a
    file changes nothing because the upsert is idempotent.
    """
    stream = spark.readStream.schema(FEEDS[feed]).option("recursiveFileLookup", "true").parquet(landing_dir)
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: merge_dimension_batch(spark, df, batch_id, feed, table_path, scratch_root)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
