"""Where jobs write, and how the ticket fact is laid out on storage.

Written tables live in the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes its own sub-folder so that a job
never overwrites a path its own plan is still reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import month_key


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: jobs must not fall back to a folder
    that only one machine can see.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/turnstile/{job}/run-{uuid.uuid4().hex[:12]}"


def until_exit(spark: SparkSession, path: str) -> str:
    """Have the application delete ``path``, a folder of this run's own ``run_dir``, when it ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


#: Nearly every row has values of its own in these columns, so a dictionary of them costs time and space.
_VARIED = ("ticket_id", "order_id", "seat_id", "customer_id", "sale_date", "revenue")
FACT_OPTIONS = {"compression": "zstd"} | {f"parquet.enable.dictionary#{column}": "false" for column in _VARIED}


def write_ticket_fact(df: DataFrame, path: str, derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write the ticket fact partitioned by sale month, sorted by game and sale time.

    Rows are rebalanced by month: adaptive execution spreads a large month
    over several tasks and gives several small ones to one, by the sizes it
    has measured, so the rows are computed once and not a first time to sample
    them.  Every file is sorted, so page statistics skip most of a month when
    a report filters on game or date.  The whole table is replaced, so a
    month that no longer has rows disappears.

    ``derive`` adds the columns that follow from others of their row.  It is
    called on the rebalanced rows, so these columns are not shuffled.
    """
    dealt = df.withColumn("_month", F.year("sale_date") * 12 + F.month("sale_date")).hint("rebalance", "_month").drop("_month")
    (
        (derive(dealt) if derive else dealt)
        .withColumn("sale_month", month_key("sale_date"))
        .sortWithinPartitions("sale_month", "game_id", "sale_date")
        .write.mode("overwrite")
        .options(**FACT_OPTIONS)
        .partitionBy("sale_month")
        .parquet(path)
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    emptied: list[str] | None = None,
    sort_by: tuple[str, ...] = (),
) -> None:
    """Rewrite only the partitions present in ``df``; leave the others alone.

    Rows are rebalanced by the partition column, so a hot partition is
    written by several tasks rather than one, and each file is sorted by
    ``sort_by``.  Partitions listed in
    ``emptied`` lost all their rows: each is replaced by an empty partition
    so that readers see no rows for it.
    """
    (
        df.hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, *sort_by)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    for value in emptied or []:
        _empty_partition(df, path, partition_col, value)


def _empty_partition(like: DataFrame, path: str, partition_col: str, value: str | None) -> None:
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    like.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={folder}")


def in_partitions(column: str, values: list[str | None]) -> Column:
    """Whether a partition column has one of these values; NULL is a value like any other."""
    named = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return named | F.col(column).isNull() if None in values else named


def replace_partitions(
    spark: SparkSession,
    prepare: Callable[[], tuple[DataFrame, list[str | None]]],
    path: str,
    partition_col: str,
    journal: str,
    sort_by: tuple[str, ...] = (),
) -> None:
    """Replace partitions of a table so that the call can be stopped anywhere and repeated.

    ``prepare`` gives the new rows, which may come from the table itself, and
    every partition they replace.  The rows are first written beside
    ``journal``, which then names that copy.  A repeated call with the same
    ``journal`` finds the copy and publishes it again, instead of preparing
    rows from a table of which half is already replaced.  Once all is
    published the journal says so, and a later call prepares new rows.  Copy
    and journal are deleted by the call that made them; those of an earlier,
    stopped call stay.
    """
    entry = spark.read.schema(JOURNAL).parquet(journal).first() if path_exists(spark, journal) else None
    own = None
    if entry is None or entry["published"]:
        rows, values = prepare()
        copy = own = f"{journal}-copy-{uuid.uuid4().hex[:12]}"
        rows.write.option("compression", "zstd").parquet(copy)
        _write_journal(spark, journal, copy, values, False)
    else:
        copy, values = entry["copy"], entry["partitions"]
    staged = spark.read.parquet(copy)
    present = {r[0] for r in staged.select(partition_col).distinct().collect()}
    overwrite_partitions(staged, path, partition_col, [v for v in values if v not in present], sort_by)
    _write_journal(spark, journal, copy, values, True)
    if own:
        remove_own_folder(spark, own)
        remove_own_folder(spark, journal)


JOURNAL = "copy string, partitions array<string>, published boolean"


def _write_journal(spark: SparkSession, journal: str, copy: str, values: list[str | None], published: bool) -> None:
    entry = spark.createDataFrame([(copy, values, published)], JOURNAL)
    entry.coalesce(1).write.mode("overwrite").parquet(journal)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table to a new location in one job."""
    df.write.mode("errorifexists").parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never a caller's table)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
