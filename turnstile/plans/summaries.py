"""Weekly and monthly sales summaries that are kept in step with the ticket fact.

Sums could be corrected by what a new extract changes, but distinct buyers
cannot.  So a refresh finds the periods that the extract touches, those of the
new versions and those that the replaced versions were in, and computes them
again from the fact; all other periods stay as they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import month_key
from turnstile.plans.loading import load_ticket_batch
from turnstile.sources.sinks import in_partitions, write_table

#: Weeks begin on Monday.
GRAINS = ("week", "month")

MEASURES = ("revenue", "tickets", "fees", "discounts", "buyers")


def period_start(grain: str) -> Column:
    return F.to_date(F.date_trunc(grain, "sale_date"))


def summarize(fact: DataFrame, grain: str) -> DataFrame:
    """Sales per period and channel; tickets without a customer are left out, and NULL is a channel of its own.

    Buyers are counted apart from the sums: together, the sums of every
    single buyer would be shuffled.
    """
    group = ["period_start", "sales_channel_id"]
    sold = fact.filter("customer_id is not null").withColumn("period_start", period_start(grain))
    sums = sold.groupBy(*group).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("fees").cast("decimal(38,2)").alias("fees"),
        F.sum("discount").cast("decimal(38,2)").alias("discounts"),
    )
    buyers = sold.select(*group, "customer_id").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("buyers"))
    # A group has one row of either kind; a union, unlike a join, also pairs those of the NULL channel.
    return sums.unionByName(buyers, allowMissingColumns=True).groupBy(*group).agg(*[F.max(m).alias(m) for m in MEASURES])


def build_summaries(spark: SparkSession, fact_path: str, folder: str) -> None:
    """Write the summary of every grain from the whole fact: ``folder/week`` and ``folder/month``."""
    for grain in GRAINS:
        write_table(summarize(spark.read.parquet(fact_path), grain), f"{folder}/{grain}")


def refresh_summaries(spark: SparkSession, fact_path: str, staged: DataFrame, now: str, old: str, new: str, scratch: str) -> DataFrame:
    """Load a staged ticket batch into the fact and bring the summaries in ``old`` up to date in ``new``.

    ``staged`` has one row per ticket, its latest version; one without a
    customer takes the ticket out of the summaries.  Of the fact, stored by
    sale month, only the months of touched periods are read again.  Returns
    all summaries with their ``grain``, and whether a row ``changed``: it is
    new, or one of its measures differs.  Groups left without tickets go.
    """
    stored = spark.read.parquet(fact_path)
    days = F.to_date("sale_date").alias("day")
    before = stored.join(staged.select("ticket_id"), "ticket_id", "left_semi").select(days)
    # At most one row for each day that sales were made on.
    touched = [r.day for r in staged.select(days).union(before).distinct().collect()]
    load_ticket_batch(spark, fact_path, staged, now, scratch)

    out = []
    for grain in GRAINS:
        touched_days = spark.createDataFrame([(day,) for day in touched], "sale_date date")
        periods = touched_days.select(period_start(grain).alias("period_start")).distinct()
        end = F.date_sub(F.add_months("period_start", 1), 1) if grain == "month" else F.date_add("period_start", 6)
        months = [r[0] for r in periods.select(F.explode(F.array(month_key("period_start"), month_key(end)))).distinct().collect()]
        fact = spark.read.parquet(fact_path).filter(in_partitions("sale_month", months))
        fact = fact.withColumn("period_start", period_start(grain)).join(periods, "period_start", "left_semi")
        summary = spark.read.parquet(f"{old}/{grain}")
        kept = summary.join(periods, "period_start", "left_anti").withColumn("changed", F.lit(False))
        was = summary.select(F.struct("period_start", F.coalesce("sales_channel_id", F.lit(-1)), F.col("sales_channel_id").isNull()).alias("key"), F.struct(*MEASURES).alias("was"))
        again = summarize(fact, grain).withColumn(
            "key", F.struct("period_start", F.coalesce("sales_channel_id", F.lit(-1)), F.col("sales_channel_id").isNull())
        )
        again = again.join(was, "key", "left").withColumn("changed", ~F.struct(*MEASURES).eqNullSafe(F.col("was"))).drop("key", "was")
        write_table(kept.unionByName(again), f"{new}/{grain}-changes")
        fresh = spark.read.parquet(f"{new}/{grain}-changes")
        write_table(fresh.drop("changed"), f"{new}/{grain}")
        out.append(fresh.select(F.lit(grain).alias("grain"), "period_start", "sales_channel_id", *MEASURES, "changed"))
    return out[0].unionByName(out[1])
