"""A SparkSession set up for these jobs.

Adaptive execution re-plans at run time: it coalesces small shuffle
partitions, splits skewed join partitions (a hot customer or game) and
turns a join into a broadcast only when the side it measured is small.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Day-partitioned copies hold thousands of folders; list them in a few
    # tasks of many folders each rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(app_name: str = "turnstile", master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should leave each shuffle partition at roughly
    100-200 MB of the largest shuffle (the ticket feed keyed by ticket id);
    adaptive execution merges partitions that turn out smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
