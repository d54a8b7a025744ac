"""Surrogate ids for new fact rows, without a global ordering pass.

``row_number()`` over a window with no partition would pull every row into
one task.  Instead:

1. identical rows are counted together (a hash aggregate on all columns,
   so repeated copies collapse map-side and never pile into one task);
2. the distinct rows are hashed on their content into buckets, and each
   bucket's total count becomes an offset through a window over the
   bucket totals only;
3. inside a bucket, a running sum of copies gives each distinct row the
   first id of its block; long blocks are cut, dealt out to all tasks and
   only then expanded to one id per copy.

Ids are unique and consecutive, and they depend only on the row values,
never on how the input happened to be partitioned, so a task recomputed
after a lost executor hands out the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies of one row that a task expands at a time.
COPIES_AT_ONCE = 10_000


def assign_ids(df: DataFrame, id_col: str, start_after: int | Column, order_by: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Give every row a unique id above ``start_after`` (an int or a scalar column).

    ``order_by`` fixes the numbering inside a bucket (then all columns).
    Identical rows get consecutive ids.  The id column comes first.
    """
    spark = df.sparkSession
    cols = list(df.columns)
    order = list(dict.fromkeys([*(order_by or []), *cols]))
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = counted.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(n)))
    totals = keyed.groupBy("_bucket").agg(F.sum("_copies").alias("_total"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    blocks = keyed.withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0))).join(
        F.broadcast(offsets), "_bucket"
    )
    first = start + F.col("_offset") + F.col("_before") + F.lit(1)
    last = first + F.col("_copies") - 1
    cut = blocks.select(*cols, last.cast("bigint").alias("_last"), F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"), F.lit(COPIES_AT_ONCE).cast("bigint"))).alias("_from"))
    ids = F.sequence("_from", F.least(F.col("_from") + COPIES_AT_ONCE - 1, "_last"))
    return cut.repartition(n, "_from").select(F.explode(ids).alias(id_col), *cols)
