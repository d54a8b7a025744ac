"""Shards of equal row counts cut from a Hilbert curve through the documents' metadata.

Each metadata dimension is quantised at its quantiles, the cells of the grid
are numbered along a Hilbert curve, and runs of that order become shards.
Cells next to each other on the curve are next to each other in every
dimension, so each shard covers a small box and file statistics skip most
shards for a filter on any of the dimensions.

Ranks along the curve come from counts per cell, and large cells are split by
hash, so no task orders more than about the root of the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each dimension has two to this power levels.
LEVEL_BITS = 4


def hilbert_index(levels: Column, dimensions: int, bits: int = LEVEL_BITS) -> Column:
    """Position of a grid cell on the Hilbert curve; ``levels`` is the array of its coordinates.

    From the highest bit down, each coordinate's bit says whether the lower
    bits of the first coordinate are inverted or exchanged with its own; the
    bits are then Gray-coded and interleaved.
    """
    highest_first = range(bits - 1, -1, -1)
    turns = F.array(*[
        F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("d")) for b in highest_first if b for d in range(dimensions)
    ])

    def turned(x: Column, turn: Column) -> Column:
        low, own = turn["bit"] - 1, F.get(x, turn["d"])
        inverted = own.bitwiseAND(turn["bit"]) != 0
        exchanged = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, d: F.when(inverted, F.when(d == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((d == 0) != (d == turn["d"]), v.bitwiseXOR(exchanged))
            .otherwise(v),
        )

    x = F.aggregate(levels, F.array().cast("array<int>"), lambda s, v: F.concat(s, F.array(v)))
    x = F.aggregate(turns, x, turned)
    gray = F.aggregate(
        x,
        F.array().cast("array<int>"),
        lambda s, v: F.concat(s, F.array(v.bitwiseXOR(F.coalesce(F.get(s, F.size(s) - 1), F.lit(0))))),
    )

    def interleaved(x: Column) -> Column:
        last = F.get(x, F.lit(dimensions - 1))
        flips = [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)) for b in highest_first if b]
        flip = reduce(lambda a, b: a.bitwiseXOR(b), flips)
        parts = [
            F.shiftright(F.get(x, F.lit(d)).bitwiseXOR(flip), b).bitwiseAND(F.lit(1)).cast("bigint")
            * F.lit(1 << (b * dimensions + dimensions - 1 - d))
            for b in highest_first
            for d in range(dimensions)
        ]
        return reduce(lambda a, b: a + b, parts)

    return F.transform(F.array(gray), interleaved)[0]


def _ordered_number(name: str, type_name: str, prefix: int) -> Column:
    """A number that orders a column's values: strings by their bytes after the prefix that all of them share."""
    if type_name != "string":
        return F.col(name).cast("double")
    digits = F.hex(F.encode(F.substring(F.col(name), prefix + 1, 7), "UTF-8"))
    return F.conv(F.substring(F.rpad(digits, 14, "0"), 1, 14), 16, 10).cast("double")


def quantised(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``rows`` with ``levels``: for each dimension, how many of its quantiles lie below the value; 0 for NULL."""
    kinds = dict(rows.dtypes)
    ends = rows.agg(*[F.array(F.min(d).cast("string"), F.max(d).cast("string")).alias(d) for d in dimensions]).first()
    numbers = {d: _ordered_number(d, kinds[d], len(commonprefix([x or "" for x in ends[d]]))) for d in dimensions}
    steps = [i / (1 << LEVEL_BITS) for i in range(1, 1 << LEVEL_BITS)]
    cuts = rows.agg(*[F.percentile_approx(numbers[d], steps, 1000).alias(d) for d in dimensions]).first()
    levels = [
        F.coalesce(reduce(lambda a, b: a + b, [(numbers[d] > F.lit(c)).cast("int") for c in sorted(set(cuts[d] or [0.0]))]), F.lit(0))
        for d in dimensions
    ]
    return rows.withColumn("levels", F.array(*levels))


def hilbert_shards(rows: DataFrame, key: str, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Each row as the struct ``doc`` with ``curve`` (its cell's place), ``shard`` and ``slot`` (place in the shard, from 0).

    The shards' row counts are at most one apart.  NULLs share the lowest
    level of their dimension.  Rows repeated under one key are placed one by
    one, their order among themselves not fixed.  ``rows`` is read several
    times, so it should be a stored table without long columns.
    """
    total = rows.count()
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    placed = quantised(
        rows.select(F.struct("*").alias("doc"), F.col(key).alias("key"), *[F.col(d).alias(n) for d, n in zip(dimensions, names, strict=True)]),
        names,
    )
    root = max(1.0, float(total) ** 0.5)
    # One row per cell of the grid, whatever the number of documents.
    cells = placed.groupBy("levels").agg(F.ceil(F.count("*") / root).cast("int").alias("parts")).withColumn(
        "curve", hilbert_index(F.col("levels"), len(dimensions))
    )
    placed = placed.join(F.broadcast(cells), "levels").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    along = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("curve", "part").agg(F.count("*").alias("n")).select(
        "curve", "part", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("start")
    )
    rank = F.row_number().over(Window.partitionBy("curve", "part").orderBy("key")) - 1
    ranked = placed.withColumn("rank", rank).join(starts, ["curve", "part"]).withColumn("rank", F.col("start") + F.col("rank"))
    shard = F.expr(f"rank * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first)
        .select("doc", "curve", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str, shards: int) -> None:
    """Write one folder per shard, each file sorted along the curve."""
    sharded.repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot").select("doc.*", "shard").write.partitionBy("shard").parquet(path)
