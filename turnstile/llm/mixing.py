"""Interleave sources so that every stretch of the corpus follows their target weights.

Each source's documents are cut into equal blocks, and the order of blocks is
a proportionate-fair schedule: block k of a source of weight w may not start
before slot floor(k / w) and must be done by slot ceil((k + 1) / w), and of
the blocks that may start, the one with the earliest deadline goes next.  At
any slot every source is then less than one block from its exact share.

The schedule repeats after a cycle of slots.  Its length, from ``CYCLE`` on, is
the one in which all weights come closest to whole slots.  One cycle is laid
out in advance; the slot of any block follows from it by arithmetic, in
parallel.  Sources too small for slots of their own share a lane, in which
their blocks go by deadline alone.  When a source runs out, the others go on
in their proportions.  No document is repeated or left out.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.sinks import run_dir, until_exit

#: Least number of slots after which the schedule repeats; also the most sources that get a lane of their own.
CYCLE = 1_000

#: Documents in a block.
BLOCK_DOCS = 16

#: Default weights are the sources' document counts to this power: small sources come up more often than they would.
FLATTENING = 0.5


def shares_of_cycle(weights: Mapping[int, float]) -> dict[int, int]:
    """Slots of a cycle for each lane, in proportion to its weight, one at least.

    They add up to the length of the cycle, at least ``CYCLE`` and less than twice that.
    """
    parts = np.array(list(weights.values())) / sum(weights.values())
    lengths = np.arange(CYCLE, 2 * CYCLE)
    slots = np.outer(lengths, parts)
    cycle = int(lengths[(np.abs(slots - np.rint(slots)).max(1) / lengths).argmin()])
    exact = {lane: cycle * float(part) for lane, part in zip(weights, parts, strict=True)}
    shares = {lane: max(1, int(x + 1e-9)) for lane, x in exact.items()}
    while (left := cycle - sum(shares.values())) != 0:
        step = 1 if left > 0 else -1
        able = [lane for lane in shares if step > 0 or shares[lane] > 1]
        for lane in sorted(able, key=lambda x: (step * (shares[x] - exact[x]), x))[: abs(left)]:
            shares[lane] += step
    return shares


def one_cycle(shares: Mapping[int, int]) -> dict[int, list[int]]:
    """The slots of each lane in a cycle, by earliest deadline among the blocks released."""
    cycle = sum(shares.values())
    blocks = sorted(
        (k * cycle // share, -(-(k + 1) * cycle // share), lane) for lane, share in shares.items() for k in range(share)
    )
    slots: dict[int, list[int]] = {lane: [] for lane in shares}
    released: list[tuple[int, int]] = []
    following = 0
    for slot in range(cycle):
        while following < len(blocks) and blocks[following][0] <= slot:
            heapq.heappush(released, blocks[following][1:])
            following += 1
        _, lane = heapq.heappop(released)
        slots[lane].append(slot)
    return slots


def schedule(blocks: Mapping[int, int], weights: Mapping[int, float]) -> list[tuple[int, int, int, int, int, int, list[int]]]:
    """When each lane's blocks go, as rows (lane, first block, end block, first slot, cycle, share, slots of a cycle).

    A new set of rows begins whenever a lane has run out.
    """
    done = dict.fromkeys(blocks, 0)
    open_lanes = {lane for lane, n in blocks.items() if n}
    first_slot, rows = 0, []
    while open_lanes:
        shares = shares_of_cycle({lane: weights[lane] for lane in open_lanes})
        slots, cycle = one_cycle(shares), sum(shares.values())

        def slot_after(lane: int, left: int) -> int:
            cycles, rest = divmod(left - 1, shares[lane])
            return cycles * cycle + slots[lane][rest] + 1

        length = min(slot_after(lane, blocks[lane] - done[lane]) for lane in open_lanes)
        for lane in sorted(open_lanes):
            cycles, rest = divmod(length, cycle)
            end = done[lane] + cycles * shares[lane] + bisect_left(slots[lane], rest)
            if end > done[lane]:
                rows.append((lane, done[lane], end, first_slot, cycle, shares[lane], slots[lane]))
            done[lane] = end
        first_slot += length
        open_lanes = {lane for lane in open_lanes if done[lane] < blocks[lane]}
    return rows


def _by_deadline(rows: DataFrame, weights: Mapping[str, float], scale: float, block_docs: int) -> DataFrame:
    """Number ``rows`` (doc, source, h) from 0 in the order of the deadlines of their sources' blocks: ``doc``, ``n``.

    Each source has less than one slot of a cycle's documents, or is one of
    many that ``weights`` names.  The order is written once, so that numbers
    and the counts they build on agree whatever is computed again.
    """
    spark = rows.sparkSession
    of_source = Window.partitionBy("source")
    size, own = F.count(F.lit(1)).over(of_source), F.row_number().over(of_source.orderBy("h")) - 1
    rows = rows.select("doc", "source", size.alias("size"), own.alias("own"))
    if weights:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        rows = rows.join(given, "source", "left").withColumn("weight", F.coalesce("weight", scale * F.col("size")))
    else:
        rows = rows.withColumn("weight", F.col("size") ** FLATTENING)
    deadline = (F.floor(F.col("own") / block_docs) + 1) / F.greatest("weight", F.lit(1e-9))
    keys = [deadline.alias("deadline"), F.xxhash64("source").alias("s"), "own"]
    path = until_exit(spark, run_dir(spark, "mixing/small_sources"))
    ordered = rows.select("doc", *keys).repartitionByRange("deadline", "s", "own").sortWithinPartitions("deadline", "s", "own")
    ordered.select("doc", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("part", F.shiftright("id", 33))
    # One row for each partition of the table.
    sizes = stored.groupBy("part").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("first"))
    before = F.coalesce(F.sum("docs").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return stored.join(F.broadcast(sizes.select("part", "first", before.alias("before"))), "part").select("doc", (F.col("before") + F.col("id") - F.col("first")).alias("n"))


def mix(docs: DataFrame, source: str = "source", weights: Mapping[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with its ``lane``, ``block``, ``slot`` and ``place`` in the block.

    Reading by (slot, place) gives the mixed corpus.  ``weights`` names the
    share of documents per source; without it, weights flatten the sources'
    sizes.  Sources with less than one slot of a cycle's documents, those that
    ``weights`` leaves out and rows without a source form one lane together,
    with the sum of their weights; one that ``weights`` leaves out weighs as
    much for its size as the named ones do.  Repeated rows are separate documents; their
    order among themselves is not fixed.  An empty table stays empty.
    """
    spark = docs.sparkSession
    row = docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("source"))
    row = row.withColumn("h", F.xxhash64("doc"))
    sizes = row.groupBy("source").agg(F.count("*").alias("docs")).persist()
    total = sizes.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    # At most CYCLE sources can have that share of all documents, or be named in ``weights``.
    own = sizes.filter("source is not null")
    own = own.filter(F.col("source").isin(list(weights))) if weights else own.filter(F.col("docs") * CYCLE > total)
    named = [(r.source, r.docs) for r in own.orderBy(F.desc("docs"), "source").limit(CYCLE - 1).collect()]
    names = [name for name, _ in named]
    others = sizes.filter(F.col("source").isNull() | ~F.col("source").isin(names)).select("source", "docs")
    flat, n_others = others.agg(F.sum(F.col("docs") ** FLATTENING), F.count(F.lit(1))).first()
    in_lane = {lane: n for lane, (_, n) in enumerate(named)} | {len(named): total - sum(n for _, n in named)}
    if weights:
        scale = sum(weights[name] for name, _ in named) / max(1, sum(n for _, n in named)) or 1.0
        given = [r for r in others.filter(F.col("source").isin(list(weights))).collect()]
        rest = sum(weights[r.source] for r in given) + scale * (in_lane[len(named)] - sum(r.docs for r in given))
        weight = {lane: weights[name] for lane, (name, _) in enumerate(named)} | {len(named): rest}
    else:
        scale = 0.0
        weight = {lane: n**FLATTENING for lane, n in in_lane.items()} | {len(named): flat or 0.0}
    sizes.unpersist()
    weight = {lane: max(w, 1e-9) for lane, w in weight.items()}

    lanes = spark.createDataFrame([(name, lane) for lane, (name, _) in enumerate(named)], "source string, lane int")
    # The root of the number of documents: so many buckets, each with so many rows, however large the corpus.
    buckets = max(1, int(total**0.5))
    placed = row.join(F.broadcast(lanes), "source", "left").select(
        "doc", "h", F.coalesce("lane", F.lit(len(named))).alias("lane"), F.pmod("h", F.lit(buckets)).alias("bucket")
    )
    counts = placed.groupBy("lane", "bucket").agg(F.count("*").alias("docs"))
    earlier = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("lane", "bucket", F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("lane", "bucket").orderBy("h")
    numbered = placed.withColumn("n", F.row_number().over(within) - 1).join(starts, ["lane", "bucket"]).select(
        "doc", "lane", (F.col("start") + F.col("n")).alias("n")
    )
    if n_others > 1:
        small = row.join(F.broadcast(lanes), "source", "left_anti")
        small = _by_deadline(small, weights or {}, scale, block_docs).select("doc", F.lit(len(named)).alias("lane"), "n")
        numbered = numbered.filter(F.col("lane") < len(named)).union(small)
    numbered = numbered.select(
        "doc", "lane", F.floor(F.col("n") / block_docs).alias("block"), (F.col("n") % block_docs).cast("int").alias("place")
    )
    rows = schedule({lane: -(-n // block_docs) for lane, n in in_lane.items()}, weight)
    plan = spark.createDataFrame(
        rows, "lane int, first_block long, end_block long, first_slot long, cycle long, share long, slots array<int>"
    ).withColumnRenamed("lane", "to_lane")
    step = F.col("block") - F.col("first_block")
    # The plan has at most one row for each pair of lanes, and its arrays add up to a cycle for each lane.
    return numbered.join(
        F.broadcast(plan),
        (F.col("lane") == F.col("to_lane")) & (F.col("block") >= F.col("first_block")) & (F.col("block") < F.col("end_block")),
    ).select(
        "doc",
        "lane",
        "block",
        (F.col("first_slot") + F.floor(step / F.col("share")) * F.col("cycle") + F.get("slots", (step % F.col("share")).cast("int"))).alias("slot"),
        "place",
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix`` alone, in files and rows of the mixed order."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("doc.*")
