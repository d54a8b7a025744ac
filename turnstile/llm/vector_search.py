"""Exact top-k inner-product search over vectors sorted by length.

Candidates are cut into blocks by descending length and rotated onto their
principal axes, which puts most of an inner product into the first few
coordinates.  The block of the longest vectors gives every query a first
k-th best score.  In every other block, the first coordinates give part of a
score, and the lengths of the remainders bound the rest (Cauchy-Schwarz):
only candidates that can still reach the k-th best are scored in full.

Scores are sums of whole numbers and exact; bounds only rule candidates out,
with room for rounding, so no result is lost and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.sinks import run_dir

#: Vectors in a block of candidates, and in a block of queries.
BLOCK = 8_192
QUERY_BLOCK = 4_096

#: Coordinates summed before candidates are ruled out.
HEAD = 16


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; NULL if the vector or a component is NULL or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes of the vectors, from the ``size`` x ``size`` sums of products that every task adds up for its own rows."""

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                own = np.stack(batch["v"])
                total += own.T @ own
        yield pd.DataFrame({"row": range(size), "sums": list(total)})

    parts = vectors.select("v").mapInPandas(products, "row int, sums array<double>")
    sums = parts.select("row", F.posexplode("sums").alias("col", "x")).groupBy("row", "col").agg(F.sum("x").alias("x"))
    square = np.zeros((size, size))
    for r in sums.collect():
        square[r.row, r.col] = r.x
    return np.linalg.eigh(square)[1][:, ::-1]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, smaller ids first among equals."""
    if len(scores) > k:
        able = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        able = np.arange(len(scores))
    return able[np.lexsort((ids[able], -scores[able]))][:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, v), its ``k`` highest inner products with the other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  ``v``
    holds whole numbers as doubles; rows where it or the id is NULL, or whose
    length differs from the most common one, take no part.
    """
    spark = vectors.sparkSession
    usable = vectors.filter("v is not null and vec_id is not null")
    common = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score long"
    if common is None or common["size"] == 0:
        return spark.createDataFrame([], result)
    usable = usable.filter(F.size("v") == common["size"])
    n_blocks = -(-common["count"] // BLOCK)
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    folder = run_dir(spark, "vector_search")
    (
        usable.select("vec_id", "v", is_query.alias("is_query"), squares.alias("squares"))
        .repartitionByRange(n_blocks, F.desc("squares"), "vec_id").withColumn("block", F.spark_partition_id())
        .write.parquet(f"{folder}/blocks")
    )
    stored = spark.read.parquet(f"{folder}/blocks")
    axes = _axes(stored, common["size"])
    blocks = stored.groupBy("block").agg(F.max("squares").alias("longest")).persist()
    first = blocks.agg(F.min("block")).first()[0]
    queries = stored.filter("is_query").select("vec_id", "v", "squares")
    n_queries = queries.count()
    query_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))

    def search(of_queries: pd.DataFrame, of_block: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(of_queries) and len(of_block):
            ids, own = of_block["vec_id"].to_numpy(), np.stack(of_block["v"])
            turned = own @ axes
            rest = np.sqrt(np.maximum((turned[:, HEAD:] ** 2).sum(1), 0))
            asked = np.stack(of_queries["v"])
            turned_queries = asked @ axes
            rest_queries = np.sqrt((turned_queries[:, HEAD:] ** 2).sum(1))
            least = of_queries["least"].to_numpy(float)
            for start in range(0, len(asked), 256):
                part = slice(start, start + 256)
                bound = turned_queries[part, :HEAD] @ turned[:, :HEAD].T + np.outer(rest_queries[part], rest)
                able = bound * (1 + 1e-9) + 1e-3 >= least[part, None]
                columns = np.flatnonzero(able.any(0))
                scores = asked[part] @ own[columns].T
                for row, query_id in enumerate(of_queries["vec_id"].to_numpy()[part]):
                    mine = np.flatnonzero(able[row, columns] & (ids[columns] != query_id))
                    best = mine[_best(scores[row, mine], ids[columns[mine]], k)]
                    found["query_id"].append(np.full(len(best), query_id))
                    found["vec_id"].append(ids[columns[best]])
                    found["score"].append(scores[row, best])
        return pd.DataFrame({c: np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for c, x in found.items()})

    def searched(asked: DataFrame) -> DataFrame:
        """Every query block against the blocks of candidates that it is paired with in ``asked``."""
        candidates = spark.read.parquet(f"{folder}/blocks").select("block", "vec_id", "v")
        pairs = asked.select(*[F.col(c).alias(c) for c in ("query_block", "block")]).distinct()
        return (
            asked.groupBy("query_block", "block")
            .cogroup(candidates.join(F.broadcast(pairs), "block").groupBy("query_block", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long")
        )

    longest = searched(queries.withColumns({"block": F.lit(first), "least": F.lit(float("-inf"))}))
    longest.write.parquet(f"{folder}/longest")
    longest = spark.read.schema(longest.schema).parquet(f"{folder}/longest")
    kth = longest.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least")).withColumnRenamed("query_id", "vec_id")
    # Blocks whose longest vector cannot reach a query's k-th best are not compared with it.
    later = F.broadcast(blocks.filter(F.col("block") != first))
    asked = (
        queries.join(kth, "vec_id", "left").withColumn("least", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))
        .join(later, F.sqrt(F.col("squares") * F.col("longest")) * (1 + 1e-9) + 1e-3 >= F.col("least"))
        .select("vec_id", "v", "least", "query_block", "block")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        longest.union(searched(asked)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
