"""Validation: constraint violations of the feeds and orphan keys of the facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.facts import distinct_rows


def constraint_report(df: DataFrame, table: str, key: str | None, required: Sequence[str], limits: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Summary row and violating rows of one feed against its warehouse constraints.

    ``duplicate_key`` counts key values held by more than one *distinct*
    row (exact repeats do not count); ``null_required`` counts rows with a
    NULL in a required column; ``too_long`` counts rows with a string over
    its character limit.  The second frame holds every violating row with
    the ``rule`` it breaks.
    """
    null_any = F.lit(False)
    for c in required:
        null_any = null_any | F.col(c).isNull()
    long_any = F.lit(False)
    for c, n in limits.items():
        long_any = long_any | (F.length(c) > n)
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_any).alias("null_required"),
        F.count_if(long_any).alias("too_long"),
    )
    if key is None:
        dup = F.lit(0).cast("bigint")
        dup_keys = None
    else:
        per_key = distinct_rows(df).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        dup_keys = per_key.filter(F.col("_n") > 1).select(key)
        dup = dup_keys.agg(F.count(F.lit(1))).scalar()
    summary = base.select(
        F.lit(table).alias("table_name"), "rows", dup.alias("duplicate_key"), "null_required", "too_long"
    )
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    bad = df.filter(null_any).select(F.lit(table).alias("table_name"), F.lit("null_required").alias("rule"), payload.alias("row"))
    bad = bad.unionByName(
        df.filter(long_any).select(F.lit(table).alias("table_name"), F.lit("too_long").alias("rule"), payload.alias("row"))
    )
    if dup_keys is not None:
        bad = bad.unionByName(
            df.join(dup_keys, key, "left_semi").select(
                F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), payload.alias("row")
            )
        )
    return summary, bad


def orphans(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, relationship: str, exempt: Sequence[int] = ()) -> DataFrame:
    """Fact key values with no dimension row, with how many fact rows carry each.

    Facts are counted per key first (partial aggregation absorbs hot keys),
    then anti-joined to the dimension keys.  NULL keys are not orphans.
    """
    counts = fact.filter(F.col(fk).isNotNull())
    if exempt:
        counts = counts.filter(~F.col(fk).isin(list(exempt)))
    counts = counts.groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    keys = dim.select(F.col(dim_key).alias("_k"))
    return counts.join(keys, "_k", "left_anti").select(
        F.lit(relationship).alias("relationship"), F.col("_k").cast("bigint").alias("key_value"), "rows"
    )


def orphans_of(fact: DataFrame, relationships: Sequence[tuple[str, str, DataFrame, str, Sequence[int]]]) -> DataFrame:
    """Orphan keys of several relationships of one fact, in one pass over the fact.

    ``relationships`` lists (relationship name, fact key column, dimension,
    dimension key column, exempt values).  Each fact row is spread into one
    (relationship, key) pair per relationship and counted once; the
    counts meet the union of the dimensions' keys in one anti join (repeated
    dimension keys need no deduplication there), so the fact is read and
    reduced only once however many relationships it has.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("relationship"), F.col(fk).cast("bigint").alias("key_value")) for name, fk, _, _, _ in relationships]
    )
    spread = fact.select(F.explode(pairs).alias("_p")).select("_p.relationship", "_p.key_value").filter(
        F.col("key_value").isNotNull()
    )
    for name, _, _, _, exempt in relationships:
        if exempt:
            spread = spread.filter(~((F.col("relationship") == name) & F.col("key_value").isin(list(exempt))))
    counts = spread.groupBy("relationship", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    keys = None
    for name, _, dim, dk, _ in relationships:
        k = dim.select(F.lit(name).alias("relationship"), F.col(dk).cast("bigint").alias("key_value"))
        keys = k if keys is None else keys.unionByName(k)
    return counts.join(keys, ["relationship", "key_value"], "left_anti").select("relationship", "key_value", "rows")
