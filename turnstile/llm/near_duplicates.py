"""Near-duplicate documents by MinHash sketches, confirmed on the full shingle sets.

Each text becomes the set of its distinct word shingles and a sketch of it.
Fast similarity sketching throws the whole set into the sketch's bins, round
after round with a new hash, until every bin has an element: a long text is
done after one round, and short ones have no empty bins.  Two sketches agree
in a bin with the probability of the sets' similarity.

Documents with equal sets are represented by the smallest id.  Sketches that
agree on a band of bins meet in a bucket.  First every bucket is compared with
one of its documents only, and confirmed links are joined into components;
then only documents that share a bucket but not a component are compared.  A
bucket full of copies of one text thus costs one comparison for each of them,
not one for each pair.  Shingles that no other document has cannot be common
to two, and neither can those whose bit of a small bitmap only one of the two
has set, so pairs are passed over where that proves that they have no link; no
other pair of a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.sinks import run_dir, until_exit

#: Words in a shingle, and the similarity in percent from which two sets are linked.
SHINGLE_WORDS = 5
LINKED_PERCENT = 80

#: Two sets of similarity 0.8 miss each other in all bands with a probability of 3 in 10 million.
BANDS = 50
BAND_BINS = 6
BINS = BANDS * BAND_BINS

#: Four bits of each of the first 256 bins go along with a document, to pass over pairs without comparing their sets.
#: Linked sets differ in 48 of these bins or fewer on average; more than this many has a probability below 1 in 10 million.
TRAIT_BINS = 256
TRAIT_BITS = 4
MOST_DIFFERENT_BINS = 83

#: A set's elements each mark one of so many bits; what is marked for one of two sets only cannot be common to both.
MARKED_BITS = 1024

#: Up to this many document ids (8 MB) are broadcast to pick texts; beyond it the texts are joined by shuffle.
BROADCAST_IDS = 1_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (the finaliser of a 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, of_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``of_words`` words.

    Only A-Z is lower-cased, and words end at the six ASCII blanks.  A text
    of fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < of_words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(own) - of_words + 1
    of_place = _mixed(np.arange(1, of_words + 1, dtype=np.uint64)) | np.uint64(1)
    return np.unique(_mixed(sum(own[k : k + last] * of_place[k] for k in range(of_words))))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The smallest (round, value) that falls into each bin; ``elements`` must not be empty.

    In the first ``BINS`` rounds an element's hash gives its bin and value;
    after them, round by round, all elements fall into the next bin in turn,
    so every bin is filled in the end.  Rounds are taken several at a time
    for short sets.
    """
    bins = np.zeros(BINS, np.uint64)
    empty = np.ones(BINS, bool)
    start, at_once = 0, max(1, 2 * BINS // len(elements))
    while empty.any():
        rounds = np.arange(start, min(start + at_once, 2 * BINS), dtype=np.uint64)
        hashed = _mixed(elements[None, :] ^ _mixed((rounds + np.uint64(1)) * _ODD[0])[:, None])
        place = np.where(rounds[:, None] < BINS, (hashed >> np.uint64(32)) % np.uint64(BINS), rounds[:, None] % np.uint64(BINS))
        # Bin, round and value in one number: the first of each bin is its smallest.
        found = np.sort(((place << np.uint64(54)) | (rounds[:, None] << np.uint64(44)) | (hashed & np.uint64(0xFFFFFFFF))).ravel())
        place = (found >> np.uint64(54)).astype(np.int64)
        first = np.append(True, place[1:] != place[:-1])
        place, found = place[first], found[first]
        new = empty[place]
        bins[place[new]] = found[new]
        empty[place[new]] = False
        start += at_once
    return _mixed(bins)


def _traits(bins: np.ndarray) -> np.ndarray:
    """``TRAIT_BITS`` numbers for every 64 bins, each with one bit of every bin."""
    bits = (bins[:TRAIT_BINS].reshape(-1, 1, 64) >> np.arange(TRAIT_BITS, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), axis=2).reshape(-1).view(np.int64)


def _bands(bins: np.ndarray) -> np.ndarray:
    rows = (bins.reshape(BANDS, BAND_BINS) * _ODD).sum(1, dtype=np.uint64)
    return _mixed(rows + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


_SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_id", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("traits", T.ArrayType(T.LongType())),
])


def _sketches_of(of_words: int) -> Callable[[str], Column]:
    @F.pandas_udf(_SKETCH)
    def sketched(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                own = shingles(text, of_words)
                if not len(own):
                    rows.append((0, None, None, None))
                    continue
                bins = sketch(own)
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), _bands(bins), _traits(bins)))
            yield pd.DataFrame(rows, columns=_SKETCH.names)

    return sketched


def _marked(elements: np.ndarray) -> np.ndarray:
    bits = np.zeros(MARKED_BITS, np.uint8)
    bits[(elements % np.uint64(MARKED_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _shingle_sets(of_words: int) -> Callable[[str], Column]:
    @F.pandas_udf("own array<long>, marked array<long>")
    def shingle_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, of_words) for t in texts]
        return pd.DataFrame({"own": [own.view(np.int64) for own in sets], "marked": [_marked(own) for own in sets]})

    return shingle_set


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that losing an executor does not repeat the work.

    The table goes when the application ends.
    """
    path = run_dir(df.sparkSession, f"near_duplicates/{name}")
    df.write.parquet(path)
    until_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _alike(a: str, b: str) -> Column:
    """Whether sizes and sketches leave room for a link."""
    apart = [F.col(f"{a}.traits")[k].bitwiseXOR(F.col(f"{b}.traits")[k]) for k in range(TRAIT_BINS // 64 * TRAIT_BITS)]
    # A bin differs if any of its bits does.
    different = sum(
        F.bit_count(reduce(Column.bitwiseOR, apart[k : k + TRAIT_BITS])) for k in range(0, len(apart), TRAIT_BITS)
    )
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * n >= LINKED_PERCENT * m) & (100 * m >= LINKED_PERCENT * n) & (different <= MOST_DIFFERENT_BINS)


def _sets_of(ids: DataFrame, docs: DataFrame, of_words: int) -> DataFrame:
    """The full shingle sets (``own``) of the documents with these distinct ids, and their bits (``marked``)."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = docs.join(ids, "doc_id", "left_semi").select("doc_id", _shingle_sets(of_words)("text").alias("set"))
    return _stored(sets.select("doc_id", "set.*"), "sets")


def _unshared(sets: DataFrame) -> DataFrame:
    """How many shingles of each of these sets none of the others has (``unshared``, only where there are any)."""
    each = sets.select("doc_id", F.explode("own").alias("shingle"))
    owners = each.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    return owners.filter("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("unshared"))


def _only_in(a: str, b: str) -> Column:
    """So many elements of ``a`` at least are not in ``b``: a bit that only ``a`` marks stands for one or more of them."""
    bits = F.zip_with(f"{a}.marked", f"{b}.marked", lambda own, other: F.bit_count(own.bitwiseAND(F.bitwise_not(other))))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _compared(pairs: DataFrame, docs: DataFrame, of_words: int) -> DataFrame:
    """The pairs (a, b) with how many shingles they have in ``common``, and whether that makes them ``linked``."""
    # A repeated row has the same text under the same id: any one will do.
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs, of_words)
    left = sets.select(F.col("doc_id").alias("a"), F.col("own").alias("own_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("own").alias("own_b"))
    common = F.size(F.array_intersect("own_a", "own_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("own_a") + F.size("own_b")).alias("sizes"))
        .select("a", "b", "common", (100 * F.col("common") >= LINKED_PERCENT * (F.col("sizes") - F.col("common"))).alias("linked"))
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): each linked id with the smallest id it can reach.

    Two kinds of step alternate until nothing changes: every neighbour that
    is larger than an id is linked to the smallest id around it, then every
    smaller one is.  The number of steps grows with the logarithm of the
    longest chain, and no step gathers the neighbours of an id in one place.
    """

    def smallest_around(both: DataFrame) -> DataFrame:
        return both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # An edge (a, b) points from the larger to the smaller id.
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    seen = state(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        large = both.filter("b > a").join(smallest_around(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = small.filter("a <> b").distinct().checkpoint()
        now = state(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, the document's
    own if it has none; ``kept`` marks the document that stays for its
    component.  Texts without words are linked with nothing.  Rows without an
    id take no part and are kept.  Other columns are not looked at.
    """
    docs = docs.select("doc_id", "text")
    sketches = _stored(docs.select("doc_id", _sketches_of(shingle_words)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    sets = sketches.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    representatives = _stored(
        sketches.join(sets.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id").dropDuplicates(["doc_id"])
        .drop("set_id"),
        "representatives",
    )
    in_buckets = representatives.select("doc_id", "copies", F.explode("bands").alias("bucket"))
    # The text with the most exact copies is the likeliest original of the others.
    shared = in_buckets.groupBy("bucket").agg(
        F.count("*").alias("docs"), F.max(F.struct("copies", (-F.col("doc_id")).alias("id"))).alias("centre")
    ).filter("docs > 1")
    members = _stored(
        in_buckets.join(shared, "bucket").select("bucket", "doc_id", (-F.col("centre.id")).alias("centre")), "buckets"
    )
    traits = representatives.select("doc_id", "n_shingles", "traits")

    stars = members.filter("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    stars = _stored(
        stars.join(traits.alias("x"), F.col("a") == F.col("x.doc_id")).join(traits.alias("y"), F.col("b") == F.col("y.doc_id"))
        .filter(_alike("x", "y")).select("a", "b"),
        "stars",
    )
    compared = _stored(_compared(stars, docs, shingle_words), "compared")
    links = compared.filter("linked").select("a", "b")
    joined = components(links)

    placed = members.join(joined, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    split = placed.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    apart = _stored(placed.join(split.filter("low <> high"), "bucket", "left_semi").join(traits, "doc_id"), "apart")
    sets_apart = _sets_of(apart.select("doc_id").distinct(), docs, shingle_words)
    unshared = _unshared(sets_apart)
    shared = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    with_centre = compared.select(F.col("a").alias("doc_id"), F.col("b").alias("centre"), "common").distinct()
    apart = (
        apart.join(sets_apart.select("doc_id", "marked").dropDuplicates(["doc_id"]), "doc_id").join(unshared, "doc_id", "left").withColumn("shared", shared).drop("unshared")
        .join(with_centre, ["doc_id", "centre"], "left")
        .withColumn("common", F.when(F.col("doc_id") == F.col("centre"), F.col("n_shingles")).otherwise(F.col("common")))
    )
    apart = apart.filter(100 * F.col("shared") >= LINKED_PERCENT * F.col("n_shingles"))
    # At most BANDS rows a document: two that meet in several buckets are taken in the first of them only.
    before = Window.partitionBy("doc_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    apart = _stored(apart.withColumn("earlier", F.collect_list("bucket").over(before)), "apart")
    x, y = apart.alias("x"), apart.alias("y")
    # Two documents can have in common what both have of the bucket's centre, and what others have of the rest.
    beside = lambda side: F.col(f"{side}.shared") - F.col(f"{side}.common")
    most = F.coalesce(
        F.when(F.col("x.common").isNotNull() & F.col("y.common").isNotNull(),
               F.least("x.common", "y.common") + F.least(beside("x"), beside("y"))),
        F.least("x.shared", "y.shared"),
    )
    enough = lambda common: (100 + LINKED_PERCENT) * common >= LINKED_PERCENT * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    marked = F.least(F.col("x.n_shingles") - _only_in("x", "y"), F.col("y.n_shingles") - _only_in("y", "x"))
    rest = x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.component_id") != F.col("y.component_id")) & enough(most) & _alike("x", "y")
        & ~F.arrays_overlap("x.earlier", "y.earlier") & enough(marked),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = _stored(rest.join(tried, ["a", "b"], "left_anti"), "rest")
    joined = components(links.union(_compared(rest, docs, shingle_words).filter("linked").select("a", "b")))

    of_set = sets.select("set_id", F.col("first_id")).join(
        joined.withColumnRenamed("doc_id", "first_id"), "first_id", "left"
    ).select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
