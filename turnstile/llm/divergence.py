"""How far the sources of each language are apart in their words.

For each language, a count vectorizer turns the documents into exact counts
of the terms that enough documents have.  Their sums per source are smoothed to
frequencies in parts of a billion, and two sources are compared by the squares
of their differences (a chi-squared distance), in whole numbers throughout.

Most terms are missing in most sources, and all missing terms of a source have
the same frequency.  So a pair is first valued as if no term occurred in
either; then the terms of each source are put right by their distinct
frequencies; then the terms that both have, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.sources.sinks import run_dir, until_exit

#: A term counts in a language if at least so many of its documents have it.
LEAST_DOCS = 3

#: No bound on the number of terms but that of an array.
MOST_TERMS = 2**31 - 1

#: Kept terms of a language whose vocabulary the driver takes at once.
TERMS_AT_ONCE = 1_000_000

#: One in so many terms is looked at to estimate how many a large language keeps.
LOOKED_AT = 64

#: Bytes of text of one source whose terms are counted together.
BYTES_AT_ONCE = 2**18

#: Terms reported for a source.
BEST_TERMS = 200

#: Frequencies are in parts of this.
WHOLE = 1_000_000_000
FIRST_STEP = 100_000

#: Pairs of sources, over all terms, that a task compares at once.
PAIRS_AT_ONCE = 1_000_000

_CAPITALS, _SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_BETWEEN = bytes(b for b in range(128) if b not in _CAPITALS + _SMALL)
_LETTERS = bytes.maketrans(_CAPITALS + _BETWEEN, _SMALL + b" " * len(_BETWEEN))


def _terms_in_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each text (lang, source, text) with spaces between them, in a line of its own; a row holds neighbouring texts of one source.

    Terms are runs of ASCII letters and non-ASCII characters, with only A-Z
    lower-cased.  Every text must end with a character that is in no term.
    """
    for batch in batches:
        lang, source, text = (batch.column(c) for c in ("lang", "source", "text"))
        if not len(text):
            continue
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int32, len(text) + 1, 4 * text.offset)
        lines = np.frombuffer(bytearray(memoryview(data)[: ends[-1]]).translate(_LETTERS), np.uint8)
        lines[ends[1:] - 1] = ord("\n")
        new = np.diff(ends[:-1] // BYTES_AT_ONCE) > 0
        for group in (lang, source):
            new |= pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False)
        first = np.append(0, 1 + np.flatnonzero(new))
        rows = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(ends[first], ends[-1])), pa.py_buffer(lines))
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(first)), source.take(pa.array(first)), rows], ["lang", "source", "lines"])


def _folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared folder; it goes when the application ends."""
    return until_exit(spark, run_dir(spark, f"source_divergence/{name}"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = _folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slices(terms: DataFrame, least_docs: int, terms_at_once: int) -> int:
    """Into how many slices by hash value the vocabulary of ``terms`` is to be cut, going by some of the hash values."""
    some = terms.select(F.explode("terms").alias("t")).filter(F.pmod(F.xxhash64("t"), F.lit(LOOKED_AT)) == 0)
    return 2 + LOOKED_AT * some.groupBy("t").count().filter(F.col("count") >= least_docs).count() // terms_at_once


def term_counts(tokens: DataFrame, least_docs: int = LEAST_DOCS, terms_at_once: int = TERMS_AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept term per group of ``tokens`` (lang, source, lines): (lang, source, term, n); and terms (lang, term, item).

    Each language has a vectorizer of its own, fitted to its texts, the lines.
    Only sums per source are wanted, so texts that share a row are turned
    into one vector.  A vectorizer's vocabulary passes through the driver, so
    a language that keeps ``terms_at_once`` terms or more has several, each for
    the terms of some hash values.
    """
    spark = tokens.sparkSession
    counts, names, first = _folder(spark, "counts"), _folder(spark, "terms"), 0
    empty = spark.createDataFrame([], "lang string, source string, term long, n long"), spark.createDataFrame([], "lang string, term long, item string")
    for df, path in zip(empty, (counts, names), strict=True):
        df.write.parquet(path)
    # A vocabulary must not be empty: these rows keep a space in it, which is in no term.
    filler = spark.range(least_docs).select(F.array(F.lit(" ")).alias("terms"))

    def fitted(terms: DataFrame, most: int) -> tuple[CountVectorizerModel, DataFrame, int]:
        """A vectorizer of at most ``most`` terms, its vocabulary as a table, and their number."""
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_docs), vocabSize=most).fit(terms.union(filler))
        # Saved by the model itself, the terms need not pass through Python.
        path = _folder(spark, "vectorizer")
        model.save(path)
        vocabulary = spark.read.schema("vocabulary array<string>").parquet(f"{path}/data")
        return model, vocabulary, vocabulary.select(F.size("vocabulary")).first()[0]

    def count(model: CountVectorizerModel, vocabulary: DataFrame, size: int) -> None:
        nonlocal first
        vector = F.unwrap_udt("vector")
        entries = model.transform(own).select("source", F.explode(F.arrays_zip(vector["indices"], vector["values"])).alias("entry"))
        sums = entries.groupBy("source", "entry.indices").agg(F.sum("entry.values").cast("long").alias("n"))
        number = lambda place: (place + F.lit(first).cast("long")).alias("term")
        sums.select(F.lit(lang).alias("lang"), "source", number(F.col("indices")), "n").write.mode("append").parquet(counts)
        items = vocabulary.select(F.posexplode("vocabulary").alias("place", "item")).filter("item <> ' '")
        items.select(F.lit(lang).alias("lang"), number(F.col("place")), "item").write.mode("append").parquet(names)
        first += size

    for (lang,) in tokens.select("lang").distinct().orderBy("lang").collect():
        of_lang = tokens.filter(F.col("lang") == lang)
        # Split at single characters, which takes no regular expression; the vocabulary lacks the empty strings between two spaces.
        own = of_lang.select("source", F.split(F.replace("lines", F.lit("\n"), F.lit(" ")), " ").alias("terms"))
        texts = of_lang.select(F.explode(F.split("lines", "\n")).alias("text")).select(F.array_remove(F.split("text", " "), "").alias("terms"))
        whole = fitted(texts, terms_at_once)
        if whole[2] < terms_at_once:
            count(*whole)
            continue
        slices = _slices(texts, least_docs, terms_at_once)
        for part in range(slices):
            some = texts.select(F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(slices)) == part).alias("terms"))
            count(*fitted(some, MOST_TERMS))
    return spark.read.schema(empty[0].schema).parquet(counts), spark.read.schema(empty[1].schema).parquet(names)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _frequency(n: Column) -> Column:
    """Smoothed parts of ``WHOLE`` of a term with ``n`` occurrences among ``total`` of ``terms`` terms."""
    # Long division in two steps: a single product would not fit 64 bits from 9 billion occurrences on.
    whole, first = F.col("total") + F.col("terms"), (n + 1) * FIRST_STEP
    return _div(first, whole) * (WHOLE // FIRST_STEP) + _div(first % whole * (WHOLE // FIRST_STEP), whole) + 1


def _distance(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def _of_common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two groups have both add to the pair, beyond what each would add alone.

    A row holds the groups of one term: their numbers, their frequencies
    ``p`` of it, and their frequencies ``p0`` of terms they don't have.
    """
    for batch in batches:
        size = batch.column("group").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        group, p, p0 = (batch.column(c).flatten().to_numpy() for c in ("group", "p", "p0"))
        groups, number = np.unique(group, return_inverse=True)
        start, beside = np.repeat(np.cumsum(size) - size, size), np.repeat(size, size)
        part = (np.cumsum(beside) - 1) // PAIRS_AT_ONCE
        for own in np.split(np.arange(len(group)), np.flatnonzero(np.diff(part)) + 1):
            if not len(own):
                continue
            n = beside[own]
            a = np.repeat(own, n)
            b = start[a] + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
            square = lambda x, y: (x - y) ** 2 // y
            value = square(p[a], p[b]) - square(p[a], p0[b]) - square(p0[a], p[b]) + square(p0[a], p0[b])
            pair, place = np.unique(number[a] * len(groups) + number[b], return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, place, value)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (groups[pair // len(groups)], groups[pair % len(groups)], total)], ["a", "b", "value"])


def source_divergence(
    docs: DataFrame, least_docs: int = LEAST_DOCS, best_terms: int = BEST_TERMS, terms_at_once: int = TERMS_AT_ONCE
) -> DataFrame:
    """Distances between the sources of each language of ``docs`` (lang, source, text), and the terms that set each apart.

    A row of the part ``pair`` gives the distance of ``source`` from another
    source of its language, the ``item``; one of the part ``term`` how far a
    term that the source uses more than its language stands out, for the
    ``best_terms`` first.  ``rank`` counts from 1 per source and part, by
    descending value and ascending item.

    Null texts, languages and sources count as empty text.  Sources without
    terms take part, with nothing but smoothed frequencies; in a language
    without terms all distances are 0.  Repeated rows count each.  Other
    columns are not looked at.
    """
    spark = docs.sparkSession
    path = _folder(spark, "tokens")
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")] + [F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text")]
    lines = docs.select(text).sortWithinPartitions("lang", "source").mapInArrow(_terms_in_lines, "lang string, source string, lines string")
    lines.write.partitionBy("lang").parquet(path)
    # Rows with an empty language are in the partition that reads as null.
    tokens = spark.read.schema("source string, lines string, lang string").parquet(path).withColumn("lang", F.coalesce("lang", F.lit("")))
    counts, names = term_counts(tokens, least_docs, terms_at_once)

    groups = tokens.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(names.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["total", "terms"])
    groups = groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    # Without terms there is nothing to divide by, and nothing that would be valued.
    p0 = F.when(F.col("terms") > 0, _frequency(F.lit(0).cast("long"))).otherwise(1)
    groups = _stored(groups.select("*", p0.alias("p0"), F.monotonically_increasing_id().alias("group")), "groups")
    used = counts.join(groups, ["lang", "source"]).select("group", "term", "n", "p0", _frequency(F.col("n")).alias("p"))
    holders = _stored(used.groupBy("term").agg(F.sum("n").alias("n"), F.collect_list(F.struct("group", "p", "p0")).alias("own")), "holders")

    one = groups.select("lang", F.col("group").alias("a"), F.col("p0").alias("a0"), "terms")
    other = groups.select("lang", F.col("group").alias("b"), F.col("p0").alias("b0"))
    pairs = one.join(other, "lang").filter("a <> b")
    absent = pairs.select("a", "b", (F.col("terms") * _distance(F.col("a0"), F.col("b0"))).alias("value"))
    distinct = holders.select(F.inline("own")).groupBy(F.col("group").alias("a"), "p").agg(F.count("*").alias("times"))
    distinct = distinct.join(one, "a").join(other, "lang").filter("a <> b")
    p, a0, b0 = F.col("p"), F.col("a0"), F.col("b0")
    from_a = F.struct("a", "b", (F.col("times") * (_distance(p, b0) - _distance(a0, b0))).alias("value"))
    to_a = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), (F.col("times") * (_distance(b0, p) - _distance(b0, a0))).alias("value"))
    alone = distinct.select(F.inline(F.array(from_a, to_a)))
    common = holders.filter(F.size("own") > 1).select("own.group", "own.p", "own.p0").mapInArrow(_of_common_terms, "a long, b long, value long").filter("a <> b")
    values = absent.union(alone).union(common).groupBy("a", "b").agg(F.sum("value").alias("value"))
    named = groups.select("lang", "source", "group")
    pair = values.join(named.withColumnRenamed("group", "a"), "a").join(named.select(F.col("source").alias("item"), F.col("group").alias("b")), "b").select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value"
    )

    usual = groups.select("group", F.col("lang_total").alias("total"), "terms")
    each = holders.select("term", "n", F.inline("own")).join(usual, "group").withColumn("q", _frequency(F.col("n")))
    high = each.filter("p > q").select("group", "term", _distance(F.col("p"), F.col("q")).alias("value"))
    # Only terms that can be among the first, all equal ones included, need their names.
    best = high.withColumn("rank", F.rank().over(Window.partitionBy("group").orderBy(F.desc("value")))).filter(F.col("rank") <= best_terms)
    term = best.join(names.drop("lang"), "term").join(named, "group").select("lang", "source", F.lit("term").alias("part"), "item", "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pair.withColumn("rank", place).union(term.withColumn("rank", place).filter(F.col("rank") <= best_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
