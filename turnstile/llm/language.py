"""Language of web pages from their text, their markup and their address together.

Three kinds of evidence are joined by Bayes' rule: how likely the text is in
each language, how often pages of a language declare what this page's markup
declares, and which languages its host's other pages are in.  Hosts with few
pages borrow from their registered domain, domains from the address suffix,
and suffixes from the whole.  What markup and hosts are worth is counted over
all pages, from the languages that their texts alone suggest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.reputation import url_parts
from turnstile.sources.sinks import run_dir

#: Runs of three characters are hashed into this many buckets.
BUCKETS = 1 << 16

#: The text model is fitted on about this many documents of each language at most.
SAMPLE_ROWS = 5_000

#: Neighbouring trigrams tell much the same; a text counts as so many independent ones at most.
MOST_EVIDENCE = 40

#: How many pages the wider group is worth when a host's or domain's languages are estimated.
PRIOR_PAGES = 5.0

_markup = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", re.DOTALL | re.IGNORECASE)


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of a text's runs of three characters, letters without case and everything else as one space."""
    plain = re.sub(r"[\W\d_]+", " ", (text or "").lower())
    codes = np.frombuffer(plain.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint64(15))) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    languages: list[str]
    log_likelihood: np.ndarray  # language x bucket

    def posterior(self, text: str | None) -> np.ndarray:
        """Probability of each language by the text alone; all alike for texts too short to tell."""
        found = trigrams(text)
        if not len(found):
            return np.full(len(self.languages), 1 / len(self.languages))
        score = self.log_likelihood[:, found].mean(1) * min(len(found), MOST_EVIDENCE)
        odds = np.exp(score - score.max())
        return odds / odds.sum()


def fit_text_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Trigram frequencies of every language of ``docs`` (doc_id, text, lang); rows without text or language do not count.

    Each language has a sample of its own, so a rare one is learnt from all
    of its documents.  Repeated rows are in the sample together or not at all.
    """
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    # One row for each language.
    shares = docs.sparkSession.createDataFrame([(lang, min(1.0, sample_rows / n)) for lang, n in counts.items()], "lang string, share double")
    sample = known.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < 1_000_000_000 * F.col("share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, total in totals.items():
            bucket = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": total[bucket]})

    sums = sample.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    found = sums.toPandas()
    table[found["lang"].map(place).to_numpy(int), found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    return TextModel(languages, np.log(table / table.sum(1, keepdims=True)))


def _sums(n: int, prefix: str = "p") -> list[Column]:
    return [F.sum(F.get("by_text", F.lit(i))).alias(f"{prefix}{i}") for i in range(n)]


def page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Language of each row of ``pages`` (page_id, url, html): ``lang``, its ``probability``, and what each source says.

    Pages without text, address or declared language are judged by the
    evidence they have.  Of languages that are equally likely, the last by
    name is given.  Repeated rows count each and get the same result; other
    columns are not looked at.  ``declared`` is the primary tag of the markup's
    language if the model knows it, else ``other``, or ``none``.  A model
    fitted on no text gives no language.
    """
    spark, n = pages.sparkSession, len(model.languages)
    if not n:
        unknown = [F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("declared", "string"), ("lang_by_text", "string"))]
        return pages.select("page_id", "url", *unknown)

    @F.pandas_udf("array<double>")
    def by_text(html: pd.Series) -> pd.Series:
        return html.map(lambda h: model.posterior(_markup.sub(" ", h or "")))

    tag = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    declared = F.when(tag == "", "none").when(tag.isin(model.languages), tag).otherwise("other")
    host = url_parts(F.col("url"))[0]
    path = run_dir(spark, "page_languages")
    pages.select("page_id", "url", host.alias("host"), declared.alias("declared"), by_text("html").alias("by_text")).write.parquet(path)
    seen = spark.read.parquet(path).withColumns(
        {"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}
    )

    overall = seen.agg(*_sums(n)).first()
    total = sum(x or 0 for x in overall)
    base = [((x or 0) + 1) / (total + n) for x in overall]
    hosts = seen.groupBy("host", "domain", "suffix").agg(*_sums(n))
    levels = hosts
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        own = hosts.groupBy(level).agg(*[F.sum(f"p{i}").alias(f"{level}{i}") for i in range(n)])
        levels = levels.join(own, level)
        size = reduce(lambda a, b: a + b, [F.col(f"{level}{i}") for i in range(n)])
        prior = [F.lit(base[i]) if above is None else F.col(f"{above}_share")[i] for i in range(n)]
        levels = levels.withColumn(f"{level}_share", F.array(*[(F.col(f"{level}{i}") + PRIOR_PAGES * prior[i]) / (size + PRIOR_PAGES) for i in range(n)]))
    of_host = levels.select(F.col("host").alias("of_host"), F.col("host_share"))

    # One row for each known language, "other" and "none".
    markup = seen.groupBy("declared").agg(*_sums(n))
    of_markup = markup.select(
        F.col("declared").alias("of_markup"), F.array(*[(F.col(f"p{i}") + 0.5) / (total * base[i] + 0.5 * (n + 2)) for i in range(n)]).alias("markup_share")
    )
    joined = seen.join(of_host, F.col("host") == F.col("of_host")).join(F.broadcast(of_markup), F.col("declared") == F.col("of_markup"))
    weight = [F.get("by_text", F.lit(i)) * F.get("host_share", F.lit(i)) * F.get("markup_share", F.lit(i)) for i in range(n)]
    whole = reduce(lambda a, b: a + b, weight)
    ranked = F.array_max(F.array(*[F.struct((w / whole).alias("probability"), F.lit(lang).alias("lang")) for w, lang in zip(weight, model.languages, strict=True)]))
    return joined.select("page_id", "url", "host", "declared", "by_text", ranked.alias("best")).select(
        "page_id", "url", F.col("best.lang").alias("lang"), F.col("best.probability").alias("probability"), "declared",
        F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("by_text", F.array_max("by_text")).cast("int")).alias("lang_by_text"),
    )
