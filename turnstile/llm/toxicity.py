"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for every term, the machine learns a short vector for it; the
dot product of two terms' vectors adds to the score when both occur, so an
insult next to a word for a group can weigh more than the two apart.

The machine is fitted on a bounded sample of labelled documents, of which only
the hashed terms reach the driver.  Every term that is not a rarity gets a
weight and a vector; the less a term's documents differ from what chance gives,
the harder both are held near zero.  Scoring reads every text whole, in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Terms are hashed into this many buckets.
BUCKETS = 1 << 22

#: At most about this many labelled documents are fitted on.
SAMPLE_ROWS = 20_000

#: A term gets a weight and a vector if so many documents of the sample have it.
LEAST_DOCS = 3

#: From so many standard deviations between a term's toxic documents and what chance gives, its weight is free to grow.
CLEAR_DEVIATION = 4.0

#: Documents in a step of the fit.
BATCH_DOCS = 512

#: Length of the vectors whose dot products weigh pairs of terms.
FACTORS = 4

_find_terms = re.compile(r"\w+").findall


def hashed_terms(text: str | None) -> set[int]:
    """The hashed distinct terms (runs of letters, digits and underscores, without case) of a text."""
    return {crc32(term.encode("utf-8", "replace")) % BUCKETS for term in set(_find_terms((text or "").lower()))}


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias`` plus term ``weights`` plus the dot products of all pairs of term ``factors``, as a logistic score."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a text without known terms gets the share of such texts in the sample."""
        own = [self.terms[t] for t in hashed_terms(text) if t in self.terms]
        total = self.bias
        if own:
            factors = self.factors[own]
            total += self.weights[own].sum() + 0.5 * (factors.sum(0) ** 2 - (factors**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def freedom(term: np.ndarray, doc: np.ndarray, toxic: np.ndarray, n_terms: int) -> np.ndarray:
    """How freely each term's weight and vector (two columns) may grow, up to 1, by how far it is from chance.

    Vectors keep some freedom in any case: a term may tell nothing but beside another.
    """
    rate = toxic.mean()
    docs, found = np.bincount(term, minlength=n_terms), np.bincount(term, toxic[doc], n_terms)
    # One more in the variance keeps terms of a few documents from looking clear.
    deviation = np.abs(found - docs * rate) / np.sqrt(docs * rate * (1 - rate) + 1)
    free = (deviation / CLEAR_DEVIATION) ** 3
    return np.stack([np.clip(free, 0.001, 1), np.clip(free, 0.1, 1)], 1)


def fit_factors(term: np.ndarray, doc: np.ndarray, toxic: np.ndarray, n_terms: int, steps: int = 300, rate: float = 0.05, decay: float = 0.1):
    """Bias, weights and factors minimising the logistic loss, by Adam steps with weight decay.

    ``term`` and ``doc`` name the term and the document of each occurrence, in the order of documents.
    """
    n = len(toxic)
    lengths = np.bincount(doc, minlength=n)
    starts = np.cumsum(lengths) - lengths
    noise = np.random.default_rng(7)
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    bias = np.log(share / (1 - share))
    # Steps are taken in units of each term's freedom, so decay weighs more on terms with little of it.
    scale = np.repeat(freedom(term, doc, toxic, n_terms), [1, FACTORS], axis=1).astype(np.float32)
    table = np.zeros((n_terms, FACTORS + 1), np.float32)
    table[:, 1:] = noise.normal(0, 0.05, (n_terms, FACTORS))
    first, second = np.zeros_like(table), np.zeros_like(table)
    waiting = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(waiting) < min(BATCH_DOCS, n):
            waiting = noise.permutation(n)
        batch, waiting = waiting[:BATCH_DOCS], waiting[BATCH_DOCS:]
        size = lengths[batch]
        row = np.repeat(np.arange(len(batch)), size)
        terms = term[np.arange(len(row)) + np.repeat(starts[batch] - (np.cumsum(size) - size), size)]
        free = scale[terms]
        own = table[terms] * free
        sums = np.stack([np.bincount(row, own[:, k], len(batch)) for k in range(FACTORS + 1)], 1)
        squares = np.bincount(row, (own[:, 1:] ** 2).sum(1), len(batch))
        total = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[batch]) / len(batch)
        slope = decay / n * table
        for k in range(FACTORS + 1):
            part = error[row] * free[:, k] * (1 if k == 0 else sums[row, k] - own[:, k])
            slope[:, k] += np.bincount(terms, part, n_terms)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        # Steps shrink to nothing, so that the last batches do not sway the result.
        pace = rate * (1 - step / (steps + 1))
        table -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        bias -= pace * error.sum()
    table *= scale
    return float(bias), table[:, 0].copy(), table[:, 1:].copy()


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _terms_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(hashed_terms(t)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Labels without id or mark are left out; of several labels of one document
    the toxic one counts.  With more than ``sample_rows`` labelled documents a
    fixed share of them, chosen by hash, is used.  Without any label every
    text scores one half.
    """
    marked = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    share = min(1.0, sample_rows / max(1, marked.count()))
    sample = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    # The sample is bounded by ``sample_rows``, so the texts stay where they are and the marks go to them.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Copies of a text would count its chance words many times.
    texts = texts.dropDuplicates(["text", "toxic"])
    # In the order of a hash, so that the fit does not depend on how rows are dealt to tasks.
    train = texts.select("toxic", F.xxhash64("text", "toxic").alias("h"), _terms_of("text").alias("terms")).toArrow().sort_by("h")
    if not train.num_rows:
        return FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    toxic = train["toxic"].to_numpy().astype(float)
    lists = train["terms"].combine_chunks()
    doc = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    term = lists.flatten().to_numpy()
    often = np.bincount(term, minlength=BUCKETS) >= LEAST_DOCS
    place = np.cumsum(often) - 1
    doc, term = doc[often[term]], place[term[often[term]]]
    known = np.flatnonzero(often).tolist()
    bias, weights, factors = fit_factors(term, doc, toxic, len(known))
    return FactorizationMachine({t: i for i, t in enumerate(known)}, bias, weights, factors)


def toxicity_score(machine: FactorizationMachine, text: Column) -> Column:
    """The machine's score of a text column, 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(machine.score).astype(float)

    return score(text)
