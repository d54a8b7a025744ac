"""Ranked lexical search: the best documents of a whole corpus for each of many stated items.

There is no index of the documents.  All terms of the items go into one
Aho-Corasick automaton, each guarded by blanks so that it only matches whole
words, and every text is scanned with it twice: first to count how many
documents hold each term, then to score.  A term's place in the automaton
leads to the items that hold it, so one scan serves all items.  Every task
keeps its own best documents of each item, and only those are shuffled.

Items are taken in blocks of bounded size, since a block's terms are sent to
every executor; most sets of items are one block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.words import spaced

#: Documents returned for an item.
BEST = 20

#: Bytes of item texts whose terms are looked for in one scan.
BLOCK_BYTES = 16_000_000

#: Scores held at once by a task, whatever the number of items.
SCORES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class ItemTerms:
    """The terms of a block of items: term ``t`` is held by ``holders[first[t]:first[t + 1]]``, so often as ``times`` says."""

    items: list
    terms: list[str]
    first: np.ndarray
    holders: np.ndarray
    times: np.ndarray

    @staticmethod
    def of(texts: dict) -> ItemTerms:
        held: dict[str, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts.values()):
            for term, n in Counter(spaced(text).decode().split(" ")).items():
                if term:
                    held.setdefault(term, []).append((item, n))
        pairs = np.array([pair for own in held.values() for pair in own], np.int64).reshape(-1, 2)
        first = np.cumsum([0, *map(len, held.values())])
        return ItemTerms(list(texts), list(held), first, pairs[:, 0], pairs[:, 1])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every term between two blanks; built once in each Python worker."""
        built = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            built.add_word(f" {term} ", number)
        built.make_automaton()
        return built

    def counted(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of all terms of ``text``; numbers of the items' terms in it; how often each occurs."""
        plain = spaced(text)
        found = Counter(number for _, number in self.automaton.iter(plain.decode())) if self.terms else Counter()
        numbers, times = (np.fromiter(x, np.int64, len(found)) for x in (found.keys(), found.values()))
        return len(plain.split()), numbers, times

    def scores(self, found: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """The sum, for every item, of what its terms among those ``found`` are worth."""
        sizes = self.first[found + 1] - self.first[found]
        places = np.repeat(self.first[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(len(self.items), np.int64)
        np.add.at(total, self.holders[places], np.repeat(worth, sizes) * self.times[places])
        return total


def best_of_each(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of every item, equal ones by ascending id."""
    order = np.lexsort((doc_id, -score, item))
    item, score, doc_id = item[order], score[order], doc_id[order]
    starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.zeros(0, np.int64)
    place = np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item))))
    return item[place < k], score[place < k], doc_id[place < k]


def _search_block(docs: DataFrame, texts: dict, id_type: T.DataType, k: int) -> DataFrame:
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(ItemTerms.of(texts))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sent.value
        holding, docs_with_terms, all_terms = np.zeros(len(own.terms), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                n, found, _ = own.counted(text)
                holding[found] += 1
                docs_with_terms += n > 0
                all_terms += n
        seen = np.flatnonzero(holding)
        yield pd.DataFrame({"term": np.append(seen, [-1, -2]), "n": np.append(holding[seen], [docs_with_terms, all_terms])})

    # One row for each term of the block.
    counts = {r.term: r.n for r in docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(sent.value.terms))], np.int64)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sent.value
        least = np.ones(len(own.items), np.int64)
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        at_once = max(1, SCORES_AT_ONCE // max(1, len(own.items)))

        def with_best(rows: list[np.ndarray], ids: list[int]) -> tuple[np.ndarray, ...]:
            scores = np.array(rows)
            place, item = np.nonzero(scores >= least)
            new = (item, scores[place, item], np.array(ids, np.int64)[place])
            kept = best_of_each(*(np.append(a, b) for a, b in zip(best, new, strict=True)), k)
            last = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == k)
            ends = np.searchsorted(kept[0], last, side="right") - 1
            least[last] = np.maximum(1, kept[1][ends])
            return kept

        for batch in batches:
            rows, ids = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                n, found, tf = own.counted(text)
                if not len(found):
                    continue
                size = 100 - 25 + 25 * n * n_docs // n_terms
                rows.append(own.scores(found, weight[found] * (1_000_000_000 * tf // (1000 * tf + 12 * size))))
                ids.append(doc_id)
                if len(rows) == at_once:
                    best = with_best(rows, ids)
                    rows, ids = [], []
            if rows:
                best = with_best(rows, ids)
        yield pd.DataFrame({"item_id": pd.Series([own.items[i] for i in best[0]], dtype=object), "doc_id": best[2], "score": best[1]})

    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return docs.filter("doc_id is not null").mapInPandas(rank, schema)


def search(docs: DataFrame, items: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased.  Rare terms weigh more, repeats of a term count less and
    less, and long documents need more of them.  Equal scores rank by
    ascending id; documents that share no weighty term with an item are not
    ranked for it, so an item may have fewer rows, or none.

    Repeated rows of ``docs`` are documents of their own.  Rows without an id
    count in the statistics but are not ranked; those without text have no
    terms.  Repeated rows of ``items`` count once, and different texts under
    one id are one item; items without an id are left out.  Other columns are
    not looked at.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    found = []
    for block in range(blocks):
        texts: dict = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect():
            texts[row.item_id] = f"{texts[row.item_id]} {row.text}" if row.item_id in texts else row.text
        found.append(_search_block(docs, texts, items.schema["item_id"].dataType, k))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
