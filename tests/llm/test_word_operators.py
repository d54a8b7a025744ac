"""Ranked search, licence scan and source divergence on made-up rows, each against a plain recomputation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizer

from turnstile.llm import divergence, lexical_search, licenses, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, rank int, item string"


def lowered(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def made_up_rows(n: int = 90) -> list[tuple]:
    """Invented texts with copies, repeated rows, ties, odd characters and nulls; the last columns bear names the operators use."""
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ß", "naïve", "数据", "x1y2", "İ"]
    texts = [rnd.choice((" ", ", ", "\n", " - ")).join(rnd.choice(words) for _ in range(rnd.choice((1, 5, 40)))) for _ in range(n)]
    texts += [None, "", " \t!?", texts[0], texts[0], texts[3].upper(), "w1 " * 30_000, "\x7f|w2|`w2`"]
    rows = [(i, t, (None, "en", "de")[i % 3], (None, "web", "books", "ö", "b")[i % 5], 7, "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "w1 w2", "en", "no terms", 7, "x"), (500, "!", "fr", "alone", 7, "x"), (501, None, "fr", "other", 7, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(5)


def ranked_plainly(rows, items, k):
    terms = [(r[0], Counter(TERM.findall(lowered(r[1])))) for r in rows]
    size = [sum(t.values()) for _, t in terms]
    n_docs, n_terms = sum(n > 0 for n in size), sum(size)
    holding = Counter(w for _, t in terms for w in t)
    for item, text in items.items():
        found = []
        for (doc_id, tf), n in zip(terms, size, strict=True):
            score = 0
            for w in TERM.findall(lowered(text)):
                if w in tf:
                    worth = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                    score += worth * (1_000_000_000 * tf[w] // (1000 * tf[w] + 12 * (75 + 25 * n * n_docs // n_terms)))
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("block_bytes", [10**6, 40])
def test_search_matches_scoring_every_document(spark, docs, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 20)
    items = {1: "W1 w2, w3 w3", 2: "é İ", 3: "none-of-these", 4: "w5 " * 20, 5: "w1 x1y2\n数据 NAÏVE", 6: "!"}
    rows = [*items.items(), (1, items[1]), (7, None), (None, "w1")]
    got = lexical_search.search(docs, spark.createDataFrame(rows, "item_id int, text string"), 12, block_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(ranked_plainly(made_up_rows(), items, 12))


def test_search_of_empty_tables_gives_no_rows(spark, docs):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


# Made-up documents around real licence notices.
NOTICE = next(n.text for n in licenses.NOTICES if n.text.startswith("Permission is hereby granted"))
LICENSED = [
    ("Apache License or MIT\nlicense, mit-LICENSE", "apache,mit", "apache,mit", (0, 5, 3)),
    ("general public licenses", "", "", (None, None, 0)),
    (f"filler {NOTICE} filler", "", "mit", (None, None, 0)),
    ("/* " + NOTICE.replace("use, copy", "freely use, copy").replace("merge, ", "") + " */", "", "mit", (None, None, 0)),
    (NOTICE.replace("without restriction", "within limits"), "", "", (None, None, 0)),
    (" ".join(reversed(NOTICE.split())), "", "", (None, None, 0)),
    ("Some art. Licensed under CC BY-NC 4.0.", "", "cc-by-nc", (None, None, 0)),
    ("under the terms of the GNU Lesser General Public License", "gpl", "gpl,lgpl", (7, 7, 1)),
    ("x " * 50_000 + "Released under the MIT License", "mit", "mit", (50_003, 50_003, 1)),
    ("permission license software " * 300, "", "", (None, None, 0)),
    (None, "", "", (None, None, 0)),
    (" . ", "", "", (None, None, 0)),
]


def test_licences_are_found_by_name_and_by_notice(spark):
    table = spark.createDataFrame([(i, row[0], "mine") for i, row in enumerate(LICENSED * 2)], "doc_id long, text string, labels string")
    got = {r.doc_id: r.scan for r in table.select("doc_id", licenses.licence_scan(table).alias("scan")).collect()}
    for i, (text, named, labels, places) in enumerate(LICENSED * 2):
        scan = got[i]
        assert (scan.base_labels, scan.labels, (scan.first_word, scan.last_word, scan.n_base)) == (named, labels, places), text
        assert scan.n_words == len(TERM.findall(text or "")) and 0 <= scan.score <= 1 and (scan.score > 0) == bool(labels)
    assert got[2].notices[0].first_word == 1
    assert table.limit(0).select(licenses.licence_scan(table.limit(0))).collect() == []


def test_every_notice_is_found_in_itself():
    index = licenses.LicenceIndex({})
    for notice in licenses.NOTICES:
        assert notice.label in index.scan(notice.text)["labels"].split(","), notice.text


def apart_plainly(rows, least_docs, best_terms):
    used, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = Counter(LETTERS.findall(lowered(text)))
        used[lang or "", source or ""].update(terms)
        holding[lang or ""].update(terms.keys())
    for lang in holding:
        kept = [w for w, n in holding[lang].items() if n >= least_docs]

        def frequencies(n):
            return {w: 1 + 10**9 * (n[w] + 1) // (sum(n[w] for w in kept) + len(kept)) for w in kept}

        p = {source: frequencies(n) for (own, source), n in used.items() if own == lang}
        q = frequencies(sum((n for (own, _), n in used.items() if own == lang), Counter()))
        for source in p:
            pairs = [(-sum((p[source][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o.encode()) for o in p if o != source]
            high = [(-((p[source][w] - q[w]) ** 2 // q[w]), w.encode()) for w in kept if used[lang, source][w] and p[source][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(high)[:best_terms])):
                yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("terms_at_once", [10**6, 30])
def test_divergence_matches_comparing_all_terms(docs, terms_at_once):
    got = divergence.source_divergence(docs, best_terms=9, terms_at_once=terms_at_once).collect()
    assert sorted(map(tuple, got)) == sorted(apart_plainly(made_up_rows(), 3, 9))


def test_rare_terms_cost_no_further_vectorizers(spark, monkeypatch):
    fits = []
    monkeypatch.setattr(divergence, "CountVectorizer", lambda **kw: fits.append(kw) or CountVectorizer(**kw))
    # Made-up texts: two terms that all have, and forty that one text has each.
    rare = ["".join(chr(97 + int(d)) for d in f"{i:03}") for i in range(40)]
    lines = "".join(f"both words {' '.join(rare[i::4])}\n" for i in range(4))
    counts, names = divergence.term_counts(spark.createDataFrame([("en", "web", lines)], "lang string, source string, lines string"), terms_at_once=10)
    found = counts.join(names, ["lang", "term"]).select("lang", "source", "item", "n").collect()
    assert sorted(map(tuple, found)) == [("en", "web", "both", 4), ("en", "web", "words", 4)]
    assert len(fits) == 1


def test_neighbouring_texts_of_a_source_share_a_row():
    texts = [("en", "a", "One, two\n"), ("en", "a", "\n"), ("en", "b", "É3x\n"), ("fr", "b", "Z\n")]
    batch = pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "text"), t, strict=True)) for t in [("de", "a", "cut off\n"), *texts]])
    got = [tuple(row.values()) for part in divergence._terms_in_lines(iter([batch[:0], batch[1:]])) for row in part.to_pylist()]
    assert got == [("en", "a", "one  two\n\n"), ("en", "b", "É x\n"), ("fr", "b", "z\n")]


def test_pairs_of_common_terms_add_up_in_parts_of_any_size(monkeypatch):
    rnd = random.Random(3)
    terms = [[{"group": g, "p": rnd.randrange(50, 99), "p0": 9 + g} for g in rnd.sample(range(8), size)] for size in (2, 8, 1, 5, 7)]
    batch = pa.RecordBatch.from_pydict({c: [[own[c] for own in term] for term in terms] for c in ("group", "p", "p0")})
    want: Counter = Counter()
    for term in terms:
        for a in term:
            for b in term:
                want[a["group"], b["group"]] += sum(
                    sign * ((x - y) ** 2 // y)
                    for sign, x, y in ((1, a["p"], b["p"]), (-1, a["p"], b["p0"]), (-1, a["p0"], b["p"]), (1, a["p0"], b["p0"]))
                )
    for at_once in (10**6, 11, 1):
        monkeypatch.setattr(divergence, "PAIRS_AT_ONCE", at_once)
        got: Counter = Counter()
        for part in divergence._of_common_terms(iter([batch])):
            for row in part.to_pylist():
                got[row["a"], row["b"]] += row["value"]
        assert dict(got) == dict(want)


def test_divergence_without_terms_or_rows(docs):
    got = divergence.source_divergence(docs.filter("lang = 'fr'")).collect()
    assert sorted(map(tuple, got)) == [("fr", "alone", "pair", "other", 0, 1), ("fr", "other", "pair", "alone", 0, 1)]
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_registered_jobs_over_a_folder_of_tables(spark, sf001):
    ranked = queries.ranked_documents(spark, sf001)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"] and ranked.count() == 40 * 20
    found = queries.document_licenses(spark, sf001)
    assert found.columns[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert found.count() == 200
    assert queries.divergence_of_sources(spark, sf001).columns == ["lang", "source", "part", "item", "value", "rank"]
