"""Corpus operators on small made-up rows, checked by brute force, by round trips and on odd input."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from turnstile.llm import bpe, language, mixing, near_duplicates, quality, queries, reputation, sharding, toxicity, vector_search
from turnstile.llm.main_text import main_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Invented prose with copies, near copies, repeated passages and odd cases."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(rnd.choice(words) for _ in range(rnd.choice((3, 30, 80, 200)))) for _ in range(n)]
    for i in range(0, n, 3):
        own = texts[i].split(" ")
        for _ in range(rnd.choice((0, 1, 2, 4))):
            own[rnd.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    passage = " ".join(words[:12])
    texts += [f"{passage}\n{passage}\nx\t{passage}", "A\x0bb  c d\n\n#$ |x|", "", " \n\t ", None, None, "one two", "ONE two", "a" * 5000, texts[1]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 7 and 1}", len(t or "")) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS)


def test_measurements_match_brute_force(docs):
    for row in docs.select("text", quality.ledger_entry(F.col("text")).alias("e")).collect():
        text, m = row.text or "", row.e.measures
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (m.n_dup_lines, m.n_symbols) == (len(lines) - len(set(lines)), sum(text.count(c) for c in "#*$%&|<>"))


def test_ablation_counts_documents_that_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failed long")
    got = {r.rule: (r.rejected, r.rejected_alone) for r in quality.ablation(ledger, 1).collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_match_brute_force(docs, n):
    def shingles(text):
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates.near_duplicates(docs.withColumn("component_id", F.lit(1)), n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in near_duplicates.components(links).collect()} == {(i, 1) for i in range(2, 41)}


def test_byte_pairs_match_tiktoken_and_decode_to_the_text(spark, docs):
    ranks = queries.rank_file()
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    want = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    long_runs = [("ab" * 3000,), ("aaab" * 999 + "!" * 777,), ("éèê" * 500,), ("中文字符 \r\n\n  x",), (" " * 3000,), ("<|endoftext|>",)]
    texts = docs.select("text").union(spark.createDataFrame(long_runs, "text string"))
    ids = texts.select("text", bpe.encoder(spark, ranks)(F.col("text")).alias("ids"))
    for row in ids.select("text", "ids", bpe.decoder(spark, ranks)(F.col("ids")).alias("back")).collect():
        assert bytes(row.back).decode() == (row.text or "")
        assert memoryview(bytes(row.ids)).cast("I").tolist() == want.encode_ordinary(row.text or "")
    for row in texts.select("text", bpe.round_trip(spark, ranks)(F.col("text")).alias("both")).collect():
        assert bytes(row.both.decoded).decode() == (row.text or "")
        assert memoryview(bytes(row.both.ids)).cast("I").tolist() == want.encode_ordinary(row.text or "")


def test_every_stretch_of_the_mix_follows_the_weights(spark):
    rows = [(i, "big" if i < 700 else "small" if i < 980 else None) for i in range(1000)]
    table = spark.createDataFrame(rows, "slot long, source string")  # a column named like one of the operator's own
    weights = {"big": 3.0, "small": 2.0}
    mixed = mixing.mix(table, weights=weights, block_docs=4).collect()
    assert sorted(r.doc.slot for r in mixed) == list(range(1000))
    lane_of = {r.slot: r.lane for r in mixed}
    assert len({(r.slot, r.place) for r in mixed}) == 1000 and sorted(lane_of) == list(range(250))
    share = {0: 3.0, 1: 2.0, 2: 5.0 / 980 * 20}
    done = Counter()
    for slot in range(200):
        done[lane_of[slot]] += 1
        if done[1] == 70:
            break
        assert all(abs(done[lane] - (slot + 1) * share[lane] / sum(share.values())) < 1 for lane in share)


def test_equal_sources_stay_within_a_block_of_their_share():
    for n in (3, 7, 999):
        share = mixing.shares_of_cycle(dict.fromkeys(range(n), 1.0))
        assert len(set(share.values())) == 1
    rows = mixing.schedule(dict.fromkeys(range(3), 7000), dict.fromkeys(range(3), 0.2))
    lane_of = {}
    for lane, first, end, first_slot, cycle, share, slots in rows:
        for block in range(first, end):
            cycles, rest = divmod(block - first, share)
            lane_of[first_slot + cycles * cycle + slots[rest]] = lane
    done = Counter()
    for slot in range(20_000):
        done[lane_of[slot]] += 1
        assert all(abs(done[lane] - (slot + 1) / 3) < 1 for lane in range(3))


@pytest.mark.parametrize("weighted", [False, True])
def test_many_small_sources_are_mixed_too(spark, weighted):
    # 1,200 sources of 8 documents each; with weights, the second half shall come up three times as often.
    docs = spark.range(9600).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 1200).alias("source"))
    weights = {f"s{k}": 1.0 if k < 600 else 3.0 for k in range(1200)} if weighted else None
    mixed = sorted(mixing.mix(docs, weights=weights, block_docs=1).collect(), key=lambda r: (r.slot, r.place))
    assert sorted(r.doc.doc_id for r in mixed) == list(range(9600))
    start = Counter(r.doc.source for r in mixed[:2400])
    if weighted:
        assert all(abs(start[f"s{k}"] - (1 if k < 600 else 3)) <= 1 for k in range(1200))
    else:
        assert set(start.values()) == {2} and len(start) == 1200


def test_toxicity_finds_insults_in_documents_not_fitted_on(spark):
    # Invented sentences; the insults stand for any term that goes with the label.
    rnd = random.Random(2)
    plain = [f"term{i}" for i in range(300)]
    rows = []
    for i in range(400):
        words = [rnd.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            words[rnd.randrange(40)] = rnd.choice(("Moron,", "idiot"))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity(table, table.filter("doc_id < 300").select("doc_id", "toxic"))
    scored = table.filter("doc_id >= 300").select("toxic", toxicity.toxicity_score(machine, F.col("text")).alias("p")).collect()
    assert sum((r.p >= 0.5) == bool(r.toxic) for r in scored) >= 98
    nothing = toxicity.fit_toxicity(table, table.filter("false"))
    assert nothing.score(None) == nothing.score("idiot") == 0.5


def test_toxicity_learns_from_few_labels(spark):
    # Invented sentences; the insults stand for any term that goes with the label.
    rnd = random.Random(4)
    rows = []
    for i in range(160):
        words = [f"term{rnd.randrange(300)}" for _ in range(40)]
        if i % 8 == 0:
            words[5:7] = rnd.sample(("moron", "idiot", "scum", "clown", "pathetic"), 2)
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity(table, table.filter("doc_id < 80").select("doc_id", "toxic"))
    scores = {i: machine.score(text) for i, text, _ in rows[80:]}
    assert min(scores[i] for i in scores if i % 8 == 0) > max(scores[i] for i in scores if i % 8)


def test_toxicity_of_words_that_are_toxic_only_together():
    # Of two words, one alone is as harmless as it is toxic to have both or none: neither tells anything by itself.
    n = 400
    has = [[w for w in (0, 1) if i >> w & 1] + [2 + i % 7, 9 + i % 11] for i in range(n)]
    toxic = np.array([float(i % 4 in (0, 3)) for i in range(n)])
    doc, term = np.array([(i, t) for i, own in enumerate(has) for t in own]).T
    machine = toxicity.FactorizationMachine({}, *toxicity.fit_factors(term, doc, toxic, 20))
    total = [machine.bias + machine.weights[own].sum() + 0.5 * ((machine.factors[own].sum(0) ** 2) - (machine.factors[own] ** 2).sum(0)).sum() for own in has]
    assert np.mean((np.array(total) > 0) == toxic) > 0.95


def test_vector_search_matches_all_products(spark):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(0, 0.3) for _ in range(20)]) for i in range(300)] + [(300, None), (301, [None] * 20), (302, [float("nan")] * 20)]
    rows += [(400 + i, rows[5][1]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("v"))
    whole = {r.vec_id: r.v for r in table.collect() if r.v}
    assert len(whole) == 330
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in whole if i != q)
        want |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0).collect()} == want
    assert vector_search.top_k(table.filter("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_hilbert_neighbours_are_one_step_apart(spark):
    cells = spark.range(4096).select(F.array(*[(F.shiftright("id", 4 * d) % 16).cast("int") for d in range(3)]).alias("cell"))
    cells = cells.select("cell", sharding.hilbert_index(F.col("cell"), 3).alias("at")).orderBy("at").collect()
    assert [c.at for c in cells] == list(range(4096))
    assert all(sum(abs(x - y) for x, y in zip(a.cell, b.cell, strict=True)) == 1 for a, b in zip(cells, cells[1:], strict=False))


def test_shards_are_even_and_gapless(spark, docs):
    odd = docs.withColumn("curve", F.lit("taken")).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    slots = defaultdict(list)
    for r in sharding.hilbert_shards(odd, "doc_id", ["source", "lang", "n_chars"], 7).collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.hilbert_shards(odd.filter("false"), "doc_id", ["source", "n_chars"], 7).count() == 0


def test_urls_are_judged_by_rule_then_by_host(spark):
    urls = ["https://WWW.Bad.test/a?x", "http://fine.test/a#b", "https://m.example.org/es/1", "https://x.org", "no url", None, "ftp://é.com/de/#"]
    pages = spark.createDataFrame(list(enumerate(urls)), "verdict int, url string")
    outcomes = spark.createDataFrame([("www.bad.test", 1)] * 50 + [("fine.test", 0)] * 50 + [(None, 1), ("a.org", None)], "host string, bad int")
    got = {r.page.verdict: (r.host, r.path, r.rule, r.verdict) for r in
           reputation.judge_urls(pages, reputation.host_reputation(outcomes), queries.URL_RULES).collect()}
    assert got == {
        0: ("www.bad.test", "/a", None, "block"), 1: ("fine.test", "/a", None, "allow"),
        2: ("m.example.org", "/es/1", "example.org/es/", "block"), 3: ("x.org", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("é.com", "/de/", "com/de/", "block"),
    }
    assert reputation.host_reputation(outcomes.filter("false")).count() == 0


def test_pages_take_the_outcome_of_the_document_they_begin_like(spark):
    begin = "A first line that is longer than sixty characters, so that its end tells it from another"
    docs = spark.createDataFrame([(1, f"{begin} one & more.\nx"), (2, f"{begin} two.\ny"), (3, None), (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 0, 1)], "doc_id long, quality int, toxic int")
    html = "<h1>A first line</h1><p><b>{}</b><br>x</p>"
    rows = [("http://a.org/1", html.format(f"{begin}  one &amp; more.")), ("http://a.org/1", html.format(f"{begin} one &amp; more.")),
            ("http://a.org/2", html.format(f"{begin} two.")), ("http://b.org/", html.format("")), ("http://b.org/", None), (None, html.format(f"{begin} two."))]
    found = queries.page_outcomes(spark.createDataFrame(rows, "url string, html string"), docs, labels)
    assert sorted(map(tuple, found.collect())) == [("", 0, 1), ("a.org", 0, 1), ("a.org", 1, 2)]
    record = {r.host: r.pages for r in reputation.host_reputation(found).collect()}
    assert record == {"": 1, "a.org": 3}


def test_every_language_is_learnt_from_its_own_documents(spark):
    # 70 made-up languages, each with letters of its own; one is a thousand times as frequent as the others.
    say = lambda k: " ".join(chr(0x4E00 + 40 * k + i) * 3 for i in range(30))
    rows = [(k, say(k), f"l{k:02}") for k in range(70)] + [(100 + i, say(0), "l00") for i in range(1000)]
    model = language.fit_text_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=50)
    assert len(model.languages) == 70
    assert all(model.languages[model.posterior(say(k)).argmax()] == f"l{k:02}" for k in range(70))


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<title>t</title><div id=nav><a href=x>menu</a></div><div><div class=post><h1>A &amp; B</h1>
      <p>First <b>bold</b>  paragraph of some length, with words.<p>Second&nbsp;one, longer than the first by a few words.
      <ul><li>one<li>two</ul></div><div class="comments"><p>A reader writes at length about something else.</p></div></div>
      <div class="cookie-notice">We use cookies for many things.</div><footer>imprint</footer>"""
    want = "A & B\nFirst bold paragraph of some length, with words.\nSecond one, longer than the first by a few words.\none\ntwo"
    assert main_text(page) == want
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("<nav>menu</nav><article>Short.</article><aside>More of other things</aside>") == "Short."
    assert main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='post with-comments'", "form id=search", "div id=page-search"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_survives_a_wrapper_named_like_a_side_part(wrapper, tag):
    words = "A paragraph of the article with some length to it, and a few words more."
    side = "<div class=comments><article>A reader says little.</article></div>" if tag != "div" else "<div class=comments>A reader.</div>"
    page = f"<body><nav>menu</nav><{wrapper}><{tag}><p>{words}</p><p>{words}</p></{tag}>{side}</{wrapper.split()[0]}><footer>imprint</footer>"
    assert main_text(page) == f"{words}\n{words}"


def test_main_text_tells_the_article_from_its_comments():
    own, said = "A short article.", "A reader comments at much greater length than the article has, and goes on."
    for comment in (f"<div id=comments><article class=comment><p>{said}</article></div>", f"<section class=comments><article>{said}</article></section>"):
        assert main_text(f"<body><article><p>{own}</article>{comment}") == own
        assert main_text(f"<main><article><p>{own}</p>{comment}</article></main>") == own


def test_main_text_keeps_parts_of_the_article_with_telling_names():
    page = """<article><h1 id=search>Search</h1><p class=related-work>Others did it.</p><h2 id="search-algorithms">Algorithms</h2>
      <section id="side-effects"><p>There are <a href=x>some</a>.</section><p class=ad>Buy!</p><div class=related-posts><a href=y>More</a></div></article>"""
    assert main_text(page) == "Search\nOthers did it.\nAlgorithms\nThere are some."


def test_main_text_of_deep_pages_takes_time_by_their_length():
    start = time.process_time()
    text = main_text("<p>open<table><tr><td>" + "<div>" * 20_000 + "<p>one<div>two</div>" * 5_000)
    assert text.count("\n") == 9_999 and time.process_time() - start < 5


def test_languages_join_text_markup_and_host(spark):
    said = {"en": "the weather is fine and we walk through the town", "de": "das wetter ist schön und wir gehen durch die stadt"}
    learnt = spark.createDataFrame([(i, said[k], k) for i, k in enumerate(["en", "de"] * 10)], "doc_id long, text string, lang string")
    rows = [(i, f"http://{k}.test/{i}", f"<html lang='{k}'><p>{said[k]}") for i, k in enumerate(["en", "de"] * 10)]
    rows += [(90, "http://de.test/x", "<html lang=de>1 2 3"), (91, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language.page_languages(pages, language.fit_text_model(learnt)).collect()}
    assert len(got) == 22 and all(got[i] == ("en", "de")[i % 2] for i in range(20)) and got[90] == "de"
    unknown = language.page_languages(pages, language.fit_text_model(learnt.filter("false")))
    assert {r.lang for r in unknown.collect()} == {None}


def test_stages_take_odd_rows_and_empty_tables(spark, docs, sf001):
    odd = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "x y z " * 30, None, None, None)], DOCS)).withColumn("dropped_id", F.lit(1))
    for table in (odd, odd.filter("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, sf001).columns == table.columns, name
            stage(spark, table, sf001).write.format("noop").mode("overwrite").save()
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, sf001).select("doc_id").collect()
    assert len({r.doc_id for r in kept}) == len(kept)
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.encode_texts(spark, odd, sf001).count() == odd.count()


def test_encoded_documents_keep_their_place_across_files(spark, tmp_path):
    # Later files are larger, so they are read first.
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int")).alias("text"))
    rows.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixed")
    read = spark.read.parquet(f"{tmp_path}/mixed")
    assert [r.doc_id for r in read.select("doc_id").collect()] != list(range(600))
    corpus_pipeline.encode_texts(spark, read, "").write.parquet(f"{tmp_path}/encoded")
    encoded = spark.read.parquet(f"{tmp_path}/encoded").select("doc_id", "position").collect()
    assert len(encoded) == 600 and all(r.position == r.doc_id for r in encoded)
    assert corpus_pipeline.encode_texts(spark, rows, "").filter("position is null").count() == 0
