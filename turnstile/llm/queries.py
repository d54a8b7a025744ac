"""Jobs of this subpackage over a folder of tables: each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    bpe, divergence, language, lexical_search, licenses, main_text, mixing, near_duplicates, quality, reputation, sharding, toxicity, vector_search,
)
from turnstile.sources.sinks import run_dir
from turnstile.sources.tables import read_table

#: The rank file of the tokenizer, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The quality policy in force.
POLICY = 2


#: Places on the web that are allowed or blocked whatever their reputation.
URL_RULES = [
    reputation.Rule("allow", "org/"),
    reputation.Rule("block", "example.org/es/"),
    reputation.Rule("block", "example.org/en/1"),
    reputation.Rule("allow", "com/fr/"),
    reputation.Rule("block", "com/de/"),
]

SHARDS = 40


def rank_file(folder: str | None = None) -> bytes:
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: a fifth of all, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a corpus that interleaves the sources by weight."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs).select("doc.doc_id", "doc.source", "lane", "block", "slot", "place")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text.main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, by a text model fitted on the documents."""
    model = language.fit_text_model(read_table(spark, tables_dir, "documents"))
    return language.page_languages(read_table(spark, tables_dir, "pages"), model)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    machine = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of every document, with the verdicts of the base rules and of the policy in force."""
    docs = read_table(spark, tables_dir, "documents")
    ledger = docs.select("doc_id", quality.ledger_entry(F.col("text")).alias("entry"))
    failed = F.col("entry.failed")
    return ledger.select(
        "doc_id", "entry.measures.*", (~quality.passes(failed, 1)).alias("base_failed"),
        quality.passes(failed, POLICY).alias("kept"), failed.alias("failed"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by shingles of four words, and whether it stays for the group."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    both = bpe.round_trip(spark, rank_file())
    coded = read_table(spark, tables_dir, "documents").select("doc_id", both(F.col("text")).alias("own"))
    return coded.select(
        "doc_id", (F.octet_length("own.ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("own.ids", 256).alias("ids_sha256"),
        F.sha2("own.decoded", 256).alias("decoded_sha256"),
    )


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("v"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of the pages whose first paragraph is the first line of a labelled document: ``host``, ``bad`` and ``pages``.

    ``bad`` is 1 for low quality or toxic text; where several documents begin
    alike, most of them decide.  Pages without a paragraph have no outcome;
    repeated pages count each.
    """
    plain = lambda text: F.btrim(F.regexp_replace(text, r"[\s\u00A0]+", " "))
    paragraph = F.regexp_replace(F.regexp_extract("html", r"(?is)</h1>.*?<p\b[^>]*>(.*?)(?:<br\b|</?p\b|</article|$)", 1), "<[^>]*>", "")
    for reference, character in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        paragraph = F.replace(paragraph, F.lit(reference), F.lit(character))
    marked = labels.groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    known = docs.select("doc_id", plain(F.substring_index("text", "\n", 1)).alias("opening")).filter("opening <> ''").join(marked, "doc_id")
    known = known.groupBy(F.xxhash64("opening").alias("opening")).agg((F.avg("bad") > 0.5).cast("int").alias("bad"))
    # A host's pages that begin alike are counted first, so a frequent beginning is one row for each host.
    counted = pages.select(reputation.url_parts(F.col("url"))[0].alias("host"), plain(paragraph).alias("opening")).filter("opening <> ''")
    counted = counted.groupBy("host", F.xxhash64("opening").alias("opening")).agg(F.count("*").alias("pages"))
    return counted.join(known, "opening").select("host", "bad", "pages")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's record of labelled pages."""
    pages, docs, labels = (read_table(spark, tables_dir, t) for t in ("pages", "documents", "labels"))
    record = reputation.host_reputation(page_outcomes(pages, docs, labels))
    return reputation.judge_urls(pages.select("page_id", "url"), record, URL_RULES).select("page.page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, cut along a Hilbert curve through source, language and size."""
    docs = read_table(spark, tables_dir, "documents")
    path = run_dir(spark, "document_shards")
    body = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id", "source", "lang", (F.octet_length(body) + 16).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32")
    ).write.parquet(path)
    sharded = sharding.hilbert_shards(spark.read.parquet(path), "doc_id", ["source", "lang", "size"], SHARDS)
    return sharded.select(
        "doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "doc.source", "doc.lang", "curve",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents of the corpus that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document says about the licence it is under."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", licenses.licence_scan(docs).alias("scan")).select("doc_id", "scan.*")


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each apart."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))
