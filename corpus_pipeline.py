"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` names the stages in order.  Each takes what the one before it kept,
as a table with the columns of ``documents``; ``run`` writes every stage's
result to the shared folder and hands it on, so a lost executor never sets the
job back by more than a stage.

The stages also take rows without an id, a text or a source, repeated rows and
empty tables, and pass other columns through, whatever their names.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import bpe, mixing, near_duplicates, quality, toxicity
from turnstile.llm.queries import POLICY, held_out, rank_file
from turnstile.sources.sinks import run_dir
from turnstile.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule in force; a document without text breaks one."""
    return docs.filter(quality.passes(quality.ledger_entry(F.col("text"))["failed"], POLICY))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model fitted on four fifths of the labelled documents among them.

    Without labelled documents nothing can be told apart and all stay.
    """
    machine = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    if not machine.terms:
        return docs
    return docs.filter(toxicity.toxicity_score(machine, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and rows without an id."""
    found = near_duplicates.near_duplicates(docs)
    dropped = found.filter(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    n, ids = docs.agg(F.count("doc_id"), F.countDistinct("doc_id")).first()
    if n == ids:
        return kept
    # Rows that repeat an id are copies too: one of them stays.
    return kept.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.filter("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch follows the sources' weights."""
    return mixing.in_mixed_order(mixing.mix(docs))


def in_given_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``position``, which ascends in the order of the rows.

    Spark reads the files of a table by size, so for rows read from files the
    order is that of the file names and of the rows in each file.
    """
    try:
        rows = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:  # not read from files
        return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("position"))
    # One row for each file; numbers in names count as numbers, since part-100000 comes after part-99999.
    sizes = {r.file: r["count"] for r in rows.groupBy("file").count().collect()}
    starts, start = [], 0
    for file in sorted(sizes, key=lambda name: [int(x) if x.isdigit() else x for x in re.split(r"([0-9]+)", name)]):
        starts.append((file, start))
        start += sizes[file]
    first = docs.sparkSession.createDataFrame(starts, "file string, start long")
    return rows.join(F.broadcast(first), "file").select("doc_id", "text", (F.col("start") + F.col("row")).alias("position"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers); ``position`` ascends in the order given."""
    encode = bpe.encoder(spark, rank_file())
    return in_given_order(docs).select("doc_id", encode(F.col("text")).alias("ids"), "position").select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "position"
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the encoded corpus; sorted by ``position`` it is mixed."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
