"""Jobs over a folder of ``<table>.parquet`` tables: (spark, folder) to a result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import fingerprints
from adpulse.llm.html_text import page_texts
from adpulse.llm.licenses import license_notices
from adpulse.llm.mixing import mix_sources
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.neighbours import nearest_neighbours
from adpulse.llm.packing import pack
from adpulse.llm.quality import quality_scores
from adpulse.llm.sharding import assign_shards
from adpulse.llm.storage import stored
from adpulse.llm.toxicity import Network, toxicity_scores, train_on_cluster, training_sample
from adpulse.llm.whitening import whitened
from adpulse.sources.tables import read_table

#: Labels of this part of the documents are kept for judging the network.
HELD_OUT = "crc32(cast(doc_id AS STRING)) % 4 = 2"
#: The same for judging quality scores.
QUALITY_HELD_OUT = "crc32(cast(doc_id AS STRING)) % 5 = 0"
#: Score from which a text counts as good in reports.
GOOD_FROM = 0.3
#: Score from which a text counts as toxic in reports.
TOXIC_FROM = 0.3
#: Tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_network(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on the labels that aren't held out."""
    return train_on_cluster(training_sample(docs, labels.where(f"NOT ({HELD_OUT})")))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a network trained on three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    net = toxicity_network(docs, read_table(spark, folder, "labels"))
    return toxicity_scores(docs, net).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix_sources(read_table(spark, folder, "documents"))


def fingerprint_report(texts: DataFrame) -> DataFrame:
    """Compare documents with an edited version and with the next document.

    ``texts`` has doc_id, text, edited_text and next_id.
    """
    sketches = stored(texts.select(
        "doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"), fingerprints.sketch(F.col("text")).alias("a"),
        fingerprints.sketch(F.col("edited_text")).alias("b")), "sketches")
    following = sketches.select(F.col("doc_id").alias("next_id"), F.col("a").alias("c"))
    likeness = lambda x, y: fingerprints.resemblance(F.col(x), F.col(y))
    return sketches.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("a")).alias("fingerprint"),
        fingerprints.as_text(F.col("b")).alias("edited_fingerprint"), likeness("a", "b").alias("near_edited"),
        likeness("a", "c").alias("near_next"), fingerprints.distinct_shingles(F.col("a")).alias("n_shingles"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their five-word runs."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 40 shards, by document id."""
    return assign_shards(read_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find known license notices in all documents."""
    return license_notices(read_table(spark, folder, "documents"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return page_texts(read_table(spark, folder, "pages"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 main components of all embeddings, each with variance 1."""
    return whitened(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, from four fifths of the labels."""
    labels = read_table(spark, folder, "labels").where(f"NOT ({QUALITY_HELD_OUT})")
    return quality_scores(read_table(spark, folder, "documents"), labels).select(
        "doc_id", F.expr(QUALITY_HELD_OUT).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))
