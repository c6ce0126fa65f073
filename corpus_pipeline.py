"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps; the last returns packed pieces with their token ids.  ``run`` writes the
result of each stage and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.jobs import TOXIC_FROM, tokenizer_path, toxicity_network
from adpulse.llm.mixing import mixed_documents
from adpulse.llm.near_duplicates import without_near_duplicates
from adpulse.llm.packing import pack
from adpulse.llm.storage import passing_tables, stored, unused_name
from adpulse.llm.toxicity import toxicity_scores
from adpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that count as toxic in reports."""
    net = toxicity_network(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity_scores(docs, net, score_col=score).where(f"{score} < {TOXIC_FROM}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources meet their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return pack(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
