"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.llm.decontamination import drop_contaminated
from dockwise.llm.packing import pack_documents
from dockwise.llm.quality import clean_documents
from dockwise.llm.simhash import drop_near_duplicates
from dockwise.llm.surrogates import replace_personal_data, surrogate_key
from dockwise.llm.tables import corpus_table, documents, stored
from dockwise.llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are bad or lose too much by it."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, corpus_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return replace_personal_data(docs, surrogate_key())


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
