"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept, as (spark, docs, tables_dir), and returns a
table.  Tables are written under ``spark.checkpoint.dir`` between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from apiary.llm.exact_duplicates import without_duplicates
from apiary.llm.line_quality import good_documents
from apiary.llm.mixing import mixed_documents
from apiary.llm.near_duplicates import without_near_duplicates
from apiary.llm.packing import packed_pieces
from apiary.llm.storage import stored
from apiary.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop boilerplate lines, and documents that are short, repetitive or depleted."""
    return good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return without_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each class of near-duplicate texts."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources in their target weights, repeating documents where needed."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and cut into sequences, with the token ids of every piece."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
