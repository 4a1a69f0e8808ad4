"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as a written table.
All but the last return the columns of ``documents``; the last returns where
each piece of each document lies in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinesql.llm.near_text import drop_near_duplicates
from cinesql.llm.packing import VOCABULARY, pack_documents
from cinesql.llm.personal_data import mask_personal_data
from cinesql.llm.quality_ranking import keep_good
from cinesql.llm.quality_rules import keep_by_rules
from cinesql.llm.tables import read_table, written


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score below the threshold learned from labelled pairs."""
    return keep_good(docs, read_table(spark, root, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are worded unlike trusted ones."""
    return keep_by_rules(docs, read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``, writing each one's result to the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
