"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept, written as Parquet in between:

1. quality rules: drop failing lines, then documents that fail;
2. near duplicates: keep one document of each group;
3. repeated passages: keep the earliest occurrence of each;
4. mixing: order documents so that sources alternate by their target weights;
5. packing: token sequences of fixed length with as little left empty as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occurlab.llm.common import read_table
from occurlab.llm.mixing import in_mixed_order
from occurlab.llm.packing import pack_documents
from occurlab.llm.quality_rules import keep_clean_documents
from occurlab.llm.repeated_passages import remove_repeats
from occurlab.llm.simhash import keep_one_of_each
from occurlab.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs, shingle=3, radius=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
