"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept. Results are written as
Parquet between stages, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.llm.cleaning_rules import clean_documents
from carelens.llm.mixing import mixed_documents
from carelens.llm.near_duplicates import keep_one_of_each
from carelens.llm.packing import packed_documents
from carelens.llm.pseudonyms import pseudonymised_documents
from carelens.llm.tables import read_table, stored
from carelens.llm.text_tokens import tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pseudonymised_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"), neighbours=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the packing plan."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
