"""From raw documents to packed training sequences, in stages that each write a table.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep the
columns of ``documents``.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm.credentials import redact_documents
from feedmart.llm.jobs import tokenizer_path
from feedmart.llm.language_id import keep_identified, train, training_sample
from feedmart.llm.packing import pack_documents
from feedmart.llm.simhash import drop_near_duplicates
from feedmart.llm.source_mix import mixed_documents
from feedmart.session import new_work_dir


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told; missing languages are filled in."""
    return keep_identified(docs, train(*training_sample(docs)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a marker."""
    return redact_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document's pieces with their places in training sequences."""
    return pack_documents(docs, tokenizer_path(), keep_ids=True)


STAGES = [
    ("language", identified),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; each stage's table is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
