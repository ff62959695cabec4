"""A training corpus from raw documents, in four stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage
before it kept, and the folder of raw tables. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import jobs, language, mixing, packing, simhash
from cardlake.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts in which no language can be told."""
    return language.keep_known(docs, language.fit(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return simhash.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources; none is lost."""
    return mixing.mix_sources(docs).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in token sequences of equal length."""
    # The workers still hold memory of the stages before.
    return packing.pack_documents(docs, remembered_words=250_000)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written beneath
    the shared work folder and read again by the next."""
    docs = jobs.read(spark, folder, "documents")
    base = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
