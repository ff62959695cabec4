"""The operators applied to the tables of a folder.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` whole
and returns one row for each text, piece, vector or neighbour. ``documents``
holds doc_id, text, lang and source, ``embeddings`` vec_id, embedding and label.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (
    divergence,
    embedding_groups,
    id_files,
    language,
    mixing,
    nearest,
    ngram_scores,
    packing,
    simhash,
    toxicity,
    whitening,
)
from cardlake.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(folds: int, fold: int = 2):
    """True for the documents kept from training: one fold by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all texts under a model of six sevenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model, rare, pairs = ngram_scores.train(docs.where(~held_out(7)))
    return ngram_scores.score_texts(docs, model, rare, pairs).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often and where each document occurs in the mixture of all sources."""
    docs = read(spark, folder, "documents").select("doc_id", "source", mixing.words("text").alias("words"))
    return mixing.mix_sources(docs, size=F.col("words")).select("row.*", "repeat", "position")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    model = language.fit(docs.where(~held_out(4)))
    return (docs.select("doc_id", held_out(4).alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal texts by their fingerprints."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors of one label."""
    return embedding_groups.near_duplicates(read(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and check what they hold."""
    path = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    id_files.write_token_files(read(spark, folder, "documents"), path)
    return id_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.audit(read(spark, folder, "documents"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, learned from the labels of four fifths of them."""
    docs, kept = read(spark, folder, "documents"), ~held_out(5, 0)
    net = toxicity.fit(docs.where(kept), read(spark, folder, "labels").where(kept))
    return toxicity.score_texts(docs, net).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 32 leading components, one row for each component."""
    vectors = read(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=32)
    explained = F.array(*map(F.lit, (model.variances / model.trace).tolist())).cast("array<double>")
    return (whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    F.col("deviation").cast("bigint").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
