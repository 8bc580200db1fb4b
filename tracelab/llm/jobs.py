"""The corpus jobs: one function of (session, folder with ``<name>.parquet`` tables) for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.llm import bpe, language_id, licenses, lm_scoring, near_duplicates, neighbours, packing, quality, top_products, toxicity
from tracelab.llm.common import fold, labelled_sample, read_table

TOXIC_FROM = 0.7


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 2 of 4 (``held_out``)."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 1 of 3 (``held_out``)."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.train(labelled_sample(docs, labels, "toxic", toxicity.TRAINING_DOCS_PER_CLASS))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    found = read_table(spark, folder, "documents").select(
        "doc_id", bpe.encode_and_decode(F.col("text"), bpe.tokenizer_path("word_bpe_49k.json")).alias("found"))
    return found.select("doc_id", "found.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences, one row per piece."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(packing.token_pieces(docs, bpe.tokenizer_path("byte_bpe_50k.json")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each group that is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document, with the labelled good ones as the trusted sample."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.bucket_weights(docs, quality.trusted_documents(docs, read_table(spark, folder, "labels")))
    return quality.assess(docs, weights).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likelihood_ratio")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log score of every document's words under a model of all documents."""
    return lm_scoring.score(read_table(spark, folder, "documents").select("doc_id", "text"))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of largest inner product with every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products.top_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)
