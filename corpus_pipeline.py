"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.  The folder holds the
tables that stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.llm import bpe, language_id, near_duplicates, packing, quality
from tracelab.llm.common import read_table
from tracelab.session import work_folder


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; null texts and texts without letters go."""
    model = language_id.train(read_table(spark, folder, "documents"))
    found = language_id.identify(spark, model, F.col("text"))
    return docs.where(found["lang_pred"] != language_id.UNDETERMINED)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the likelihood ratio to the trusted ones."""
    weights = quality.bucket_weights(docs, quality.trusted_documents(docs, read_table(spark, folder, "labels")))
    return quality.keep_good(docs, weights)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, and one row of every document."""
    return near_duplicates.keep_one(docs, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return packing.pack(packing.token_pieces(docs, bpe.tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_identified),
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work_folder(spark, 'corpus')}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
