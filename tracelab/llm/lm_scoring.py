"""Language-model scores by stupid backoff, computed with joins.

A word scores the relative frequency of its pair with the word before it, if the
corpus has that pair often enough, and otherwise ``BACKOFF`` times its own
relative frequency.

Most of a text is made of few words and pairs.  Their counts are broadcast, so
only the other pairs are shuffled, once: their count table and the texts that
ask for them meet in the same partition.  Which words and pairs count as common
changes no score.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.session import work_folder

BACKOFF = 0.4
# Pairs seen less often in the corpus do not count as seen.
LEAST_PAIRS = 2
# Words and pairs whose counts are broadcast, and the documents among which the common pairs are looked for.
COMMON_WORDS = 500_000
COMMON_PAIRS = 250_000
SAMPLE_DOCS = 12_000


def _pairs(texts: DataFrame) -> DataFrame:
    """Rows (doc_id, before, word) of hashed words; the first word of a text follows word 0, and a null follows its last."""
    text = F.coalesce("text", F.lit(""))
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    found = F.array_remove(F.split(text, " "), "")
    placed = F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), F.col("words")).alias("before"), F.col("words").alias("word"))
    rows = texts.select("doc_id", found.alias("words")).select("doc_id", F.inline(placed))
    return rows.select("doc_id", *[F.when(F.col(x).isNotNull(), F.xxhash64(x)).otherwise(other).alias(x) for x, other in (("before", 0), ("word", None))])


def _common_pairs(corpus: DataFrame) -> DataFrame:
    """The most frequent (before, word) of a sample of documents."""
    some = corpus.sample(min(1.0, SAMPLE_DOCS / max(1, corpus.count())), seed=1)
    counted = _pairs(some).where("word IS NOT NULL").groupBy("before", "word").count().where("count > 1")
    return counted.orderBy(F.desc("count"), "before", "word").limit(COMMON_PAIRS).select("before", "word")


def score(docs: DataFrame, corpus: DataFrame | None = None, least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """Rows (doc_id, n_words, score) for ``docs``; ``score`` is the mean log score of a word.

    Both inputs have ``doc_id`` and ``text``; without ``corpus``, ``docs`` are
    scored against themselves, which shuffles their pairs once instead of twice.
    Words end at white space.  The first word of a text follows an empty one.
    Words that the corpus lacks count as seen once.  Rows that share an id are one
    document; null and empty texts have 0 words and a null score.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "lm_scoring")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(os.path.join(folder, name))
        return spark.read.schema(table.schema).parquet(os.path.join(folder, name))

    # how often each word comes and how often it ends a text, with the common pairs counted apart
    source = docs if corpus is None else corpus
    common = F.broadcast(_common_pairs(source).withColumn("common", F.lit(True)))
    counts = stored(_pairs(source).join(common, ["before", "word"], "left").groupBy(
        F.coalesce("word", "before").alias("word"), F.when(F.col("common"), F.col("before")).alias("before")).agg(
        F.count("word").alias("n"), F.count_if(F.col("word").isNull()).alias("ends")), "counts")
    total, texts = counts.where("word != 0").agg(F.sum("n"), F.sum("ends")).first()
    total = total or 1
    words = counts.where("word != 0").groupBy("word").agg(F.sum("n").alias("word_n"), (F.sum("n") - F.sum("ends")).alias("context_n"))
    start = spark.range(1).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("word_n"), F.lit(texts or 0).cast("long").alias("context_n"))
    words = stored(words.unionByName(start), "words")

    # common words get small numbers, which shuffle in fewer bytes than hashes
    often = F.greatest("word_n", "context_n")
    top = words.where(often > total / (20 * COMMON_WORDS)).orderBy(often.desc(), "word").limit(COMMON_WORDS)
    numbered = stored(top.withColumn("number", F.row_number().over(Window.orderBy("word")).cast("long")), "numbers")
    known = F.broadcast(counts.where(F.col("before").isNotNull() & (F.col("n") >= least_pairs)).select("before", "word", "n"))
    known = stored(words.select(F.col("word").alias("before"), "context_n").join(known, "before").select(
        "before", "word", F.log(F.col("n") / F.col("context_n")).alias("pair_score")), "pairs")

    def other_pairs(texts: DataFrame) -> DataFrame:
        numbers = F.broadcast(numbered.select("word", "number"))
        rows = _pairs(texts).where("word IS NOT NULL").join(F.broadcast(known), ["before", "word"], "left_anti")
        rows = rows.join(numbers.select(F.col("word").alias("before"), F.col("number").alias("before_number")), "before", "left")
        return rows.join(numbers, "word", "left").select(
            "doc_id", F.coalesce("before_number", "before", F.lit(0)).alias("before"), F.coalesce("number", "word", F.lit(0)).alias("word"))

    # both counting and asking read doc_id, so that a corpus scored against itself is shuffled once for both
    asked = other_pairs(docs).repartition("before", "word")
    counted = asked if corpus is None else other_pairs(corpus)
    counted = counted.groupBy("before", "word").agg((F.count("doc_id") + F.count_if(F.col("doc_id").isNull())).alias("n"))
    asked = asked.join(counted.where(F.col("n") >= least_pairs).hint("shuffle_hash"), ["before", "word"], "left")

    # a seen pair still lacks the count of its first word, any other that of its second
    seen = F.col("n").isNotNull()
    asked = asked.select("doc_id", seen.alias("seen"), F.when(seen, F.col("before")).otherwise(F.col("word")).alias("word"),
                         F.when(seen, F.log("n")).otherwise(math.log(BACKOFF / total)).alias("part"))
    lacking = F.when(F.col("seen"), -F.log("context_n")).otherwise(F.log(F.coalesce("word_n", F.lit(1))))
    numbers = F.broadcast(numbered.select(F.col("number").alias("word"), "word_n", "context_n"))
    rare = F.col("word_n").isNull()
    # what is already complete (``seen`` is null) needs no word, only a key that spreads it
    spread = F.pmod(F.hash("doc_id"), F.lit(1000)).cast("long")
    summed = asked.join(numbers, "word", "left").groupBy(
        "doc_id", F.when(rare, F.col("word")).otherwise(spread).alias("word"), F.when(rare, F.col("seen")).alias("seen")).agg(
        F.count("*").alias("n_words"), F.sum(F.col("part") + F.when(rare, 0.0).otherwise(lacking)).alias("total"))
    rest = summed.join(words, "word", "left").select(
        "doc_id", "n_words", (F.col("total") + F.when(F.col("seen").isNull(), 0.0).otherwise(F.col("n_words") * lacking)).alias("total"))

    sure = _pairs(docs).join(F.broadcast(known), ["before", "word"]).groupBy("doc_id").agg(
        F.count("*").alias("n_words"), F.sum("pair_score").alias("total"))
    every = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("double").alias("total"))
    return every.unionByName(sure).unionByName(rest).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), (F.sum("total") / F.sum("n_words")).alias("score"))
