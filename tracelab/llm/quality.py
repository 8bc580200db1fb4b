"""Document quality: counting rules, then a hashed n-gram likelihood ratio.

Words and word pairs are hashed into buckets, whose number follows that of the
trusted ones: in too few, junk shares its buckets with ordinary words and passes;
in too many, ordinary words that trusted documents happen to lack count as junk.
A text scores the mean log ratio of its buckets' frequency in trusted documents to
that in the whole corpus; texts made of what trusted documents lack fall far below
zero.
Everything is a Spark expression on the row: texts are never shuffled, and only
the bucket counts leave the tasks.  Their number is bounded with that of the
trusted documents, of which ``TRUSTED_DOCS`` are enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.common import labelled_sample, put_back, set_apart

# Trusted documents that the target frequencies are counted on; the corpus is counted whole.
TRUSTED_DOCS = 10_000
# Words and word pairs of trusted documents, repeated ones included, for each bucket.
TRUSTED_PER_BUCKET = 10
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Mean log ratio from which a text is kept.
THRESHOLD = -0.15
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _extended(windows: Column, words: Column, size: int) -> Column:
    """Hashes of the windows of ``size + 1`` words, from those of ``size`` words and of the words."""
    left = F.greatest(F.size(words) - size, F.lit(0))
    return F.zip_with(F.slice(windows, 1, left), F.slice(words, size + 1, left), lambda a, b: F.xxhash64(a, b))


def with_hashes(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the array ``words`` and the hashes ``one`` and ``two`` of its words and word pairs."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    docs = docs.withColumn("words", words).withColumn("one", F.transform("words", lambda x: F.xxhash64(x)))
    return docs.withColumn("two", _extended(F.col("one"), F.col("one"), 1))


def bucket(hashed: Column, buckets: int) -> Column:
    return F.pmod(hashed, F.lit(buckets)).cast("int")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the hashes of its words and the counts of the rules.

    A null text has no words.  ``n_repeat_words`` counts the words inside a
    three-word window that occurs more than once, found by sorting the hashed
    windows of the texts that have any.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(WORD))
    visible = value
    for symbol in SYMBOLS:
        visible = F.replace(visible, F.lit(symbol), F.lit(""))
    docs = with_hashes(docs, text).withColumns({"n_symbols": (F.length(value) - F.length(visible)).cast("long"), "lines": lines})
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": _extended(F.col("two"), F.col("one"), 2),
    })
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    nothing = F.expr("cast(array() as array<struct<hash: bigint, place: int>>)")
    docs = docs.withColumn("placed", F.when(F.size("windows") > F.size(F.array_distinct("windows")), placed).otherwise(nothing))
    same = lambda x, i: x["hash"] == F.get("placed", i)["hash"]
    repeated = F.filter("placed", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["place"])),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(-3).alias("last")),
        lambda done, place: F.struct((done["total"] + F.least(F.lit(3), place - done["last"])).alias("total"), place.alias("last")),
        lambda done: done["total"])
    return docs.withColumn("n_repeat_words", covered).drop("words", "lines", "windows", "placed")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that reviewers labelled as good: at most ``TRUSTED_DOCS`` ids, chosen by a hash of the id."""
    return labelled_sample(docs, labels.where("quality = 1"), "quality", TRUSTED_DOCS)


def bucket_weights(corpus: DataFrame, trusted: DataFrame, text: str = "text") -> np.ndarray:
    """Log ratio of each bucket's frequency in ``trusted`` to that in ``corpus``, both counted whole.

    One is added to every count.  Without a trusted text there is one bucket, of weight 0.
    """
    hashed = [with_hashes(docs.select(text), text) for docs in (trusted, corpus)]
    size = hashed[0].agg(F.sum(F.greatest(2 * F.size("words") - 1, F.lit(0)))).first()[0]
    if not size:
        return np.zeros(1, np.float32)
    buckets = max(1, size // TRUSTED_PER_BUCKET)

    def frequency(docs: DataFrame) -> np.ndarray:
        found = docs.select(F.explode(F.concat("one", "two")).alias("hash")).groupBy(bucket(F.col("hash"), buckets).alias("bucket"))
        table = found.agg(F.count("*").alias("n")).toArrow()
        counts = np.ones(buckets)
        counts[table["bucket"].to_numpy()] += table["n"].to_numpy()
        return counts / counts.sum()

    target, raw = map(frequency, hashed)
    return np.log(target / raw).astype(np.float32)


def assess(docs: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, ``likelihood_ratio`` and ``kept``.

    Columns of ``docs`` that bear the name of a result are replaced by it.  A text fails the rules with fewer than 50 words or with more than half of
    them in repeated windows; the others are kept if their ratio reaches
    ``threshold``.
    """
    # A subquery is evaluated once and read in place; as a literal, a large table would be written out with every plan.
    table = docs.sparkSession.createDataFrame(pa.table({"weights": pa.array([weights], pa.list_(pa.float32()))}))
    docs = with_counts(set_apart(docs, text)).select("*", table.scalar().alias("weights"))
    weight = lambda h: F.get("weights", bucket(h, len(weights)))
    total = F.aggregate(F.concat("one", "two"), F.lit(0.0), lambda done, h: done + weight(h))
    docs = docs.withColumn("likelihood_ratio", total / F.greatest(F.lit(1), 2 * F.size("one") - 1)).drop("one", "two", "weights")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # The always true row id keeps a filter on the verdict above it; pushed down, it would repeat every step at each use.
    computed = F.monotonically_increasing_id() >= 0
    docs = docs.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likelihood_ratio") >= threshold) & computed)
    return put_back(docs, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likelihood_ratio", "base_failed", "kept")


def keep_good(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns as they were."""
    return assess(set_apart(docs, text), weights).where("kept").select("document.*")
