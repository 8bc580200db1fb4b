"""Language identification by known words, backing off to character n-grams.

A word seen in training adds its log frequency in every language.  An unseen
word is cut into character n-grams of the longest length of which any is known;
it adds their mean log frequencies.  The language with the largest sum wins.

The model is fitted on a bounded sample of labelled documents and is small
enough to send to every task; scoring is one pass over the texts, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.common import LETTERS, WordScores

UNDETERMINED = "und"
LONGEST_GRAM = 4
# Labelled documents per language that a model is fitted on; more are thinned by a hash of their text.
TRAINING_DOCS_PER_LANGUAGE = 3000
# Words and n-grams seen less often than this in a language's sample are left to the shorter n-grams.
MIN_COUNT = 2


class LanguageModel:
    """Log frequencies of words and character n-grams, one column per language."""

    def __init__(self, languages: list[str], words: dict[str, int], word_rows: np.ndarray,
                 grams: dict[str, int], gram_rows: np.ndarray):
        self.languages, self.words, self.word_rows = languages, words, word_rows
        self.grams, self.gram_rows = grams, gram_rows

    def unseen(self, word: str) -> np.ndarray:
        """Mean log frequencies of the longest known n-grams of ``word``."""
        marked = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            rows = [r for i in range(len(marked) - n + 1) if (r := self.grams.get(marked[i : i + n])) is not None]
            if rows:
                return self.gram_rows[rows].mean(0)
        return np.zeros(len(self.languages))

    def scorer(self) -> WordScores:
        return WordScores(self.words, self.word_rows, self.unseen)


def _log_frequencies(counts: pd.DataFrame, key: str, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Add-half smoothed log frequency per key and language, keys in first-seen order."""
    code, keys = pd.factorize(counts[key])
    table = np.full((len(keys), len(languages)), 0.5)
    np.add.at(table, (code, counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)), counts["n"])
    rows = np.log(table / table.sum(0)) if len(keys) else table
    return {k: i for i, k in enumerate(keys)}, rows.astype(np.float32)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          docs_per_language: int = TRAINING_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows with a text and a language (rows lacking either are ignored).

    At most about ``docs_per_language`` documents of each language are used,
    picked by a hash of the text.  No usable row gives a model without languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32), {}, np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - n + 1)), lambda i: F.substring(marked, i, n))))
    grams = words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequent = lambda df: df.where(F.col("n") >= MIN_COUNT).toPandas()
    return LanguageModel(languages, *_log_frequencies(frequent(words), "word", languages),
                         *_log_frequencies(frequent(grams), "gram", languages))


def identify(spark, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the share of the likelihood that falls to it) for each text.

    A null text, a text without a letter and a model without languages give
    ``und`` with score 0.  Equal likelihoods go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, scorer = shared.value.languages, shared.value.scorer()

        def one(value) -> tuple[str, float]:
            words = LETTERS.findall(value.lower()) if value else []
            if not languages or not any(c.isalpha() for w in words for c in w):
                return UNDETERMINED, 0.0
            total = scorer.total(words)
            best = int(total.argmax())
            return languages[best], float(1 / np.exp(total - total[best]).sum())

        for texts in batches:
            yield pd.DataFrame([one(x) for x in texts], columns=["lang_pred", "score"])

    return score(text)
