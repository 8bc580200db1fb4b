"""Toxicity scores from class-conditional Kneser-Ney models of word spelling.

Two character models of order ``ORDER``, one of toxic and one of ordinary
documents, give each word two log-likelihoods.  Both discount their own counts
and back off to the same model, a Kneser-Ney model of the pooled classes, so
that a rare expression is judged by the spellings it shares with known ones and
an entirely new one counts for neither side.  Words clearly likelier in one class
are evidence for it, toxic or ordinary; a document's evidence is the sum of both
over its distinct words, normalised by the root of how many there are, and becomes
a probability through a logistic curve fitted on documents kept out of the counts.
The final counts take in those documents too.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.common import LETTERS, WordScores

ORDER = 6
DISCOUNT = 0.75
# Weight of the pooled model, in characters seen after a context.
STRENGTH = 5.0
# Log-likelihood difference from which a word is evidence, and words added to a document's length.
EVIDENT = 2.0
ADDED_WORDS = 20
# Labelled documents of each class that are enough to fit a model on.
TRAINING_DOCS_PER_CLASS = 6000
# One in this many of them fits the logistic curve instead of the counts.
CALIBRATION_SHARE = 5


class ToxicityModel:
    """Log-likelihood differences (toxic minus ordinary) of character n-grams, and the curve's two numbers."""

    def __init__(self, grams: dict[str, float], contexts: dict[str, float], slope: float = 1.0, offset: float = 0.0):
        self.grams, self.contexts, self.slope, self.offset = grams, contexts, slope, offset

    def excess(self, word: str) -> float:
        """Log-likelihood difference of ``word``, drawn towards 0 by ``EVIDENT``; below 0 for an ordinary word."""
        marked = "^" * (ORDER - 1) + word + "$"
        total = 0.0
        for i in range(len(marked) - ORDER + 1):
            gram = marked[i : i + ORDER]
            value = self.grams.get(gram)
            total += self.contexts.get(gram[:-1], 0.0) if value is None else value
        return math.copysign(max(abs(total) - EVIDENT, 0.0), total)

    def scorer(self) -> WordScores:
        return WordScores({}, np.zeros((0, 1)), self.excess)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def evidence(scorer: WordScores, text: str | None) -> float:
    """Length-normalised excess of the distinct words of a text (0 without words)."""
    words = sorted(set(LETTERS.findall(text.lower()))) if text else []
    return float(scorer.total(words)[0]) / math.sqrt(len(words) + ADDED_WORDS)


def _by_context(grams: dict[str, int]) -> tuple[dict[str, int], dict[str, int]]:
    """Sum of the counts, and number of different last characters, after each context."""
    sums, kinds = defaultdict(int), defaultdict(int)
    for gram, n in grams.items():
        if n:
            sums[gram[:-1]] += n
            kinds[gram[:-1]] += 1
    return sums, kinds


def kneser_ney(grams: dict[str, int]) -> dict[str, float]:
    """Interpolated Kneser-Ney probability of the last character of each n-gram (all of one length)."""
    levels = [grams]
    while len(next(iter(levels[-1]), "x")) > 1:  # continuation count: distinct characters seen before it
        shorter = defaultdict(int)
        for gram in levels[-1]:
            shorter[gram[1:]] += 1
        levels.append(shorter)
    total = sum(levels[-1].values())
    probability = {gram: n / total for gram, n in levels.pop().items()}
    for counts in reversed(levels):
        sums, kinds = _by_context(counts)
        probability = {gram: (n - DISCOUNT + DISCOUNT * kinds[gram[:-1]] * probability[gram[1:]]) / sums[gram[:-1]]
                       for gram, n in counts.items()}
    return probability


def estimate(counts: pd.DataFrame) -> ToxicityModel:
    """Model from one row per n-gram with its ``toxic`` and ``ordinary`` counts."""
    classes = [dict(zip(counts["gram"], counts[name].astype(int))) for name in ("toxic", "ordinary")]
    pooled = kneser_ney({gram: n + classes[1][gram] for gram, n in classes[0].items()})
    own, left = [], []
    for grams in classes:
        sums, kinds = _by_context(grams)
        own.append({gram: max(n - DISCOUNT, 0) / (sums.get(gram[:-1], 0) + STRENGTH) for gram, n in grams.items()})
        left.append({c: (STRENGTH + DISCOUNT * kinds.get(c, 0)) / (sums.get(c, 0) + STRENGTH)
                     for c in {gram[:-1] for gram in grams}})
    contexts = {c: math.log(left[0][c] / left[1][c]) for c in left[0]}
    grams = {g: math.log((own[0][g] + left[0][g[:-1]] * p) / (own[1][g] + left[1][g[:-1]] * p)) for g, p in pooled.items()}
    return ToxicityModel(grams, contexts)


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a small ridge penalty (Newton's method)."""
    scale = float(np.abs(x).max()) or 1.0
    a = np.stack([x / scale, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + penalty * np.eye(2)
        w -= np.linalg.solve(hessian, a.T @ (p - y) + penalty * w)
    return float(w[0] / scale), float(w[1])


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit a model on rows with a text and a 0/1 label (rows lacking either are ignored).

    All rows are used, so a caller with very many passes a sample of them.

    Without rows of both classes the model knows nothing and scores every text 0.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)")
    if rows.agg(F.count_distinct("toxic")).first()[0] < 2:
        return ToxicityModel({}, {}, 0.0, -1000.0)
    # by a hash of the text, so that copies of a text are on one side
    sample = rows.withColumn("kept_out", F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0)
    # distinct words of each class, in all documents and in those that are not kept out
    toxic, counted = F.col("toxic"), (~F.col("kept_out")).cast("int")
    sums = {"toxic": toxic, "ordinary": 1 - toxic, "toxic_part": toxic * counted, "ordinary_part": (1 - toxic) * counted}
    words = (sample.select("toxic", "kept_out", F.explode(F.array_distinct(
                 F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))).alias("word"))
             .groupBy("word").agg(*[F.sum(value).alias(name) for name, value in sums.items()]))
    marked = F.concat(F.lit("^" * (ORDER - 1)), "word", F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(marked, i, ORDER))
    counts = (words.select(*sums, F.explode(grams).alias("gram"))
              .groupBy("gram").agg(*[F.sum(name).alias(name) for name in sums]).toPandas())
    part = counts[["gram", "toxic_part", "ordinary_part"]].set_axis(["gram", "toxic", "ordinary"], axis=1)
    part = estimate(part[part["toxic"] + part["ordinary"] > 0])
    shared = labelled.sparkSession.sparkContext.broadcast(part)

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series([evidence(scorer, x) for x in texts], dtype=float)

    seen = sample.where("kept_out").select("toxic", measure("text").alias("x")).toPandas()
    model = estimate(counts)
    if seen["toxic"].nunique() == 2:
        model.slope, model.offset = fit_curve(seen["x"].to_numpy(), seen["toxic"].to_numpy(float))
    return model


def toxicity(spark, model: ToxicityModel, text: Column) -> Column:
    """Probability that each text is toxic; null and empty texts get the score of no evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series([shared.value.probability(evidence(scorer, x)) for x in texts], dtype=float)

    return score(text)
