"""Small helpers shared by the text operators."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds`` (0 for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, ids_per_value: int) -> DataFrame:
    """(doc_id, text, ``label``) of at most ``ids_per_value`` documents for each value of ``label``, chosen by a hash of the id.

    The ids are chosen before any text is read and are few enough to be
    broadcast, so no text is shuffled however many labels there are.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.select("doc_id", label).dropna().distinct().withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= ids_per_value).drop("place")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def set_apart(docs: DataFrame, text: str) -> DataFrame:
    """The column ``text`` beside a struct ``document`` of all columns, whose names then clash with none of an operator's."""
    return docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))


def put_back(found: DataFrame, *results: str) -> DataFrame:
    """The columns of ``document`` followed by ``results``, which replace those of the same name."""
    taken = {x.lower() for x in results}
    names = [x for x in found.schema["document"].dataType.names if x.lower() not in taken]
    return found.select(*[F.col("document").getField(x).alias(x) for x in names], *results)


class WordScores(dict):
    """Scores of words, looked up by the word.

    ``table[self[word]]`` is the score row of ``word``.  Words outside the model
    are scored once by ``unseen`` and remembered; when the spare rows run out
    they are all forgotten, which bounds the memory and never changes a score.
    """

    def __init__(self, known: dict[str, int], rows: np.ndarray, unseen, spare: int = 150_000):
        super().__init__(known)
        self.known, self.unseen, self.spare = known, unseen, spare
        self.table = np.concatenate([rows, np.zeros((spare, rows.shape[1]), rows.dtype)])
        self.used = len(rows)

    def __missing__(self, word: str) -> int:
        row = self.used
        self.table[row] = self.unseen(word)
        self[word] = row
        self.used += 1
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the score rows of ``words`` (zeros for no words)."""
        out = np.zeros(self.table.shape[1])
        step = self.spare // 2
        for i in range(0, len(words), step):
            part = words[i : i + step]
            if self.used + len(part) > len(self.table):
                self.clear()
                self.update(self.known)
                self.used = len(self.table) - self.spare
            out += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0, dtype=float)
        return out
