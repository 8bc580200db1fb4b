"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing packs each partition's pieces on its own.  Lower bounds from
dual-feasible functions tell how few sequences could hold them; where a
partition used more, its open sequences are dealt anew, mixed with those of
other such partitions, and packed again.  Only lengths move between tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tracelab.llm.bpe import load_encoding
from tracelab.session import checkpoint_root

CAPACITY = 2048
# Pieces that one task packs at a time.
PIECES_PER_PARTITION = 50_000
ROUNDS = 3
# The words that byte-level tokenizers encode apart.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_pieces(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32): each document's ids and ``end_id``, cut to ``capacity``.

    The first piece of a longer document takes the remainder, the others are
    full.  A null text counts as empty; repeated rows are documents of their own.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, _ = load_encoding(path, WORDS)
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(encoding, path, value or ""), end_id).astype("<u4")
                for i, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((key, i, start, stop - start, zlib.crc32(ids[start:stop])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType
    # ids travel as text: beside a null, pandas would turn long ones into doubles
    pieces = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def encode(encoding: Encoding, path: str, text: str) -> np.ndarray:
    """Ids of ``text`` under the tokenizer file at ``path``, which ``encoding`` was loaded from."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # hundreds of thousands of blanks in a row exceed its pattern matcher's stack
        return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length: longest first, each into the fullest sequence with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of ``rooms``: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, opened
            opened += 1
        bins[i], offsets[i] = number, capacity - room
        with_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return bins, offsets


def sequences_needed(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Lower bound on the sequences that can hold ``lengths``.

    The largest of the bounds by dual-feasible functions: for each threshold,
    lengths above capacity minus it count as whole and those below it as nothing
    (threshold 0 is the plain sum), and the rounding functions of k parts.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    number, total = np.r_[0, count.cumsum()], np.r_[0, (count * size).cumsum()]
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    best = int((-(-(capacity * (number[-1] - number[high]) + total[high] - total[low]) // capacity)).max())
    for k in range(1, 21):
        parts = size * (k + 1)
        scaled = np.where(parts % capacity == 0, k * size, capacity * (parts // capacity))  # in units of 1 / (k * capacity)
        best = max(best, int(-(-(count * scaled).sum() // (k * capacity))))
    return best


def _pack(capacity: int):
    """Packs one group of pieces, keeping its present sequences unless fewer will do."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        present = rows["sequence_id"].to_numpy()
        known = np.unique(present)
        if known[0] < 0 or bins.max() + 1 < len(known):
            base = int(rows["base"].iloc[0])
            rows["sequence_id"], rows["offset"] = base + bins, offsets
            known = np.arange(bins.max() + 1)
        rows["certified"] = len(known) <= sequences_needed(lengths, capacity)
        return rows

    return pack


def pack(pieces: DataFrame, capacity: int = CAPACITY, pieces_per_partition: int = PIECES_PER_PARTITION,
         rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and a gapless ``offset`` in it; ``length`` is 1 to ``capacity``.

    Every row is packed once, repeated rows included.  Full pieces need no
    packing.  Each further round takes the sequences with room from groups whose
    bound is not met; sequences travel whole, so a round never makes more of them.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    rows = pieces.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    done = [rows.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})]
    open_rows = rows.where(F.col("length") < capacity).withColumns(
        {"sequence_id": F.lit(-1).cast("long"), "offset": F.lit(0).cast("long")})
    for number in range(rounds):
        left = open_rows.count()
        if not left:
            break
        groups = -(-left // pieces_per_partition)
        key = F.xxhash64(F.lit(number), F.col("row") if number == 0 else F.col("sequence_id"))
        dealt = open_rows.withColumn("group", F.pmod(key, F.lit(groups))).withColumn(
            "base", (F.lit(number) * F.lit(groups + 1) + F.col("group")) * F.lit(1 << 24) + F.lit(number << 58))
        kind = dealt.withColumn("certified", F.lit(True)).schema
        packed = dealt.groupBy("group").applyInPandas(_pack(capacity), kind).drop("base").checkpoint()
        room = packed.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") < capacity)
        if number + 1 == rounds or groups == 1:
            done.append(packed)
            break
        again = packed.where("not certified").join(room, "sequence_id", "left_semi")
        done.append(packed.join(again.select("row"), "row", "left_anti"))
        open_rows = again.drop("group", "certified")
    columns = [*pieces.columns, "sequence_id", "offset"]
    out = done[0].select(*columns)
    for part in done[1:]:
        out = out.unionByName(part.select(*columns))
    return out
