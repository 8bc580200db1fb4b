"""Chat formatting: conversations laid out as training text with a loss mask.

A turn becomes ``<|role|>``, a newline, its text, ``<|end|>`` and a newline.
Control strings inside texts get a backslash after their first character (one
more if they have some), so that no text can pass for markup and reading back
restores it exactly.  The layout is assembled by columns: segment lengths give
cumulative offsets, and headers and texts are scattered into one buffer that
Arrow then presents as strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOOTER = "<|end|>\n"
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\])")
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
# Turns of one conversation are put out in several parts beyond this many bytes of text.
PART_BYTES = 16 << 20
SCATTER_BYTES = 1 << 20


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _lengths_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than strings) and bytes of an Arrow string array without nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)


def _scatter(out: np.ndarray, places: np.ndarray, strings: pa.Array) -> None:
    """Copy each string to its place in ``out``, about ``SCATTER_BYTES`` at a time."""
    offsets, data = _lengths_and_bytes(strings)
    first = 0
    while first < len(places):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SCATTER_BYTES, "right")) - 1)
        start, stop = offsets[first], offsets[last]
        if last == first + 1:
            out[places[first] : places[first] + stop - start] = data[start:stop]
        else:
            shift = np.repeat(places[first:last] - offsets[first:last], np.diff(offsets[first : last + 1]))
            out[np.arange(start, stop) + shift] = data[start:stop]
        first = last


def layout(role: pa.Array, text: pa.Array, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted text and loss spans of the conversations that begin at the rows ``starts``.

    A span holds the character positions of an assistant text.
    """
    header = pc.binary_join_element_wise("<|", pc.replace_substring(pc.replace_substring(role, "%", "%25"), "|", "%7C"), "|>\n", "")
    text = pc.replace_substring_regex(text, CONTROL, r"\1\2\\\3")
    footer = pa.array([FOOTER] * len(role))
    parts = (header, text, footer)
    sizes = np.stack([np.diff(_lengths_and_bytes(x)[0]) for x in parts], 1)
    places = np.r_[0, sizes.ravel().cumsum()]
    buffer = pa.allocate_buffer(int(places[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for i, part in enumerate(parts):
        _scatter(out, places[i:-1:3], part)
    bounds = np.r_[places[:-1:3][starts], places[-1]].astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), buffer)

    characters = np.stack([pc.utf8_length(x).to_numpy(zero_copy_only=False) for x in parts], 1).astype(np.int64)
    ends = characters.ravel().cumsum()[1::3]  # of the texts, over all conversations
    before = np.r_[0, characters.sum(1).cumsum()]
    ends -= np.repeat(before[starts], np.diff(np.r_[starts, len(role)]))
    masked = pc.equal(role, "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((ends - characters[:, 1])[masked]), pa.array(ends[masked])], ["start", "end"])
    counted = np.r_[0, masked.cumsum()]
    return formatted, pa.ListArray.from_arrays(pa.array(np.r_[counted[starts], counted[-1]].astype(np.int32)), spans)


def conversation_starts(conv_id: pa.ChunkedArray) -> np.ndarray:
    """Rows at which another conversation begins; null ids are one conversation."""
    codes = conv_id.combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, part, formatted, loss) of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, then role and text; repeated rows are
    turns of their own and null roles and texts count as empty.  A conversation
    is one row of part 0 unless its texts exceed ``PART_BYTES``; then its parts,
    in order, make up the whole, so that no task holds a conversation at once.
    Within the partitions, rows are in order of conversation and part.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, before, part = None, None, 0

        def put_out(rows: pa.Table) -> pa.RecordBatch:
            nonlocal before, part
            key, starts = rows["conv_id"].combine_chunks(), conversation_starts(rows["conv_id"])
            formatted, loss = layout(rows["role"].combine_chunks(), rows["text"].combine_chunks(), starts)
            parts = np.zeros(len(starts), np.int32)
            if before == (key[0].as_py(),):
                parts[0] = part + 1
            before, part = (key[int(starts[-1])].as_py(),), int(parts[-1])
            return pa.record_batch([key.take(pa.array(starts)), pa.array(parts), formatted, loss],
                                   ["conv_id", "part", "formatted", "loss"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            if not len(rows):
                continue
            last = int(conversation_starts(rows["conv_id"])[-1])
            complete = len(rows) if rows.slice(last)["text"].nbytes > PART_BYTES else last
            if complete:
                yield put_out(rows.slice(0, complete))
            waiting = rows.slice(complete)
        if waiting is not None and len(waiting):
            yield put_out(waiting)

    columns = [F.col("conv_id"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(assemble, f"conv_id {kind}, part int, formatted string, loss array<struct<start: long, end: long>>")


def read_back(conversations: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted parts hold.

    Takes the partitions of ``format_conversations`` as they are.  ``turns_sha256``
    covers role, newline, text, newline of each turn and ``loss_sha256`` the text
    under the loss mask, both unescaped.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def finish(state: list) -> tuple:
            key, n, turns, loss_chars, loss, chars = state
            return key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        state = None
        for batch in batches:
            done = []
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for key, part, formatted, loss in zip(*(batch[x].to_pylist() for x in ("conv_id", "part", "formatted", "loss"))):
                if part == 0:
                    if state:
                        done.append(finish(state))
                    state = [key, 0, sha256(), 0, sha256(), 0]
                for role, text in TURN.findall(formatted):
                    state[1] += 1
                    role = role.replace("%7C", "|").replace("%25", "%")
                    state[2].update(f"{role}\n{unescape(text)}\n".encode())
                for span in loss:
                    text = unescape(formatted[span["start"] : span["end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(formatted)
            yield pa.record_batch([pa.array(x, t.type) for x, t in zip(zip(*done), schema)] if done else
                                  [pa.array([], t.type) for t in schema], schema=schema)
        if state:
            yield pa.record_batch([pa.array([x], t.type) for x, t in zip(finish(state), schema)], schema=schema)

    return conversations.mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
