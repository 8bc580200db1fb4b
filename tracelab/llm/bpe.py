"""Byte-pair encoding by forced boundaries, and decoding.

Two bytes that stand side by side in no token of a vocabulary can never be
merged.  Every place in a text between such a pair is a certain cut: the
fragments on both sides are encoded on their own and the ids concatenated.
White space makes most cuts, so that a task encodes each different word once
and looks it up from then on; inside a word, impossible pairs cut it further.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Different fragments that a task remembers; later ones are encoded each time.
REMEMBERED = 400_000
# Characters of the longest fragment that is remembered.
REMEMBERED_LENGTH = 64
# The words that the tokenizer encodes apart.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str, pattern: str, word_end: str = " ") -> tuple[tiktoken.Encoding, list[str]]:
    """Byte-pair encoder of a tokenizer file whose ids follow its merges, and the token of each id.

    ``pattern`` finds the words that are encoded apart.  If the file's tokens mark
    word ends, ``word_end`` is the character that stands for that mark.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, mark = content["model"]["vocab"], content["model"]["end_of_word_suffix"] or "\0"
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token.removesuffix(mark)) + word_end.encode() * token.endswith(mark): i
             for token, i in vocabulary.items() if token not in special}
    tokens = [token for token, _ in sorted((vocabulary | special).items(), key=lambda x: x[1])]
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special), tokens


class WordEncoder(dict):
    """Encoder for tokenizers that lower-case texts, drop white space and mark word ends.

    As a mapping it gives, for a fragment without white space, its ids as
    little-endian 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        self.encoding, self.tokens = load_encoding(path, r"[^ ]+ ?")
        self.normalizer = Tokenizer.from_file(path).normalizer
        inside = {pair for t in self.tokens for pair in zip(t, t[1:])}
        visible = [chr(c) for c in range(33, 127)]
        self.apart = {(a, b) for a in visible for b in visible} - inside
        self.special = re.compile("(" + "|".join(map(re.escape, self.encoding.special_tokens_set)) + ")")

    def fragments(self, word: str) -> list[str]:
        """``word`` with its end mark, cut between the pairs that no token holds."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair in self.apart]
        word += " "
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def __missing__(self, text: str) -> bytes:
        plain = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        ids = [i for word in WORDS.findall(plain) for part in self.fragments(word) for i in self.encoding.encode_ordinary(part)]
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(text) <= REMEMBERED_LENGTH and len(self) < REMEMBERED:
            self[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        ids = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                ids.append(struct.pack("<I", self.encoding.encode_single_token(part)))
            else:
                ids += map(self.__getitem__, part.replace("\n", " ").split(" "))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(text: Column, path: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of the ids and of the decoded text; null texts count as empty."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(path)
        for texts in batches:
            rows = []
            for value in texts:
                ids = encoder.encode(value or "")
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def token_ids(text: Column, path: str) -> Column:
    """Array of the ids of each text (empty for null)."""

    @F.pandas_udf("array<long>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(path)
        for texts in batches:
            yield pd.Series([np.frombuffer(encoder.encode(x or ""), "<u4").astype(np.int64) for x in texts])

    return encode(text)


def decoded_text(ids: Column, path: str) -> Column:
    """Text of each array of ids, special tokens included (null for null)."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(path)
        for arrays in batches:
            yield pd.Series([None if x is None else encoder.decode(np.asarray(x, "<u4").tobytes()) for x in arrays])

    return decode(ids)
