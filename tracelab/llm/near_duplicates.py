"""Near duplicates by word shingles: b-bit MinHash signatures and a multi-index Hamming join.

A document's signature holds the low byte of ``CHUNKS * WIDTH`` minimum hashes of
its shingles.  Cut into ``CHUNKS`` chunks, two signatures that differ in fewer
than ``2 * CHUNKS`` places have, by the pigeonhole principle, a chunk with at most
one difference.  Each chunk is therefore indexed once for every place it may
differ in, by the others, and such a pair surely meets under some key.  That covers
every distance up to ``FARTHEST``, beyond which pairs are not compared: 1 in 30,000 of
those that share 80 % of their shingles, 1 in 20 million of those that share 85 %.

Equal shingle sets are one node from the start.  Under each key, the nodes are
first compared with the most central one, which connects large groups of copies
with few comparisons.  What then still lies in different components under a
common key is compared in blocks of bounded size.  A block gives each close pair
once, and only if the two sets can share enough for a link: ``profile`` counts a
set's shingles by their first byte, and no two sets share more than the smaller
count of every byte.  So large groups of edited copies give few pairs, and no link
is lost.  Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from tracelab.session import checkpoint_root

SHINGLE_WORDS = 5
CHUNKS = 16
WIDTH = 5
# The most places in which two signatures may differ and surely have a common key.
FARTHEST = 2 * CHUNKS - 1
# Nodes of one key that are compared with as many others in one go.
BLOCK = 500
SEED = 20_011


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of a text.

    A-Z are lower-cased and words end at ASCII white space.  A shorter text is a
    single shingle; without words there is none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    span = min(words, len(hashes))
    out = np.full(len(hashes) - span + 1, span, np.uint64)
    for i in range(span):
        out = (out ^ hashes[i : len(hashes) - span + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> bytes:
    """One byte of each minimum hash."""
    random = np.random.default_rng(SEED)
    factors = random.integers(0, 1 << 63, CHUNKS * WIDTH, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    added = random.integers(0, 1 << 63, CHUNKS * WIDTH, np.uint64)[:, None]
    least = np.full(CHUNKS * WIDTH, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[i : i + 4096] * factors + added).min(1))
    return ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8).tobytes()


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the number of shingles, a 128-bit fingerprint of the set, and the signature."""
    kind = docs.schema["doc_id"].dataType

    def one(text: str | None) -> tuple:
        hashes = shingles(text)
        if not len(hashes):
            return 0, None, None
        mixed = hashes * hashes ^ (hashes >> np.uint64(7))
        fingerprint = np.array([len(hashes), hashes.sum(), mixed.sum()], np.uint64).tobytes()
        return len(hashes), fingerprint, signature(hashes)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([one(x) for x in batch["text"]], columns=["n_shingles", "fingerprint", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    # ids travel as text: beside a null, pandas would turn long ones into doubles
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        rows, "doc_id string, n_shingles long, fingerprint binary, signature binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def index_keys(signature: Column) -> Column:
    """Array of one key for every chunk and every place in it that may differ."""
    keys = []
    for chunk in range(CHUNKS):
        for place in range(WIDTH):
            start = chunk * WIDTH + 1
            rest = [F.substring(signature, start, place)] * (place > 0) + [
                F.substring(signature, start + place + 1, WIDTH - 1 - place)] * (place < WIDTH - 1)
            keys.append(F.xxhash64(F.lit(chunk * WIDTH + place), *rest))
    return F.array(*keys)


@F.pandas_udf(IntegerType())
def signature_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Places in which two signatures differ."""
    if not len(a):
        return pd.Series([], dtype="int32")
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series((left != right).sum(1).astype(np.int32))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (doc_id, shingles) for the ids of ``docs`` that ``wanted`` (doc_id) has."""
    @F.pandas_udf("array<long>")
    def hashes(text: pd.Series) -> pd.Series:
        return text.map(lambda x: shingles(x).view(np.int64))

    texts = docs.join(wanted.distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    return texts.select("doc_id", hashes("text").alias("shingles")).checkpoint()


@F.pandas_udf(BinaryType())
def profile(shingles: pd.Series) -> pd.Series:
    """256 bytes: how many hashes of a set begin with each byte, 255 standing for more as well."""
    first = lambda x: (np.asarray(x, np.int64).view(np.uint64) >> np.uint64(56)).astype(np.int64)
    return shingles.map(lambda x: np.minimum(np.bincount(first(x), minlength=256), 255).astype(np.uint8).tobytes())


def most_shared(profiles: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Upper bound of the shingles that the sets ``i`` and ``j`` share (no bound where a count is 255)."""
    out = np.empty(len(i), np.int64)
    for k in range(0, len(i), 20_000):
        least = np.minimum(profiles[i[k : k + 20_000]], profiles[j[k : k + 20_000]])
        out[k : k + 20_000] = np.where((least == 255).any(1), np.iinfo(np.int32).max, least.sum(1, dtype=np.int64))
    return out


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle ``sets`` share ``percent`` of their union or more."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: np.ndarray, y: np.ndarray) -> bool:
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                return False
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    sides = [sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in ("a", "b")]
    return pairs.join(sides[1], "b").join(sides[0], "a").where(alike("set_a", "set_b")).select("a", "b")


def close_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a key, lie in different components and may be linked.

    ``rows`` has key, slot (the key's place in ``index_keys``), nodes (how many the
    key has), node, component, signature, profile, n_shingles and n_common, the
    number of shingles that any other node has too.  Each pair comes once, under its first key.
    """
    kind = rows.schema["node"].dataType.simpleString()
    blocks = F.ceil(F.col("nodes") / BLOCK).cast("int")
    placed = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        chunk, place = divmod(table["slot"][0].as_py(), WIDTH)
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, CHUNKS, WIDTH)
        left, right = np.flatnonzero(block == low)[:, None], np.flatnonzero(block == high)[None]
        node, component, n, common = (table[x].to_numpy() for x in ("node", "component", "n_shingles", "n_common"))
        may = (component[left] != component[right]) & ((low < high) | (node[left] < node[right]))
        may &= (100 + percent) * np.minimum(common[left], common[right]) >= percent * (n[left] + n[right])
        i, j = (x.ravel()[y] for x, y in zip((left, right), np.nonzero(may)))
        apart = (signatures[i] != signatures[j]).sum(2)
        first = (apart[:, :chunk] > 1).all(1) & ((apart[:, chunk] == 1) | (place == 0))
        chosen = first & (apart.sum(1) <= FARTHEST)
        i, j = i[chosen], j[chosen]
        profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, 256)
        linked = (100 + percent) * most_shared(profiles, i, j) >= percent * (n[i] + n[j])
        i, j = node[i[linked]], node[j[linked]]
        return pa.table({"a": np.minimum(i, j), "b": np.maximum(i, j)})

    return placed.groupBy("key", "slot", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b): the smallest node it can reach.

    Alternates between hanging each node's larger neighbours, and then its smaller
    ones and itself, under the smallest: the graph becomes a set of stars in a
    number of rounds that grows with the logarithm of its size.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = small.where("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept) for ``docs`` (doc_id, text).

    Documents are linked if their sets of five-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest id that links
    lead to, and the document that has it is ``kept``.  Null, empty and blank
    texts have no shingles and no links.  Repeated rows have the same result;
    texts under one id count as one document.  A null id stays null and kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = describe(docs).checkpoint()
    nodes = (described.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
             .agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first"))
             .select("fingerprint", F.col("first.doc_id").alias("node"), F.col("first.signature").alias("signature"))).checkpoint()
    keyed = nodes.select("node", F.posexplode(index_keys(F.col("signature"))).alias("slot", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    met = keyed.join(shared, "key").checkpoint()
    # the text that others were copied from meets most of them; comparing with it leaves the fewest apart
    central = met.join(met.groupBy("node").agg(F.sum("nodes").alias("meetings")), "node").groupBy("key").agg(
        F.max_by("node", F.struct("meetings", -F.col("node"))).alias("hub"))
    met = met.join(central, "key").checkpoint()
    signatures = nodes.groupBy("node").agg(F.min("signature").alias("signature"))

    def close(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(signatures.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
        return pairs.where(signature_distance("signature_a", "signature_b") <= FARTHEST).select("a", "b").checkpoint()

    compared = close(met.where("hub != node").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct())
    links = confirm(compared, shingle_sets(docs, compared.select(F.explode(F.array("a", "b")).alias("doc_id"))), percent).checkpoint()
    labels = components(links)
    labelled = met.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    rest = labelled.where("node != hub").join(mixed, "key").checkpoint()
    sets = shingle_sets(docs, rest.select(F.col("node").alias("doc_id")))
    alone = (sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("alone")))
    detail = sets.select(F.col("doc_id").alias("node"), F.size("shingles").alias("n_shingles"), profile("shingles").alias("profile")).join(alone, "node", "left").select(
        "node", "n_shingles", "profile", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("n_common"))
    apart = close_pairs(rest.join(detail, "node").join(signatures, "node"), percent)
    more = confirm(apart.join(compared, ["a", "b"], "left_anti"), sets, percent)
    labels = components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    found = nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return (described.join(found, "fingerprint", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document of the smallest id, as one row.

    Documents without words stay, as do those without an id.
    """
    ids = near_duplicates(docs, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    once = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])  # dealt by the id already, so texts move once
    return once.unionByName(docs.where("doc_id is null")).select(*docs.columns)
