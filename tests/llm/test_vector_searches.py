"""Exact vector searches against brute force in Python integers, on made-up vectors with ties and odd rows."""
import math
import random

import pytest

from tracelab.llm import blocks, hard_negatives, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, values string, score int"


def made_up(n, seed, dims=11):
    """Few different directions, so that scores tie; some rows that take no part, and one repeated."""
    rnd = random.Random(seed)
    rows = [(i, [rnd.choice((-0.5, -0.25, 0.0, 0.125, 1.0)) for _ in range(dims)], rnd.randrange(3)) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [], 1), (n + 2, [math.nan] * dims, 1), (n + 3, [None] + [1.0] * (dims - 1), 1),
             (n + 4, [math.inf] * dims, 1), (None, [1.0] * dims, 1), (n + 5, [1.0] * (dims - 3), 0), (n + 6, [0.0] * dims, 0), rows[0]]
    return [(*r, "x", 1) for r in rows]


def usable(rows, scale):
    keep = {}
    for i, v, label, *_ in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            keep[i] = ([math.floor(scale * x) for x in v], label)
    return keep


def ranked(own, candidates, known):
    """(minus score, id) of the candidates as long as the row ``own``, best first."""
    mine = known[own][0]
    return sorted((-sum(a * b for a, b in zip(mine, known[i][0])), i) for i in candidates if i != own and len(known[i][0]) == len(mine))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks.against_all, "__defaults__", (60, 20))


@pytest.mark.parametrize("big", [1.0, 1e13])
def test_top_products_equal_brute_force(spark, small_blocks, big):
    rows = [(i, v and [x and x * big for x in v], *rest) for i, v, *rest in made_up(230, 5)]
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    got = {}
    for r in top_products.top_products(table.where("vec_id % 10 = 0 or vec_id > 229"), table, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    known = usable(rows, 1024)
    end = 2**63 - 1  # scores beyond a long are its end, and tie there
    want = {q: sorted((min(max(s, -end), end), i) for s, i in ranked(q, known, known))[:7] for q in known if q % 10 == 0 or q > 229}
    assert got == {q: found for q, found in want.items() if found}


def test_pruned_blocks_are_not_scored():
    import numpy as np

    rnd = np.random.default_rng(1)
    centres = 1000 * np.eye(16)  # made-up clusters that share no dimension
    vectors = np.floor(np.repeat(centres, 64, 0) + rnd.normal(0, 3, (1024, 16)))
    index = top_products.BlockIndex(np.arange(1024), vectors)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(np.size(rows))
            return np.asarray(self)[rows]

    index.vectors = index.vectors.view(Counted)
    ids, _ = index.search(vectors[70], 70, 10)
    assert set(ids) <= set(range(64, 128)) and sum(scored) < 300


def test_look_ups_give_exact_products():
    import numpy as np

    rnd = np.random.default_rng(2)
    for size, top in ((1, 1), (8, 200), (13, 2**20), (64, 300)):
        a, v = rnd.integers(-top, top, (5, size)), rnd.integers(-top, top, (40, size))
        planes = hard_negatives.bit_planes(v)
        assert (hard_negatives.products(hard_negatives.subset_sums(a), planes) == v @ a.T).all()


def test_hard_negatives_equal_brute_force(spark, small_blocks):
    rows = made_up(230, 6) + [(999, [1.0] * 11, None, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in hard_negatives.hard_negatives(table.where("vec_id % 10 = 0"), table).collect()}
    known = {i: x for i, x in usable(rows, 256).items() if x[1] is not None}
    want = set()
    for a in (i for i in known if i % 10 == 0):
        same = [i for i in known if known[i][1] == known[a][1]]
        other = ranked(a, set(known) - set(same), known)
        for p, positive in ranked(a, same, known)[:5]:
            allowed = [(s, i) for s, i in other if -50 * p <= -100 * s <= -95 * p][:3]
            want |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(allowed, 1)}
    assert got == want and len(want) > 50


def test_searches_of_empty_tables_are_empty(spark):
    table = spark.createDataFrame(made_up(20, 7), SCHEMA)
    for search in (top_products.top_products, hard_negatives.hard_negatives):
        for queries, rows in ((table.limit(0), table), (table, table.limit(0)), (table.limit(0), table.limit(0))):
            assert search(queries, rows).count() == 0
