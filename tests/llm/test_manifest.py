"""The Merkle manifest against a plain version, on made-up rows with nulls, repeated rows and groups of every size."""
import random
from hashlib import sha256

from pyspark.sql import functions as F

from tracelab.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, path of each leaf as its lists of siblings before and after)."""
    paths, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for start in starts:
            for place in range(start, min(start + 16, len(nodes))):
                for leaf in owners[place]:
                    paths[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 16])))
        owners = [sum(owners[s : s + 16], []) for s in starts]
        nodes = [h(*nodes[s : s + 16]) for s in starts]
    return nodes[0], paths


def rows_of(spark, sizes):
    rnd = random.Random(1)
    rows = [(None if rnd.random() < 0.01 else i, source, rnd.choice((None, "", "é", "a" * 40)), "x", i)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += rows[:2]  # repeated rows
    rnd.shuffle(rows)
    return rows, spark.createDataFrame(rows, "id long, source string, text string, hash string, extra long")


def test_proofs_equal_plain_ones_and_fold_to_the_root(spark):
    sizes = {None: 3, "Z": 1, "a": 16, "b": 17, "é": 300, **{f"s{i}": 1 + i % 2 for i in range(20)}}
    rows, table = rows_of(spark, sizes)
    leaf = manifest.digest(F.col("id"), F.col("source"), F.col("text"))
    got = manifest.prove(table, leaf, "source", "id", "extra", "hash").collect()
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for i, source, text, _, extra in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, h(field(i), field(source), field(text)), extra))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x[2] for x in sorted(groups[s])]) for s in order]
    root, tops = plain_tree([t[0] for t in trees])
    want = []
    for source, (subroot, paths), top in zip(order, trees, tops):
        for (known, i, digest, extra), path in zip(sorted(groups[source]), paths):
            want.append((i if known else None, digest, subroot, root, path + top, extra, "x"))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[4])
    assert sorted(((r.id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path], r.extra, r.hash) for r in got), key=key) == sorted(want, key=key)


def test_only_changed_rows_fail(spark):
    _, table = rows_of(spark, {"a": 40, "b": 5})
    row = lambda text: manifest.digest(F.col("id"), F.col("source"), text)
    table = table.withColumn("received", row(F.when(F.col("extra") % 7 == 0, F.lit("changed")).otherwise(F.col("text"))))
    proofs = manifest.verify(manifest.prove(table, row(F.col("text")), "source", "id", "received", "extra"), "received")
    assert all(r.verified == (r.extra % 7 != 0) == (r.folded_root == r.root) for r in proofs.collect())


def test_an_empty_table_has_no_proofs_and_one_row_is_its_own_root(spark):
    _, table = rows_of(spark, {"a": 1})
    leaf = manifest.digest(F.col("id"))
    assert manifest.prove(table.limit(0), leaf, "source", "id").count() == 0
    only = manifest.prove(table.limit(1), leaf, "source", "id").first()
    assert only.leaf == only.subroot == only.root and only.path == []
