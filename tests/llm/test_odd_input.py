"""Rows that have tripped operators: long blank runs, ties, large ids beside nulls, columns with clashing names."""
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelab.llm import bpe, common, jobs, licenses, near_duplicates, neighbours, packing, quality

BIG_ID = 2**53 + 1


def test_millions_of_blanks_are_packed_as_the_tokenizer_encodes_them(docs):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000]
    pieces = packing.token_pieces(docs(list(enumerate(texts))), path).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0], "<u4")
        mine = [r for r in pieces if r.doc_id == i]
        assert sum(r.length for r in mine) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) for r in mine)


def test_long_ids_beside_a_null_stay_exact(docs):
    rows = docs([(None, "a b c d e f"), (BIG_ID, "g h i j k l")])
    pieces = packing.token_pieces(rows, bpe.tokenizer_path("byte_bpe_50k.json"))
    assert {r.doc_id for r in pieces.collect()} == {None, BIG_ID}
    assert {r.doc_id for r in near_duplicates.near_duplicates(rows).collect()} == {None, BIG_ID}


def test_vectors_of_one_direction_tie_whatever_their_length(spark):
    rows = [(i, [0.1 * (i + 1), 0.2 * (i + 1), 0.3 * (i + 1)]) for i in range(40)] + [(99, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table.where("vec_id = 20"), table).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 3, 4]


def test_columns_that_share_names_with_an_operators_own(docs):
    text = " ".join(f"w{i}" for i in range(60)) + " mit license"
    names = ["words", "one", "two", "lines", "windows", "placed", "weights", "spaced", "base", "found", "document", "n_words", "kept"]
    rows = docs([(1, text)]).withColumns({name: F.lit(f"own {name}") for name in names})
    weights = quality.bucket_weights(rows, rows)
    assessed, scanned = quality.assess(rows, weights).first(), licenses.scan(rows).first()
    assert (assessed.n_words, assessed.kept, scanned.n_words, scanned.base_labels) == (62, True, 62, "mit")
    assert all(r[name] == f"own {name}" for r in (assessed, scanned) for name in names[:-2])
    assert quality.keep_good(rows, weights).collect() == rows.collect()


def test_held_out_labels_do_not_change_toxicity_scores(spark, docs, tmp_path):
    # made-up texts: "zorg" words mark the toxic ones
    rows = [(i, " ".join(f"w{i * j % 97}" for j in range(30)) + " zorgbe" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    scores = []
    for wrong in (False, True):
        folder = tmp_path / str(wrong)
        docs([r[:2] for r in rows]).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, toxic if zlib.crc32(str(i).encode()) % 3 != 1 or not wrong else 1 - toxic) for i, _, toxic in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: r.score for r in jobs.document_toxicity(spark, str(folder)).collect()})
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 1


def test_a_label_sample_is_bounded_and_keeps_both_classes(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] * 2 + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = common.labelled_sample(docs([(i, "x") for i in range(100)]), labels, "toxic", 7).collect()
    assert sorted(r.toxic for r in got) == [0] * 7 + [1] * 7


def test_the_bound_on_shared_shingles_holds():
    rnd = np.random.default_rng(4)
    pool = rnd.integers(0, 2**64, 200_000, np.uint64)
    sets = [rnd.choice(pool[: 10 * n], n, replace=False) for n in (1, 30, 30, 500, 500, 15_000, 20_000, 20_000)]
    sets += [np.concatenate([sets[3][:450], sets[4][:60]]), np.arange(1, 400, dtype=np.uint64)]  # the last all begin with one byte
    sets += [sets[-1][:300]]
    profiles = near_duplicates.profile.func(pd.Series([x.view(np.int64) for x in sets]))
    i, j = np.triu_indices(len(sets))
    bounds = near_duplicates.most_shared(np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, 256), i, j)
    shared = [len(np.intersect1d(sets[a], sets[b])) for a, b in zip(i, j)]
    assert (bounds >= shared).all() and bounds[(i == 3) & (j == 8)][0] < 500
