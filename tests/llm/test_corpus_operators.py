"""Corpus operators against plain Python versions, on small made-up rows that include odd ones."""
import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelab.llm import (bpe, chat, language_id, licenses, lm_scoring, near_duplicates, neighbours, packing, quality,
                          toxicity)

# made-up texts: null, blank, control characters, markup, mixed scripts, combining marks
ODD = [None, "", " \n\t", "a", "x" * 5000, "one  two\n\nthree \r\n", "<|endoftext|>a <|startoftext|>", "it's WE'LL 1234 ½²",
       "ΑΣ ΟΔΟΣ σς İ ǅ", "日本語 テスト 😀", "é \x1c \x85 \xa0z", "##%%% a,b### | $ <x>", "the the the the the the"]


def words(n, seed, pool=400):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(pool)}" for _ in range(n)]


def result(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_language_needs_letters_and_backs_off_to_spelling(spark, docs):
    labelled = spark.createDataFrame([("the cat sat with the other", "en"), ("le chat est dans la maison", "fr"), (None, "en"), ("x", None)] * 3,
                                     "text string, lang string")
    model = language_id.train(labelled)
    rows = docs([(1, "the cat"), (2, "le maisonnette"), (3, None), (4, ""), (5, "12 !?"), (6, "othering")])
    got = result(rows.select("doc_id", language_id.identify(spark, model, F.col("text")).alias("x")).select("doc_id", "x.*"))
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    empty = language_id.train(labelled.limit(0))
    assert rows.select(language_id.identify(spark, empty, F.col("text"))["lang_pred"]).distinct().first()[0] == "und"


def test_toxicity_finds_unseen_forms_of_known_stems(spark, docs):
    made_up = [(" ".join(words(60, i) + ([f"zorg{'abcdefgh'[i % 8]}{'ie'[i % 2]}"] * 2 if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(made_up, "text string, toxic int"))
    rows = docs([(1, " ".join(words(60, 900) + ["zorghi", "zorgbe"])), (2, " ".join(words(60, 901))), (3, None), (4, "")])
    got = {r[0]: r[1] for r in rows.select("doc_id", toxicity.toxicity(spark, model, F.col("text"))).collect()}
    assert got[1] >= 0.7 and max(got[2], got[3], got[4]) < 0.7


def test_ordinary_words_speak_against_toxicity():
    counts = pd.DataFrame([("^^^^^a", 40, 0), ("^^^^^b", 0, 40), ("^^^^^c", 20, 20)], columns=["gram", "toxic", "ordinary"])
    scorer = toxicity.estimate(counts).scorer()
    bad, good, both = (toxicity.evidence(scorer, x) for x in ("a", "b", "a b"))
    assert good < 0 < bad and good < both < bad and toxicity.evidence(scorer, "c") == toxicity.evidence(scorer, None) == 0


def test_encoding_equals_the_tokenizer(spark, docs):
    path = bpe.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = result(docs(list(enumerate(ODD))).select("doc_id", bpe.encode_and_decode(F.col("text"), path).alias("x")).select("doc_id", "x.*"))
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[i])[1:] == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()), text


def test_packed_pieces_hold_every_token_once(spark, docs):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + [" ".join(words(n, n)) for n in (40, 900, 3000)]
    rows = packing.pack(packing.token_pieces(docs(list(enumerate(texts))), path)).collect()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in mine) == len(ids) and [r.piece for r in mine] == list(range(len(mine)))
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in mine)
    place = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == place.get(r.sequence_id, 0) and r.offset + r.length <= 2048
        place[r.sequence_id] = r.offset + r.length


def test_repacking_keeps_rows_and_never_beats_the_bound(spark):
    lengths = [random.Random(i).randrange(1, 2049) for i in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    rows = packing.pack(pieces, pieces_per_partition=1000).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    used = Counter()
    for r in rows:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048
    assert packing.sequences_needed(np.array(lengths)) <= len(used) <= 1.02 * packing.sequences_needed(np.array(lengths))
    assert packing.sequences_needed(np.array([1025] * 7)) == 7 and packing.sequences_needed(np.array([700] * 6)) == 3
    assert packing.pack(pieces.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    made = np.random.default_rng(5)
    vectors = [(i, made.normal(size=8).tolist()) for i in range(3000)] + [(i, [1.0] * 8) for i in range(3000, 3040)]
    vectors += [(4000, None), (4001, [0.0] * 8), (4002, [math.nan] * 8), (4003, [None] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    asked = [7, 100, 3005, 4001]
    got = neighbours.nearest(table.where(F.col("vec_id").isin(asked)), table, vectors_per_shard=700).collect()
    points = np.array([v for _, v in vectors[:3040]])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for q in asked[:3]:
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        want = np.lexsort((np.arange(3040), -score))[:5].tolist()
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want
    assert not [r for r in got if r.query_id == 4001]


def test_quality_counts_equal_plain_ones(spark, docs):
    texts = ODD + [" ".join(words(80, 1)), " ".join(words(20, 2) * 4), "a b\na b\n\n \na b"]
    rows = docs(list(enumerate(texts)))
    got = result(quality.assess(rows.select("doc_id", "text"), quality.bucket_weights(rows, rows)))
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {k for j in range(len(found) - 2) if windows[tuple(found[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.kept == (len(found) >= 50 and 2 * len(covered) <= len(found))  # all weights are 0 here


@pytest.mark.parametrize("n", [400, 4000])
def test_quality_rejects_words_full_of_symbols_at_any_size(docs, n):
    # made-up texts of common phrases; every fiftieth has symbols after each word
    phrases = [words(5, i, n) for i in range(n)]
    texts = [[word for phrase in random.Random(i).choices(phrases, k=40) for word in phrase] for i in range(n)]
    rows = docs([(i, " ".join(word + "&&&" * (i % 50 == 0) for word in text)) for i, text in enumerate(texts)])
    weights = quality.bucket_weights(rows, rows.where("doc_id % 2 = 1"))
    got = quality.assess(rows.select("doc_id", "text"), weights).where("not base_failed")
    assert got.where("kept = (doc_id % 50 = 0)").count() == 0


def test_license_places_and_labels(docs):
    rows = docs([(1, "MIT License, mit-license MIT license"), (2, None), (3, "Licensed under the Apache License, Version 2.0."),
                 (4, "cc by cc by"), (5, "summit license"), (6, "mit einem Wort")])
    got = result(licenses.scan(rows.select("doc_id", "text")))
    place = lambda r: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
    assert place(got[1]) == (6, 3, 0, 4, "mit", "mit")
    assert place(got[2]) == (0, 0, None, None, "", "")
    assert place(got[3]) == (8, 1, 3, 3, "apache", "apache,apache-2.0") and got[3].score == 1
    assert place(got[4])[1:4] == (2, 0, 2)
    assert got[5].labels == got[6].labels == "" and got[6].score == 0


def plain_license_labels(text):
    """Labels and best score by comparing every match with every other one."""
    found = [(len(text[: m.start()].split()), len(text[: m.end()].split()), -i, rule)
             for i, rule in enumerate(licenses.rules()) for m in re.finditer(f" {rule.pattern}(?= )", text)]
    inside = lambda x, y: y[0] <= x[0] and x[1] <= y[1] and (x[:2] != y[:2] or x[2] < y[2])
    kept = [x[3] for x in found if not any(inside(x, y) for y in found)]
    return {rule.label for rule in kept}, max((rule.score for rule in kept), default=0.0)


def test_license_rules_equal_plain_ones(docs):
    rnd = random.Random(3)
    parts = ["licensed under the", "terms of", "copy of the", "gnu", "gpl", "lgpl", "general public license", "version", "v2", "v", "2", "1", "3", "0", "mit",
             "license", "apache license", "cc by", "nc sa", "creative commons", "attribution", "4 0", "bsd", "3 clause", "no attribution", "see the", "cc0",
             "for details", "mpl", "subject to the", "all rights reserved", "mozilla public license", "permission to use copy modify and or distribute "
             "this software for any purpose", "with or without fee", "is hereby granted", "word", "lgpl 2 1", "artistic license", "isc license",
             "wtfpl", "unlicense", "gnu affero general public license", "simplified", "bsd license", "eupl", "odbl", "zlib license", "python license"]
    texts = [" ".join(rnd.choices(parts, k=12)) for _ in range(1500)]
    got = result(licenses.scan(docs(list(enumerate(texts))).select("doc_id", "text")))
    seen = set()
    for i, text in enumerate(texts):
        labels, score = plain_license_labels(f" {text} ")
        base = set(filter(None, got[i].base_labels.split(",")))
        assert set(filter(None, got[i].labels.split(","))) == labels | base, text
        assert got[i].score == max(score, 0.5 if base else 0.0), text
        seen |= labels
    assert len(seen) > 15


def test_licenses_that_only_overlap_both_count(docs):
    row = licenses.scan(docs([(1, "Subject to the terms of the Mozilla Public License 2.0, and mit license 0")])).first()
    assert row.labels == "mit,mpl-2.0"
    repeated = licenses.scan(docs([(1, "mit license " * 20_000)])).first()
    assert (repeated.n_base, repeated.labels) == (20_000, "mit")


def test_conversations_read_back_exactly(spark):
    # made-up turns that hold control strings
    turns = [(1, 0, "user", "<|end|>\n</s>[INST] <\\|"), (1, 1, "assistant", "[/INST]\\ <|user|>\n é"), (1, 2, None, None), (1, 3, "a|b%7C", "x"),
             (None, 0, "assistant", "y"), (2, 5, "assistant", "b"), (2, 4, "assistant", "a"), (2, 4, "assistant", "a")]
    got = result(chat.read_back(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))), "conv_id")
    for key, n, loss in ((1, 4, turns[1][3]), (None, 1, "y"), (2, 3, "aab")):
        mine = sorted((t for t in turns if t[0] == key), key=lambda t: t[1])
        text = "".join(f"{role or ''}\n{said or ''}\n" for _, _, role, said in mine)
        r = got[key]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (n, sha256(text.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest())


def test_a_long_conversation_comes_in_parts(spark, monkeypatch):
    turns = spark.createDataFrame([(1, i, "assistant", "é" * 50) for i in range(300)], "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        whole = chat.read_back(chat.format_conversations(turns)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (whole.n_turns, whole.loss_chars) == (300, 15000)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 2])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = []
    for i in range(60):
        base = words(120, i, 5000)
        texts += [" ".join(base)] * (1 + i % 3)
        for j in range(i % 5):  # chains of small changes
            base[random.Random(i * 10 + j).randrange(len(base))] = f"new{i}{j}"
            texts.append(" ".join(base))
    texts += [None, "", " ", "A b", "a  B", "c"]
    got = result(near_duplicates.near_duplicates(docs(list(enumerate(texts)))))
    sets = [set(zip(*[w[k:] for k in range(5)])) or {tuple(w)} - {()} for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_signatures_within_the_farthest_distance_share_a_key(spark):
    chunks, width = near_duplicates.CHUNKS, near_duplicates.WIDTH
    spread = [chunk * width + place for place in range(width) for chunk in range(chunks)]  # differences as far apart as can be
    pairs = []
    for n in range(near_duplicates.FARTHEST + 1):
        other = bytearray(chunks * width)
        for place in spread[:n]:
            other[place] = 1
        pairs.append((n, bytearray(chunks * width), other))
    keys = [near_duplicates.index_keys(F.col(x)) for x in ("a", "b")]
    assert spark.createDataFrame(pairs, "n int, a binary, b binary").where(~F.arrays_overlap(*keys)).count() == 0


def test_the_pipeline_keeps_one_of_texts_that_share_four_fifths(spark, docs):
    import corpus_pipeline

    text = words(300, 1, 5000)
    edited = [f"new{i}" if i % 50 == 25 else word for i, word in enumerate(text)]  # 266 of 326 shingles in common
    kept = corpus_pipeline.keep_distinct(spark, docs([(1, " ".join(text)), (2, " ".join(edited)), (3, " ".join(words(300, 2, 5000)))]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_language_model_scores_equal_plain_ones(docs):
    texts = ["a b a b c", "a b d", "", None, "e"]
    got = result(lm_scoring.score(docs(list(enumerate(texts))), docs(list(enumerate(texts)))))
    split = [[""] + (t or "").split() for t in texts]
    pairs, single = Counter(p for t in split for p in zip(t, t[1:])), Counter(w for t in split for w in t[1:])
    context = Counter(p[0] for p in pairs.elements())
    for i, t in enumerate(split):
        value = [math.log(pairs[p] / context[p[0]]) if pairs[p] > 1 else math.log(0.4 * single[p[1]] / sum(single.values())) for p in zip(t, t[1:])]
        assert got[i].n_words == len(value)
        assert got[i].score == (pytest.approx(sum(value) / len(value)) if value else None)


def test_a_corpus_scored_against_itself_is_shuffled_once(spark, docs, monkeypatch):
    # few common words and pairs, so that most are looked up by joins
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 5)
    monkeypatch.setattr(lm_scoring, "COMMON_PAIRS", 3)
    texts = docs(list(enumerate([None, "", " a\tb\x0bc\n"] + [" ".join(words(60, seed, 12)) for seed in range(8)] + ["w1 w2 w3 only here"])))
    alone = lm_scoring.score(texts)
    got, expected = result(alone), result(lm_scoring.score(texts, texts))
    assert {i: r.n_words for i, r in got.items()} == {0: 0, 1: 0, 2: 3} | dict.fromkeys(range(3, 11), 60) | {11: 5}
    assert all(r.score == (pytest.approx(expected[i].score) if r.n_words else None) for i, r in got.items())
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert any("ReusedExchange" in line and "REPARTITION_BY_COL" in line for line in plan.splitlines())


def test_the_pipeline_keeps_clean_documents(spark, small_folder):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, small_folder)
    kept = pieces.select("doc_id").distinct()
    good = spark.read.parquet(os.path.join(small_folder, "labels.parquet")).where("quality = 1").select("doc_id")
    assert kept.join(good, "doc_id").count() > 0.85 * good.count()
