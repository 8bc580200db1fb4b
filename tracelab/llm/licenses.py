"""License scans: ordered signature rules on the words of a text.

A rule is a pattern over lower-case words, tried only on texts that hold one of
its keywords.  Each match is an interval of words.  An interval inside another one
is dropped, and of several on the same words the one of the first rule stays;
intervals that only overlap all stay.  Everything is a Spark expression on the row.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.common import put_back, set_apart

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Licenses by label: keywords of which every form of the name holds one, and the name as a pattern over lower-case words.
NAMES = {
    "gpl-3.0": (["gpl", "general public license"], r"(?:gnu general public license|gnu gpl|gpl) ?(?:version|v)? ?3(?: 0)?"),
    "gpl-2.0": (["gpl", "general public license"], r"(?:gnu general public license|gnu gpl|gpl) ?(?:version|v)? ?2(?: 0)?"),
    "lgpl-3.0": (["lgpl", "lesser general public"], r"(?:gnu lesser general public license|gnu lgpl|lgpl) ?(?:version|v)? ?3(?: 0)?"),
    "lgpl-2.1": (["lgpl", "lesser general public"], r"(?:gnu lesser general public license|gnu lgpl|lgpl) ?(?:version|v)? ?2 1"),
    "agpl-3.0": (["agpl", "affero"], r"(?:gnu affero general public license|gnu agpl|agpl)(?: (?:version |v ?)?3(?: 0)?)?"),
    "apache-2.0": (["apache license", "apache software license"], r"apache (?:software )?license ?(?:version|v)? ?2(?: 0)?"),
    "apache-1.1": (["apache license", "apache software license"], r"apache (?:software )?license ?(?:version|v)? ?1 1"),
    "mit": (["mit license"], r"mit license"),
    "mit-0": (["mit no attribution", "mit 0"], r"mit (?:no attribution|0)(?: license)?"),
    "bsd-2-clause": (["bsd"], r"(?:simplified bsd license|bsd 2 clause(?: license)?|2 clause bsd(?: license)?)"),
    "bsd-3-clause": (["bsd"], r"(?:(?:new|revised|modified) bsd license|bsd 3 clause(?: license)?|3 clause bsd(?: license)?)"),
    "bsd-4-clause": (["bsd"], r"(?:original bsd license|bsd 4 clause(?: license)?|4 clause bsd(?: license)?)"),
    "mpl-2.0": (["mpl", "mozilla public"], r"(?:mozilla public license|mpl) ?(?:version|v)? ?2(?: 0)?"),
    "mpl-1.1": (["mpl", "mozilla public"], r"(?:mozilla public license|mpl) ?(?:version|v)? ?1 1"),
    "epl-2.0": (["epl", "eclipse public"], r"(?:eclipse public license|epl) ?(?:version|v)? ?2(?: 0)?"),
    "epl-1.0": (["epl", "eclipse public"], r"(?:eclipse public license|epl) ?(?:version|v)? ?1(?: 0)?"),
    "cddl-1.0": (["cddl", "common development and distribution"], r"(?:common development and distribution license|cddl)(?: (?:version |v ?)?1(?: 0)?)?"),
    "isc": (["isc license"], r"isc license"),
    "zlib": (["zlib"], r"zlib(?: libpng)? license"),
    "bsl-1.0": (["boost software license"], r"boost software license(?: (?:version |v ?)?1(?: 0)?)?"),
    "artistic-2.0": (["artistic license"], r"artistic license(?: (?:version |v ?)?2(?: 0)?)?"),
    "python-2.0": (["python license", "python software foundation license"], r"python (?:software foundation )?license(?: (?:version |v ?)?2(?: 0)?)?"),
    "postgresql": (["postgresql"], r"postgresql license"),
    "unlicense": (["unlicense"], r"unlicense"),
    "wtfpl": (["wtfpl"], r"wtfpl"),
    "ofl-1.1": (["open font license"], r"(?:sil )?open font license(?: (?:version |v ?)?1 1)?"),
    "eupl-1.2": (["eupl", "european union public"], r"(?:european union public licen[cs]e|eupl)(?: (?:version |v ?)?1 2)?"),
    "cecill-2.1": (["cecill"], r"cecill(?: free software license)?(?: (?:version |v ?)?2 1)?"),
    "odbl-1.0": (["odbl", "open database license"], r"(?:open database license|odbl)(?: (?:version |v ?)?1(?: 0)?)?"),
    "cc0-1.0": (["cc0"], r"cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-nd": (["cc by", "creative commons"], r"(?:cc|creative commons) (?:by nc nd|attribution noncommercial noderivatives)(?: [1-4] [05])?"),
    "cc-by-nc-sa": (["cc by", "creative commons"], r"(?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike)(?: [1-4] [05])?"),
    "cc-by-nc": (["cc by", "creative commons"], r"(?:cc|creative commons) (?:by nc|attribution noncommercial)(?: [1-4] [05])?"),
    "cc-by-nd": (["cc by", "creative commons"], r"(?:cc|creative commons) (?:by nd|attribution noderivatives)(?: [1-4] [05])?"),
    "cc-by-sa": (["cc by", "creative commons"], r"(?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1-4] [05])?"),
    "cc-by": (["cc by", "creative commons"], r"(?:cc by|creative commons attribution)(?: [1-4] [05])?"),
}

# Ways to name a license, strongest first: the words around the name, and how sure they make it.
FORMS = [
    (r"spdx license identifier {}", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of )?(?:the )?{}", 1.0),
    (r"subject to (?:the )?(?:terms of )?(?:the )?{}", 0.9),
    (r"(?:under )?(?:the )?terms (?:and conditions )?of (?:the )?{}", 0.9),
    (r"see (?:the )?{} for (?:more )?details", 0.8),
    (r"(?:a )?copy of (?:the )?{}", 0.8),
    (r"{}", 0.6),
]

# Sentences of license texts themselves: label, keywords, pattern.
SENTENCES = [
    ("mit", ["hereby"], r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", ["hereby"], r"permission to use copy modify and or distribute this software for any purpose (?:\S+ ){0,8}is hereby granted"),
    ("bsd", ["redistribution"], r"redistribution and use in source and binary forms with or without modification"),
    ("gpl", ["redistribute"], r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", ["redistribute"], r"this library is free software you can redistribute it and or modify it"),
    ("apache", ["compliance"], r"you may not use this file except in compliance with the license"),
    ("mpl", ["mozilla"], r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", ["unencumbered"], r"this is free and unencumbered software released into the public domain"),
    ("public-domain", ["domain"], r"(?:dedicated|released|placed) (?:in)?to the public domain"),
    ("proprietary", ["rights"], r"all rights reserved"),
]

# A text without any of these words matches no rule.
GATES = ["licen", "gpl", "mpl", "epl", "eupl", "cddl", "odbl", "wtfpl", "cecill", "cc0", " creative ", " cc ", " bsd ",
         " attribution ", " mit  0 ", " hereby ", "redistribut", " domain ", " reserved "]


class Rule(NamedTuple):
    label: str
    keywords: list[str]
    pattern: str
    score: float


def rules() -> list[Rule]:
    """All rules in order of priority: sentences, then every form of every name, stronger forms first."""
    named = [Rule(label, keywords, form.format(name), score) for form, score in FORMS for label, (keywords, name) in NAMES.items()]
    return [Rule(*sentence, 1.0) for sentence in SENTENCES] + named


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_base, first_word, last_word, base_labels, labels and score.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased,
    counted from 0.  ``n_base`` counts the places of ``PHRASES``, and the two word
    columns are the first words of the first and last place (null without one).
    ``labels`` adds what the rules find; both label columns are sorted, distinct
    and joined by commas.  A null text counts as empty, which has no labels.
    Columns of ``docs`` that bear the name of a result are replaced by it.
    """
    docs, text = set_apart(docs, text), "text"
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS, "  "))
    # every word has a space of its own on both sides, so that neighbouring phrases do not share one
    docs = docs.withColumn("spaced", F.when(plain == "", "").otherwise(F.concat(F.lit(" "), plain, F.lit(" "))))
    spaced = F.col("spaced")
    words = lambda part: F.floor((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")
    forms = {f" {phrase.replace(' ', '  ')} ": label for phrase, label in PHRASES.items()}
    places = {form: (F.length(spaced) - F.length(F.replace(spaced, F.lit(form), F.lit("")))) / len(form) for form in forms}
    before = {form: words(F.substring_index(spaced, form, 1)) for form in forms}
    after = {form: words(F.substring_index(spaced, form, -1)) + len(form.split()) for form in forms}
    has = {form: F.contains(spaced, F.lit(form)) for form in forms}
    docs = docs.withColumns({
        "n_words": words(spaced),
        "n_base": sum((F.when(has[x], F.round(places[x])).otherwise(0) for x in forms), F.lit(0)).cast("long"),
        "first_word": F.least(*[F.when(has[x], before[x]) for x in forms]),
        "last_word": F.greatest(*[F.when(has[x], words(spaced) - after[x]) for x in forms]),
        "base": F.array_compact(F.array(*[F.when(has[x], F.lit(label)) for x, label in forms.items()])),
    })
    gated = reduce(or_, [F.contains(spaced, F.lit(word)) for word in GATES])
    docs = docs.withColumn("found", F.when(gated, _resolve(_detections(plain))))
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    rule_labels = F.coalesce(F.col("found.labels"), F.expr("cast(array() as array<string>)"))
    docs = docs.withColumns({
        "base_labels": labels(F.col("base")),
        "labels": labels(F.concat("base", rule_labels)),
        "score": F.greatest(F.coalesce(F.col("found.score"), F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0)),
    })
    return put_back(docs, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def _detections(plain: Column) -> Column:
    """The words each rule matches, as an array of (first, last reversed, priority, label, score)."""
    # every word gets its number in front, so that a match tells its place: " 0:mit 1:license "
    numbered = F.transform(F.split(plain, " +"), lambda word, i: F.concat(i.cast("string"), F.lit(":"), word))
    text = F.concat(F.lit(" "), F.array_join(numbered, " "), F.lit(" "))

    groups: dict[tuple, list] = {}
    for priority, rule in enumerate(rules()):
        groups.setdefault(tuple(rule.keywords), []).append((priority, rule))

    def places(texts: Column) -> Column:
        """For each group of rules with the same keywords, what each of them matches; null without a keyword."""
        return F.array(*[
            F.when(reduce(or_, [F.contains(texts["words"], F.lit(x)) for x in keywords]),
                   F.array(*[F.regexp_extract_all(texts["text"], F.lit(_numbered(rule.pattern)), F.lit(0)) for _, rule in group]))
            for keywords, group in groups.items()])

    table = F.from_json(
        F.lit(json.dumps([[{"priority": i, "label": rule.label, "score": rule.score} for i, rule in group] for group in groups.values()])),
        "array<array<struct<priority: int, label: string, score: double>>>")
    number = lambda place, pattern: F.regexp_extract(place, pattern, 1).cast("int")

    def detections(found: Column, rule: Column) -> Column:
        return F.transform(found, lambda place: F.struct(
            number(place, r"^ (\d+):").alias("first"), (-number(place, r".* (\d+):")).alias("last_reversed"),
            rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score")))

    texts = F.array(F.struct(text.alias("text"), F.regexp_replace(plain, " +", " ").alias("words")))
    by_group = F.flatten(F.transform(texts, places))
    by_rule = F.transform(by_group, lambda group, g: F.transform(group, lambda found, i: detections(found, table[g][i])))
    return F.flatten(F.flatten(F.array_compact(by_rule)))


def _numbered(pattern: str) -> str:
    """``pattern`` for a text whose words have their number in front."""
    number = r" \d+:"
    parts = f" {pattern}".split(" ?")
    return f"(?:{number})?".join(part.replace(" ", number) for part in parts) + "(?= )"


def _resolve(detections: Column) -> Column:
    """Labels and best score of the detections that lie inside no other one."""
    start = F.struct(F.lit(-1).alias("last"), F.expr("cast(array() as array<string>)").alias("labels"), F.lit(0.0).alias("score"))

    def step(done: Column, found: Column) -> Column:
        # all that begin earlier, or here and end later, have been seen: one that ends no later than they do lies inside
        last = -found["last_reversed"]
        kept = F.struct(last.alias("last"), F.array_union(done["labels"], F.array(found["label"])).alias("labels"),
                        F.greatest(done["score"], found["score"]).alias("score"))
        return F.when(last > done["last"], kept).otherwise(done)

    return F.aggregate(F.array_sort(detections), start, step)
