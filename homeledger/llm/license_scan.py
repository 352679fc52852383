r"""Finding license notices in documents.

Exact phrases are counted where their words stand one after another, whatever separates them.

Reworded notices are found by an exact set-similarity join between runs of consecutive words and the
notice templates, whatever line breaks or comment signs stand between the words. A run is at most
``SPREAD`` times as long as the template, so words scattered over a long text are no notice. Texts
are cut into passages that overlap by the longest run, so every run lies in one of them. All
templates' words are ordered by how many texts hold them, rarest first. A passage can have a run
with at least ``containment`` of a template's distinct words only if

* it has that many of the templates' words at all (length filter),
* one of the template's rarest words, its prefix, is among them (prefix filter), and
* enough words follow that first common word on both sides (positional filter).

In passages that pass, every run that begins with one of the template's words is checked word for word,
so nothing is missed and nothing is approximate. Most texts lack a template's words; which of them each
text holds is found out once, and only texts that hold enough are cut into passages.

Words are ASCII letters (lower-cased), digits and all non-ASCII characters. A null text is empty
and has no words. Notices belong to texts, not ids: rows without an id or with a repeated one have the
results of their own texts. An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
import string
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize, read_table
from .words import split_words, text_keys

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that name a license outright, and the label each one gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Customary notice sentences of public licenses, and the label each one gives.
TEMPLATES = (
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache-2"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
)

# Length of the longest run that can be a notice, in lengths of its template.
SPREAD = 1.5
# Template words per number when a text's are kept as bits.
WORD_BITS = 62
# Words from the start of one passage to the start of the next.
STEP = 64


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_words(text: Column) -> Column:
    return F.size(split_words(text, GAP)).cast("long")


def _may_hold(text: Column, phrase: str) -> Column:
    """Whether the lower-cased text holds the phrase's words at all: a plain search, far cheaper than the pattern."""
    return reduce(and_, [F.contains(text, F.lit(w)) for w in sorted(phrase.split(), key=len, reverse=True)])


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word and the labels of the phrases it holds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = {p: rf"(?i)(?<=^|{GAP})" + f"{GAP}+".join(p.split()) + rf"(?={GAP}|\z)" for p in phrases}
    any_of = "|".join(f"(?:{x})" for x in patterns.values())
    maybe = docs.select("doc_id", text.alias("_text"), _lowered(text).alias("_lower"), *text_keys())
    found = maybe.select("doc_id", "_key_1", "_key_2", "_text", _count_words(F.col("_text")).alias("n_words"), F.when(
        reduce(or_, [_may_hold(F.col("_lower"), p) for p in phrases]), F.col("_text").rlike(any_of)).alias("_hit"))

    def if_hit(value: Column) -> Column:
        return F.when(F.col("_hit"), value)

    # A place is the number of words before the phrase: before its first and its last match.
    before_first = F.element_at(F.split(F.col("_text"), any_of, 2), 1)
    before_last = F.regexp_extract(F.col("_text"), f"(?s)^(.*)(?:{any_of})", 1)
    counts = [F.regexp_count(F.col("_text"), F.lit(x)) for x in patterns.values()]
    labels = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for n, label in zip(counts, phrases.values())]))
    return found.select(
        "doc_id", "_key_1", "_key_2", "n_words",
        F.coalesce(if_hit(sum(counts[1:], counts[0])), F.lit(0)).cast("long").alias("n_base"),
        if_hit(_count_words(before_first)).alias("first_word"),
        if_hit(_count_words(before_last)).alias("last_word"),
        F.coalesce(if_hit(labels), F.array().cast("array<string>")).alias("_base_labels"))


def _passages(text: Column, longest: int) -> Column:
    """The words of a text in passages, such that any ``longest`` consecutive words share one."""
    # The array of one element has the text cut into words once, not once a passage.
    return F.flatten(F.transform(F.array(split_words(text, GAP)), lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(words) - 1) / STEP)).cast("int")),
        lambda k: F.slice(words, k * STEP + 1, STEP + longest - 1))))


def _bits(words: list[str], place: dict[str, int]) -> list[int]:
    """The words as sets of bits, ``WORD_BITS`` to a number."""
    sets = [0] * (-(-len(place) // WORD_BITS))
    for w in words:
        sets[place[w] // WORD_BITS] |= 1 << place[w] % WORD_BITS
    return sets


def _count_held(words: list[str], place: dict[str, int]) -> Column:
    """How many of ``words`` a text holds, by its columns of bits."""
    return reduce(add, [F.bit_count(F.col(f"_held_{k}").bitwiseAND(F.lit(bits).cast("long")))
                        for k, bits in enumerate(_bits(words, place)) if bits])


def matching_runs(docs: DataFrame, templates=TEMPLATES, containment: float = 0.85) -> DataFrame:
    """Every (text key, label, score) where a run of words holds at least ``containment`` of a template's words."""
    sets = [(sorted(set(words)), math.ceil(SPREAD * len(words)), label)
            for words, label in ((_template_words(text), label) for text, label in templates)]
    vocabulary = sorted({w for words, _, _ in sets for w in words})
    place = {w: i for i, w in enumerate(vocabulary)}
    chunks = [vocabulary[i:i + WORD_BITS] for i in range(0, len(vocabulary), WORD_BITS)]
    lower = docs.select(*text_keys(), _lowered(F.col("text")).alias("_text"))
    held = materialize(lower.select("_key_1", "_key_2", *[reduce(add, [
        F.when(F.contains("_text", F.lit(w)), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
        for i, w in enumerate(words)]).alias(f"_held_{k}") for k, words in enumerate(chunks)]), "license-words")

    # The number of texts that hold each template word sets the order.
    uses = held.agg(*[F.coalesce(F.sum(F.getbit(F.col(f"_held_{k}"), F.lit(i))), F.lit(0))
                      for k, words in enumerate(chunks) for i in range(len(words))]).first()
    rank = {w: i for i, (_, w) in enumerate(sorted(zip(uses, vocabulary)))}
    order = sorted(vocabulary, key=rank.get)
    prefix_rows, likely = [], []
    for words, reach, label in sets:
        words = sorted(words, key=rank.get)
        need = math.ceil(containment * len(words) - 1e-9)
        prefix = words[:len(words) - need + 1]
        prefix_rows += [(w, i, need, reach, label, words) for i, w in enumerate(prefix)]
        likely.append((_count_held(prefix, place) > 0) & (_count_held(words, place) >= need))
    columns = ("_word", "_at", "_need", "_reach", "label", "_words")
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, row)]) for row in prefix_rows])))
    shortest, longest = min(r[2] for r in prefix_rows), max(r[3] for r in prefix_rows)
    # Written first, the few keys join without moving the texts.
    wanted = materialize(held.filter(reduce(or_, likely)).select("_key_1", "_key_2").distinct(), "likely-licenses")
    passages = docs.select(*text_keys(), "text").join(wanted, ["_key_1", "_key_2"]).select(
        "_key_1", "_key_2", F.explode(_passages(_lowered(F.col("text")), longest)).alias("_passage"))
    # The passage's template words, in the same global order.
    candidates = passages.select("_key_1", "_key_2", "_passage", F.array_intersect(
        F.array(*[F.lit(w) for w in order]), "_passage").alias("_held")).filter(F.size("_held") >= shortest)
    placed = candidates.select("*", F.posexplode("_held").alias("_pos", "_word"))
    # The prefix table has a few dozen rows, fixed by the templates.
    met = placed.join(F.broadcast(prefixes), "_word").filter(
        (F.size("_held") - F.col("_pos") >= F.col("_need")) & (F.size("_words") - F.col("_at") >= F.col("_need")))
    near = met.filter(F.size(F.array_intersect("_words", "_held")) >= F.col("_need"))
    starts = F.filter(F.sequence(F.lit(1), F.size("_passage")), lambda i: F.array_contains(
        F.col("_words"), F.element_at("_passage", i)))
    common = F.array_max(F.transform(starts, lambda i: F.size(
        F.array_intersect("_words", F.slice("_passage", i, F.col("_reach"))))))
    return near.select("_key_1", "_key_2", "label", "_need", F.size("_words").alias("_size"), common.alias("_common")).filter(
        "_common >= _need").select("_key_1", "_key_2", "label", (F.col("_common") / F.col("_size")).alias("score")).distinct()


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates=TEMPLATES,
                  containment: float = 0.85) -> DataFrame:
    """Per document its word count, phrase places, and the labels of phrases and reworded notices."""
    runs = matching_runs(docs, templates, containment).groupBy("_key_1", "_key_2").agg(
        F.collect_set("label").alias("_run_labels"), F.max("score").alias("_run_score"))
    # Few documents carry a notice; written first, their labels join without moving the rest.
    runs = materialize(runs, "license-runs")
    merged = F.array_distinct(F.concat("_base_labels", F.coalesce(
        F.col("_run_labels"), F.array().cast("array<string>"))))
    return phrase_places(docs, phrases).join(runs, ["_key_1", "_key_2"], "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("_base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(merged), ",").alias("labels"),
        F.greatest(F.when(F.col("n_base") > 0, 1.0).otherwise(0.0), F.coalesce("_run_score", F.lit(0.0))).alias("score"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
