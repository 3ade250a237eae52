"""Licence notices in texts: known phrases, and an exact similarity join with notice templates.

A text block is a run of words that may cross line breaks and is at most
``1 / CONTAINMENT`` times as long as the template, taken as a set of words. It
matches when it contains at least ``CONTAINMENT`` of the template's different
words, among them those that name the licence: short notices of different
licences differ in these words only. As blocks are hardly longer than a notice,
a sentence that merely uses such words here and there is none.

All blocks of all texts are searched, but few are ever formed. The templates'
words are ordered by how often texts use them, rarest first. A matching block
must hold one of the template's first few words (prefix filter), so blocks are
formed around these only. Words before that one in the order are left to their
own blocks (position filter), and enough others must be near (length filter).
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import stored

CONTAINMENT = 0.8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")

PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

#: Usual notices of common licences, with the label that each stands for.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Words that tell licences apart. A notice must hold those that its template has.
NAMES = ("apache", "gnu", "mit", "mozilla", "nc", "sa")


def template_words(text: str) -> list[str]:
    """The different words of a template, as texts are cut into words."""
    return sorted(set(WORD.findall(text.translate(str.maketrans(UPPER, UPPER.lower())))))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _strings(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def _phrase_columns(phrases: Sequence[tuple[str, str]]) -> dict[str, Column]:
    """Places, first and last word of the phrases in ``flat``, whose words have one space on either side."""
    flat, found = F.col("flat"), {"n_base": F.lit(0), "firsts": [], "lasts": [], "base": []}
    for phrase, label in phrases:
        there = F.contains(flat, F.lit(f" {phrase} "))
        found["n_base"] += F.when(there, F.regexp_count(flat, F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0)
        found["firsts"].append(F.when(there, _spaces(F.substring_index(flat, f" {phrase} ", 1))))
        after = _spaces(F.substring_index(flat, f" {phrase} ", -1))
        found["lasts"].append(F.when(there, F.col("n_words") - after - len(phrase.split(" "))))
        found["base"].append(F.when(there, F.lit(label)))
    return {"n_base": found["n_base"].cast("long"), "first_word": F.array_min(F.array(*found["firsts"])).cast("long"),
            "last_word": F.array_max(F.array(*found["lasts"])).cast("long"),
            "base": F.array_compact(F.array(*found["base"]))}


def matching_blocks(spotted: DataFrame, templates: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """Exact join of all text blocks with templates: row, label and the largest share of the template's words in a block.

    ``spotted`` has row and spots, an array of (at, word) in text order with
    all places of words that occur in some template.
    """
    spark = spotted.sparkSession
    words = [template_words(text) for _, text in templates]
    # One row for each word of the templates at most.
    counted = spotted.select(F.explode("spots.word").alias("word")).groupBy("word").count().collect()
    uses = {r["word"]: r["count"] for r in counted}
    order = sorted({w for ws in words for w in ws}, key=lambda w: (uses.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order)}
    prefixes = []
    for (label, text), ws in zip(templates, words):
        ranks, need = sorted(rank[w] for w in ws), _least_words(ws, least)
        names = [rank[w] for w in ws if w in NAMES]
        prefixes += [(first, label, ranks[at:], len(ranks), need, names, _block_words(text, least))
                     for at, first in enumerate(ranks[:len(ranks) - need + 1]) if all(n >= first for n in names)]
    rare, reach = sorted({p[0] for p in prefixes}), max(p[-1] for p in prefixes)
    prefixes = spark.createDataFrame(
        prefixes, "rank int, label string, ranks array<int>, size int, need int, names array<int>, span int")
    ranked = spotted.select("row", F.transform("spots", lambda s: F.struct(
        s["at"].alias("at"), (F.array_position(_strings(order), s["word"]) - 1).cast("int").alias("rank"))).alias("spots"))
    around = lambda s, k: F.struct(s.alias("seed"), F.slice("spots", F.greatest(k + 2 - reach, F.lit(1)), 2 * reach).alias("near"))
    seeds = F.filter(F.transform("spots", around), lambda x: x["seed"]["rank"].isin(rare))
    seeds = ranked.select("row", F.explode(seeds).alias("s")).select(
        "row", F.col("s.seed.at").alias("at"), F.col("s.seed.rank").alias("rank"), F.col("s.near").alias("near"))
    close = lambda x: (F.abs(x["at"] - F.col("at")) < F.col("span")) & F.array_contains("ranks", x["rank"])
    candidates = seeds.join(F.broadcast(prefixes), "rank").withColumn("near", F.filter("near", close))
    candidates = candidates.where(F.size(F.array_distinct("near.rank")) >= F.col("need"))
    begins = F.filter("near", lambda x: x["at"] <= F.col("at"))
    block = lambda b: F.array_distinct(F.transform(
        F.filter("near", lambda x: (x["at"] >= b["at"]) & (x["at"] < b["at"] + F.col("span"))), lambda x: x["rank"]))
    named = F.filter(F.transform(begins, block), lambda held: F.size(F.array_except("names", held)) == 0)
    most = F.array_max(F.transform(named, F.size))
    return (candidates.withColumn("shared", most).where(F.col("shared") >= F.col("need"))
            .groupBy("row", "label").agg(F.max(F.col("shared") / F.col("size")).alias("share")))


def _least_words(words: Sequence[str], least: float) -> int:
    return math.ceil(least * len(words) - 1e-9)


def _block_words(text: str, least: float) -> int:
    """How many words a block may have that is to match the template."""
    return math.floor(len(WORD.findall(text.lower())) / least + 1e-9)


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  phrases: Sequence[tuple[str, str]] = PHRASES, least: float = CONTAINMENT) -> DataFrame:
    """Return licence findings for every row of ``docs``.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (where the first and the last such place start, else null),
    base_labels, labels (with those of matching templates) and score, 1 with a
    phrase and else the best match's share. Words are runs of characters other
    than ASCII marks, white space and control characters, with A-Z in lower
    case. A null or empty text has no words and no labels. Rows sharing an id
    are judged one by one.
    """
    vocabulary = sorted({w for _, text in templates for w in template_words(text)})
    flat = docs.select("doc_id", F.concat(F.lit(" "), F.btrim(F.regexp_replace(
        F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower()),
        r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" ")).alias("flat"))
    counted = flat.withColumn("n_words", F.when(F.length("flat") > 2, _spaces(F.col("flat")) - 1).otherwise(0).cast("long"))
    # Only a text that holds enough of a template's words in all can have a block that does.
    counted = counted.withColumn("words", F.split(F.btrim("flat"), " "))
    counted = counted.withColumn("held", F.array_intersect("words", _strings(vocabulary)))
    likely = F.lit(False)
    for _, text in templates:
        words = template_words(text)
        names = [w for w in words if w in NAMES]
        enough = F.size(F.array_intersect("held", _strings(words))) >= _least_words(words, least)
        likely = likely | (enough & (F.size(F.array_except(_strings(names), "held")) == 0))
    spots = F.filter(F.transform("words", lambda w, k: F.struct(k.alias("at"), w.alias("word"))),
                     lambda s: s["word"].isin(vocabulary))
    found = stored(counted.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        F.when(likely, spots).otherwise(F.array().cast("array<struct<at:int,word:string>>")).alias("spots"), *[
            c.alias(name) for name, c in _phrase_columns(phrases).items()]), "licence-words")
    matched = (matching_blocks(found.where(F.size("spots") > 0).select("row", "spots"), templates, least).groupBy("row")
               .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.join(matched, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
