"""Licence notices in texts: listed phrases, and an exact set-similarity join with templates.

A text is also seen as blocks of ``BLOCK_WORDS`` words, each half over the next. A block matches a
template when it holds at least the share ``THRESHOLD`` of the template's different words. No
block is compared that can't match:

* prefix: with a template's words in order of how many documents have them, rarest first, a
  matching block holds at least one of the first few, so blocks meet templates by those;
* length: a block needs as many different words as must be shared;
* position: words rarer than the rarest shared one are lost, on both sides.

Notices that differ in a word or two share most words, so a block must also hold the words that
tell such a licence from its relatives (``TELLING``), one after the other.

Everything runs as DataFrame expressions. Texts are never shuffled; only blocks with a rare
word are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS, THRESHOLD = 50, 0.8

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening sentences of common notices, by label.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

#: By label, phrases of which a matching block must hold one. A notice with both conditions (BY-NC-SA) has both labels.
TELLING = {"cc-by-nc": ("by nc",), "cc-by-sa": ("by sa", "by nc sa")}

# Letters a-z (any case), digits and characters beyond ASCII make words.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _holds(text: Column, phrases: list[str]) -> Column:
    """Does a text hold one of ``phrases`` as whole words? (?i) folds a-z only."""
    either = "|".join(sorted((f"{_GAP}+".join(p.split()) for p in phrases)))
    return text.rlike(f"(?i)(?:^|{_GAP})(?:{either})(?:$|{_GAP})")


def _spaced(text: Column) -> Column:
    """A text's words in lower case, with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), f"{_GAP}+", " ")), F.lit(" "))


def _n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(spaced: Column, n_words: Column, phrase: str) -> Column:
    """How often ``phrase`` stands in a text, and the word it first and last starts at."""
    needle = f" {phrase} "
    last = n_words - _n_spaces(F.substring_index(spaced, needle, -1)) - len(phrase.split())
    return F.when(spaced.contains(needle), F.struct(
        F.regexp_count(spaced, F.lit(f"(?={needle})")).cast("long").alias("n"),
        _n_spaces(F.substring_index(spaced, needle, 1)).cast("long").alias("first"), last.cast("long").alias("last")))


def _template_words(docs: DataFrame, templates: dict[str, str], threshold: float) -> DataFrame:
    """template, label, words (rarest first, by the number of documents that hold them), needed."""
    spark = docs.sparkSession
    rows = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates.items())], "template int, label string, text string")
    words = rows.select("template", "label", F.explode(F.array_distinct(F.split(F.trim(_spaced(F.col("text"))), " "))).alias("word"))
    wanted = sorted({w for t in templates.values() for w in "".join(c if c.isalnum() else " " for c in t.lower()).split()})
    held = F.array_intersect(F.split(F.lower("_text"), f"{_GAP}+"), F.array(*map(F.lit, wanted)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    ranked = words.join(counts, "word", "left").groupBy("template", "label").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "word"))).alias("ranked"))
    return ranked.select("template", "label", F.col("ranked.word").alias("words"), F.ceil(F.size("ranked") * F.lit(threshold)).cast("int").alias("needed"))


def matching_blocks(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD, block_words: int = BLOCK_WORDS) -> DataFrame:
    """_id, _copy, start (word), label, containment of every block of ``docs`` (_id, _copy, _text) that
    holds at least ``threshold`` of a template's words, and one of its label's telling phrases, if it has any."""
    # A few rows, as many as there are templates: their words become part of the plan.
    known = _template_words(docs, templates, threshold).collect()
    prefixes = [(t["template"], t["label"], t["words"], t["needed"], rank, word)
                for t in known for rank, word in enumerate(t["words"][:len(t["words"]) - t["needed"] + 1])]
    prefixes = docs.sparkSession.createDataFrame(prefixes, "template int, label string, words array<string>, needed int, rank int, word string")
    rare = sorted({w for t in known for w in t["words"][:len(t["words"]) - t["needed"] + 1]})
    half = math.ceil(block_words / 2)
    able = docs.where(_holds(F.col("_text"), rare)).select("_id", "_copy", F.split(F.trim(_spaced(F.col("_text"))), " ").alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - half - 1, F.lit(0)), F.lit(half))
    rare_words = F.array(*map(F.lit, rare))
    blocks = (able.select("_id", "_copy", "all", F.explode(starts).alias("start"))
              .select("_id", "_copy", "start", F.slice("all", F.col("start") + 1, block_words).alias("run"))
              .withColumn("block", F.array_distinct("run"))
              .withColumn("word", F.explode(F.array_intersect("block", rare_words))))
    met = blocks.join(F.broadcast(prefixes), "word").where(F.size("block") >= F.col("needed"))
    # The rarest shared word decides what can still be shared; the same block by a later word adds nothing.
    met = met.where((F.size("words") - F.col("rank") >= F.col("needed"))
                    & ~F.arrays_overlap("block", F.slice("words", 1, F.col("rank"))))
    shared = F.size(F.array_intersect("block", "words"))
    for label, phrases in TELLING.items():
        met = met.where((F.col("label") != label) | _holds(F.array_join("run", " "), list(phrases)))
    return met.where(shared >= F.col("needed")).select("_id", "_copy", "start", "label", (shared / F.size("words")).alias("containment"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_base (places of ``phrases``), first_word and last_word
    (the first and last word, from 0, that a phrase starts at; else null), base_labels, labels (with those
    of matching templates; both sorted, with commas) and score (1 with a phrase, else the best containment
    that reaches the threshold, else 0).

    Words are runs of a-z (any case), digits and characters beyond ASCII. Null texts are empty."""
    source = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).withColumn("_copy", F.xxhash64("_text"))
    n_words = F.regexp_count("_text", F.lit(_WORD)).cast("long")
    # Only texts with a phrase are rewritten to find its places.
    spaced = F.when(_holds(F.col("_text"), list(phrases)), _spaced(F.col("_text")))
    found = source.select("_id", "_copy", n_words.alias("n_words"), spaced.alias("spaced"))
    places = F.array_compact(F.array(*(_phrase_places(F.col("spaced"), F.col("n_words"), phrase).withField("label", F.lit(label))
                                       for phrase, label in phrases.items())))
    found = found.select("_id", "_copy", "n_words", places.alias("places"))
    blocks = matching_blocks(source, templates).groupBy(F.col("_id").alias("_id2"), F.col("_copy").alias("_copy2")).agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    both = found.join(blocks, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_copy") == F.col("_copy2")), "left")
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return both.select(
        F.col("_id").alias(id_col), "n_words", F.aggregate("places.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.last").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", F.coalesce("matched", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
