"""License notices in texts: fixed phrases, and an exact set-similarity join
with notice templates.

A text block matches a template when it holds at least ``threshold`` of the
template's words.  Words are ordered by how many documents hold them, rarest
first.  A matching block must hold one of the template's first few words in
that order (prefix filter), enough template words in all (length filter), and
enough of them after the shared one (positional filter); only what passes is
compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand one after another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of well-known notices.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance",
    "gpl-3": "licensed under the gnu general public license version 3",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license",
    "cc-by": "this work is licensed under a creative commons attribution international license",
}


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z after lower-casing, and non-ASCII characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _places(words: Column, phrase: str) -> Column:
    """Word positions, from 0, at which the phrase starts."""
    parts = phrase.split()
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: F.slice(words, i + 1, len(parts)) == _strings(parts),
    )
    whole = F.forall(_strings(parts), lambda p: F.array_contains(words, p))
    return F.when(whole, starts).otherwise(F.array().cast("array<int>"))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, str] | None = None,
    threshold: float = 0.8,
    block_words: int = 64,
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``, ``places``
    (label and first word of each phrase), ``notices`` (template label, first
    word of the block and share of the template's words in it) and ``score``.

    Blocks are ``block_words`` long and overlap by half, so a notice of up to
    half a block lies whole in one of them.  For longer templates, such as whole
    license texts, the length is doubled until that holds.  ``score`` is 1 where a phrase
    stands, else the largest share, else 0.  Null and empty texts have no words
    and no findings; repeated rows are judged each; an empty table gives an
    empty table.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    sizes = {label: _block_size(len(text.split()), block_words) for label, text in templates.items()}
    scratch = Scratch(docs.sparkSession)
    vocabulary = sorted(set().union(*sets.values()))
    needed = {label: math.ceil(threshold * len(s)) for label, s in sets.items()}

    read = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    found = [_labelled(_places(F.col("words"), phrase), label) for phrase, label in phrases.items()]
    held = F.array_intersect(_strings(vocabulary), "words")
    read = read.withColumn("held", held)
    # A text that lacks too many of a template's words has no block with enough.
    enough = F.lit(False)
    for label, s in sets.items():
        enough = enough | (F.size(F.array_intersect("held", _strings(s))) >= needed[label])
    rows = scratch.store(
        read.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.concat(*found).alias("places"),
            "held",
            F.when(enough, F.col("words")).alias("words"),
        )
    )

    counted = rows.select(F.explode("held").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counted}  # a row for each template word at most
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    prefixes = []
    for label, s in sets.items():
        ranked = sorted(s, key=order.index)
        for i, word in enumerate(ranked[: len(s) - needed[label] + 1]):
            prefixes.append((word, sizes[label], label, i, len(s), needed[label], ranked))
    keys = docs.sparkSession.createDataFrame(
        prefixes, "word string, size int, label string, at int, total int, needed int, ranked array<string>"
    )
    blocks = (
        rows.where(F.col("words").isNotNull())
        .select("row", "words", F.inline(F.concat(*[_starts(F.col("words"), size) for size in sorted(set(sizes.values()))])))
        .select("row", "start", "size", F.array_intersect(_strings(order), F.slice("words", F.col("start") + 1, F.col("size"))).alias("block"))
    )
    can_reach = F.least(F.col("total") - F.col("at"), F.size("block") - F.col("place")) >= F.col("needed")
    shared = F.size(F.array_intersect("ranked", "block"))
    notices = (
        blocks.select("row", "start", "size", "block", F.posexplode("block").alias("place", "word"))
        .join(F.broadcast(keys), ["word", "size"])  # a few rows for each template
        .where(can_reach)
        .where(shared >= F.col("needed"))
        .select("row", F.struct("label", "start", (shared / F.col("total")).alias("share")).alias("notice"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("notice")).alias("notices"))
    )
    nothing = F.array().cast("array<struct<label:string,start:int,share:double>>")
    result = rows.join(notices, "row", "left").withColumn("notices", F.coalesce("notices", nothing))
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))
    score = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(best)
    return result.select("doc_id", "n_words", "places", "notices", score.alias("score"))


def _block_size(template_words: int, block_words: int) -> int:
    while 2 * template_words > block_words:
        block_words *= 2
    return block_words


def _starts(words: Column, size: int) -> Column:
    """Where blocks of ``size`` words start that overlap by half."""
    starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(size // 2))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("start")))
