"""License statements in documents.

Known phrases are looked for word by word.  Reworded statements are found by an
exact set-similarity join between blocks of text and license templates: the
share of a template's words that a block holds must reach a threshold.  Words
are ordered by how many documents have them, rarest first.  Blocks are as long as
the templates they are held against ask for.  A block that reaches
the threshold shares a word with the template's prefix in that order, so only
such blocks are looked at, and the number and places of their words bound the
overlap before it is counted.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.sources.tables import read_table

#: Characters of a word after A-Z became lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
_GRANT = "you can redistribute it and or modify it under the terms of the {} public license as published by the free software foundation"
_WORK = "this work is licensed under the {} public license"
_COMMONS = "licensed under a creative commons {} license"
_MIT = r"\bmit (open source |style )?license\b|\blicense mit\b"
_APACHE_2 = (r"\bapache ((software |public )?license (version |v ?)?2|(version |v ?)?2( 0)? license)\b"
             r"|\b2( 0)? of the apache license\b")
_GPL_2, _GPL_3 = (rf"(?=.*\bgnu general public\b).*\b(version |v ?){n}\b" for n in (2, 3))
#: Statements that may be reworded: label, words, and a pattern that tells a license from its relatives,
#: whose statements differ in a word or two, and short statements from other texts with the same common words.
TEMPLATES = [
    ("mit", "released under the mit license", _MIT),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software", "sublicense"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies", "software for any"),
    ("apache-2", "licensed under the apache license version 2 0", _APACHE_2),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", r"\bmozilla public license\b"),
    ("gpl-2", _WORK.format("gnu general") + " version 2", _GPL_2),
    ("gpl-2", _GRANT.format("gnu general") + " version 2", _GPL_2),
    ("gpl-3", _WORK.format("gnu general") + " version 3", _GPL_3),
    ("gpl-3", _GRANT.format("gnu general") + " version 3", _GPL_3),
    ("lgpl", _WORK.format("gnu lesser general"), r"\blesser general public\b"),
    ("lgpl", _GRANT.format("gnu lesser general"), r"\b(lesser|library) general public\b"),
    ("agpl-3", _WORK.format("gnu affero general"), r"\baffero general public\b"),
    ("agpl-3", _GRANT.format("gnu affero general"), r"\baffero general public\b"),
    ("cc-by", "licensed under cc by 4 0", r"\bcc by [0-9]"),
    ("cc-by", _COMMONS.format("attribution"), r"\bcommons attribution (?!non|no |share|sa\b|nc\b|nd\b)"),
    ("cc-by-sa", "licensed under cc by sa 4 0", r"\bcc by sa\b"),
    ("cc-by-sa", _COMMONS.format("attribution sharealike"), r"\battribution share ?alike\b"),
    ("cc-by-nc", "licensed under cc by nc 4 0", r"\bby nc\b"),
    ("cc-by-nc", _COMMONS.format("attribution noncommercial"), r"\battribution non ?commercial\b"),
]
#: Least words from one block to the next.
STEP = 16
CONTAINMENT = 0.85


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the phrase's words stand in a row, counted from 0."""
    here = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - len(phrase), F.lit(0))),
                    lambda i: F.slice(words, i + 1, len(phrase)) == _strings(phrase))
    everything = F.lit(True)
    for word in phrase:
        everything = everything & F.array_contains(words, word)
    return F.when(everything, here).otherwise(F.array().cast("array<int>"))


def _rarest_first(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of documents that have each word; its size bounds what is collected."""
    counts = docs.select(F.explode(F.array_intersect(_words(F.col("text")), _strings(vocabulary))).alias("word")) \
                 .groupBy("word").count().collect()
    count = {row["word"]: row["count"] for row in counts}
    return sorted(vocabulary, key=lambda word: (count.get(word, 0), word))


def license_statements(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str, str]] = TEMPLATES,
                       containment: float = CONTAINMENT) -> DataFrame:
    """Licenses of each document, with the places of known phrases and the best template containment.

    Each input row gives one row: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` of the phrases' places (null without any); ``base_labels`` and
    ``labels`` (comma-joined, sorted); ``score`` from 0 to 1, which is 1 where a
    phrase stands.  A null text has no words.  Template labels belong to a doc_id;
    rows without one get only phrase labels.
    """
    sets = [sorted(set(text.split())) for _, text, _ in templates]
    order = _rarest_first(docs, sorted(set().union(*sets)))
    place = {word: i for i, word in enumerate(order)}
    prefixes, used, rare = [], {}, {}
    for (label, text, telling), words in zip(templates, sets):
        step = STEP
        while step < 1.1 * len(text.split()):  # room for some more words
            step *= 2
        words, need = sorted(words, key=place.get), math.ceil(containment * len(words) - 1e-9)
        first = words[:len(words) - need + 1]
        prefixes += [(label, telling, step, words, need, i, word) for i, word in enumerate(first)]
        used.setdefault(step, set()).update(words)
        rare.setdefault(step, set()).update(first)

    def blocks(words: Column, step: int) -> Column:
        """Blocks of two steps that overlap by one, so that every statement lies in one of them."""
        known, first = _strings(sorted(used[step], key=place.get)), _strings(sorted(rare[step]))
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step))
        cut = F.filter(F.transform(starts, lambda i: F.slice(words, i + 1, 2 * step)), lambda b: F.arrays_overlap(b, first))
        each = F.transform(cut, lambda b: F.struct(F.lit(step).alias("step"), F.array_intersect(known, b).alias("block"),
                                                   F.array_join(b, " ").alias("said")))
        return F.when(F.arrays_overlap(words, first), each).otherwise(
            F.array().cast("array<struct<step:int,block:array<string>,said:string>>"))

    found = docs.select("doc_id", _words(F.col("text")).alias("words"))
    found = found.select("doc_id", "words", *(_places(F.col("words"), text.split()).alias(f"in_{i}")
                                              for i, text in enumerate(phrases.values())))
    inside = [F.col(f"in_{i}") for i in range(len(phrases))]
    everywhere = F.concat(*inside)
    named = F.array_compact(F.array(*(F.when(F.size(places) > 0, F.lit(label))
                                      for label, places in zip(phrases, inside))))
    found = kept(found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(everywhere).cast("long").alias("n_base"),
        F.array_min(everywhere).cast("long").alias("first_word"),
        F.array_max(everywhere).cast("long").alias("last_word"), named.alias("named"),
        F.concat(*(blocks(F.col("words"), step) for step in used)).alias("blocks")), "license-blocks")

    spark = docs.sparkSession
    prefix = spark.createDataFrame(prefixes, "label string, telling string, step int, template array<string>, "
                                             "need int, at int, word string")
    size = F.size("block")
    similar = found.where("doc_id IS NOT NULL").select("doc_id", F.inline("blocks")).distinct() \
        .select("doc_id", "step", "block", "said", F.posexplode("block").alias("place", "word")) \
        .join(F.broadcast(prefix), ["step", "word"]) \
        .where((size >= F.col("need")) & (F.least(F.size("template") - F.col("at"), size - F.col("place")) >= F.col("need"))) \
        .where(F.regexp_like("said", F.col("telling"))) \
        .select("doc_id", "label", (F.size(F.array_intersect("block", "template")) / F.size("template")).alias("share")) \
        .where(F.col("share") >= containment) \
        .groupBy("doc_id").agg(F.collect_set("label").alias("similar"), F.max("share").alias("share"))

    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.join(similar, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("named")).alias("base_labels"),
        joined(F.concat("named", F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements of the whole ``documents`` table."""
    return license_statements(read_table(spark, root, "documents"))
