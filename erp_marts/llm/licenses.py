"""Detection of license names and notices in texts.

All word pairs of a text are hashed and joined to the places of the same pairs in a set
of templates.  A match lies on the diagonal ``place in text - place in template``; a
phrase stands where one diagonal holds all its pairs.  For longer notices, which people
edit, neighbouring diagonals are merged, and the merged span must cover enough of the
notice without being much longer than it.  Notices of related licenses share most of their
words, so the pair that tells them apart must be there.

Words are runs of a-z, digits and non-ASCII characters after A-Z become small.  Results
for odd input: a NULL text has no words; repeated rows are scanned alike; other columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erp_marts.llm.storage import stored

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names of related licenses, word by word, and their labels.
NAMES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
}

#: Parts of common notices, their labels, and the pair of words that no related notice has.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": ("mit", ""),
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": ("bsd", ""),
    "this source code form is subject to the terms of the mozilla public license": ("mpl", "the mozilla"),
    "under the terms of the gnu general public license as published by the free software foundation": ("gpl", "gnu general"),
    "under the terms of the gnu lesser general public license as published by the free software foundation":
        ("lgpl", "gnu lesser"),
    "under the terms of the gnu affero general public license as published by the free software foundation":
        ("agpl", "gnu affero"),
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license":
        ("apache", "the apache"),
}

#: Words a notice may gain or lose between two matching pairs, the share of its pairs
#: that must match, and the length of a span against the notice's own.
MAX_SHIFT = 3
MIN_SHARE = 0.6
MAX_STRETCH = 1.5

_DELIMITERS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_SMALL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = f"filter(split({_SMALL}, '{_DELIMITERS}'), w -> w <> '')"


def _template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of the templates: hash, place, and its template's text, label, size and
    the place of the pair that it ``needs``.

    Pairs of two words of up to three letters ("of the") say nothing about a notice and do
    not vote for it.
    """
    templates = [*((text, label, "phrase", "") for text, label in PHRASES.items()),
                 *((text, label, "name", "") for text, label in NAMES.items()),
                 *((text, label, "notice", needed) for text, (label, needed) in NOTICES.items())]
    rows = ", ".join(str(template) for template in templates)
    return spark.sql(f"""
        SELECT xxhash64(p.a, p.b) AS pair, p.place, template, label, kind,
               count(*) OVER (PARTITION BY template) AS pairs,
               min(if(concat(p.a, ' ', p.b) = needed, p.place, NULL)) OVER (PARTITION BY template) AS needs
        FROM (SELECT template, label, kind, needed, explode(transform(sequence(0, size(w) - 2),
                     i -> named_struct('place', i, 'a', w[i], 'b', w[i + 1]))) AS p
              FROM (SELECT *, split(template, ' ') AS w FROM VALUES {rows} AS t(template, label, kind, needed)))
        WHERE kind <> 'notice' OR length(p.a) > 3 OR length(p.b) > 3""")


def license_spans(docs: DataFrame) -> DataFrame:
    """``text_key`` (hash of the text), ``label``, ``kind``, ``first``, ``last`` and ``share``
    of every license phrase or notice in the different texts."""
    pairs = (docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(F.expr(
                f"transform(array({_WORDS}), w -> transform(w, (x, i) -> xxhash64(x, get(w, i + 1))))[0]")))
             .select("text_key", F.col("pos").alias("at"), F.col("col").alias("pair")))
    templates = F.broadcast(_template_pairs(docs.sparkSession))  # a fixed list of a few dozen rows
    hits = pairs.join(templates, "pair").withColumn("diagonal", F.col("at") - F.col("place"))
    votes = (hits.groupBy("text_key", "template", "label", "kind", "pairs", "needs", "diagonal")
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"),
                  F.max("at").alias("last")))
    phrases = votes.where("kind <> 'notice' AND size(places) = pairs").select(
        "text_key", "label", "kind", "first", "last", F.lit(1.0).alias("share"))
    by = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(by) > MAX_SHIFT).cast("int")
    notices = (votes.where("kind = 'notice'")
               .withColumn("apart", F.coalesce(apart, F.lit(0)))
               .withColumn("band", F.sum("apart").over(by))
               .groupBy("text_key", "template", "label", "kind", "pairs", "needs", "band")
               .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"),
                    F.min("first").alias("first"), F.max("last").alias("last"))
               .withColumn("share", F.size("found") / F.col("pairs"))
               .where(F.col("needs").isNull() | F.expr("array_contains(found, needs)"))
               .where((F.col("share") >= MIN_SHARE)
                      & (F.col("last") - F.col("first") + 2 <= MAX_STRETCH * (F.size(F.split("template", " ")))))
               .select("text_key", "label", "kind", "first", "last", "share"))
    return phrases.union(notices)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its license phrases, labels and best score."""
    base = F.col("kind") == "phrase"
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = license_spans(docs).groupBy("text_key").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    words = docs.select("doc_id", F.expr(f"size({_WORDS})").cast("long").alias("n_words"),
                        F.xxhash64("text").alias("text_key"))
    return words.join(stored(found, "licenses"), "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
