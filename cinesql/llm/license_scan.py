"""License scan: find license phrases and notices in documents by diagonal voting.

Every run of ``k`` words of a document is hashed and joined to the positions
of the same run in a small library of license templates. A hit at document
word ``p`` and template word ``q`` votes for the diagonal ``p - q``, the place
where the template would begin. Votes are counted per diagonal, neighbouring
diagonals are merged (a word added or left out shifts the rest of a notice),
and a merged span counts only if enough of the template's words were found.

Short phrases must be found whole, so each of their places is one diagonal
with all votes. Everything runs as Spark columns and joins; the template
table is made of the constants below and is the only broadcast side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesql.llm.columns import let, rolling_hashes, word_hashes
from cinesql.llm.tables import read_table

# A word is a run of ASCII letters and digits and of non-ASCII characters; this is what lies between.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license outright.
BASE_PHRASES = {
    "gpl": ["gnu general public license"],
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "mit": ["mit license"],
}

# Further phrases; they add labels of their own.
PHRASES = {
    "lgpl": ["gnu lesser general public license"],
    "agpl": ["gnu affero general public license"],
    "mpl": ["mozilla public license"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-sa": ["cc by sa"],
    "cc-by-nd": ["cc by nd"],
    "cc0": ["cc0 1 0 universal"],
}

# Openings of well-known notices, which texts often carry without a name.
NOTICES = {
    "mit-notice": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction"
    ],
    "apache-notice": [
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
    ],
    "gpl-notice": [
        "this program is free software you can redistribute it and or modify it under the terms of the"
    ],
    "bsd-notice": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met"
    ],
}

PHRASE_GRAM = 2
NOTICE_GRAM = 4


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _grams(words: Column, k: int) -> Column:
    return rolling_hashes(word_hashes(words), k)


def template_positions(spark: SparkSession, templates: list[tuple[str, str, int, bool]]) -> DataFrame:
    """``(label, template, base, k, n_words, gram, gram_text, at)``: each word run of each template."""
    rows = [(i, label, text, k, base) for i, (label, text, k, base) in enumerate(templates)]
    df = spark.createDataFrame(rows, "template int, label string, text string, k int, base boolean")
    df = df.withColumn("words", words_of(F.col("text")))
    parts = [
        df.where(F.col("k") == k).select(
            "template", "label", "base", "k", F.size("words").alias("n_template"), "words",
            F.posexplode(_grams(F.col("words"), k)).alias("at", "gram"),
        )
        for k in sorted({r[3] for r in rows})
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("gram_text", F.array_join(F.slice("words", F.col("at") + 1, F.col("k")), " ")).drop("words")


def license_scan(
    docs: DataFrame,
    base_phrases: dict[str, list[str]] = BASE_PHRASES,
    phrases: dict[str, list[str]] = PHRASES,
    notices: dict[str, list[str]] = NOTICES,
    slack: int = 3,
    min_coverage: float = 0.8,
) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (the smallest and largest word at which
    one starts, else null), ``base_labels``, ``labels`` (distinct, sorted,
    comma-joined; empty if none), ``score`` (the largest share of a template's
    words found, 0 if none) and ``spans`` (label, first word, end word and
    coverage of every verified span).

    ``slack`` is how far apart diagonals may lie to be merged; ``min_coverage``
    the share of a notice's words a span must hold. A null text counts as
    empty. Rows equal in id and text give one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    templates = (
        [(k, p, PHRASE_GRAM, True) for k, v in base_phrases.items() for p in v]
        + [(k, p, PHRASE_GRAM, False) for k, v in phrases.items() for p in v]
        + [(k, p, NOTICE_GRAM, False) for k, v in notices.items() for p in v]
    )
    table = template_positions(spark, templates)
    wanted = {k: set() for k in (PHRASE_GRAM, NOTICE_GRAM)}
    for row in table.select("k", "gram").distinct().collect():  # a few hundred constants
        wanted[row.k].add(row.gram)

    def hits(words: Column, grams: Column, k: int) -> Column:
        # Only runs that some template holds can join, so the others are left out before.
        found = F.filter(
            F.transform(grams, lambda g, i: F.when(g.isin(*wanted[k]), F.struct(i.alias("pos"), g.alias("gram")))),
            lambda x: x.isNotNull(),
        )
        return F.transform(found, lambda x: F.struct(
            F.lit(k).alias("k"), x["pos"].alias("pos"), x["gram"].alias("gram"),
            F.array_join(F.slice(words, x["pos"] + 1, F.lit(k)), " ").alias("gram_text"),
        ))

    def scanned(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            let(_grams(words, PHRASE_GRAM), lambda g: F.concat(
                hits(words, g, PHRASE_GRAM),
                hits(words, rolling_hashes(g, NOTICE_GRAM, PHRASE_GRAM), NOTICE_GRAM),
            )).alias("hits"),
        )

    per_doc = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), let(words_of(F.col("text")), scanned).alias("scan")
    ).select("doc_id", "row", "scan.n_words", "scan.hits")
    key = ["doc_id", "row", "n_words"]
    joined = (
        per_doc.select(*key, F.explode_outer("hits").alias("hit"))
        .select(*key, "hit.*")
        .join(F.broadcast(table), ["k", "gram", "gram_text"], "left")
    )
    diagonals = (
        joined.groupBy(*key, "template", "label", "base", "k", "n_template", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("at"))  # at most one entry per template word
    )
    # Phrases are found whole or not at all; notices may be shifted and incomplete.
    order = Window.partitionBy(*key, "template").orderBy("diagonal")
    exact = F.col("k") == PHRASE_GRAM
    spans = (
        diagonals.withColumn("apart", F.col("diagonal") - F.lag("diagonal").over(order))
        .withColumn("starts", F.when(exact | F.col("apart").isNull() | (F.col("apart") > slack), 1).otherwise(0))
        .withColumn("span", F.sum("starts").over(order))
        .groupBy(*key, "template", "label", "base", "k", "n_template", "span")
        .agg(F.min("diagonal").alias("diagonal"), F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"))
        .withColumn("covered", F.size(F.array_distinct(F.flatten(F.transform(
            "at", lambda a: F.sequence(a, a + F.col("k") - 1))))))
        .withColumn("coverage", F.col("covered") / F.col("n_template"))
        .withColumn("verified", F.coalesce(F.when(exact, F.col("covered") == F.col("n_template"))
                                           .otherwise(F.col("coverage") >= min_coverage), F.lit(False)))
    )
    ok, base = F.col("verified"), F.col("verified") & F.col("base")

    def joined_labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    start = F.greatest(F.col("diagonal"), F.lit(0)).cast("long")
    return spans.groupBy(*key).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, start)).alias("first_word"),
        F.max(F.when(base, start)).alias("last_word"),
        joined_labels(base).alias("base_labels"),
        joined_labels(ok).alias("labels"),
        F.coalesce(F.max(F.when(ok, F.least(F.col("coverage"), F.lit(1.0)))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(ok, F.struct(
            start.alias("first_word"), (start + F.col("n_template")).alias("end_word"), "label", "coverage")))).alias("spans"),
    ).drop("row")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license scan over every document."""
    return license_scan(read_table(spark, root, "documents"))
