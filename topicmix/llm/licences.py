"""Find licence notices in documents by an exact set-similarity join against notice templates.

A block matches a template if it holds at least ``CONTAINMENT`` of the template's distinct words.  Blocks
are single lines and runs of lines that a wrapped notice can fill.  Words are ordered from rare to frequent over all documents.  Only blocks that share one
of a template's rarest words (prefix filter), are long enough (length filter), and have enough words left
after the shared one (position filter) are compared word by word.  No match is missed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import let, settle

CONTAINMENT = 0.9

# Phrases whose words, standing consecutively, always name a licence, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as authors write them, with their labels.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

# Everything that is not part of a word once A-Z are in lower case.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case, joined by single spaces."""
    # These two capitals would turn into ASCII letters; any other letter keeps their words unmatched.
    ascii_safe = F.replace(F.replace(text, F.lit("\u0130"), F.lit("\u0131")), F.lit("\u212a"), F.lit("\u03ba"))
    return F.trim(F.regexp_replace(F.lower(ascii_safe), _BREAKS, " "))


def _count(words: Column) -> Column:
    """Number of words in a string of words joined by single spaces."""
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)


def _blocks(lines: Column, longest: int) -> Column:
    """Every line, and every run of lines with at most ``longest`` words between its first and last line.

    ``lines`` has ``line, size, words``.  Blocks have ``line`` (their first), ``words``, and the words that are
    left without the first line and without the last one, ``later`` and ``earlier``; null for single lines.
    """

    def words(first: Column, count: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(F.slice(lines, first + 1, count), lambda line: line["words"])))

    def starting(first: Column, at: Column) -> Column:
        def fits(last: Column) -> Column:
            between = F.slice(lines, at + 2, last - at - 1)
            return F.aggregate(between, F.lit(0), lambda total, line: total + line["size"]) <= longest

        def block(last: Column) -> Column:
            several = last > at
            return F.struct(
                first["line"].alias("line"),
                F.when(several, words(at, last - at + 1)).otherwise(first["words"]).alias("words"),
                F.when(several, words(at + 1, last - at)).alias("later"),
                F.when(several, words(at, last - at)).alias("earlier"),
            )

        end = F.size(lines) - 1
        lasts = (
            F.when(at == end, F.array(at))
            .when(F.get(lines, at + 1)["size"] > longest, F.array(at, at + 1))
            .otherwise(F.concat(F.array(at), F.filter(F.sequence(at + 1, F.least(end, at + longest + 1)), fits)))
        )
        return F.when(F.size(first["words"]) > 0, F.transform(lasts, block)).otherwise(F.array())

    return F.flatten(F.transform(lines, starting))


def _phrase_columns(words: Column, phrases: dict[str, str]) -> Column:
    starts = " (?=(?:" + "|".join(phrases) + r")(?: |\z))"

    def placed(pieces: Column) -> Column:
        # The first piece is what stands before the first phrase; a phrase at the very start leaves it empty.
        found = F.size(pieces) - 1
        none = F.lit(None).cast("long")
        total = _count(words)
        labels = [F.when(words.rlike(rf"(?:^| ){phrase}(?: |\z)"), F.lit(label)) for phrase, label in phrases.items()]
        return F.struct(
            total.cast("long").alias("n_words"),
            found.cast("long").alias("n_base"),
            F.when(found > 0, _count(F.trim(pieces[0])).cast("long")).otherwise(none).alias("first_word"),
            F.when(found > 0, (total - _count(F.trim(F.element_at(pieces, -1)))).cast("long")).otherwise(none).alias("last_word"),
            F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
        )

    # A leading mark keeps a phrase at the start from being dropped as an empty first piece.
    return let(F.split(F.concat(F.lit(" "), words), starts, -1), placed)


def scan(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, n_base`` (places of :data:`PHRASES`), ``first_word, last_word`` (where the
    first and the last of them start, null without one), ``base_labels``, ``labels`` (with those of matched
    notices), ``notices`` (first ``line, label, containment`` of every match) and ``score`` (the best containment;
    1 if a phrase stands in the text; else 0).  Null texts count as empty.  Repeated rows and rows without
    an id are scanned like any other.

    A run of lines counts as a match only if its first and its last line both add words of the notice.
    The text is read once; what is kept of it are the notices' own words per line.
    """
    notices = [(i, label, sorted(set(text.split()))) for i, (label, text) in enumerate(NOTICES)]
    needs = [math.ceil(containment * len(words) - 1e-9) for _, _, words in notices]
    vocabulary = sorted({word for _, _, words in notices for word in words})
    known = F.array(*map(F.lit, vocabulary))

    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n", -1),
        lambda line, at: let(
            spaced_words(line),
            lambda words: F.struct(
                at.alias("line"), _count(words).alias("size"), F.array_intersect(F.split(words, " "), known).alias("words")
            ),
        ),
    )
    scanned = settle(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            let(spaced_words(F.coalesce("text", F.lit(""))), lambda words: _phrase_columns(words, PHRASES)).alias("base"),
            F.filter(lines, lambda line: line["size"] > 0).alias("lines"),
        )
        .select("row", "doc_id", "base.*", "lines"),
        "notice-words",
    )
    longest = max(len(text.split()) for _, text in NOTICES)
    blocks = scanned.select("row", F.explode(_blocks(F.col("lines"), longest)).alias("block")).select("row", "block.*")

    # At most one row per word of the notices comes back here.
    held_words = scanned.select(F.explode(F.flatten("lines.words")).alias("word"))
    counts = held_words.groupBy("word").agg(F.count("*").alias("n")).collect()
    frequency = {row.word: row.n for row in counts}
    order = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word)))}
    index = []
    for (at, label, words), need in zip(notices, needs):
        ranks = sorted(order[word] for word in words)
        index += [(rank, at, label, i, need, ranks, words) for i, rank in enumerate(ranks[: len(ranks) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        index, "rank int, notice int, label string, place int, need int, ranks array<int>, template array<string>"
    )

    ranked = F.map_from_arrays(known, F.array(*[F.lit(order[word]) for word in vocabulary]))
    held = F.array_sort(F.transform("words", lambda word: ranked[word]))
    candidates = (
        blocks.where(F.size("words") >= min(needs))
        .select("row", "line", "later", "earlier", held.alias("held"))
        .select("row", "line", "later", "earlier", "held", F.posexplode("held").alias("at", "rank"))
        .where(F.col("at") <= F.size("held") - min(needs))
        .join(F.broadcast(prefixes), "rank")
        .where(F.size("held") >= F.col("need"))
        .where(F.least(F.size("ranks") - F.col("place"), F.size("held") - F.col("at")) >= F.col("need"))
    )
    shared = F.size(F.array_intersect("held", "ranks"))
    adds = lambda rest: F.col(rest).isNull() | (F.size(F.array_intersect(rest, "template")) < shared)
    matches = (
        candidates.where((shared >= F.col("need")) & adds("later") & adds("earlier"))
        .groupBy("row", "line", "notice")
        .agg(F.first("label").alias("label"), F.max(shared / F.size("ranks")).alias("containment"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("line", "label", "containment"))).alias("notices"))
    )
    found = F.coalesce("notices", F.array().cast("array<struct<line:int,label:string,containment:double>>"))
    return (
        scanned.drop("lines")
        .join(matches, "row", "left")
        .withColumn("notices", found)
        .select(
            "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
            F.array_sort(F.array_union("base_labels", F.col("notices.label"))).alias("labels"),
            "notices",
            F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
        )
    )


def scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels, places and score of every document."""
    found = scan(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
