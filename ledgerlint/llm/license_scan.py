"""License scans: find license notices, also changed ones, by diagonal voting.

Every pair of neighbouring words of every document is joined by its hash to the
places where license templates have the same pair; a second hash confirms it. A notice that stands in the text
gives matches on one diagonal (place in the text minus place in the template);
words put in or left out shift it a little, so neighbouring diagonals are merged.
Where enough of a template's word pairs are found that way, its span is verified:
they have to stand in the order of the template, within little more than its length.

Short phrases that name a license are templates too; they have to be complete.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import (ASCII_LOWER, LETTER_OR_DIGIT, Words, buffer_of, column_ref, hash_spans, kept,
                                 map_documents, mix, padded)
from ledgerlint.session import materialize

#: (label, phrase): names of licenses that have to stand word for word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: (label, opening words of the notice), as their publishers word them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except "
               "in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
]

#: Template places up to which every executor gets them all, some MB; more are joined by a shuffle.
MAX_BROADCAST_PLACES = 50_000

#: Diagonals at most so far apart belong to one notice.
SLACK = 3

#: Share of a notice's word pairs that have to be found.
MIN_SHARE = 0.85

#: Halves of its own length that a notice may take in a text.
HALVES = 3

_PAIRS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("pairs", T.ArrayType(T.StructType([T.StructField("hash", T.LongType()),
                                                     T.StructField("check", T.LongType())])))])


def word_pairs(texts: pa.Array) -> dict:
    """Word count and two independent hashes of each pair of neighbouring words.

    Words are runs of digits, letters a-z (A-Z in lower case) and characters
    beyond ASCII. The last word's pair is with nothing, so that place equals index.
    """
    raw, offsets = buffer_of(texts)
    data = padded(raw, ASCII_LOWER)
    words = Words(data, offsets, LETTER_OR_DIGIT)
    own = hash_spans(data, words.starts, words.lengths)
    after = np.append(own[1:], np.uint64(0))
    after[words.first[1:][words.counts > 0] - 1] = 0
    columns = [pa.array(mix(mix(own + np.uint64(salt)) + after).view(np.int64)) for salt in (1, 2)]
    return {"n_words": words.counts, "pairs": pa.ListArray.from_arrays(
        pa.array(words.first, pa.int32()), pa.StructArray.from_arrays(columns, ["hash", "check"]))}


def template_places(spark: SparkSession, phrases: list[tuple], notices: list[tuple]) -> DataFrame:
    """One row per word pair of each template: its place and hashes."""
    templates = [(*p, True) for p in phrases] + [(*n, False) for n in notices]
    found = word_pairs(pa.array([t[1] for t in templates], pa.string()))["pairs"].to_pylist()
    rows = [(n, label, exact, len(pairs) - 1, place, pair["hash"], pair["check"])
            for n, ((label, _, exact), pairs) in enumerate(zip(templates, found))
            for place, pair in enumerate(pairs[:-1])]
    places = spark.createDataFrame(
        rows, "template int, label string, exact boolean, runs int, place int, hash long, confirm long")
    return F.broadcast(places) if len(rows) <= MAX_BROADCAST_PLACES else places


@F.pandas_udf(T.IntegerType())
def in_order(matches: pd.Series) -> pd.Series:
    """Most matches (place in the template, place in the text) that rise in both."""
    def longest(pairs) -> int:
        ends: list[int] = []
        for _, at in sorted((p["place"], -p["at"]) for p in pairs):
            k = bisect_left(ends, -at)
            ends[k:k + 1] = [-at]
        return len(ends)
    return matches.map(longest).astype("int32")


def verified_notices(votes: DataFrame, min_share: float) -> DataFrame:
    """(key, label, share): notices whose word pairs stand in order.

    ``votes`` are the merged diagonals of possible notices. The text is looked at
    in overlapping windows, one of which holds all of a notice that takes up to
    ``HALVES`` halves of its length. A window has no more matches than its own
    length allows, however long the text is.
    """
    half = F.ceil(F.col("runs") / 2)
    matches = votes.select("key", "template", "label", "runs", "diagonal", F.explode("found").alias("place")) \
                   .withColumn("at", F.col("diagonal") + F.col("place"))
    windows = F.sequence(F.floor(F.col("at") / half) - HALVES, F.floor(F.col("at") / half))
    found = (matches.withColumn("window", F.explode(windows)).groupBy("key", "template", "label", "runs", "window")
             .agg(F.collect_set(F.struct("place", "at")).alias("matches"))
             .where(F.size("matches") >= F.col("runs") * min_share))
    return found.select("key", "label", (in_order("matches") / F.col("runs")).alias("share")).where(F.col("share") >= min_share)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text", phrases: list[tuple] | None = None,
                  notices: list[tuple] | None = None, min_share: float = MIN_SHARE) -> DataFrame:
    """License labels and places of phrases for each document.

    ``n_base`` counts all places of phrases, ``first_word`` and ``last_word``
    are the smallest and largest start among them (words from 0; null without
    one). ``base_labels`` come from phrases, ``labels`` from phrases and
    notices. ``score`` is the largest share found of any phrase or notice that
    counts, else 0. Null and empty texts have no words and no labels; rows that
    repeat an id or a text keep their rows.
    """
    places = template_places(docs.sparkSession, phrases or PHRASES, notices or NOTICES)
    # equal texts share one set of matches
    body = F.coalesce(column_ref(text).cast("string"), F.lit(""))
    texts = docs.select(column_ref(id_column).alias("id"), body.alias("text"), F.md5(body.cast("binary")).alias("key"))

    read = map_documents(texts, "text", ["key"], word_pairs, _PAIRS)
    votes = (read.select(*kept(read, ["key"]), F.posexplode("pairs").alias("at", "pair"))
             .select("key", "at", "pair.hash", "pair.check")
             .join(places, "hash").where("check = confirm")
             .groupBy("key", "template", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal"))
             # bounded by the template's length, however often a text repeats
             .agg(F.collect_set("place").alias("found")))
    # few words match any template; kept, so that phrases and notices need one pass over the texts
    votes = materialize(votes)

    whole = votes.where(F.col("exact") & (F.size("found") == F.col("runs")))
    base = whole.groupBy("key").agg(F.count("*").alias("n_base"), F.min("diagonal").cast("long").alias("first_word"),
                                    F.max("diagonal").cast("long").alias("last_word"),
                                    F.collect_set("label").alias("names"))

    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > SLACK).cast("int"), F.lit(0))
    merged = votes.where("not exact").withColumn("apart", apart).withColumn("notice", F.sum("apart").over(order))
    whole_notice = Window.partitionBy("key", "template", "notice")
    # places of the template that the merged diagonals have, at most as many as it has pairs
    places_found = F.size(F.collect_set("place").over(whole_notice))
    likely = (merged.withColumn("place", F.explode("found")).withColumn("n", places_found)
              .where(F.col("n") >= F.col("runs") * min_share)
              .groupBy("key", "template", "label", "runs", "diagonal").agg(F.collect_set("place").alias("found")))
    more = (verified_notices(likely, min_share).groupBy("key")
            .agg(F.max("share").alias("share"), F.collect_set("label").alias("more_names")))

    none = F.array().cast("array<string>")
    names, more_names = F.coalesce("names", none), F.coalesce("more_names", none)
    counted = map_documents(texts, "text", ["id", "key"], lambda t: {"n_words": word_pairs(t)["n_words"]},
                            T.StructType([_PAIRS["n_words"]]))
    rows = counted.select(*kept(counted, ["id", "key"]), "n_words")
    labelled = base.join(more, "key", "full")
    return rows.join(labelled, "key", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word", "last_word", F.array_join(F.array_sort(names), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, more_names)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
