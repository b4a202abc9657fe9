"""License notices in texts: fixed phrases, and known notices found by an exact containment join.

A notice is found in a block of text when the block holds at least the wanted
share of the notice's distinct words.  Blocks are windows of words, twice as long
as the notice and overlapping by half, so line breaks don't matter and a notice
always lies in one block whole.  Three filters leave few pairs to compare, and
none that qualifies is lost.  Words are ordered by the number of documents that
hold them, rarest first:

* Prefix: notice and block must share one of the notice's first words in this order.
* Length: the block must hold as many notice words as are wanted.
* Position: what follows the shared word in both lists must suffice for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage

# Labels and the phrases that give them wherever their words stand together.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Labels and wordings of common license notices.
NOTICES = [
    ("agpl", "GNU Affero General Public License"),
    ("apache", "under the Apache License"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "under the BSD License"),
    ("cc-by", "licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("reserved", "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without prior written permission"),
]


def license_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _words_of(spark: SparkSession, texts: Sequence[str]) -> list[list[str]]:
    """The words of a few texts, split as those of documents are."""
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r["w"] for r in rows.select("i", license_words(F.col("text")).alias("w")).orderBy("i").collect()]


def phrase_places(hits: Column, phrases: dict[str, list[str]]) -> Column:
    """``at, label`` of every place where the words of a phrase stand together."""
    def label(hit: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, words in phrases.items():
            together = hit["word"] == words[0]
            for k, word in enumerate(words[1:], 1):
                together = together & (F.get(hits, i + k)["word"] == word) & (F.get(hits, i + k)["at"] == hit["at"] + k)
            found = F.when(together, F.lit(name)).otherwise(found)
        return F.struct(hit["at"].alias("at"), found.alias("label"))

    return F.filter(F.transform(hits, label), lambda x: x["label"].isNotNull())


def find_notices(hits: DataFrame, notices: Sequence[tuple[str, Sequence[str]]], share: float) -> DataFrame:
    """``row, label, containment`` for every block of ``hits`` that holds ``share`` of a notice's distinct words.

    ``hits`` has a ``row`` and, as ``hits``, the places (``at``, ``word``) of all notice words in it, in order.
    """
    spark = hits.sparkSession
    held = {r["word"]: r["n"] for r in hits.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per notice word
    order = sorted({w for _, words in notices for w in words}, key=lambda w: (held.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order, 1)}
    prefixes = []
    for label, words in notices:
        ranks = sorted({rank[w] for w in words})
        wanted = max(1, math.ceil(share * len(ranks) - 1e-9))
        step = 1 << (len(words) - 1).bit_length()
        prefixes += [(order[r - 1], label, ranks, i, wanted, step) for i, r in enumerate(ranks[:len(ranks) - wanted + 1])]
    if not prefixes:
        return spark.createDataFrame([], "row long, label string, containment double")
    known = spark.createDataFrame(prefixes, "word string, label string, ranks array<int>, place int, wanted int, step int")
    reach = 2 * max(p[-1] for p in prefixes)
    firsts = sorted({p[0] for p in prefixes})

    starts = F.filter(F.transform("hits", lambda h, i: F.struct(h["word"].alias("word"), h["at"].alias("at"), i.alias("i"))), lambda x: x["word"].isin(firsts))
    around = F.transform(starts, lambda x: F.struct(x["word"].alias("word"), x["at"].alias("at"), F.slice(
        "hits", F.greatest(x["i"] - reach + 2, F.lit(1)), F.lit(2 * reach)).alias("near")))  # at most `reach` hits to either side
    block = F.floor(F.col("at") / F.col("step"))
    inside = F.filter("near", lambda h: (h["at"] >= F.col("block") * F.col("step")) & (h["at"] < (F.col("block") + 2) * F.col("step")))
    ranked = F.array_sort(F.array_distinct(F.transform(inside, lambda h: F.array_position(F.array(*map(F.lit, order)), h["word"]).cast("int"))))
    own = F.array_position(F.array(*map(F.lit, order)), F.col("word")).cast("int")
    after = F.least(F.size("ranks") - F.col("place") - 1, F.size("block_ranks") - F.array_position("block_ranks", own).cast("int"))
    return (hits.select("row", F.inline(around)).join(F.broadcast(known), "word")  # as many rows as the notices have words
            .withColumn("block", F.explode(F.array(block - 1, block))).where("block >= 0")
            .withColumn("block_ranks", ranked)
            .where((F.size("block_ranks") >= F.col("wanted")) & (after + 1 >= F.col("wanted")))
            .withColumn("shared", F.size(F.array_intersect("block_ranks", "ranks"))).where(F.col("shared") >= F.col("wanted"))
            .select("row", "block", "step", "label", (F.col("shared") / F.size("ranks")).alias("containment")))


def scan(docs: DataFrame, id_col: str = "doc_id", text: str = "text", notices: Sequence[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
         share: float = 0.9) -> DataFrame:
    """Every row of ``docs`` with the places of fixed phrases and the labels of all phrases and notices in its text.

    ``places`` lists ``at`` (words from 0) and ``label`` of each phrase.
    ``labels`` is sorted and holds each label once.  ``score`` is the largest
    share of a notice's words found together, 1 with a phrase and 0 without any
    find.  A null or empty text has no words and no labels.
    """
    spark = docs.sparkSession
    split = _words_of(spark, [*phrases.values(), *[t for _, t in notices]])
    fixed = dict(zip(phrases, split))
    wordings = [(label, words) for (label, _), words in zip(notices, split[len(phrases):]) if words]
    vocabulary = sorted({w for words in split for w in words})
    places = F.transform("_words", lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    found = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), license_words(F.col(text)).alias("_words"))
                  .withColumn("hits", F.filter(places, lambda x: x["word"].isin(vocabulary)))
                  .select("row", id_col, F.size("_words").cast("long").alias("n_words"), phrase_places(F.col("hits"), fixed).alias("places"), "hits"), "licenses")
    learnt = find_notices(found.select("row", "hits"), wordings, share).groupBy("row").agg(F.collect_set("label").alias("own"), F.max("containment").alias("containment"))
    base = F.transform("places", lambda p: p["label"])
    return (found.drop("hits").join(learnt, "row", "left")
            .withColumn("labels", F.array_sort(F.array_union(base, F.coalesce("own", F.array().cast("array<string>")))))
            .withColumn("score", F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))))
            .select(id_col, "n_words", "places", "labels", "score"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, so that texts can be kept or dropped by their terms of use."""
    at = F.transform("places", lambda p: p["at"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan(documents(spark, folder)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"), joined(F.transform("places", lambda p: p["label"])).alias("base_labels"),
        joined(F.col("labels")).alias("labels"), "score")
