"""License notices in documents, also changed ones: matching word groups vote for the place where a notice stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.common import read

# Phrases and notices by label: the short ones have to stand word for word, the long ones may be changed a little.
PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)
NOTICES = (
    ("apache", "Apache License"),
    ("bsd", "BSD License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0"),
    ("mit", "MIT License"),
    ("mpl", "Mozilla Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
)
# Words in a matched group. Notices of fewer than LONG_WORDS words are matched by pairs.
PAIR, GROUP, LONG_WORDS = 2, 4, 8
# Words that may be added or missing between two parts of one long notice, and the share of its groups that must be found.
MOST_SHIFT, LEAST_SHARE = 3, 0.6
# Groups of a notice are numbered by the bits of a long.
MOST_GROUPS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Words of a text column: runs of ASCII letters and digits and of any non-ASCII characters, A-Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _groups(df: DataFrame, hashes: Column, *keep: str) -> DataFrame:
    """One row for each word: its place, and the hashes of the pair and of the group of words that start there."""
    after = [F.slice("hashes", i + 1, F.greatest(F.size("hashes") - i, F.lit(0))).alias(f"h{i}") for i in range(1, GROUP)]
    each = df.withColumn("hashes", hashes).select(*keep, F.posexplode(F.arrays_zip(F.col("hashes").alias("h0"), *after)).alias("at", "g"))
    group = F.when(F.col(f"g.h{GROUP - 1}").isNotNull(), F.xxhash64(*(f"g.h{i}" for i in range(GROUP))))
    return each.where("g.h1 IS NOT NULL").select(*keep, "at", F.xxhash64("g.h0", "g.h1").alias("pair"), group.alias("group"))


def notice_groups(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """Every word group of every notice with its place; notices have 2 to 67 words."""
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, text string")
    table = table.withColumn("w", words("text")).withColumn("n", F.size("w")).withColumn("long", F.col("n") >= LONG_WORDS)
    table = table.withColumn("groups", F.col("n") - F.when(F.col("long"), GROUP).otherwise(PAIR) + 1)
    fits = F.col("groups").between(1, MOST_GROUPS)
    table = table.where(F.when(fits, True).otherwise(F.raise_error(F.concat(F.lit("notice too short or too long: "), "text"))))
    own = _groups(table, F.transform("w", lambda w: F.xxhash64(w)), "notice", "label", "n", "long", "groups")
    return own.where("at < groups").select("notice", "label", "long", "groups", F.col("n").alias("length"), F.col("at").alias("place"),
                                           F.col("pair").alias("notice_pair"), F.when(F.col("long"), F.col("group")).alias("notice_group"))


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = PHRASES + NOTICES) -> DataFrame:
    """``(doc_id, n_words, found)`` for each row of ``docs`` (doc_id, text), also without any notice.

    ``found`` lists the places of ``notices`` (label, text): label, first word
    from 0, and share, the part of the notice's word groups that stand there.
    Every word group of a document that a notice holds too votes for the
    diagonal on which both lie: its place in the document minus that in the
    notice. A short notice is found where one diagonal has all votes. The
    diagonals of a long one are merged where few words lie between them, and
    it is found if enough different groups of it voted within its length.

    A NULL text has no words. Repeated rows and ids each give a row.
    """
    # Two marks before the words stand for the document itself: as a pair that always matches, they keep it in the result.
    mark = F.array(F.lit(0).cast("long"), F.lit(0).cast("long"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words("text").alias("w")) \
        .withColumn("n_words", F.size("w").cast("long"))
    grams = _groups(rows, F.concat(mark, F.transform("w", lambda w: F.xxhash64(w))), "row", "doc_id", "n_words")
    own = docs.sparkSession.range(1).select(
        F.lit(-1).alias("notice"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("long"), F.lit(1).alias("groups"),
        F.lit(2).alias("length"), F.lit(0).alias("place"), F.xxhash64(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("notice_pair"),
        F.lit(None).cast("long").alias("notice_group"))
    known = F.broadcast(notice_groups(docs.sparkSession, notices).unionByName(own))  # a few hundred rows, by the notices alone
    same = (F.col("pair") == F.col("notice_pair")) & (~F.col("long") | F.coalesce(F.col("group") == F.col("notice_group"), F.lit(False)))
    votes = grams.join(known, same).repartition("row")  # one shuffle serves all that follows

    notice = ["row", "doc_id", "n_words", "notice", "label", "long", "groups", "length"]
    lines = votes.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(*notice, "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("voted"), F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = ~F.col("long") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > MOST_SHIFT, F.lit(True))
    merged = lines.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(in_order)).groupBy(*notice, "place").agg(
        F.bit_count(F.bit_or("voted")).alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.col("votes") / F.col("groups")
    whole = F.when(F.col("long"), (share >= LEAST_SHARE) & (F.col("last") - F.col("first") < 1.5 * F.col("length"))).otherwise(share == 1)
    spans = F.when(F.col("label").isNotNull() & whole, F.struct("label", (F.col("first") - 2).cast("long").alias("first"), share.alias("share")))
    return merged.groupBy("row", "doc_id", "n_words").agg(F.collect_list(spans).alias("found")).drop("row")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document: places of the plain phrases, labels, and how completely one was found."""
    plain = F.filter("found", lambda f: f["label"].isin([label for label, _ in PHRASES]))
    joined = lambda found: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))))
    starts = F.transform("plain", lambda f: f["first"])
    return find_notices(read(spark, source_dir, "documents")).withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined("plain").alias("base_labels"), joined("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
