"""Licence notices inside documents: MinHash retrieval, then exact shingle containment.

A notice is a template of known words. Documents are seen as overlapping
windows of a template's length, one at every word. The MinHash of a window
under one hash function is its smallest shingle hash. With bands of one row, a
window and a template collide when both have the same smallest shingle, so a
colliding window always contains the template's smallest shingle. Looking the
``BANDS`` smallest shingles of every template up among the shingles of a
document therefore finds all colliding windows, and a few more. A window that
holds a share ``c`` of the template's shingles holds a given one of them with
probability ``c``: at ``c`` = 0.8, eight bands miss with probability 0.2 ** 8,
under three in a million. Templates of up to eight shingles are looked up by
all of them and never missed. A notice shorter than a shingle is a shingle of its
own and found where its words stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.common import PUNCTUATION, ascii_lower, read, shifted, shingle_rows, shingle_token, stored, words

SHINGLE, BANDS, CONTAINMENT = 5, 8, 0.8

# Usual wordings of licence notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]

# Identifiers that follow "SPDX-License-Identifier:" in source files.
SPDX = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    "EPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later",
    "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in SPDX]


def notice_table(spark: SparkSession, notices=NOTICES) -> DataFrame:
    """Templates as a table of ``license, notice``."""
    return spark.createDataFrame(notices, "license string, notice string")


def _shingles(array: str):
    """The hashed shingles of a column of words; fewer words than a shingle have none."""
    parts = F.arrays_zip(*[shifted(array, i).alias(f"w{i}") for i in range(SHINGLE)])
    full = F.slice(parts, 1, F.greatest(F.size(array) - SHINGLE + 1, F.lit(0)))
    return F.transform(full, lambda s: shingle_token([s[f"w{i}"] for i in range(SHINGLE)]))


def band_tokens(notices: DataFrame, bands: int = BANDS) -> DataFrame:
    """Per template its shingles and the smallest one under each of ``bands`` hash functions.

    Templates with up to ``bands`` shingles give them all, those shorter than a
    shingle all their words as one. A template without words is left out.
    """
    rows = notices.select("license", "notice", words(ascii_lower("notice"), PUNCTUATION).alias("t")).where(F.size("t") > 0)
    whole = [shingle_token([F.get("t", i) for i in range(size)]) for size in range(1, SHINGLE)]
    short = F.array(F.get(F.array(*whole), F.size("t") - 1))
    rows = rows.select("license", "notice", F.size("t").alias("length"), F.when(F.size("t") < SHINGLE, short).otherwise(_shingles("t")).alias("shingles"))
    smallest = [
        F.array_min(F.transform("shingles", lambda t, i: F.struct(F.xxhash64(t, F.lit(band)).alias("hash"), i.alias("offset"), t.alias("token"))))
        for band in range(bands)
    ]
    every = F.transform("shingles", lambda t, i: F.struct(i.alias("offset"), t.alias("token")))
    chosen = F.transform(F.array(*smallest), lambda s: F.struct(s.offset.alias("offset"), s.token.alias("token")))
    return rows.select("*", F.inline(F.when(F.size("shingles") <= bands, every).otherwise(F.array_distinct(chosen))))


def find_licenses(documents: DataFrame, notices: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Places in documents that hold at least ``containment`` of a notice's shingles.

    Takes ``doc_id, text``; returns ``doc_id, license, notice, first_word,
    containment``, one row per place, ``first_word`` counting from 0. Where
    several notices match with the same first words, the best match stays; ties
    go to the longer notice. Documents without a notice, NULL and empty texts give
    no rows; repeated rows give theirs once, different texts that share an id or have none each
    give their own. The templates are a short list by design and are broadcast.
    """
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_id"), words(ascii_lower("text"), PUNCTUATION).alias("w"))
    tokens = stored(band_tokens(notices), "notice-tokens")
    sizes = sorted(r[0] for r in tokens.select(F.least("length", F.lit(SHINGLE))).distinct().collect())
    if not sizes:
        return docs.limit(0).select("doc_id", F.lit("").alias("license"), F.lit("").alias("notice"), F.lit(0).cast("long").alias("first_word"), F.lit(0.0).alias("containment"))
    found = shingle_rows(docs, "w", sizes).join(F.broadcast(tokens), "token")
    # The window may have moved by the words that edits can add or take.
    slack = F.when(F.col("length") < SHINGLE, 0).otherwise(F.ceil(F.col("length") * (1 - containment))).cast("int")
    start = F.greatest(F.col("pos") - F.col("offset") - slack, F.lit(0))
    window = F.slice("w", start + 1, F.col("length") + 2 * slack)
    found = found.select("doc_id", "text_id", "license", "notice", "length", "token", "shingles", start.alias("start"), window.alias("window"))
    held = F.when(F.col("length") < SHINGLE, F.array("token")).otherwise(_shingles("window"))
    found = found.where(F.size("window") >= F.least("length", F.lit(SHINGLE))).withColumn("held", held)
    share = F.size(F.array_intersect("shingles", "held")) / F.size(F.array_distinct("shingles"))
    hit = F.transform("held", lambda s: F.array_contains("shingles", s))
    first = F.col("start") + F.array_position(hit, True) - 1
    # As a generated row the measures are computed once per candidate, after the join.
    measured = F.inline(F.array(F.struct(first.cast("long").alias("first_word"), share.alias("containment"))))
    places = found.select("doc_id", "text_id", "license", "notice", measured).where(F.col("containment") >= containment)
    best = F.max_by(F.struct("license", "notice", "containment"), F.struct("containment", F.length("notice"), F.hash("license", "notice")))
    return places.groupBy("doc_id", "text_id", "first_word").agg(best.alias("b")).select("doc_id", "b.license", "b.notice", "first_word", "b.containment")


def license_notices(spark, data_dir: str) -> DataFrame:
    """Every licence notice in table ``documents``."""
    return find_licenses(read(spark, data_dir, "documents"), notice_table(spark))
