"""Licences of files in a tree, in DataFrame operations only.

Stretches of a file are compared with templates: both become sparse TF-IDF
vectors of words, and the template with the highest cosine names the licence.
Stretches are lines, sentences however their lines wrap, and the words around a
mention of a licence. A file's own statement counts first. Other files take the
licence of the nearest directory above them that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingtide.session import stored

# How licences name themselves in file headers and how licence files begin, each with the words no statement of it lacks.
TEMPLATES = (
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "permission granted charge deal", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    *(
        (f"{short}-{version}.0", f"gnu {needed} public {version}", text.format(name, version))
        for short, needed, name, versions in (
            ("GPL", "general", "General", "23"), ("LGPL", "library general", "Library General", "2"),
            ("LGPL", "lesser general", "Lesser General", "3"), ("AGPL", "affero general", "Affero General", "3"),
        )
        for version in versions
        for text in (
            "This program is licensed under the GNU {} Public License, version {}",
            "GNU {} Public License Version {}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version",
        )
    ),
    ("LGPL-2.1", "gnu lesser public 2 1", "GNU Lesser General Public License Version 2.1"),
    ("LGPL-2.1", "gnu lesser public 2 1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("GPL-1.0-or-later", "gnu general public", "This program is licensed under the GNU General Public License"),
    ("BSD-3-Clause", "bsd 3", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "neither endorse promote derived", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-2-Clause", "redistribution source binary permitted", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "mozilla 2", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "mozilla 2", "Mozilla Public License Version 2.0"),
    *(
        (f"CC-{short}-{version}.0", f"{needed} {version}", text.format(version))
        for version in "34"
        for short, needed, text in (
            ("BY", "cc by", "Licensed under CC BY {}.0"),
            ("BY", "commons attribution", "Creative Commons Attribution {}.0 International License"),
            ("BY-NC", "cc by nc", "Licensed under CC BY-NC {}.0"),
            ("BY-NC", "commons attribution noncommercial", "Creative Commons Attribution-NonCommercial {}.0 International License"),
            ("BY-SA", "cc by sa", "Licensed under CC BY-SA {}.0"),
            ("BY-SA", "commons attribution sharealike", "Creative Commons Attribution-ShareAlike {}.0 International License"),
        )
    ),
    ("CC0-1.0", "cc0 1", "Licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "waived related neighboring", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("ISC", "isc", "Licensed under the ISC License"),
    ("ISC", "permission purpose fee granted", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "unlicense", "Released under the Unlicense"),
    ("Unlicense", "unencumbered public domain", "This is free and unencumbered software released into the public domain."),
    ("EPL-1.0", "eclipse public 1", "This program is made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "eclipse public 2", "This program is made available under the terms of the Eclipse Public License 2.0"),
)
# The short line by which a file may name its licence, for every licence above.
TEMPLATES += tuple(
    (name, "spdx " + name.lower().replace(".0", "").replace("-or-later", "").replace("-", " ").replace(".", " "), f"SPDX-License-Identifier: {name}")
    for name in dict.fromkeys(name for name, _, _ in TEMPLATES)
)
# Their statements also stand in files of a fuller licence: a version named elsewhere, or a third clause.
GENERAL = ("GPL-1.0-or-later", "BSD-2-Clause")
LEAST_COSINE = 0.5
MENTION = r"(?i)licen[cs]|copyright|permission|redistribution|endorse|unencumbered|\bcc0\b"
# What follows up to the end of the sentence names a licence that the file is not under.
DENIED = r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,3}?(?:licen[cs]ed|released|distributed|published|covered|available)\s+(?:under|by)\b(?:[^.;]|\.(?=\d))*"
SENTENCE_END = r"[.!?]\s++(?!\d)|\n[^\p{L}\d\n]*(?=\n)"
# Words before and after a mention that a short statement may take up.
AROUND = ((4, 2), (4, 0), (0, 6), (6, 0))
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"


def _terms(text: Column) -> Column:
    """Lower-case words and numbers; version 2 and version 2.0 agree."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(text), r"\bv?(\d+)\.0\b", "$1"), F.lit(r"[\p{L}\d]+"), F.lit(0))
    return F.filter(words, lambda w: w != "")


def _vectors(texts: DataFrame, *key: str) -> DataFrame:
    """Word counts of ``text``: the key columns, ``term`` and ``times``."""
    return texts.select(*key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("times"))


def match_statements(statements: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """The best template for each distinct ``text``: ``text, licence, cosine``; none below ``least``.

    Words weigh by how few templates have them; a word of no template weighs
    most. A text that lacks a needed word of a template does not match it. The
    templates are a fixed table of a few hundred words and are broadcast.
    """
    spark, number = statements.sparkSession, len(TEMPLATES)
    rows = [
        F.struct(F.lit(k).alias("licence"), F.lit(n).alias("number"), F.lit(needed).alias("needed"), F.lit(v).alias("text"))
        for n, (k, needed, v) in enumerate(TEMPLATES)
    ]
    counted = _vectors(spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*"), "licence", "number", "needed")
    idf = counted.groupBy("term").agg(F.log(F.lit(1.0 + number) / F.count(F.lit(1))).alias("idf"))
    weights = counted.join(idf, "term").withColumn("weight", F.col("times") * F.col("idf"))
    norms = weights.groupBy("number").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    needed = F.split("needed", " ")
    share = (F.col("weight") / F.col("norm")).alias("share")
    templates = weights.join(norms, "number").groupBy("term", "idf").agg(
        F.collect_list(F.struct("licence", "number", share, F.array_contains(needed, F.col("term")).alias("need"), F.size(needed).alias("needs"))).alias("in")
    )
    words = _vectors(statements.select("text").distinct(), "text").join(F.broadcast(templates), "term", "left")
    own = F.col("times") * F.coalesce("idf", F.lit(1.0) * F.log(F.lit(1.0 + number)))
    known = words.select("text", own.alias("own"), F.explode_outer("in").alias("t"))
    length = words.groupBy("text").agg(F.sqrt(F.sum(own**2)).alias("length"))
    dots = (
        known.filter("t is not null")
        .groupBy("text", "t.licence", "t.number", "t.needs")
        .agg(F.sum(F.col("own") * F.col("t.share")).alias("dot"), F.count_if("t.need").alias("met"))
        .filter("met = needs")
    )
    scored = dots.join(length, "text").withColumn("cosine", F.col("dot") / F.col("length"))
    best = F.max(F.struct(_fuller(F.col("licence")), "cosine", "licence")).alias("best")
    return scored.filter(F.col("cosine") >= least).groupBy("text").agg(best).select("text", "best.licence", "best.cosine")


def _fuller(licence: Column) -> Column:
    return (~licence.isin(*GENERAL)).alias("fuller")


def _statements(files: DataFrame) -> DataFrame:
    """``path`` and ``text`` of the lines, sentences and surroundings in which files may state a licence."""
    told = files.filter(F.col("text").rlike(MENTION)).select("path", F.regexp_replace("text", DENIED, "").alias("text"))
    stretches = F.array_union(F.split("text", r"\n"), F.split("text", SENTENCE_END))
    told = told.select("path", F.explode(F.filter(stretches, lambda s: s.rlike(MENTION))).alias("text"))
    words = told.select("path", _terms(F.col("text")).alias("words"))
    at = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.get("words", i - 1).rlike("^licen[cs]"))

    def near(before: int, after: int) -> Column:
        return F.transform(at, lambda i: F.slice("words", F.greatest(i - before, F.lit(1)), F.least(i - 1, F.lit(before)) + 1 + after))

    texts = F.transform(F.concat(F.array("words"), *(near(*n) for n in AROUND)), lambda w: F.array_join(w, " "))
    return words.filter(F.size("words") > 0).select("path", F.explode(F.array_distinct(texts)).alias("text"))


def _dealt(df: DataFrame) -> DataFrame:
    """Dealt out anew, so that adaptive execution can split a frequent key of the other side of a join."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def scan_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Every row of ``files`` without its text, with ``licence``, ``cosine`` and ``licence_from``.

    ``files`` has ``path``, with ``/`` between directories, and ``text``.
    ``licence_from`` is the file's own path, or the directory whose licence it
    takes; all three are null where there is none. Of several statements the
    most similar counts, of equal ones the last by name; those of ``GENERAL``
    licences count only where there is no other. Null paths have no
    directory; null and empty texts no statement. Repeated paths count as one
    file; columns named like the new ones are replaced.
    """
    files = files.drop("licence", "cosine", "licence_from")
    statements = stored(_statements(files), "statements")
    found = statements.join(_dealt(match_statements(statements, least)), "text")
    best = F.max(F.struct(_fuller(F.col("licence")), "cosine", "licence")).alias("best")
    own = found.filter(F.col("path").isNotNull()).groupBy("path").agg(best)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    holders = (
        own.filter(F.col("path").rlike(LICENCE_FILE))
        .groupBy(folder.alias("above"))
        .agg(F.max("best").alias("taken"))
    )
    folders = files.filter(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(_dealt(holders), "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "taken"), F.length("above")).alias("near"))
    )
    # The columns of files may have any name, so they stay in one column until the end.
    rows = files.select("path", folder.alias("folder"), F.struct(*[c for c in files.columns if c != "text"]).alias("file"))
    joined = rows.join(_dealt(own), "path", "left").join(_dealt(nearest), "folder", "left")
    chosen = lambda name: F.coalesce(F.col(f"best.{name}"), F.col(f"near.taken.{name}")).alias(name)
    source = F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("licence_from")
    return joined.select("file.*", chosen("licence"), chosen("cosine"), source)
