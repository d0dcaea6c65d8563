"""Which licence a file is under: from its own text, or from a licence file in a folder above it.

Passages that speak of rights are compared with the notices of known licences by
the cosine of their TF-IDF vectors: single sentences with short notices, and
paragraphs, comment blocks and whole licence files, with line breaks joined, with
the standard headers and texts in the folder ``notices``.  A file without a notice of its own inherits
from the nearest folder, upwards, that has a licence file.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
)
#: Least cosine of a passage and a notice.
LEAST_COSINE = 0.75

_SPEAKS_OF_RIGHTS = r"(?i)licen[sc]e|permission is|redistribut"
_PASSAGE_END = r"\n|(?<=[.!?;])\s+"
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_LICENCE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying)(?:[.-][^/]*)?$"


_COMMENT_BLOCK = r"(?s)/\*.*?\*/|<!--.*?-->|(?m:^[ \t]*(?:#|//|--|;|%)[^\n]*+\n?)++"
_COMMENT_MARK = r"(?m)^[ \t]*(?:#+|/\*+|//+|\*+/?|--+|;+|%+|<!--)?[ \t]*|\r"


@cache
def standard_notices() -> tuple[tuple[str, str], ...]:
    """Standard headers, titles and texts by licence; of a header also its first paragraph, which names the licence."""
    found = []
    for path in sorted((Path(__file__).parent / "notices").glob("*.txt")):
        licence, kind = path.stem.split("_")
        text = path.read_text()
        found.append((licence, text))
        if kind == "header" and "\n\n" in text:
            found.append((licence, text.split("\n\n")[0]))
    return tuple(found)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def match_notices(passages: DataFrame, known: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``key`` (the passage's hash), ``licence`` and ``cosine`` for every different passage that is like a notice."""
    spark = passages.sparkSession
    notices = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(known)], "notice int, text string")
    counted = notices.select("notice", F.explode(_terms(F.col("text"))).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))
    rarest = F.log(F.lit(1.0 + len(known))) + 1
    rarity = counted.groupBy("term").agg((F.log(F.lit(1.0 + len(known)) / (1 + F.count("*"))) + 1).alias("idf"))
    weighed = counted.join(rarity, "term").withColumn("weight", F.col("n") * F.col("idf"))
    norms = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    by_term = weighed.join(norms, "notice").groupBy("term", "idf").agg(
        F.map_from_entries(F.collect_list(F.struct("notice", F.col("weight") / F.col("norm")))).alias("in_notices")
    )
    found = passages.select("key", "passage").dropDuplicates(["key"])
    terms = found.select("key", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))
    own = terms.join(F.broadcast(by_term), "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", rarest))
    alike = [F.sum(F.col("weight") * F.coalesce(F.col("in_notices")[i], F.lit(0.0))) for i in range(len(known))]
    scored = own.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.array(*alike).alias("alike"))
    best = F.array_position("alike", F.array_max("alike")).cast("int")
    names = F.array(*[F.lit(name) for name, _ in known])
    cosine = F.array_max("alike") / F.col("norm")
    return scored.select("key", F.element_at(names, best).alias("licence"), cosine.alias("cosine")).filter(F.col("cosine") >= LEAST_COSINE)


def _passages(files: DataFrame) -> DataFrame:
    """The passages of each file that speak of rights: ``path``, ``whole`` (a comment block or licence file), ``passage`` and ``key``."""
    text = F.col("text")

    def unmarked(block: Column) -> Column:
        """Without comment marks; a word that is broken at its hyphen is whole again."""
        return F.regexp_replace(F.regexp_replace(block, _COMMENT_MARK, ""), r"(?<=\w)-\n(?=\w)", "-")

    joined = F.transform(F.split(unmarked(text), r"\n\s*\n"), lambda p: F.regexp_replace(p, r"\s+", " "))
    sentences = F.flatten(F.transform(joined, lambda p: F.split(p, _PASSAGE_END)))
    parts = F.array_distinct(F.concat(F.split(text, _PASSAGE_END), sentences, joined))
    blocks = F.transform(F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK), F.lit(0)), unmarked)
    wholes = F.when(F.col("path").rlike(_LICENCE_FILE), F.concat(blocks, F.array(unmarked(text)))).otherwise(blocks)

    def sized(passages: Column, whole: bool) -> Column:
        return F.transform(passages, lambda p: F.struct(F.lit(whole).alias("whole"), p.alias("passage")))

    speaking = F.filter(F.concat(sized(parts, False), sized(wholes, True)), lambda x: x["passage"].rlike(_SPEAKS_OF_RIGHTS))
    found = files.filter(text.rlike(_SPEAKS_OF_RIGHTS)).select("path", F.explode(speaking).alias("x")).select("path", "x.*")
    return found.withColumn("key", F.md5(F.col("passage").cast("binary")))


def find_licences(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row for each file: path, ``licence``, ``cosine``, ``origin`` and ``from_folder``.

    ``origin`` is ``text`` for a file with a notice of its own, ``folder`` for one
    that inherits from the licence file in ``from_folder``, and null if neither
    is found.  Of several notices a whole block counts first, then the most alike.
    Rows that share a path are one file; a row without a path has no folder.
    """
    paths = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    speaking = _passages(paths)
    matched = match_notices(speaking).union(match_notices(speaking, standard_notices()))
    # A whole block tells licences apart that begin alike.
    best = F.max(F.struct("whole", "cosine", "licence"))
    # The text of AGPL-3.0 is that of GPL-3.0 but for its title and one section.
    affero = F.col("whole") & F.col("licence").startswith("GPL") & F.col("passage").rlike(r"(?i)^\s*GNU AFFERO GENERAL PUBLIC")
    matched = speaking.join(matched, "key").withColumn("licence", F.when(affero, "AGPL-3.0").otherwise(F.col("licence")))
    own = matched.groupBy("path").agg(best.alias("own"))

    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    licence_files = own.filter(F.col("path").rlike(_LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max("own").alias("given"))
    folders = paths.filter("path is not null").select(folder.alias("folder")).distinct()
    # The folder itself and all above it, down from the root "".
    upwards = F.expr("array_distinct(concat(array(''), transform(sequence(1, size(split(folder, '/'))), k -> substring_index(folder, '/', k))))")
    above = folders.select("folder", F.explode(upwards).alias("above"))
    nearest = above.join(licence_files, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("inherited"))

    known = paths.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    has_own = F.col("own").isNotNull()
    return known.select(
        F.col("path").alias(path_col),
        F.coalesce("own.licence", "inherited.given.licence").alias("licence"),
        F.coalesce("own.cosine", "inherited.given.cosine").alias("cosine"),
        F.when(has_own, "text").when(F.col("inherited").isNotNull(), "folder").alias("origin"),
        F.when(~has_own, F.col("inherited.above")).alias("from_folder"),
    )
