"""Licence scan: headers and whole licence files matched to templates, then inherited.

A header line names a licence, a copyright or terms of use; the comment that begins a
file counts as a whole too if it has such a line.  Each different line, comment and
licence file is weighed once, however often it is repeated: its words form a sparse TF-IDF vector, which is joined by word to the
vectors of the templates, short notices and full licence texts.  A file takes the
licence of its most similar passage.  A file without one inherits from the licence
file in the nearest directory above it, found by joining directories to their
ancestors.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.session import stored

LEAST_COSINE = 0.7
HEADER = r"(?i)licen[cs]e|copyright|public domain|terms of use"
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
COMMENT_LINE = r"^\s*(?:#|//|\*|--|;|%)"
BLOCK_COMMENT = r"\A\s*/\*(?s:.*?)\*/"

# Notices as projects print them, by SPDX name.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released to the public domain under CC0 1.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
     distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
     either express or implied. See the License for the specific language governing permissions and limitations
     under the License."""),
    *[(f"GPL-{version}.0", f"""This program is free software; you can redistribute it and/or modify it under the terms
     of the GNU General Public License as published by the Free Software Foundation; either version {version} of the
     License, or (at your option) any later version. This program is distributed in the hope that it will be useful,
     but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
     PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU General
     Public License along with this program.""") for version in (2, 3)],
)


@cache
def known_templates() -> tuple[tuple[str, str], ...]:
    """The notices and the full licence texts shipped with this package."""
    texts = sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))
    return NOTICES + tuple((path.stem, path.read_text("utf-8")) for path in texts)


def _terms(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _opening_comment(text: Column) -> Column:
    """The comment that begins a file, as an array of one text, or of none."""
    lines = F.split(text, "\n")
    marked = F.array_position(F.transform(lines, lambda x: x.rlike(COMMENT_LINE)), False).cast("int")
    block = F.regexp_extract(text, BLOCK_COMMENT, 0)
    comment = F.when(block != "", block).otherwise(F.array_join(
        F.when(marked == 0, lines).otherwise(F.slice(lines, 1, F.greatest(marked - 1, F.lit(0)))), "\n"))
    return F.filter(F.array(comment), lambda x: x.rlike(HEADER))


def passage_licences(passages: DataFrame, templates: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``key``, ``licence`` and ``cosine`` of every passage that is close to a template.

    ``passages`` has one row per different passage: its ``key``, its text as ``line``
    and ``n``, how often it occurs.
    """
    templates = templates or known_templates()
    known = passages.sparkSession.createDataFrame(
        [(k, licence, line) for k, (licence, line) in enumerate(templates)], "template int, licence string, line string")

    def counted(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, F.explode(_terms(F.col("line"))).alias("term")).groupBy(*keys, "term").agg(
            F.count("*").alias("tf"))

    words = stored(counted(passages, "key", "n"), "passage-words")
    total = (passages.agg(F.sum("n")).first()[0] or 0) + len(templates)
    seen = (words.select("term", "n").union(counted(known, "template").select("term", F.lit(1).cast("long").alias("n")))
            .groupBy("term").agg((F.log(F.lit(total + 1.0) / (F.sum("n") + 1)) + 1).alias("idf")))
    weighed = words.join(seen, "term").select("key", "term", (F.col("tf") * F.col("idf")).alias("w"))
    pattern = counted(known, "template", "licence").join(seen, "term").select(
        "template", "licence", "term", (F.col("tf") * F.col("idf")).alias("v"))
    norms = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    lengths = pattern.groupBy("template").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("length"))
    products = weighed.join(pattern, "term").groupBy("key", "licence", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    close = (products.join(norms, "key").join(lengths, "template")
             .withColumn("cosine", F.col("dot") / (F.col("norm") * F.col("length"))).filter(F.col("cosine") >= LEAST_COSINE))
    # Ties go to the name that sorts last, so that reruns agree.
    return close.groupBy("key").agg(F.max(F.struct("cosine", "licence")).alias("best")).select(
        "key", "best.licence", "best.cosine")


def scan(files: DataFrame) -> DataFrame:
    """``path``, ``licence``, ``origin`` (``header`` or ``directory``) and ``cosine`` per different path.

    Needs the columns ``path`` and ``text``.  Files without any licence above them
    have nulls.  A null path counts as a file "" at the root, a null text as empty.
    """
    path = F.coalesce("path", F.lit(""))
    found = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(HEADER)), F.trim))
    whole = F.regexp_extract(path, "[^/]*$", 0).rlike(LICENCE_FILE)
    passages = F.concat(found, _opening_comment(F.col("text")), F.when(whole, F.array("text")).otherwise(F.array().cast("array<string>")))
    headers = stored(files.filter(F.col("text").rlike(HEADER) | (whole & F.col("text").isNotNull()))
                     .select(path.alias("path"), F.explode(passages).alias("line"))
                     .select("path", F.md5("line").alias("key"), "line"), "headers")
    different = stored(headers.groupBy("key").agg(F.first("line").alias("line"), F.count("*").alias("n")), "passages")
    own = stored(headers.select("path", "key").join(passage_licences(different), "key").groupBy("path")
                 .agg(F.max(F.struct("cosine", "licence")).alias("best"))
                 .select("path", "best.licence", "best.cosine"), "own-licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = (own.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
               .groupBy(folder.alias("above")).agg(F.max(F.struct("cosine", "licence")).alias("grant")))
    every = files.select(path.alias("path")).distinct().withColumn("folder", folder)
    parts = F.split("folder", "/")
    ancestors = every.select("folder").distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(
            k.alias("depth"), F.array_join(F.slice(parts, 1, k), "/").alias("above")))).alias("a")).select("folder", "a.*")
    inherited = ancestors.join(granted, "above").groupBy("folder").agg(
        F.max_by("grant", "depth").alias("grant")).select("folder", F.col("grant.licence").alias("inherited"))
    return (every.join(own, "path", "left").join(inherited, "folder", "left").select(
        "path", F.coalesce("licence", "inherited").alias("licence"),
        F.when(F.col("licence").isNotNull(), "header").when(F.col("inherited").isNotNull(), "directory").alias("origin"), "cosine"))
