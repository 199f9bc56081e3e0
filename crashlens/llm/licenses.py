"""Licences of files: similarity to known notices, then inheritance from the nearest directory.

Notice templates are compared with every stretch of as many words in a file, by the
cosine of their TF-IDF vectors. A word weighs by the share of all files that have it, and words
in fewer than one of ``RARE`` files weigh alike, so a score depends neither on the number
of files nor on the words around a notice. A file without a notice of its own takes
the licence found in a licence file of its directory, or of the nearest one above it.
Texts are scored once; what follows reads the stored scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.decontamination import words_of
from crashlens.llm.textmap import add_text_columns
from crashlens.session import checkpoint_root

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu(name: str, version: str, date: str) -> list[str]:
    """The title of the licence's text and the notices that refer to it."""
    return [
        f"GNU {{{name} Public}} License Version {{{version}}}, {date}",
        f"This work is licensed under the GNU {{{name} Public}} License, version {{{version}}}",
        f"GNU {{{name} Public}} License as published by the Free Software Foundation; either version {{{version}}} of the License",
    ]


#: Notices, titles and opening words by SPDX identifier. A stretch without all the words in braces is about another licence.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "Apache-2.0": ["Licensed under the {Apache} License, Version {2}.0", "{Apache} License Version {2}.0, January 2004"],
    "BSD-2-Clause": ["{BSD 2-Clause} License", "in the documentation and/or other materials provided with the {distribution}. THIS {SOFTWARE IS PROVIDED} BY THE"],
    "BSD-3-Clause": [
        "{BSD 3-Clause} License",
        "{Redistribution} and use in {source} and {binary} forms, with or without modification, are permitted",
        "nor the {names} of its contributors may be used to {endorse} or promote {products} derived from this software",
    ],
    "CC0-1.0": ["{CC0 1}.0 Universal", "Creative Commons Legal Code {CC0 1}.0 Universal"],
    "GFDL-1.2": ["GNU {Free Documentation} License Version {1.2}, November 2002"],
    "GFDL-1.3": ["GNU {Free Documentation} License Version {1.3}, 3 November 2008"],
    "GPL-1.0": _gnu("General", "1", "February 1989"),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "ISC": ["{Permission} to use, copy, modify, and/or {distribute} this software for any purpose with or without {fee} is hereby granted"],
    "LGPL-2.0": _gnu("Library General", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "MIT": [
        "Released under the {MIT License}", "Licensed under the {MIT License}", "{MIT License} Copyright (c)",
        "{Permission} is hereby {granted}, free of {charge}, to any person obtaining a copy of this software",
    ],
    "MPL-1.1": ["{Mozilla} Public License Version {1.1} 1. Definitions", "The contents of this file are subject to the {Mozilla} Public License Version {1.1}"],
    "MPL-2.0": ["{Mozilla} Public License Version {2}.0 1. Definitions", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0"],
    "Unlicense": ["This is free and {unencumbered} software released into the {public domain}"],
} | {
    f"CC-{short}-4.0": [
        f"Licensed under {{CC {short} 4}}.0", f"Creative Commons {{{long} 4}}.0 International Public License",
        f"This work is licensed under a Creative {{Commons {long} 4}}.0 International License",
    ]
    for short, long in _CREATIVE_COMMONS.items()
}
NOTICES = {name: [*notices, f"{{SPDX-License-Identifier: {name}}}"] for name, notices in NOTICES.items()}
#: Files whose licence holds for their whole directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"


#: Said just before a licence's name, this means that it is another one.
DENIED = re.compile(rb"\b(not|never|isn t|aren t) (\S+ )?(licensed|released|distributed|available|covered)\b")
#: Words in a smaller share of the files than one in so many weigh alike.
RARE = 1000
#: Different words that a task counts before it passes the counts on.
MOST_WORDS = 200_000


class Notices:
    """TF-IDF vectors of the templates; ``best`` finds the one closest to any stretch of a text."""

    def __init__(self, templates: dict[str, list[str]], shares: dict[bytes, float]) -> None:
        self.shares, self.templates = shares, []
        for name, text in ((name, t) for name in sorted(templates) for t in templates[name]):
            counts = Counter(words_of(text.encode()))
            naming = {w for part in re.findall(r"{(.*?)}", text) for w in words_of(part.encode())}
            norm = math.sqrt(sum((n * self.weight(w)) ** 2 for w, n in counts.items()))
            self.templates.append((name, counts.total(), naming or set(counts), {w: n * self.weight(w) / norm for w, n in counts.items()}))
        self.naming = set().union(*(t[2] for t in self.templates))

    def weight(self, word: bytes) -> float:
        return 1 - math.log(self.shares.get(word, 1 / RARE))

    def best(self, text: bytes) -> tuple[float, str | None]:
        """The highest cosine and its licence; the first by name of equal ones."""
        found: tuple[float, str | None] = (0.0, None)
        words = words_of(text)
        present = self.naming.intersection(words)
        near = [t for t in self.templates if t[2] <= present]
        if not near:
            return found
        places = defaultdict(list)
        for i, w in enumerate(words):
            if w in present:
                places[w].append(i)
        for name, length, naming, vector in near:
            score = self._closest(words, min((places[w] for w in naming), key=len), length, naming, vector)
            if score > found[0] + 1e-12:
                found = score, name
        return found

    @staticmethod
    def _denied(words: list[bytes], start: int, stretch: list[bytes], naming: set[bytes]) -> bool:
        name = start + next(i for i, w in enumerate(stretch) if w in naming)
        return DENIED.search(b" ".join(words[max(0, name - 6) : name])) is not None

    def _closest(self, words: list[bytes], places: list[int], length: int, naming: set[bytes], vector: dict[bytes, float]) -> float:
        """The highest cosine of a stretch of ``length`` words around one of ``places``."""
        best, after, last = 0.0, 0, max(0, len(words) - length)
        for place in places:
            for start in range(max(after, place - length + 1), min(place, last) + 1):
                stretch = words[start : start + length]
                if naming.issubset(stretch) and not self._denied(words, start, stretch, naming):
                    sizes = {w: n * self.weight(w) for w, n in Counter(stretch).items()}
                    dot = sum(x * vector[w] for w, x in sizes.items() if w in vector)
                    best = max(best, dot / math.sqrt(sum(x * x for x in sizes.values())))
                    if best > 1 - 1e-9:
                        return 1.0
            after = min(place, last) + 1
        return best


def _shares(files: DataFrame) -> dict[bytes, float]:
    """The share of the files that have a word, for every word in more than one of ``RARE`` files.

    The words of all files are counted in Spark. A file adds to as many shares as it has
    words, so the number returned does not grow with the number of files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(set(words_of(text)))
                if len(counts) > MOST_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    n = files.count()
    sums = files.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(w): k / n for w, k in sums.where(F.col("n") * RARE > n).collect()}


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """One row per file (path, text): path, ``license``, ``score`` of its own best stretch, and ``origin``.

    ``origin`` is ``own`` if a stretch reaches a cosine of ``least``, else the directory that the licence comes from,
    else null with a null licence. Of several licence files in a directory the one with the highest
    score counts, then the first licence by name. Null texts are empty; files with a null path inherit
    nothing; repeated rows have a row each; other columns are ignored.
    """
    shares = files.sparkSession.sparkContext.broadcast(_shares(files))

    def prepare():
        notices = Notices(templates, shares.value)

        def work(texts: list) -> list:
            best = [notices.best(t or b"") for t in texts]
            return [[name if score >= least else None for score, name in best], [score for score, _ in best]]

        return work

    checkpoint_root(files.sparkSession)
    scored = add_text_columns(files.select("path", "text"), "text", "own string, score double", prepare, keep_text=False).checkpoint()
    parts = F.split("path", "/", -1)
    placed = scored.withColumn("folder", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))
    chief = placed.where(F.element_at(parts, -1).rlike(LICENCE_FILE) & F.col("own").isNotNull())
    declared = chief.groupBy("folder").agg(F.min_by("own", F.struct(-F.col("score"), F.col("own"))).alias("given"))
    names = F.split("folder", "/", -1)
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda i: F.array_join(F.slice(names, 1, i), "/"))
    folders = placed.select("folder").where("folder is not null").distinct().select(F.col("folder").alias("inner"), F.explode(F.array_distinct(above)).alias("folder"))
    nearest = F.max(F.struct(F.length("folder").alias("depth"), "folder", "given")).alias("near")
    inherited = folders.join(declared, "folder").groupBy("inner").agg(nearest).select(F.col("inner").alias("folder"), "near")
    return placed.join(inherited, "folder", "left").select(
        "path", F.coalesce("own", "near.given").alias("license"), "score",
        F.when(F.col("own").isNotNull(), "own").otherwise(F.col("near.folder")).alias("origin"),
    )
