"""Finds licence notices by how much they share with known templates.

A notice is a whole text, a line or a sentence. Its words, in lower case and without punctuation,
are compared to each template's by the Dice coefficient over pairs of neighbouring words. Two
sets can only be that similar if their sizes are close, so only templates of a fitting size are
compared. Nor can they be unless they share one of a few pairs of each template, so text without
any of these is ruled out first. Everything runs as Spark's own functions, row by row, without a
shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A usual wording of a licence notice; a licence may have several."""

    license: str
    text: str


TEMPLATES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    Template("MIT", "Released under the MIT License."),
    Template("MIT", "Licensed under the MIT License."),
    Template("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    Template("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    Template("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0."),
    Template("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    Template("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Template("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    Template("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    Template("All-rights-reserved", "All rights reserved."),
)

_BREAKS = r"[^\p{L}\p{N}]+"
_NOTICES = "array<struct<score:double,license:string,notice:string>>"


def _template_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def marker_pairs(templates: tuple[Template, ...], ratio: float) -> list[tuple[str, str]]:
    """Pairs of words of which every notice holds at least one.

    A notice shares at least ``ratio`` of a template's n pairs. So it has one of any set that is larger
    than the number of pairs it may lack; those with the longest words are the rarest.
    """
    found = set()
    for pairs in filter(None, (_template_pairs(t.text) for t in templates)):
        spare = len(pairs) - math.ceil(ratio * len(pairs) - 1e-9)
        found.update(sorted(pairs, key=lambda p: (-max(map(len, p.split())), p))[: spare + 1])
    return sorted(tuple(pair.split()) for pair in found)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BREAKS), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.size(words))
    both = F.slice(F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b)), F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(both)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Adds ``license_notices``: score, license and notice for each notice that reaches the threshold.

    A notice goes to the most similar template (ties: the last licence by name). Notices that differ
    only by where they stand count once; they are sorted by score. Null texts and texts of fewer than two
    words have none. Rows with null or repeated ids are each scanned; a column named
    ``license_notices`` is replaced, all others stay, and an empty table stays empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and up to 1")
    known = [(t.license, pairs) for t in templates if (pairs := _template_pairs(t.text))]
    # Dice can reach t only if one set has at least t / (2 - t) times the pairs of the other.
    ratio = threshold / (2 - threshold)
    fewest, most = min(len(p) for _, p in known) * ratio, max(len(p) for _, p in known) / ratio

    def compared(unit: Column) -> Column:
        pairs, n = unit["pairs"], F.size(unit["pairs"])
        scores = [
            F.when(
                n.between(len(own) * ratio - 1e-9, len(own) / ratio + 1e-9),
                F.struct((2.0 * F.size(F.array_intersect(pairs, F.array(*map(F.lit, own)))) / (n + len(own))).alias("score"), F.lit(name).alias("license")),
            )
            for name, own in known
        ]
        best = F.array_max(F.array(*scores))
        return F.struct(best["score"].alias("score"), best["license"].alias("license"), F.trim(unit["text"]).alias("notice"))

    markers = marker_pairs(templates, ratio)

    def marked(lowered: Column) -> Column:
        checks = []
        for pair in markers:
            rarer, other = sorted(pair, key=len, reverse=True)
            near = lowered.rlike(rf"\b{_BREAKS.join(pair)}\b")  # slower, so only after a long word was found, if there is one
            checks.append(F.contains(lowered, F.lit(rarer)) & F.contains(lowered, F.lit(other)) & near if len(rarer) > 5 else near)
        return reduce(or_, checks)

    text = F.coalesce("text", F.lit(""))
    texts = F.concat(F.array(text), F.split(text, "\n"), F.split(text, r"\n|(?<=[.!?;]) +"))
    units = F.filter(texts, lambda t: F.exists(F.array(F.lower(t)), marked))
    paired = F.transform(units, lambda t: F.struct(t.alias("text"), _pairs(_words(t)).alias("pairs")))
    fitting = F.filter(paired, lambda u: F.size(u["pairs"]).between(fewest - 1e-9, most + 1e-9))
    found = F.filter(F.transform(fitting, compared), lambda notice: notice["score"] >= threshold)
    notices = F.sort_array(F.array_distinct(found), asc=False).cast(_NOTICES)
    return docs.withColumn("license_notices", F.when(F.exists(F.array(F.lower(text)), marked), notices).otherwise(F.array().cast(_NOTICES)))
