"""Licence notices in documents, by likeness to templates.

Each line of a document, and each block of lines between blank lines, is
compared with the templates: words in lower case without punctuation, and the
Dice coefficient over pairs of neighbouring words. A template can only reach
the threshold when the two sizes are close, so most lines are dropped by their
number of words. All steps are column expressions on one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIKENESS = 0.8

#: Usual notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def _template_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def license_notices(text: Column, templates: list[tuple[str, str]] = TEMPLATES, least: float = LIKENESS) -> Column:
    """An array of (license, dice, notice), one for each line or block of the
    text that reaches ``least``, with the best template (by name among equals).
    Null and empty texts give an empty array."""
    known = [(name, _template_pairs(template)) for name, template in templates]
    smallest = min(len(p) for _, p in known) * least / (2 - least)
    largest = max(len(p) for _, p in known) * (2 - least) / least
    filled = F.coalesce(text, F.lit(""))
    parts = F.array_distinct(F.concat(F.split(filled, r"\n"), F.split(filled, r"\n\s*\n")))

    def with_words(part: Column) -> Column:
        words = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.struct(part.alias("notice"), words.alias("words"))

    def with_pairs(part: Column) -> Column:
        words = part["words"]
        after = F.slice(words, F.lit(2), F.size(words) - 1)
        pairs = F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), after, lambda a, b: F.concat_ws(" ", a, b))
        return F.struct(part["notice"].alias("notice"), pairs.alias("pairs"))

    def best(part: Column) -> Column:
        size = F.size(part["pairs"])
        found = [
            F.when(
                size.between(len(pairs) * least / (2 - least), len(pairs) * (2 - least) / least),
                F.struct(
                    (2 * F.size(F.array_intersect(part["pairs"], F.array(*map(F.lit, pairs)))) / (size + len(pairs))).alias("dice"),
                    F.lit(name).alias("license"),
                ),
            )
            for name, pairs in known
        ]
        top = F.array_max(F.array(*found))
        return F.struct(top["license"].alias("license"), top["dice"].alias("dice"), part["notice"].alias("notice"))

    # Two words and what parts them take three characters at least.
    short = F.filter(parts, lambda p: F.length(p) > 2 * smallest)
    close = F.filter(F.transform(short, with_words), lambda p: (F.size(p["words"]) - 1).between(smallest, largest))
    return F.filter(F.transform(F.transform(close, with_pairs), best), lambda x: x["dice"] >= least)


def licensed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, its notices, and the distinct licences that they name."""
    found = docs.select("doc_id", license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
