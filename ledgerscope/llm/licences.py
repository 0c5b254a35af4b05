"""Recognise licences by known sentences and ordered rules.

Texts are lower-cased and stripped of punctuation, with a mark at every line break,
pause and sentence end. A known sentence stands between such marks, or follows words
such as "under the", and may run across other marks, as licence texts are wrapped at
any width. A document's identifiers, in text
order, are matched against the licence rules: a rule holds when its identifiers
follow each other, with only unknown sentences in between. Rules are tried from
specific to general, and a matched run is used up, so a full licence text is not
reported again as its short notice. All of it is built-in Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence -> names by which notices call it, in normalised form: lower case, one space between words, no punctuation.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit open source license", "expat license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0", "mpl 2 0"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gpl v2", "gnu gplv2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gpl v3", "gnu gplv3", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "gnu lgpl v2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license v3 0", "gnu lgpl v3", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3 0", "gnu agpl v3", "agplv3"],
    "CC0-1.0": ["licensed under cc0 1 0", "license cc0 1 0", "cc0 1 0 universal license", "creative commons zero v1 0 universal"],
    "CC-BY-4.0": ["licensed under cc by 4 0", "license cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["licensed under cc by sa 4 0", "license cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["licensed under cc by nc 4 0", "license cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-NC-ND-4.0": ["licensed under cc by nc nd 4 0", "license cc by nc nd 4 0", "creative commons attribution noncommercial noderivatives 4 0 international license"],
}
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("lesser ", "2 1"), "LGPL-3.0": ("lesser ", "3"), "AGPL-3.0": ("affero ", "3")}


def _spdx_lines(licence: str) -> list[str]:
    """Identifier lines as source files carry them; GNU licences also name whether later versions count."""
    ends = ["", " only", " or later"] if licence in _GNU else [""]
    return [f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', licence.lower())}{end}" for end in ends]


def _gnu_grants(kind: str, version: str) -> list[str]:
    return [
        f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind}general public"
        f" license as published by the free software foundation either version {version} of the license or at your option any"
        " later version"
        for work in ("program", "library", "software")
    ]


# Identifier -> the wordings of one known sentence, in the same normalised form.
SENTENCES = {
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the rights"
    " to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to"
    " whom the software is furnished to do so subject to the following conditions"],
    "mit-condition": ["the above copyright notice and this permission notice shall be included in all copies or substantial"
    " portions of the software"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies"],
    "apache-2-header": ["licensed under the apache license version 2 0 the license"],
    "apache-2-comply": ["you may not use this file except in compliance with the license"],
    "apache-2-obtain": ["you may obtain a copy of the license at http www apache org licenses license 2 0"],
    "mpl-2-header": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "gnu-hope": [f"this {work} is distributed in the hope that it will be useful but without any warranty without even the"
    " implied warranty of merchantability or fitness for a particular purpose" for work in ("program", "library", "software")],
    "bsd-use": ["redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission"],
    **{f"{licence.lower()}-grant": _gnu_grants(*version) for licence, version in _GNU.items()},
    **{f"{licence.lower()}-name": [*names, *_spdx_lines(licence)] for licence, names in NAMES.items()},
}

# (rule, licence, sentence identifiers in order); longer rules stand before their parts.
RULES = [
    ("mit-text", "MIT", ["mit-grant", "mit-condition"]),
    ("apache-2-file-header", "Apache-2.0", ["apache-2-header", "apache-2-comply", "apache-2-obtain"]),
    *((f"{x.lower()}-file-header", f"{x}-or-later", [f"{x.lower()}-grant", "gnu-hope"]) for x in _GNU),
    ("bsd-3-text", "BSD-3-Clause", ["bsd-use", "bsd-endorse"]),
    ("bsd-2-text", "BSD-2-Clause", ["bsd-use"]),
    ("isc-text", "ISC", ["isc-grant"]),
    ("mpl-2-file-header", "MPL-2.0", ["mpl-2-header"]),
    ("mit-grant-only", "MIT", ["mit-grant"]),
    ("apache-2-header-only", "Apache-2.0", ["apache-2-header"]),
    *((f"{x.lower()}-grant-only", f"{x}-or-later", [f"{x.lower()}-grant"]) for x in _GNU),
    *((f"{x.lower()}-notice", x, [f"{x.lower()}-name"]) for x in NAMES),
]

# A sentence starts at a mark, or after words that lead to a licence's name.
_START = r"(?<=\n|[ \n]under[ \n]|[ \n](?:under|terms[ \n]of)[ \n](?:the|an?)[ \n])"


def marked_words(text: Column) -> Column:
    """Lower-case words with a line feed between them at a line break, pause, bracket or sentence end, else a space."""
    cut = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"(?<=[.!?:;,])\s+|\s+(?=\()|\s[-\u2013\u2014]+\s", "\n")
    return F.regexp_replace(F.regexp_replace(cut, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")


def may_hold(text: Column, sentences: dict[str, list[str]]) -> Column:
    """Whether a text has a word that some known sentence needs; without one it can hold none of them."""
    needed = []
    for words in sorted((w for wordings in sentences.values() for w in wordings), key=len):
        if not any(n in words for n in needed):
            needed.append(max(words.split(), key=len))
    return F.lower(text).rlike("|".join(needed))


def known_sentences(text: Column, sentences: dict[str, list[str]]) -> Column:
    """The identifiers of the known sentences in a text, in order; of two that start together the longer counts."""
    known = {words: identifier for identifier, wordings in sentences.items() for words in wordings}
    any_known = _START + "(?:" + "|".join(w.replace(" ", r"[ \n]") for w in sorted(known, key=len, reverse=True)) + r")(?=\n)"
    identifiers = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    found = F.regexp_extract_all(marked_words(text), F.lit(any_known), F.lit(0))
    return F.transform(found, lambda s: identifiers[F.translate(s, "\n", " ")])


def licence_matches(
    docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, str, list[str]]] = RULES
) -> DataFrame:
    """doc_id, licence, rule and times for every licence rule that a document meets.

    ``docs`` has doc_id and text. Null and empty texts and rows without doc_id
    meet no rule. Repeated rows count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    found = docs.where(may_hold(F.col("text"), sentences)).select("doc_id", known_sentences(F.col("text"), sentences).alias("found"))
    # Rows of one document stay apart, so that no rule is met across them.
    row = F.concat(F.lit("|"), F.concat_ws("||", "found"), F.lit("|"))
    ordered = found.where(F.size("found") > 0).groupBy("doc_id").agg(
        F.concat_ws("#", F.sort_array(F.collect_set(row))).alias("left")
    )
    counts = []
    for i, (rule, licence, ids) in enumerate(rules):
        run = "".join(f"|{s}|" for s in ids)
        size = F.length("left") - F.length(F.replace("left", F.lit(run), F.lit("")))
        ordered = ordered.withColumns({
            f"times_{i}": (size / len(run)).cast("bigint"), "left": F.replace("left", F.lit(run), F.lit("#")),
        })
        counts.append(F.struct(F.lit(licence).alias("licence"), F.lit(rule).alias("rule"), F.col(f"times_{i}").alias("times")))
    met = F.filter(F.array(*counts), lambda r: r["times"] > 0)
    return ordered.select("doc_id", F.inline(met))
