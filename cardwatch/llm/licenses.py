"""License notices in documents, by patience alignment with the notices' own texts.

A notice is often reflowed, shortened or filled in, so it is aligned word by word. Words that occur once in the text
and once in the template can be matched without doubt; the longest series of them that keeps its order gives the
anchors, and the gaps between anchors are aligned in the same way, where words become unique that weren't before.
What is matched in the end, as a share of the template, is the coverage.

Coverage alone doesn't tell similar licenses apart, as their notices differ in a word or a number only. The words that
do must be matched, and no word that makes another license of it, nor another version, may stand next to them. Where
notices of several licenses still match the same words, the one that matches most of them is taken.

A document is only aligned with a template near words without which the template can't match.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

#: A version number is one word, also behind a "v".
WORD = re.compile(r"v(?=\d)|\d+(?:\.\d+)+|\w+")
#: Words that make another license of the one they are added to.
VARIANTS = frozenset({"nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives", "affero", "lesser", "library"})
#: Words that tell licenses apart; a notice has one of each set that its template has words of.
TELLING = [*(frozenset({word}) for word in ("spdx", "apache", "mit", "cc", "cc0", "commons", "mozilla", "unencumbered")),
           frozenset({"gnu", "general"}),
           *(frozenset({word}) for word in ("public", "gpl", "lgpl", "agpl", "mpl", "bsd", "isc", "unlicense")),
           *(frozenset({word}) for word in sorted(VARIANTS))]
#: Words between the numbers of versions that are offered together.
JOINING = frozenset({"or", "and", "version", "v"})

#: Names of the GNU licenses and their versions.
GNU = {"GPL-3.0": "General Public License", "GPL-2.0": "General Public License", "AGPL-3.0": "Affero General Public License",
       "LGPL-3.0": "Lesser General Public License", "LGPL-2.1": "Lesser General Public License",
       "LGPL-2.0": "Library General Public License"}
#: What the short terms of Creative Commons licenses stand for.
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
#: Other licenses that files name by their identifiers.
IDENTIFIERS = ("MIT", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "CC0-1.0")

#: Notices as their licenses word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
    "MPL-2.0 (header)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT": "Released under the MIT License",
    "MIT (text)": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    "ISC (text)": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "BSD (text)": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met""",
    "Unlicense (text)": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means""",
}


def with_families(templates: dict[str, str]) -> dict[str, str]:
    """Add the notices that whole families of licenses word alike: GNU, Creative Commons, and identifiers in files."""
    known, names = dict(templates), list(IDENTIFIERS)
    for name, title in GNU.items():
        version = name.split("-")[1].removesuffix(".0")
        known[name] = f"This work is licensed under the GNU {title}, version {version}"
        known[f"{name} (header)"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version")
    for version in ("4.0", "3.0"):
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            title = "-".join(CREATIVE_COMMONS[term] for term in terms.split("-"))
            names.append(name := f"CC-{terms}-{version}")
            known[name] = f"Licensed under CC {terms} {version}"
            known[f"{name} (title)"] = f"This work is licensed under a Creative Commons {title} {version} License"
    return known | {f"{name} (identifier)": f"SPDX-License-Identifier: {name}" for name in [*names, *GNU]}


NOTICE = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("length", pa.int64())])


def ordered(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs, given in order of their first places, whose second places rise too."""
    tops: list[int] = []  # for each length, the smallest second place that ends such a series
    ends: list[int] = []
    before: list[int | None] = []
    for i, (_, place) in enumerate(pairs):
        at = bisect_left(tops, place)
        before.append(ends[at - 1] if at else None)
        tops[at:at + 1], ends[at:at + 1] = [place], [i]
    series, i = [], ends[-1] if ends else None
    while i is not None:
        series.append(pairs[i])
        i = before[i]
    return series[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of words that patience alignment matches."""
    matched, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(template[c:d], c) if in_template[word] == 1}
        anchors = ordered([(i, place[word]) for i, word in enumerate(text[a:b], a) if in_text[word] == 1 and word in place])
        if anchors:
            matched += anchors
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)], strict=True):
                open_gaps.append((i + 1, k, j + 1, m))
    return sorted(matched)


def plain(word: str) -> str:
    """A word as it is compared: version numbers without zeros at their end."""
    return re.sub(r"(\.0+)+$", "", word) if "." in word else word


@dataclass(frozen=True)
class Template:
    """The words of a notice, those of which a text has one if it matches, and the sets of words that tell it apart."""

    name: str
    words: tuple[str, ...]
    needed: frozenset[str]
    telling: tuple[frozenset[str], ...]

    @classmethod
    def of(cls, name: str, text: str, least: float) -> "Template":
        words = tuple(plain(word) for word in WORD.findall(text.lower()))
        names = [held for group in TELLING if (held := group.intersection(words))]
        numbers = [frozenset({word}) for word in dict.fromkeys(words) if word[0].isdigit()]
        counts, needed, missed = Counter(words), set(), 0
        for word in sorted(counts, key=lambda word: (-len(word), word)):
            if len(words) - missed < least * len(words):
                break
            needed.add(word)
            missed += counts[word]
        return cls(name, words, names[0] if names else frozenset(needed), (*names, *numbers))

    def told_apart(self, text: list[str], matched: list[tuple[int, int]]) -> bool:
        """Whether the matched words are of this license and not of a similar one."""
        words = {self.words[j] for _, j in matched}
        if not all(group & words for group in self.telling):
            return False
        telling = frozenset().union(*self.telling)
        return not any(other_license(text[i + 1:k]) for (i, j), (k, m) in zip(matched, matched[1:])
                       if self.words[j] in telling or self.words[m] in telling)


def other_license(between: list[str]) -> bool:
    """Whether words between those of a license's name make another license or version of it."""
    return any(word in VARIANTS or word[0].isdigit() and not (i < len(between) and JOINING.issuperset(between[i:]))
               for i, word in enumerate(between, 1))


def occurrences(words: list[str], needed: dict[str, list[int]], template: Template, least: float) -> Iterator[list[int]]:
    """The places of the matched words of each notice that follows a template; notices don't overlap.

    `needed` has the places of the words without which templates can't match.
    """
    size, free = len(template.words), 0
    places = {word: [i for i, other in enumerate(template.words) if other == word] for word in template.needed}
    for at in sorted(i for word in places for i in needed.get(word, ())):
        if at < free:
            continue
        word = words[at]
        begin = max(free, at - places[word][-1] - size // 4 - 1)
        window = words[begin:at + size - places[word][0] + size // 4 + 1]
        if any(group.isdisjoint(window) for group in template.telling):
            continue
        matched = align(window, list(template.words))
        if matched and len(matched) >= least * size and template.told_apart(window, matched):
            free = begin + matched[-1][0] + 1
            yield [begin + i for i, _ in matched]


def notices(text: str | None, templates: list[Template], least: float) -> list[dict]:
    """The notices in a text: license, coverage, and place in characters."""
    lowered = (text or "").lower()
    there = {word for word in frozenset().union(*(template.needed for template in templates)) if word in lowered}
    near = [template for template in templates if not there.isdisjoint(template.needed)]
    if not near:
        return []
    if len(lowered) != len(text):  # some capitals have longer small forms: places are then kept by case
        lowered = "".join(small if len(small := letter.lower()) == 1 else letter for letter in text)
    spots = [match.span() for match in WORD.finditer(lowered)]
    words = [plain(lowered[a:b]) for a, b in spots]
    needed = {word: [] for word in there}
    for i, word in enumerate(words):
        if word in needed:
            needed[word].append(i)
    found = [(number, places) for number, template in enumerate(near)
             for places in occurrences(words, needed, template, least)]
    taken, kept = set(), []
    for number, places in sorted(found, key=lambda x: (-len(x[1]), len(near[x[0]].words))):
        if 2 * len(taken.intersection(places)) < len(places):
            taken.update(places)
            kept.append((number, places))
    return [{"license": near[number].name, "coverage": len(places) / len(near[number].words),
             "start": spots[places[0]][0], "length": spots[places[-1]][1] - spots[places[0]][0]}
            for number, places in sorted(kept)]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """The license notices of each document (doc_id, text) whose templates are covered to at least `least`.

    Returns one row per row of `docs`: doc_id and all its notices (license, coverage, start and length in characters,
    in the order of the templates and then of the text). Without `templates`, it looks for common open-source and Creative
    Commons licenses. An empty table gives an empty one. Null and empty texts have none; repeated rows are scanned alike.
    """
    known = [Template.of(name, text, least) for name, text in (templates or with_families(TEMPLATES)).items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [notices(text.as_py(), known, least) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(NOTICE))], ["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, notices array<struct<license: string, coverage: double, start: long, length: long>>")
