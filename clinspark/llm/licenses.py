"""Licence notices in documents, found by patience alignment with known notices.

A notice's wording varies: years, holders and line breaks are inserted, words
change. Text and notice are aligned on the words that each of them has exactly
once: the longest increasing run of such anchors is fixed, and the gaps between
anchors are aligned in the same way, where more words have become unique. The
share of the notice's words that align is its coverage. The words that name
the licence and its version must all be among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinspark.llm.words import Words, id_and_text, split_words, text_column, text_slices

COVERAGE = 0.8
#: Names in notices ("Licensed under the ..."), by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "Unlicense": ["Unlicense License"],
    "Zlib": ["zlib License"],
}
#: Identifiers in SPDX tags, where they differ from the names above.
TAGS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"]}
GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Opening or identifying words of licences. Words in braces name the licence: all of them must stand together in the text.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction',
        "The {MIT License} (MIT)",
    ],
    "Apache-2.0": ["{Apache License Version 2.0}, January 2004"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1.0}"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0}"],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software'
    ],
    "Zlib": [
        "Permission is granted to {anyone} to use this software for any purpose, {including commercial applications}, and to alter it and "
        "redistribute it freely"
    ],
    "GPL-2.0": ["{GNU General Public License Version 2}, June 1991"],
    "GPL-3.0": ["{GNU General Public License Version 3}, 29 June 2007"],
    "LGPL-2.1": ["{GNU Lesser General Public License Version 2.1}, February 1999"],
    "LGPL-3.0": ["{GNU Lesser General Public License Version 3}, 29 June 2007"],
    "AGPL-3.0": ["{GNU Affero General Public License Version 3}, 19 November 2007"],
    "Unlicense": ["This is free and {unencumbered} software released into the public domain"],
}
#: Words that a licence's name may have or lack.
OPTIONAL = frozenset("license licence version v the software international gpl lgpl agpl mpl epl".split())


def standard_notices() -> dict[str, list[str]]:
    names, passages, tags = ({k: list(v) for k, v in known.items()} for known in (NAMES, PASSAGES, TAGS))
    for short, (kind, versions) in GNU.items():
        for version in versions:
            key = f"{short}-{version if '.' in version else version + '.0'}"
            names[key] = [f"GNU {kind} Public License, version {version}", f"{short}v{version}"]
            tags[key] = [key, f"{key}-only", f"{key}-or-later"]
            passages[key] = [
                *passages.get(key, []),
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind} Public License}} "
                f"as published by the Free Software Foundation, {{either version {version} of}} the License",
            ]
    for short, full in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {full} {version} International License"]
    notices = {}
    for key in {**names, **passages}:
        short = [f"Licensed under {'' if n.startswith(('CC', 'Creative')) else 'the '}{{{n}}}" for n in names.get(key, [])]
        whole = [f"This work is {n[0].lower()}{n[1:]}" for n in short if "{GNU" in n]
        tagged = [f"{{SPDX-License-Identifier:}} {{{tag}}}" for tag in tags.get(key, [key])]
        notices[key] = [*short, *whole, *passages.get(key, []), *tagged]
    return notices


NOTICES = standard_notices()
OUTER = re.compile(r"^\W+|\W+$")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")


def bare_word(word: str) -> str:
    """The word in lower case without outer punctuation; of a version only its number, without final zeros."""
    low = OUTER.sub("", word).lower()
    version = VERSION.fullmatch(low)
    return version[1] if version else low


class Notice(NamedTuple):
    license: str
    words: list[str]
    names: list[list[int]]  # places of the words that name the licence, by group


def read_notice(license: str, text: str) -> Notice:
    words, names = [], []
    for part in re.split(r"(\{[^}]*\})", text):
        new = [w for w in map(bare_word, part.split()) if w]
        if part.startswith("{"):
            names.append([len(words) + k for k, w in enumerate(new) if w not in OPTIONAL])
        words += new
    return Notice(license, words, names)


def is_named(notice: Notice, text: Sequence[str], aligned: Sequence[tuple[int, int]]) -> bool:
    """Whether the words that name the licence align, with nothing but optional words between them."""
    place = {b: a for a, b in aligned}
    return all(
        all(k in place for k in group)
        and all(w in OPTIONAL for a, b in zip(group[:-1], group[1:], strict=True) for w in text[place[a] + 1 : place[b]])
        for group in notice.names
    )


def longest_increasing(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` (ordered by their first number) that also rises in the second."""
    tails: list[int] = []
    top: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tails, b)
        before[i] = top[pile - 1] if pile else -1
        tails[pile : pile + 1], top[pile : pile + 1] = [b], [i]
    run, i = [], top[-1] if top else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def patience_align(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Aligned places of equal words in both sequences, rising in each."""
    aligned, waiting = [], [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and left[a] == right[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        counts, others = Counter(left[a:b]), Counter(right[c:d])
        place = {w: c + j for j, w in enumerate(right[c:d]) if others[w] == 1}
        anchors = longest_increasing([(a + i, place[w]) for i, w in enumerate(left[a:b]) if counts[w] == 1 and w in place])
        aligned += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            waiting += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges[:-1], edges[1:], strict=True) if r > p + 1 and s > q + 1]
    return sorted(aligned)


def notice_regions(in_notice: np.ndarray, length: int, needed: int) -> list[tuple[int, int]]:
    """Stretches of a text where a notice of ``length`` words may stand.

    Every stretch of ``length`` words and half as many insertions lies in one
    of the overlapping stretches tried; those with fewer than ``needed`` words
    of the notice cannot reach the coverage and are left out.
    """
    step, size = length, length * 5 // 2 + 1
    before = np.concatenate([[0], np.cumsum(in_notice)])
    starts = np.arange(0, max(1, len(in_notice)), step)
    ends = np.minimum(starts + size, len(in_notice))
    return [(int(a), int(b)) for a, b in zip(starts, ends, strict=True) if before[b] - before[a] >= needed]


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """Licence notices in every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row and licence found: ``doc_id``,
    ``license``, ``coverage`` of its best aligned notice (at least
    ``coverage``), and the notice's ``first_word`` and ``last_word`` in the
    text. Null and empty texts have none; of equally good places the first
    is given. Very long texts are aligned stretch by stretch.
    """
    templates = [read_notice(name, notice) for name, texts in notices.items() for notice in texts]
    naming = {t.words[k] for t in templates for group in t.names for k in group}

    def matches(words: Words) -> Iterator[tuple[int, str, float, int, int]]:
        forms = [bare_word(w) for w in words.distinct]
        best: dict[tuple[int, str], tuple[float, int, int]] = {}
        named = np.array([f in naming for f in forms] or [False])
        at = np.flatnonzero(named[words.codes]) if len(words.codes) else np.zeros(0, dtype=np.int64)
        holders: dict[str, set[int]] = {}
        for i, c in np.unique(np.column_stack([np.searchsorted(words.starts, at, side="right") - 1, words.codes[at]]), axis=0).tolist():
            holders.setdefault(forms[c], set()).add(i)
        for notice in templates:
            name, template = notice.license, notice.words
            vocabulary, needed = set(template), int(np.ceil(coverage * len(template)))
            wanted = [holders.get(template[k], set()) for group in notice.names for k in group]
            if wanted:
                texts = sorted(set.intersection(*wanted))
            else:
                rare = np.array([f in vocabulary and len(f) > 3 for f in forms] or [False])
                texts = np.unique(np.searchsorted(words.starts, np.flatnonzero(rare[words.codes]), side="right") - 1) if len(words.codes) else []
            if not len(texts):
                continue
            member = np.array([f in vocabulary for f in forms])
            for i in texts:
                a, b = int(words.starts[i]), int(words.starts[i + 1])
                for start, end in notice_regions(member[words.codes[a:b]], len(template), needed):
                    region = [forms[c] for c in words.codes[a + start : a + end]]
                    aligned = patience_align(region, template)
                    if len(aligned) >= needed and is_named(notice, region, aligned):
                        found = (len(aligned) / len(template), -(start + aligned[0][0]), start + aligned[-1][0])
                        best[i, name] = max(best.get((i, name), (0.0, 0, 0)), found)
        for (i, name), (share, first, last) in sorted(best.items()):
            yield int(i), name, share, -first, last

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = list(matches(split_words(text_column(part))))
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(columns[0]), *columns[1:]], ["doc_id", "license", "coverage", "first_word", "last_word"]
            )

    return id_and_text(docs).mapInArrow(scan, "doc_id long, license string, coverage double, first_word long, last_word long")
