"""License scan: an exact containment join of word windows with license templates.

Template words are ordered by how often the corpus uses them, rarest first.  A
text that holds the asked share of a template's words must hold one of its few
rarest words, so only texts with such a word are compared further.  Windows run
across line ends, because notices are wrapped.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_GPL = "(?:gnu|the) general public licen[sc]e"
_LGPL = "(?:lesser|library) general public licen[sc]e"


def _versioned(name: str, version: str) -> str:
    """A pattern for a license name and its version, also in forms like "v3", "either version 3" and "version 2 or 3"."""
    mark = "(?:version |v |v)"
    return rf" {name} (?:(?:[^ \d]+ ){{0,4}}?{mark})?(?:\d (?:\d )?(?:or |and )+{mark}?)*{version} "


def _free_software(name: str) -> str:
    """The header that the Free Software Foundation asks for, up to the version's number."""
    return f"you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation either version"


def _published(name: str, version: str) -> str:
    """A pattern for a license name and the version that such a header gives."""
    return rf" {name} as published by the free software foundation (?:either )?version {version} "


# Label and words of license notices, as their publishers ask authors to write them, and a
# pattern for what tells the license from others with nearly the same notice.
TEMPLATES = (
    ("mit", "released under the mit license",
     " under (?:(?:the|terms|of|conditions|permissive|free|open|source) )*mit | mit (?:[^ ]+ )?licen[sc]e "),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0", _versioned("apache(?: software)?(?: licen[sc]e)?", "2")),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", _versioned(_GPL, "3")),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", _versioned(_GPL, "2")),
    ("gpl-3", _free_software("gnu general public license"), _published(_GPL, "3")),
    ("gpl-2", _free_software("gnu general public license"), _published(_GPL, "2")),
    ("lgpl-3", _free_software("gnu lesser general public license"), _published(_LGPL, "3")),
    ("lgpl-2.1", _free_software("gnu lesser general public license"), _published(_LGPL, "2 1")),
    ("lgpl-3", "this work is licensed under the gnu lesser general public license version 3", _versioned(_LGPL, "3")),
    ("lgpl-2.1", "this work is licensed under the gnu lesser general public license version 2 1", _versioned(_LGPL, "2 1")),
    ("lgpl", "under the terms of the gnu lesser general public license", f" {_LGPL} "),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     f" {_GPL} "),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0", " cc by nc "),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", " attribution (?!non|share|no |noderiv)"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     _versioned("mozilla public licen[sc]e", "2")),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("proprietary", "all rights reserved"),
)
# Label and identifier in lines like "SPDX-License-Identifier: GPL-3.0-or-later", as plain words.
IDENTIFIERS = (
    ("mit", "mit"), ("apache-2", "apache 2 0"), ("gpl-3", "gpl 3 0"), ("gpl-2", "gpl 2 0"), ("lgpl-3", "lgpl 3 0"),
    ("lgpl-2.1", "lgpl 2 1"), ("bsd", "bsd [234] clause"), ("isc", "isc"), ("mpl-2", "mpl 2 0"), ("unlicense", "unlicense"),
    ("cc-by", r"cc by \d"), ("cc-by-nc", r"cc by nc \d"),
)
TEMPLATES += tuple((label, "spdx license identifier", f" spdx license identifier {name} ") for label, name in IDENTIFIERS)
# Label and phrase whose words must stand one after another.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

SLACK = 2  # a notice may be spread over this many times the words of its template

# Bytes that no word holds; everything outside ASCII belongs to words.
_NOT_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_TO_SPACE = bytes(32 if _NOT_WORD.match(bytes([b])) else b for b in range(256))


def plain_words(text: str | None) -> bytes:
    """The text in lower case (A-Z only), with line ends kept and other separators as spaces."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    return b"\n".join(line.translate(_TO_SPACE) for line in data.split(b"\n"))


def count_template_words(docs: DataFrame, text: str, vocabulary: list[bytes]) -> dict[bytes, int]:
    """How often the corpus uses each word of the templates (a list as short as they are)."""
    known = set(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total.update(filter(known.__contains__, plain_words(value).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                         ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class TemplateIndex:
    """Templates with the words of each in global order, rarest first, and their prefix words."""

    def __init__(self, templates, frequency: dict[bytes, int], threshold: float) -> None:
        self.threshold = threshold
        self.order = {w: i for i, w in enumerate(sorted(
            {w for _, t, *_ in templates for w in t.encode().split()}, key=lambda w: (frequency.get(w, 0), w)))}
        self.sets, self.need, self.labels, self.spans, self.names = [], [], [], [], []
        self.prefix: dict[bytes, list[tuple[int, int]]] = {}
        for label, text, *name in templates:
            words = sorted(set(text.encode().split()), key=self.order.__getitem__)
            need = max(1, math.ceil(threshold * len(words) - 1e-9))
            for position, word in enumerate(words[: len(words) - need + 1]):
                self.prefix.setdefault(word, []).append((len(self.sets), position))
            self.sets.append(words)
            self.need.append(need)
            self.labels.append(label)
            self.spans.append(SLACK * len(text.split()))
            self.names.append(re.compile("".join(name).encode()))
        self.prefix_words = frozenset(self.prefix)

    def match(self, block: set[bytes]) -> list[tuple[int, float]]:
        """Every template of which the block holds the asked share, with that share."""
        best: dict[int, int] = {}
        for word in sorted(self.prefix_words & block, key=self.order.__getitem__):
            for template, position in self.prefix[word]:
                if template in best:
                    continue
                # Length filter, then positional filter: no earlier word matched, so only the rest can.
                possible = min(len(block), len(self.sets[template]) - position)
                best[template] = (sum(w in block for w in self.sets[template][position:])
                                  if possible >= self.need[template] else 0)
        return [(t, n / len(self.sets[t])) for t, n in sorted(best.items()) if n >= self.need[t]]

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Every notice as its first word, its template and the share of the template's words in it.

        A notice gives way to one that overlaps it and names a version of the same license.
        """
        found = []
        for template, _ in self.match(set(words)):
            wanted, notices = set(self.sets[template]), []
            for start in [i for i, w in enumerate(words) if w in wanted]:
                window = words[start : start + self.spans[template]]
                held = wanted.intersection(window)
                if len(held) < self.need[template] or not self.names[template].search(b" " + b" ".join(window) + b" "):
                    continue
                end = start + 1 + max(map(window.index, held))
                # Of overlapping windows the fullest counts, and of equal ones the shortest.
                if not notices or start >= notices[-1][1]:
                    notices.append((start, end, len(held)))
                elif len(held) > notices[-1][2] or (len(held), end) == (notices[-1][2], notices[-1][1]):
                    notices[-1] = (start, end, len(held))
            found += [(start, end, template, n / len(wanted)) for start, end, n in notices]
        versioned = {(self.labels[t].rpartition("-")[0], word) for start, end, t, _ in found if self.labels[t][-1].isdigit()
                     for word in range(start, end)}
        return sorted((start, t, share) for start, end, t, share in found
                      if not any((self.labels[t], word) in versioned for word in range(start, end)))


_RESULT = ("doc_id bigint, n_words bigint, phrases array<struct<label:string,word:bigint>>, "
           "blocks array<struct<label:string,line:bigint,containment:double>>")


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", templates=TEMPLATES,
                  phrases=PHRASES, threshold: float = 0.8) -> DataFrame:
    """One row per input row: word count, places of phrases, and notices that follow a template.

    A notice is a run of words, over one or more lines, that holds at least
    ``threshold`` of the template's distinct words and, if the template has a
    pattern, the license name that it asks for; ``line`` is where it begins.
    Lines and words count from 0.  Null and empty texts have no words and no matches.
    """
    frequency = count_template_words(docs, text, [w for _, t, *_ in templates for w in t.encode().split()])
    index = TemplateIndex(templates, frequency, threshold)
    needles = [(label, b" " + phrase.encode() + b" ") for label, phrase in phrases]
    struct = pa.struct([("label", pa.string()), ("word", pa.int64())])
    block_type = pa.struct([("label", pa.string()), ("line", pa.int64()), ("containment", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, blocks = [], [], []
            for value in batch.column(1).to_pylist():
                data = plain_words(value)
                words = data.split()
                joined = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                found = []
                for label, needle in needles:
                    word, last, at = 0, 0, joined.find(needle)
                    while at >= 0:
                        word += joined.count(b" ", last, at)
                        found.append({"label": label, "word": word})
                        last, at = at, joined.find(needle, at + 1)
                places.append(sorted(found, key=lambda x: (x["word"], x["label"])))
                notices = index.find(words) if not index.prefix_words.isdisjoint(words) else []
                ends = list(accumulate(len(line.split()) for line in data.split(b"\n"))) if notices else []
                blocks.append([{"label": index.labels[t], "line": bisect_right(ends, word), "containment": share}
                               for word, t, share in notices])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(struct)),
                 pa.array(blocks, pa.list_(block_type))], ["doc_id", "n_words", "phrases", "blocks"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(scan, _RESULT)
