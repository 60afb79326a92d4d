"""License scan: ordered signature rules over normalised text.

Each rule is a regular expression with a keyword, a priority and a confidence. One Aho-Corasick pass
finds which keywords a text has; only rules whose keyword occurs are tried. Where detections overlap, the
one of higher priority suppresses those whose interval it contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import ALNUM, Words, text_blocks
from sparkmart.llm.decontamination import NORMAL

#: Plain mentions: words of the phrase and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: License families: label, keyword, name as a pattern over normalised words, SPDX identifier in words, and
#: versions, which take the place of {v} in labels and of {w} in patterns.
FAMILIES = [
    ("apache-{v}", "apache", r"apache (?:software )?license(?: version)? {w}", "apache {w}", ("1.0", "1.1", "2.0")),
    ("gpl-{v}", "general public", r"gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?{w}", "gpl {w}", ("1", "2", "3")),
    ("lgpl-{v}", "general public", r"gnu (?:lesser|library) general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?{w}", "lgpl {w}", ("2", "2.1", "3")),
    ("agpl-{v}", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?{w}", "agpl {w}", ("1", "3")),
    ("mpl-{v}", "mozilla public", r"mozilla public license(?: version| v)? ?{w}", "mpl {w}", ("1.0", "1.1", "2.0")),
    ("epl-{v}", "eclipse public", r"eclipse public license(?: version| v)? ?{w}", "epl {w}", ("1.0", "2.0")),
    ("cddl-{v}", "common development", r"common development and distribution license(?: version| v)? ?{w}", "cddl {w}", ("1.0", "1.1")),
    ("eupl-{v}", "european union", r"european union public licen[cs]e(?: version| v)? ?{w}", "eupl {w}", ("1.0", "1.1", "1.2")),
    ("osl-{v}", "open software", r"open software license(?: version| v)? ?{w}", "osl {w}", ("1.0", "2.0", "2.1", "3.0")),
    ("afl-{v}", "academic free", r"academic free license(?: version| v)? ?{w}", "afl {w}", ("1.1", "2.0", "2.1", "3.0")),
    ("artistic-{v}", "artistic license", r"artistic license(?: version| v)? ?{w}", "artistic {w}", ("1.0", "2.0")),
    ("bsd-{v}-clause", "clause", r"bsd {w} clause(?: license)?", "bsd {w} clause", ("2", "3", "4")),
    ("cc-by-{v}", "creative commons", r"creative commons attribution {w}(?: international| unported| generic)?", "cc by {w}", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa-{v}", "creative commons", r"creative commons attribution share ?alike {w}(?: international| unported| generic)?", "cc by sa {w}", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-{v}", "creative commons", r"creative commons attribution non ?commercial {w}(?: international| unported| generic)?", "cc by nc {w}", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd-{v}", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s? {w}(?: international| unported| generic)?", "cc by nd {w}", ("2.0", "3.0", "4.0")),
    ("cc-by-nc-sa-{v}", "creative commons", r"creative commons attribution non ?commercial share ?alike {w}(?: international| unported| generic)?", "cc by nc sa {w}", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd-{v}", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s? {w}(?: international| unported| generic)?", "cc by nc nd {w}", ("2.0", "2.5", "3.0", "4.0")),
    ("cc0-{v}", "cc0", r"cc0 {w} universal", "cc0 {w}", ("1.0",)),
    ("gfdl-{v}", "free documentation", r"gnu free documentation license(?: version| v)? ?{w}", "gfdl {w}", ("1.1", "1.2", "1.3")),
    ("bsl-{v}", "boost software", r"boost software license(?: version| v)? ?{w}", "bsl {w}", ("1.0",)),
    ("ofl-{v}", "open font", r"sil open font license(?: version| v)? ?{w}", "ofl {w}", ("1.0", "1.1")),
    ("lppl-{v}", "latex project", r"latex project public license(?: version| v)? ?{w}", "lppl {w}", ("1.0", "1.2", "1.3")),
    ("zpl-{v}", "zope public", r"zope public license(?: version| v)? ?{w}", "zpl {w}", ("1.1", "2.0", "2.1")),
    ("ms-pl", "microsoft public", r"microsoft public license", "ms pl", ("",)),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license", "ms rl", ("",)),
    ("isc", "isc license", r"isc license", "isc", ("",)),
    ("zlib", "zlib", r"zlib(?: libpng)? license", "zlib", ("",)),
    ("unlicense", "the unlicense", r"the unlicense", "unlicense", ("",)),
    ("python-2.0", "python software", r"python software foundation license", "python 2 0", ("",)),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", "postgresql", ("",)),
    ("ruby", "ruby license", r"ruby license", "ruby", ("",)),
    ("vim", "vim license", r"vim license", "vim", ("",)),
    ("openssl", "openssl", r"openssl license", "openssl", ("",)),
    ("php-3.01", "php license", r"php license(?: version)?(?: 3 01)?", "php 3 01", ("",)),
    ("ncsa", "university of illinois", r"university of illinois (?:ncsa )?open source license", "ncsa", ("",)),
    ("upl-1.0", "universal permissive", r"universal permissive license", "upl 1 0", ("",)),
    ("mit", "mit license", r"mit license", "mit", ("",)),
]

#: Names as running text has them, short, with the version before "license" or with none: label, keyword, pattern,
#: versions. Names that also mean something else need the word "license" after them or "under" before them.
NAMES = [
    ("apache-{v}", "apache", r"(?:apache|asl) ?(?:software )?(?:version |v ?)?{w} licen[cs]ed?", ("1.0", "1.1", "2.0")),
    ("apache-{v}", "apache license", r"apache license v ?{w}", ("1.0", "1.1", "2.0")),
    ("gpl-{v}", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?{w}(?: licen[cs]ed?)?", ("1", "2", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: licen[cs]ed?)?", ("",)),
    ("lgpl-{v}", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?{w}(?: licen[cs]ed?)?", ("2", "2.1", "3")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: licen[cs]ed?)?", ("",)),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", ("",)),
    ("agpl-{v}", "agpl", r"(?:gnu )?agpl ?(?:version |v ?)?{w}(?: licen[cs]ed?)?", ("1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: licen[cs]ed?)?", ("",)),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("",)),
    ("mpl-{v}", "mpl", r"(?:under (?:the )?mpl ?(?:version |v ?)?{w}|mpl ?(?:version |v ?)?{w} licen[cs]ed?)", ("1.0", "1.1", "2.0")),
    ("mpl-{v}", "mozilla", r"mozilla (?:public )?{w} licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e", ("",)),
    ("epl-{v}", "epl", r"(?:under (?:the )?epl ?(?:version |v ?)?{w}|epl ?(?:version |v ?)?{w} licen[cs]ed?)", ("1.0", "2.0")),
    ("epl", "eclipse public", r"eclipse public licen[cs]e", ("",)),
    ("cddl-{v}", "cddl", r"cddl ?(?:version |v ?)?{w}(?: licen[cs]ed?)?", ("1.0", "1.1")),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("",)),
    ("eupl-{v}", "eupl", r"eupl ?(?:version |v ?)?{w}(?: licen[cs]ed?)?", ("1.0", "1.1", "1.2")),
    ("eupl", "european union", r"european union public licen[cs]e", ("",)),
    ("gfdl-{v}", "fdl", r"(?:gnu fdl|gfdl) ?(?:version |v ?)?{w}(?: licen[cs]ed?)?", ("1.1", "1.2", "1.3")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ("",)),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]ed?", ("",)),
    ("bsd-2-clause", "simplified bsd", r"simplified bsd licen[cs]e", ("",)),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified) bsd licen[cs]e", ("",)),
    ("bsd-{v}-clause", "clause bsd", r"{w} clause bsd(?: licen[cs]ed?)?", ("2", "3", "4")),
    ("mit", "mit licen", r"mit licen(?:[cs]ed|ce)", ("",)),
    ("mit", "expat", r"expat licen[cs]e", ("",)),
    ("isc", "isc licen", r"isc licen(?:[cs]ed|ce)", ("",)),
    ("artistic", "artistic licen", r"artistic licen[cs]e", ("",)),
    ("bsl", "boost", r"boost (?:software )?licen[cs]e", ("",)),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ("",)),
    ("cc0", "cc0", r"cc0(?: licen[cs]ed?)?", ("",)),
    ("cc-by-{v}", "cc by", r"(?:under (?:a |the )?cc by {w}|cc by {w} licen[cs]ed?)", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by", "cc by", r"cc by licen[cs]ed?", ("",)),
    *((f"cc-by-{kind}{v}", "cc by", f"cc by {kind.replace('-', ' ')}{w}(?: licen[cs]ed?)?", versions)
      for kind in ("sa", "nc", "nd", "nc-sa", "nc-nd") for v, w, versions in (("-{v}", " {w}", ("2.0", "2.5", "3.0", "4.0")), ("", "", ("",)))),
    ("cc", "creative commons", r"creative commons licen[cs]ed?", ("",)),
]

#: Ways a text refers to a license: pattern around its name {n} or identifier {i}, keyword (none: that of the
#: family), priority, confidence.
FORMS = [
    (r"spdx license identifier {i}(?: only| or later)?", "spdx", 4, 1.0),
    (r"(?:licensed|released|distributed|available|redistribute it|modify it) under (?:the )?(?:terms of )?(?:the )?{n}", None, 3, 0.95),
    (r"(?:opensource|spdx) org licenses? {i}", "org license", 3, 0.9),
    (r"{n}", None, 2, 0.8),
]

#: Sentences of license texts: label, pattern, keyword, priority, confidence.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted", 5, 1.0),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies", "permission notice", 4, 0.9),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee", "permission to use", 5, 1.0),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 5, 0.9),
    ("bsd-3-clause", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse", "contributors", 5, 0.95),
    ("apache-2.0", r"you may not use this file except in compliance with the license", "in compliance", 5, 0.95),
    ("gpl", r"this program is free software you can redistribute it and or modify it", "free software", 4, 0.9),
    ("gpl", r"this program is distributed in the hope that it will be useful but without any warranty", "without any warranty", 4, 0.8),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license", "source code form", 5, 1.0),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered", 5, 1.0),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors", "as is without", 4, 0.9),
    ("mit", r"the software is provided as is without warranty of any kind express or implied including but not limited to", "without warranty", 3, 0.7),
    ("json", r"the software shall be used for good not evil", "not evil", 5, 1.0),
    ("isc", r"provided that the above copyright notice and this permission notice appear in all copies", "permission notice", 4, 0.8),
    ("postgresql", r"without fee and without a written agreement is hereby granted", "written agreement", 5, 1.0),
    ("bsd", r"redistributions of source code must retain the above copyright notice", "redistributions", 4, 0.8),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice", "redistributions", 4, 0.8),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display", "advertising materials", 5, 1.0),
    ("bsl-1.0", r"to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "accompanying documentation", 5, 1.0),
    ("apache-2.0", r"software distributed under the license is distributed on an as is basis", "on an as is basis", 4, 0.9),
    ("gpl", r"the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change", "take away your freedom", 5, 1.0),
    ("gpl", r"you should have received a copy of the gnu general public license along with this program", "have received a copy", 4, 0.9),
    ("lgpl", r"this library is free software you can redistribute it and or modify it", "free software", 4, 0.9),
    ("lgpl", r"you should have received a copy of the gnu lesser general public license", "have received a copy", 4, 0.9),
    ("agpl-3", r"must prominently offer all users interacting with it remotely through a computer network", "interacting with it remotely", 5, 1.0),
    ("gfdl", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", "modify this document", 5, 1.0),
    ("mpl-1.1", r"the contents of this file are subject to the mozilla public license version 1 1", "contents of this file", 5, 1.0),
    ("cddl", r"the contents of this file are subject to the terms of the common development and distribution license", "contents of this file", 5, 1.0),
    ("epl", r"this program and the accompanying materials are made available under the terms of the eclipse public license", "accompanying materials", 5, 1.0),
    ("artistic-1.0", r"the intent of this document is to state the conditions under which a package may be copied", "intent of this document", 5, 1.0),
    ("ofl-1.1", r"the fonts and derivatives however cannot be released under any other type of license", "fonts and derivatives", 5, 1.0),
    ("openssl", r"this product includes software developed by the openssl project", "openssl", 4, 0.9),
    ("php-3.01", r"this product includes php(?: software)? freely available from", "includes php", 4, 0.9),
    ("python-2.0", r"psf is making python available to licensee on an as is basis", "psf is making", 5, 1.0),
    ("unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software", "anyone is free", 5, 1.0),
    ("beerware", r"as long as you retain this notice you can do whatever you want with this stuff", "retain this notice", 5, 1.0),
    ("zlib", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "plainly marked", 5, 1.0),
    ("cc0-1.0", r"waived all copyright and related or neighboring rights", "neighboring rights", 4, 0.9),
    ("cc-by-sa", r"build upon the material you must distribute your contributions under the same license as the original", "same license as", 4, 0.9),
    ("cc-by-nd", r"build upon the material you may not distribute the modified material", "modified material", 4, 0.9),
    ("cc-by-nc", r"you may not use the material for commercial purposes", "commercial purposes", 4, 0.8),
    ("proprietary", r"(?:may|must) not be (?:copied|reproduced|redistributed)(?: in whole or in part)? without (?:the )?(?:express |prior )*written (?:permission|consent)", "written", 3, 0.8),
    ("public-domain", r"(?:placed|released|dedicated) (?:in|into|to) the public domain", "public domain", 3, 0.8),
    ("proprietary", r"all rights reserved", "rights reserved", 1, 0.3),
    ("proprietary", r"(?:confidential and proprietary|proprietary and confidential)", "proprietary", 3, 0.8),
]


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keyword: str
    priority: int
    confidence: float


class Detection(NamedTuple):
    start: int
    end: int
    rule: Rule


@lru_cache(maxsize=1)
def license_rules() -> list[Rule]:
    """All rules, highest priority first: sentences, and every name and version in every form it has."""
    found = list(SENTENCES)
    for label, own_keyword, name, identifier, versions in [*FAMILIES, *((label, keyword, name, None, versions) for label, keyword, name, versions in NAMES)]:
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ") + "(?: 0)?" * (version.endswith(".0") or version.isdigit())
            for form, keyword, priority, confidence in FORMS:
                if identifier is None and "{i}" in form:
                    continue
                pattern = form.replace("{n}", name).replace("{i}", identifier or "").replace("{w}", number)
                found.append((label.replace("{v}", version), pattern, keyword or own_keyword, priority, confidence))
    rules = [Rule(label, re.compile(rf"(?<![^ ]){pattern}(?![^ ])"), *rest) for label, pattern, *rest in found]
    return sorted(rules, key=lambda rule: -rule.priority)


def detect(text: str, keywords: set[str]) -> list[Detection]:
    """Detections in normalised text that no detection of higher priority, or longer one of the same, contains."""
    found = [Detection(*m.span(), rule) for rule in license_rules() if rule.keyword in keywords for m in rule.pattern.finditer(text)]
    kept: list[Detection] = []
    reach: dict[int, int] = {}  # by priority, the furthest end of detections that start no later
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.rule.priority)):
        if all(end < d.end for priority, end in reach.items() if priority >= d.rule.priority):
            kept.append(d)
        reach[d.rule.priority] = max(d.end, reach.get(d.rule.priority, 0))
    return kept


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, mentions, labels, score.

    `mentions` are the places of plain license phrases (label, first word from 0), `labels` the sorted labels
    of the surviving rules and mentions together, `score` the highest confidence among them (a mention has
    0.5, no finding 0). A null text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = ahocorasick.Automaton()
        for word in {r.keyword for r in license_rules()} | {p.split()[-1] for p in PHRASES}:
            keywords.add_word(word, word)
        keywords.make_automaton()
        normal = np.frombuffer(NORMAL, dtype=np.uint8)
        phrases = {label: re.compile(rf"(?<![^ ]){p}(?![^ ])") for p, label in PHRASES.items()}
        for batch, data, offsets in text_blocks(batches):
            mentions, labels, scores = ([[] for _ in range(len(batch))] for _ in range(3))
            block = normal[data]
            squeezed = np.concatenate([[True], (block[1:] != 0x20) | (block[:-1] != 0x20)]) if len(block) else np.zeros(0, dtype=bool)
            line = block[squeezed].tobytes().decode("latin-1")
            ends = np.concatenate([[0], np.cumsum(squeezed)])[offsets]
            seen: dict[int, set[str]] = {}
            hits = list(keywords.iter(line)) if line else []
            owner = np.searchsorted(ends, [end for end, _ in hits], "right") - 1
            for i, (_, word) in zip(owner.tolist(), hits, strict=True):
                seen.setdefault(i, set()).add(word)
            for i, words in seen.items():
                text = line[ends[i] : ends[i + 1]].strip(" ")
                mentions[i] = [{"label": label, "word": text.count(" ", 0, m.start())} for label, p in phrases.items() for m in p.finditer(text)]
                found = detect(text, words)
                labels[i] = sorted({d.rule.label for d in found} | {m["label"] for m in mentions[i]})
                scores[i] = [d.rule.confidence for d in found] + [0.5] * bool(mentions[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(Words(data, offsets, ALNUM, fold=True).bounds), pa.int64()),
                 pa.array(mentions, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                 pa.array(labels, pa.list_(pa.string())), pa.array([float(max(s, default=0.0)) for s in scores], pa.float64())],
                names=["id", "n_words", "mentions", "labels", "score"],
            )

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(scan, f"id {kind}, n_words bigint, mentions array<struct<label:string,word:bigint>>, labels array<string>, score double")
