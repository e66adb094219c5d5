"""Licence statements by sentence rules.

Sentences are normalised and matched against known licence sentences, which gives a
sequence of sentence identifiers for each text. Ordered rules then read the sequence: a
longer rule, such as a full licence text, comes before the short notices it contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm.common import prepare, raw_texts

#: Elements of Creative Commons licences: short name and spellings.
ELEMENTS = {"by": "by|attribution", "nc": "nc|non[ -]?commercial", "sa": "sa|share[ -]?alike",
            "nd": "nd|no[ -]?deriv(?:ative)?s?(?: works)?", "zero": "zero", "0": "0"}
ELEMENT = f"(?:{'|'.join(ELEMENTS.values())})"
#: Licence identifiers as they are written, for those that appear in any case or joined by OR, AND and WITH.
IDENTIFIERS = {name.lower(): name for name in (
    "0BSD AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause "
    "BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 Classpath-exception-2.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0+ GPL-2.0-only "
    "GPL-2.0-or-later GPL-3.0 GPL-3.0+ GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 "
    "LGPL-3.0-only LGPL-3.0-or-later LLVM-exception Linux-syscall-note MIT MPL-1.1 MPL-2.0 Unlicense WTFPL Zlib").split()}
IDENTIFIER = "|".join(re.escape(name) for name in sorted(IDENTIFIERS, key=len, reverse=True))
UNDER = "(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?"
VERSION = r",? ?(?:version|v\.?)? ?([\d.]+)"
PUBLISHED = r",? ?(?:as published by the free software foundation[,;] either )?(?:version|v\.?)? ?([\d.]+)?"

#: Known sentences in normalised form: identifier, a word that every match holds, and pattern.
#: A group is the licence's version or name.
SENTENCES = [(name, word, re.compile(pattern)) for name, word, pattern in [
    ("spdx", "license", rf"spdx license identifier ([a-z0-9.+-]+(?: (?:or|and|with) (?:{IDENTIFIER})(?![\w.+-]*\w))*)"),
    ("apache-notice", "apache", rf"{UNDER}apache(?: software)? license{VERSION}"),
    ("apache-compliance", "compliance", r"you may not use this file except in compliance with the license"),
    ("apache-copy", "license", r"you may obtain a copy of the license at"),
    ("apache-as-is", "applicable", r"unless required by applicable law or agreed to in writing, software"),
    ("mit-notice", "license", rf"{UNDER}mit license"),
    ("mit-title", "license", r"^(?:the )?mit license\b|\bmit license mit\b"),
    ("mit-grant", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit-condition", "permission", r"the above copyright notice and this permission notice shall be included"),
    ("mit-as-is", "warranty", r"the software is provided as is, without warranty of any kind"),
    ("bsd-notice", "license", rf"{UNDER}(?:(?:new|modified) )?bsd(?: ([234]) clause)? license"),
    ("bsd-grant", "redistribution", r"redistribution and use in source and binary forms, with or without modification"),
    ("bsd-source", "redistributions", r"redistributions of source code must retain the above copyright"),
    ("bsd-binary", "redistributions", r"redistributions in binary form must reproduce the above copyright"),
    ("bsd-endorse", "endorse", r"neither the name of .* may be used to endorse or promote products"),
    ("bsd-as-is", "provided", r"this software is provided by .* as is"),
    ("agpl-notice", "affero", rf"gnu affero general public license{PUBLISHED}"),
    ("lgpl-notice", "gnu", rf"gnu (?:lesser|library) general public license{PUBLISHED}"),
    ("gpl-notice", "gnu", rf"gnu general public license{PUBLISHED}"),
    ("mpl-notice", "mozilla", rf"mozilla public license{VERSION}"),
    ("or-later", "later", r"\b(?:or|and)(?: at your option)?,? any later version"),
    ("isc-grant", "permission", r"permission to use, copy, modify,? and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("isc-notice", "isc", rf"{UNDER}isc license"),
    ("boost-notice", "boost", rf"boost software license(?: -)?{VERSION}"),
    ("eclipse-notice", "eclipse", rf"eclipse public license(?: -)?{VERSION}"),
    ("artistic-notice", "artistic", rf"artistic license{VERSION}"),
    ("cddl-notice", "distribution", rf"common development and distribution license(?: cddl)?{VERSION}"),
    ("eupl-notice", "european", rf"european union public licen[cs]e(?: eupl)?{VERSION}"),
    ("zlib-as-is", "implied", r"this software is provided as[ -]is, without any express or implied warranty"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software"),
    ("cc-notice", "under", r"(?:licensed|released|distributed|available) under (?:an? |the )?(?:terms of )?(?:an? |the )?(?:creative commons (?:cc[ -]?)?|cc[ -]?)"
     rf"({ELEMENT}(?:(?:[ -]|, ?){ELEMENT})*\b(?:(?: public)? license)?(?:,? ?-?(?:version |v\.? ?)?\d[\d.]*)?)"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("reserved", "reserved", r"all rights reserved"),
]]
#: Licence and the identifiers that must follow one another. Earlier rules win. ``{}`` is the captured version or name.
RULES = [
    ("MIT", ["mit-title", "mit-grant", "mit-condition", "mit-as-is"]),
    ("Apache-{}", ["apache-notice", "apache-compliance", "apache-copy", "apache-as-is"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("{}", ["spdx"]),
    ("Apache-{}", ["apache-notice"]),
    ("MIT", ["mit-notice", "mit-title"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-grant"]),
    ("BSD-{}-Clause", ["bsd-notice"]),
    ("BSD", ["bsd-grant"]),
    ("AGPL-{}-or-later", ["agpl-notice", "or-later"]),
    ("LGPL-{}-or-later", ["lgpl-notice", "or-later"]),
    ("GPL-{}-or-later", ["gpl-notice", "or-later"]),
    ("AGPL-{}", ["agpl-notice"]),
    ("LGPL-{}", ["lgpl-notice"]),
    ("GPL-{}", ["gpl-notice"]),
    ("MPL-{}", ["mpl-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("BSL-{}", ["boost-notice"]),
    ("EPL-{}", ["eclipse-notice"]),
    ("Artistic-{}", ["artistic-notice"]),
    ("CDDL-{}", ["cddl-notice"]),
    ("EUPL-{}", ["eupl-notice"]),
    ("Zlib", ["zlib-as-is"]),
    ("Unlicense", ["unlicense", "public-domain"]),
    ("Unlicense", ["unlicense"]),
    ("CC-{}", ["cc-notice"]),
    ("Public-Domain", ["public-domain"]),
    ("All-Rights-Reserved", ["reserved"]),
]
#: A text without any of these words holds no sentence that begins a rule. Single words are found however lines are wrapped.
ANCHORS = sorted({word.encode() for name, word, _ in SENTENCES if name in {sequence[0] for _, sequence in RULES}})

#: A sentence ends at a full stop before white space, but not after "v", or at an empty line.
SENTENCE = re.compile(r"(?:(?<=\b[vV])\.|[^.!?\n]|[.!?](?!\s|$)|\n(?![^\S\n]*\n))+")


def normalise(sentence: str) -> str:
    """Lower case, without comment marks, quotes and brackets, and with single spaces."""
    plain = re.sub(r"[\"'“”‘’`()*#/:<>]|(?<=\w)-(?=(?:license|identifier|clause)\b)", " ", sentence.lower())
    return re.sub(r"\s+(,)", r"\1", " ".join(plain.split()))


def short_name(notice: str) -> str:
    """Elements and version of a Creative Commons licence, such as ``by sa 4.0``."""
    version = re.search(r"\d[\d.]*$", notice)
    elements = re.findall(ELEMENT, notice[:version.start()] if version else notice)
    names = [next(name for name, spellings in ELEMENTS.items() if re.fullmatch(spellings, e)) for e in elements]
    return " ".join([*names, *([version[0]] if version else [])])


def joined_names(expression: str) -> str:
    """Identifiers as they are usually written, with operators in capitals."""
    return " ".join(x.upper() if x in ("or", "and", "with") else IDENTIFIERS.get(x, x.upper()) for x in expression.split())


def identify(text: str) -> list[tuple[str, str, int, int]]:
    """Identifier, captured name, start and end of each known sentence, in order."""
    found = []
    for sentence in SENTENCE.finditer(text):
        plain = normalise(sentence[0])
        for name, word, pattern in SENTENCES:
            for match in pattern.finditer(plain) if word in plain else ():
                detail = (match[1] or "").strip(" .-") if pattern.groups else ""
                if name == "cc-notice":
                    detail = short_name(detail).upper().replace(" ", "-")
                elif name == "spdx":
                    detail = joined_names(detail)
                found.append((match.start(), name, detail, sentence.start(), sentence.end()))
    found.sort(key=lambda f: (f[3], f[0]))
    return [f[1:] for f in found]


def match_rules(sentences: list[tuple[str, str, int, int]]) -> list[tuple[str, list[str], int, int]]:
    """Licence, its sentence identifiers, and where it starts and ends. Unused sentences are skipped."""
    names, at, found = [s[0] for s in sentences], 0, []
    while at < len(names):
        for licence, sequence in RULES:
            if names[at:at + len(sequence)] == sequence:
                detail = sentences[at][1] or "unversioned"
                found.append((licence.format(detail), sequence, sentences[at][2], sentences[at + len(sequence) - 1][3]))
                at += len(sequence)
                break
        else:
            at += 1
    return found


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, sentences, start, end`` for each licence statement, in characters of the text.

    Whole texts are read. Null and empty texts, and texts without a known statement, give
    no rows. Equal rows are each reported.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for row, x in enumerate(raw_texts(batch.column(1))):
                lower = x.lower()
                if any(a in lower for a in ANCHORS):
                    hits += [(row, *found) for found in match_rules(identify(x.decode()))]
            if hits:
                rows, *columns = zip(*hits)
                types = pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *(pa.array(c, t) for c, t in zip(columns, types))],
                    names=["doc_id", "license", "sentences", "start", "end"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"doc_id {key_type}, license string, sentences array<string>, start long, `end` long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
