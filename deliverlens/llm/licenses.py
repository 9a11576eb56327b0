"""Recognise licences in texts by their sentences.

Texts are cut into sentences, which are normalised (lower case, only letters and digits, single blanks)
and looked up among the known licence sentences.  Marks of source-code comments are removed first, and a
sentence may run over several lines.  The identifiers found, in text order, are then matched against ordered
rules: a rule names a licence by the sequence of sentences that grant it.  Longer sequences come first, so a
complete BSD text is not taken for its shorter variant.  An ``SPDX-License-Identifier`` line grants the
licences that it names.

Defined results: a null or empty text has no sentences and no licence; a licence that occurs again is
listed once, in order of its first place; reserved rights count only where no licence is granted; known sentences that no rule uses are returned as
``unmatched``.  Input columns with the names of the results are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from deliverlens.llm.words import LOWER, text_chunks

# Identifier and wording of the known sentences; * stands for any words, such as a name or a year.
SENTENCES = [
    ("apache-2-grant", "Licensed under the Apache License, Version 2.0"),
    ("apache-2-grant", "Licensed under the Apache License, Version 2.0 (the License)"),
    ("apache-2-comply", "You may not use this file except in compliance with the License"),
    ("apache-2-copy", "You may obtain a copy of the License at *"),
    ("mit-grant", "Released under the MIT License"),
    ("mit-grant", "Licensed under the MIT License"),
    ("mit-permission", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
     "this software and associated documentation files *"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies "
     "or substantial portions of the Software"),
    ("bsd-permission", "Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met *"),
    ("bsd-source", "* Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer"),
    ("bsd-binary", "* Redistributions in binary form must reproduce the above copyright notice *"),
    ("bsd-names", "* may be used to endorse or promote products derived from this software without "
     "specific prior written permission"),
    ("isc-permission", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in "
     "all copies"),
    ("0bsd-permission", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    # The full stop of "v." ends the sentence.
    ("mpl-2-grant", "This Source Code Form is subject to the terms of the Mozilla Public License, v"),
    ("epl-2-grant", "* made available under the terms of the Eclipse Public License 2.0 *"),
    ("epl-2-grant", "* made available under the terms of the Eclipse Public License v2.0 *"),
    ("boost-grant", "Distributed under the Boost Software License, Version 1.0"),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain"),
    ("cc0-waiver", "* waived all copyright and related or neighboring rights to *"),
    ("gpl-3-grant", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2-later", "* under the terms of the GNU General Public License * either version 2 of the License, "
     "or (at your option) any later version"),
    ("gpl-3-later", "* under the terms of the GNU General Public License * either version 3 of the License, "
     "or (at your option) any later version"),
    ("gpl-2-only", "* under the terms of the GNU General Public License version 2 as published by the Free "
     "Software Foundation"),
    ("lgpl-2.1-later", "* under the terms of the GNU Lesser General Public License * either version 2.1 of the "
     "License, or (at your option) any later version"),
    ("lgpl-3-later", "* under the terms of the GNU Lesser General Public License * either version 3 of the "
     "License, or (at your option) any later version"),
    ("agpl-3-later", "* under the terms of the GNU Affero General Public License * either version 3 of the "
     "License, or (at your option) any later version"),
    ("cc-by-nc-4-grant", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4-grant", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4-grant", "Licensed under CC BY-SA 4.0"),
    ("all-rights", "* All rights reserved"),
]
# Licence and the sentences that grant it, in the order in which rules are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-comply", "apache-2-copy"]),
    ("MIT", ["mit-permission", "mit-notice"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("MIT", ["mit-grant"]),
    ("GPL-3.0-only", ["gpl-3-grant"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("ISC", ["isc-permission"]),
    ("0BSD", ["0bsd-permission"]),
    ("MPL-2.0", ["mpl-2-grant"]),
    ("EPL-2.0", ["epl-2-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-grant"]),
    ("CC-BY-4.0", ["cc-by-4-grant"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-grant"]),
    ("Proprietary", ["all-rights"]),
]
# Every known sentence holds one of these; only texts that do are cut into sentences.
# Reserved rights stand beside most open licences and take nothing from them.
RESERVED = "Proprietary"
# Every known sentence holds one of these; only texts that do are cut into sentences.
MARKS = (b"licen", b"permission", b"redistribution", b"rights", b"the above copyright", b"public domain")
COMMENT_MARK = re.compile(r"^[ \t]*(?:/?\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]?|[ \t]*(?:\*+/|-->)[ \t]*$", re.MULTILINE)
SENTENCE_END = re.compile(r"[.!?:](?=\s|$)|\n\s*\n")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)")
SPDX_WORD = re.compile(r"(?<![\w.+-])(?!(?:AND|OR)\b)(?:WITH\s+\S+|([A-Za-z0-9][\w.+-]*))")
RESULTS = T.StructType([T.StructField(name, T.ArrayType(T.StringType())) for name in
                        ("licenses", "sentences", "unmatched")])


def normalise(sentence: str) -> str:
    """Lower-case letters and digits with single blanks between words."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def _compile(sentences: list[tuple[str, str]]) -> tuple[dict[str, str], list[tuple[str, re.Pattern]]]:
    """Sentences without a gap as a table, the others as patterns over normalised text."""
    exact = {normalise(text): name for name, text in sentences if "*" not in text}
    gaps = []
    for name, text in sentences:
        if "*" in text:
            parts = [re.escape(normalise(part)) for part in text.split("*")]
            gaps.append((name, re.compile(r"(?:.* )?".join(
                part + (" ?" if i < len(parts) - 1 and part else "") for i, part in enumerate(parts))
                + (r".*" if text.endswith("*") else ""))))
    return exact, gaps


def _identify(sentence: str, known: tuple[dict[str, str], list[tuple[str, re.Pattern]]]) -> str | None:
    exact, gaps = known
    plain = normalise(sentence)
    return exact.get(plain) or next((name for name, rule in gaps if rule.fullmatch(plain)), None)


def _known_parts(sentence: str, known: tuple[dict[str, str], list[tuple[str, re.Pattern]]]) -> Iterator[str]:
    """Identifiers in a sentence: of all of it, else of what follows a line break or semicolon, else of its single
    lines and clauses."""
    cuts = [0, *(m.end() for m in re.finditer(r"[\n;]", sentence))]
    for number, cut in enumerate(cuts):
        name = _identify(sentence[cut:], known)
        if name:
            cuts = cuts[:number + 1]
            break
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        part = _identify(sentence[start:end], known)
        if part:
            yield part
    if name:
        yield name


def find_sentences(text: str, known: tuple[dict[str, str], list[tuple[str, re.Pattern]]]) -> list[str]:
    """Identifiers of the known sentences of ``text``, in order; ``spdx:`` and a licence for each that an SPDX line
    names."""
    found, done = [], 0
    text = COMMENT_MARK.sub("", text)
    for line in [*SPDX.finditer(text), None]:
        for sentence in SENTENCE_END.split(text[done:line.start() if line else len(text)]):
            if len(sentence) > 10 and any(mark.decode() in sentence.lower() for mark in MARKS):
                found += _known_parts(sentence, known)
        if line:
            found += [f"spdx:{word}" for word in SPDX_WORD.findall(line[1]) if word]
            done = line.end()
    return found


def match_rules(sentences: list[str], rules: list[tuple[str, list[str]]]) -> tuple[list[str], list[str]]:
    """Licences granted by a sequence of identifiers, and the identifiers that no rule used."""
    licenses, unmatched, at = [], [], 0
    while at < len(sentences):
        if sentences[at].startswith("spdx:"):
            licenses.append(sentences[at].removeprefix("spdx:"))
            at += 1
            continue
        for name, sequence in rules:
            if sentences[at:at + len(sequence)] == sequence:
                licenses.append(name)
                at += len(sequence)
                break
        else:
            unmatched.append(sentences[at])
            at += 1
    licenses = list(dict.fromkeys(licenses))
    return [name for name in licenses if name != RESERVED or len(licenses) == 1], unmatched


def scan_licenses(docs: DataFrame, text_col: str = "text",
                  sentences: list[tuple[str, str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Add ``licenses``, ``sentences`` and ``unmatched`` to every row."""
    docs = docs.drop(*RESULTS.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _compile(sentences)
        for batch in batches:
            results = [([], [], [])] * len(batch)
            for chunk in text_chunks(batch.column(text_col)):
                lowered, data = LOWER[chunk.data].tobytes(), chunk.data.tobytes()
                places = []
                for mark in MARKS:
                    at = lowered.find(mark)
                    while at >= 0:
                        places.append(at)
                        at = lowered.find(mark, at + 1)
                rows = np.unique(np.searchsorted(chunk.offsets, np.array(places, np.int64), "right") - 1)
                for row in rows.tolist():
                    text = data[chunk.offsets[row]:chunk.offsets[row + 1]].decode("utf-8", "replace")
                    found = find_sentences(text, known)
                    licenses, unmatched = match_rules(found, rules)
                    results[chunk.first + row] = (licenses, found, unmatched)
            added = [pa.array(list(column), pa.list_(pa.string())) for column in
                     (zip(*results, strict=True) if results else ([], [], []))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added],
                                             [*batch.schema.names, *RESULTS.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *RESULTS.fields]))
