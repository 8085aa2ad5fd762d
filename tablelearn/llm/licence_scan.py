"""Recognise licences by their sentences.

A text is cut into sentences, each is normalised (lower case, words only) and
searched for the known licence sentences: statements, notices, titles and
characteristic sentences of full texts.  They may begin and end at any word.
The identifiers found, in text order, are then matched against ordered rules:
the first rule that fits at a place names the licence there and uses its
sentences up, so a full licence text is reported once and not again by its
title or by the notice that it recommends.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablelearn.llm.texts import map_texts

_VERSIONED = {
    "GPL": ("gnu general public license", ("1", "2", "3")),
    "LGPL": ("gnu lesser general public license", ("2.1", "3")),
    "AGPL": ("gnu affero general public license", ("3",)),
    "Apache": ("apache license", ("1.1", "2.0")),
    "MPL": ("mozilla public license", ("1.1", "2.0")),
    "EPL": ("eclipse public license", ("1.0", "2.0")),
}
_NAMED = {"MIT": "mit license", "ISC": "isc license", "BSD-2-Clause": "bsd 2 clause license", "BSD-3-Clause": "bsd 3 clause license", "Unlicense": "unlicense"}
_CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution sharealike",
    "by-nd": "attribution noderivatives",
    "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}
_OPENINGS = ("licensed under", "released under", "distributed under", "available under", "under the terms of", "subject to", "subject to the terms of")

# Sentences of full licence texts, by identifier.
_FULL_TEXT = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "unlicense-domain": "This is free and unencumbered software released into the public domain",
    "title:GPL-1": "GNU General Public License Version 1, February 1989",
    "title:GPL-2": "GNU General Public License Version 2, June 1991",
    "title:GPL-3": "GNU General Public License Version 3, 29 June 2007",
    "title:LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "title:LGPL-3": "GNU Lesser General Public License Version 3, 29 June 2007",
    "title:AGPL-3": "GNU Affero General Public License Version 3, 19 November 2007",
    "title:Apache-1.1": "The Apache Software License, Version 1.1",
    "title:Apache-2.0": "Apache License Version 2.0, January 2004",
    "title:EPL-1.0": "Eclipse Public License - v 1.0",
    "title:EPL-2.0": "Eclipse Public License - v 2.0",
    "text:GPL-1": "The license agreements of most software companies try to keep users at the mercy of those companies",
    "text:GPL-2": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users",
    "text:GPL-3": "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "text:LGPL-2.1": "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free Software Foundation and other authors who decide to use it",
    "text:LGPL-3": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below",
    "text:AGPL-3": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    "text:Apache-2.0": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document",
    "text:MPL-1.1": "The Initial Developer hereby grants You a world-wide, royalty-free, non-exclusive license, subject to third party intellectual property claims",
    "text:MPL-2.0": "means Source Code Form to which the initial Contributor has attached the notice in Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form",
}

# (licence, identifiers in order); the first rule that fits at a place wins.
_RULES = [
    ("Apache-1.1", ("title:Apache-1.1", "bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense-domain",)),
]

_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(r"(?<!\b[Vv])[.!?](?=\s|$)|\n\s*\n")  # not within "v. 2.0"
_TAG = re.compile(r"SPDX-License-Identifier:[^\n]*", re.IGNORECASE)
_NEXT_IN_TAG = re.compile(r"\s(?:OR|AND)\s")


def normalised(sentence: str) -> str:
    """Words in lower case.  Every licence of an SPDX expression gets a tag of
    its own, and the plus of ``GPL-2.0+`` is spelt out."""
    sentence = _TAG.sub(lambda tag: _NEXT_IN_TAG.sub(" SPDX-License-Identifier ", tag[0]), sentence)
    return " ".join(_WORD.findall(re.sub(r"(?<=\d)\+", " or later ", sentence).lower()))


def _references() -> dict[str, str]:
    """Every statement or notice that names its licence -> ``ref:<licence>``."""
    names = {name: licence for licence, name in _NAMED.items()}
    names |= {"2 clause bsd license": "BSD-2-Clause", "3 clause bsd license": "BSD-3-Clause"}
    names |= {"apache 2.0 license": "Apache-2.0", "apache software license version 1.1": "Apache-1.1", "apache software license version 2.0": "Apache-2.0"}
    tags = {licence: licence for licence in _NAMED}
    for licence, (name, versions) in _VERSIONED.items():
        for version in versions:
            own = f"{licence}-{version}"
            for form in (f"{name} {version}", f"{name} version {version}", f"{name} v {version}", f"{name} v{version}"):
                names[form] = own
                for later in ("or later", "or any later version", "or at your option any later version"):
                    names[f"{form} {later}"] = f"{own}-or-later"
            published = f"{name} as published by the free software foundation"
            names[f"{published} version {version} of the license"] = own
            names[f"{published} either version {version} of the license or at your option any later version"] = f"{own}-or-later"
            for tag in {own, own if "." in version else f"{own}.0"}:
                tags |= {tag: own, f"{tag}-only": own, f"{tag}-or-later": f"{own}-or-later", f"{tag}-or-any-later-version": f"{own}-or-later"}
    known = {}
    for kind, words in _CREATIVE_COMMONS.items():
        for version, area in (("3.0", "unported"), ("4.0", "international")):
            own = tags[f"CC-{kind.upper()}-{version}"] = f"CC-{kind.upper()}-{version}"
            names[f"cc {kind} {version}"] = own
            for name in (f"{words} {version}", f"{words} {version} {area}"):
                names[f"creative commons {name} license"] = names[f"creative commons {name}"] = own
            full = f"{words} 3.0 unported" if version == "3.0" else f"terms and conditions of this creative commons {words} 4.0 international public license"
            known[normalised(full)] = f"ref:{own}"
    for name, licence in names.items():
        for opening in _OPENINGS:
            for article in ("", "the ", "a "):
                known[normalised(f"{opening} {article}{name}")] = f"ref:{licence}"
    return known | {normalised(f"SPDX-License-Identifier {tag}"): f"ref:{licence}" for tag, licence in tags.items()}


def _full_text_rules() -> list[tuple[str, tuple[str, ...]]]:
    """A title, a sentence of the text and the notice at its end are one
    licence, whichever of them are there."""
    found = []
    for licence in dict.fromkeys(name.split(":")[1] for name in _FULL_TEXT if ":" in name):
        parts = [name for name in (f"title:{licence}", f"text:{licence}") if name in _FULL_TEXT]
        notices = [(f"ref:{licence}-or-later",), (f"ref:{licence}",), ()]
        for own in dict.fromkeys([tuple(parts), *((part,) for part in parts)]):
            found += [(licence, own + notice) for notice in notices if len(own) == len(parts) or not notice]
    return found


_REFERENCES = _references()
KNOWN_SENTENCES = _REFERENCES | {normalised(text): name for name, text in _FULL_TEXT.items()}
RULES = _RULES + _full_text_rules() + [(name.removeprefix("ref:"), (name,)) for name in sorted({*_REFERENCES.values()})]
# Every known sentence has one of these, so a text without any needs no cutting.
_HINTS = re.compile(r"licen[cs]e|permi|redistribut|public\W+domain|(?:released|distributed|available)\W+under|terms\W+of|subject\W+to|endorse|unported|exhibit|mercy")
assert all(_HINTS.search(sentence) for sentence in KNOWN_SENTENCES)


def _word_tree() -> dict:
    """The known sentences word by word; an identifier stands under ``""``."""
    tree: dict = {}
    for sentence, name in KNOWN_SENTENCES.items():
        node = tree
        for word in sentence.split():
            node = node.setdefault(word, {})
        node[""] = name
    return tree


_TREE = _word_tree()

LICENCES = T.StructField(
    "licences",
    T.ArrayType(
        T.StructType(
            [
                T.StructField("licence", T.StringType()),
                T.StructField("sentences", T.ArrayType(T.StringType())),
            ]
        )
    ),
)


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order; of those that
    begin at the same word, the longest."""
    found = []
    for sentence in _SENTENCE_END.split(text):
        words, at = normalised(sentence).split(), 0
        while at < len(words):
            node, after, name, end = _TREE, at, None, at + 1
            while after < len(words) and (node := node.get(words[after])):
                after += 1
                if "" in node:
                    name, end = node[""], after
            if name:
                found.append(name)
            at = end
    return found


def recognise(text: str) -> list[dict]:
    """The licences a text states, in order."""
    if not _HINTS.search(text.lower()):
        return []
    ids, at, found = sentence_ids(text), 0, []
    while at < len(ids):
        for licence, wanted in RULES:
            if tuple(ids[at : at + len(wanted)]) == wanted:
                found.append({"licence": licence, "sentences": list(wanted)})
                at += len(wanted)
                break
        else:
            at += 1  # a part of a licence that no rule accepts by itself
    return found


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, licences)`` for every row of ``docs``, in whole texts.

    A text that is null, empty or states no licence has an empty list;
    repeated rows each have their own; an empty table gives an empty result.
    """
    return map_texts(docs, id_column, text_column, LICENCES, recognise)
