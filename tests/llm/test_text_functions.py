"""Helpers of the document operators against plain definitions.

Credentials here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tablelearn.llm import decontamination, gated_network, licence_scan, near_duplicates, secret_scan, token_files
from tablelearn.llm.curve_sharding import hilbert_index


def test_secrets_equal_plain_expressions():
    random.seed(5)
    pieces = ["password", "token=", "TOKEN: ", "api_key", '"', " = ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", " ", "é", "ſ", "K", "=", "xyz.-"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
    for _ in range(3000):
        text = "".join(random.choices(pieces, k=random.randrange(14)))
        plain = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
        plain += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
        assert sorted(plain) == sorted((x["start"], x["end"], x["kind"]) for x in secret_scan.scan(text))


def test_tokens_with_a_checksum():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good = "ghp_" + body + secret_scan.base62_checksum(body)
    assert [x["kind"] for x in secret_scan.scan(f"see {good}.")] == ["github"]
    assert secret_scan.scan(f"see {good[:-1]}{'0' if good[-1] != '0' else '1'}.") == []


def test_licences():
    mit = licence_scan._FULL_TEXT["mit-grant"] + ":\n\n" + licence_scan._FULL_TEXT["mit-notice"] + "."
    text = f"A heading\nReleased under the MIT License.\nLicensed under the Apache\n License, Version 2.0.\n{mit} No licence here."
    assert [x["licence"] for x in licence_scan.recognise(text)] == ["MIT", "Apache-2.0", "MIT"]
    assert licence_scan.recognise("") == licence_scan.recognise("permission slip") == []


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2-or-later"]),
        ("/* SPDX-License-Identifier: GPL-2.0+ */", ["GPL-2-or-later"]),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["MIT", "Apache-2.0"]),
        ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.', ["Apache-2.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details", ["MIT"]),
        (" * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.", ["GPL-2-or-later"]),
        ("it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.", ["GPL-2"]),
        ("modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
        ("it under the terms of the GNU Affero General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.", ["AGPL-3-or-later"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
        ("The contents of this file are subject to the Mozilla Public License Version\n1.1 (the \"License\"); you may not use this file", ["MPL-1.1"]),
        ("are made available under the terms of the Eclipse Public License v1.0\nwhich accompanies this distribution", ["EPL-1.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n      \"License\" shall mean the terms and conditions for use, reproduction,\n      and distribution as defined by Sections 1 through 9 of this document.\n\n   Licensed under the Apache License, Version 2.0 (the \"License\");", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n  The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.\n\n    it under the terms of the GNU General Public License as published by\n    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.", ["GPL-3"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999", ["LGPL-2.1"]),
        ('1.4. "Covered Software"\n    means Source Code Form to which the initial Contributor has attached\n    the notice in Exhibit A, the Executable Form of such Source Code\n    Form, and Modifications of such Source Code Form, in each case', ["MPL-2.0"]),
        ("The terms of sale are subject to change.", []),
    ],
)
def test_licence_notices_as_they_are_written(text, licences):
    assert [x["licence"] for x in licence_scan.recognise(text)] == licences


def test_contained_items_in_long_texts():
    random.seed(2)
    words = [f"w{k}" for k in range(5000)]
    items = [(k, " ".join(random.choices(words, k=n))) for k, n in enumerate([6, 9, 17, 40, 59, 130])]
    index = decontamination.ItemIndex([*items, (99, "too short"), (98, None)])
    noise = [" ".join(random.choices(words, k=6000)) for _ in range(4)]
    texts = [noise[0], f"{noise[1]} {items[0][1].upper()} {noise[2]} {items[4][1]}, {noise[3]}", "", items[5][1], items[3][1] + " x " + items[2][1]]
    assert [(place, item) for place, item, _ in index.contained(texts)] == [(1, 0), (1, 4), (3, 5), (4, 2), (4, 3)]


@pytest.mark.parametrize("ids", [[5], [1] * 70_000, list(range(50_000)), [3, 4] * 9])
def test_coded_ids_come_back(ids):
    coded = token_files.encode(np.array(ids, np.uint32))
    assert token_files.decode(coded).tolist() == ids
    broken = coded | {"checksums": bytes(len(coded["checksums"]))}
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode(broken)


def test_words_are_encoded_as_in_their_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        words = token_files.WordCache(f.read())
    random.seed(3)
    pieces = [" ", " ", "\n", "\t", " ", "a", "it's", "end.", "12", "é,", "<|endoftext|>", "...", "B"]
    texts = ["".join(random.choices(pieces, k=random.randrange(12))) for _ in range(4000)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("prefix", [False, True])
def test_pieces_are_encoded_as_in_their_text(prefix):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        rules = json.load(f)
    rules["pre_tokenizer"]["add_prefix_space"] = prefix
    words = token_files.WordCache(json.dumps(rules))
    random.seed(4)
    pieces = [*" \n\t\r\x1c\x85\xa0\u2003\u3000", " ", "\n", "\n\n", "“the", "(a)", "you'll", "'s", "слово", "×", "¼", "漢字", "x1", "%,", "<|endoftext|>", "e\u0301", "\U0001d400", "Ġ", "Ab"]
    texts = ["".join(random.choices(pieces, k=random.randrange(14))) for _ in range(6000)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_between_marks_and_line_breaks_are_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        words = token_files.WordCache(f.read())
    names = ["".join(letters) for letters in product("abcde", repeat=2)]
    words.encode([f"so {a}!\n{b}; {a}-{b}" for a, b in product(names, repeat=2)])
    assert len(words.known) < 5 * len(names)


def test_curve_visits_neighbours():
    for columns, bits in ((1, 3), (2, 3), (3, 3)):
        cells = sorted(product(range(1 << bits), repeat=columns), key=lambda c: hilbert_index(c, bits))
        assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for a, b in pairwise(cells))


def test_shingle_sets():
    assert len(near_duplicates.shingle_set("A b a B a b", 2)) == 2
    assert len(near_duplicates.shingle_set("one", 2)) == 1 and not len(near_duplicates.shingle_set(" \n", 2))
    ten = near_duplicates.shingle_set(" ".join(map(str, range(10))), 1)
    assert near_duplicates.linked(ten[:8], ten) and not near_duplicates.linked(ten[:7], ten)


def test_network_learns_an_order_of_words():
    words = np.tile([1, 2, 3, 0], 4000)
    weights = gated_network.new_weights(4, 4)
    trainer = gated_network.Trainer(weights)
    for _ in range(80):
        trainer.read(words, words, 0)
    lengths = np.array([4, 8, 1])
    read = np.array([1, 2, 3, 0, 1, 2, 3, 1, 2, 3, 1, 0, 0])
    before, after = (gated_network.score(w, read, read, lengths, 0) for w in (weights, trainer.w))
    assert after[0] > -0.5 > before[0]  # a document as it should be
    assert after[1] < -1 and after[2] < -1  # words out of order; an end at once


def test_documents_side_by_side_score_as_alone():
    random = np.random.default_rng(2)
    weights = gated_network.new_weights(50, 7)
    lengths = random.integers(1, 40, 700)  # more documents than lanes
    lengths[5] = 900
    ends = np.cumsum(lengths)
    words = random.integers(1, 50, ends[-1])
    words[ends - 1] = 0
    together = gated_network.score(weights, words, words % 7, lengths, 0)
    for k in (0, 5, 6, 300, 699):
        state, last, total = np.zeros(gated_network.HIDDEN), 0, 0.0
        for word in words[ends[k] - lengths[k] : ends[k]]:
            drive = weights["embed"][last] @ weights["inward"] + weights["inward_bias"]
            update, reset = np.split(1 / (1 + np.exp(-drive[: 2 * len(state)] - state @ weights["gates"])), 2)
            fresh = np.tanh(drive[2 * len(state) :] + (reset * state) @ weights["renew"])
            state = (1 - update) * state + update * fresh
            odds = np.exp(state @ weights["out"] + weights["out_bias"])
            total, last = total + np.log(odds[word % 7] / odds.sum()), word
        assert together[k] == pytest.approx(total, rel=1e-4)
    assert not len(gated_network.score(weights, words[:0], words[:0], lengths[:0], 0))
