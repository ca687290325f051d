"""The license scan against every rule tried on every text, without keywords or a first look."""

from __future__ import annotations

import random
import re

from scamsieve.llm import licenses

NOTICES = [
    "SPDX-License-Identifier: GPL-2.0", "SPDX license identifier MIT", "licensed under the terms of the MIT", "released under the MIT License",
    "GNU General Public License, version 3.0", "GNU Lesser General Public Licence v2.1", "LGPL 2.1 or later", "GPLv2 licensed", "Apache License 2.0",
    "available under Apache 2.0", "Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0", "CC-BY", "MIT No Attribution", "MIT/X11 license",
    "Zero-Clause BSD", "new BSD license", "BSD 3-clause license", "the Unlicense", "Mozilla Public License 2.0", "provided under the MPL 2.0",
    "distributed under the Boost Software License", "Python Software Foundation License", "European Union Public Licence",
]


def made_up_texts(n=250):
    """Invented texts of notices, whole, cut and run together, and of their words in any order."""
    draw = random.Random(11)
    notices = [notice.split() for notice in NOTICES + [words for _, words in licenses.SENTENCES]]
    words = sorted({word for notice in notices for word in notice} | {"é", "x", "7"})
    texts = [None, "", " \n", "?!"]
    for _ in range(n):
        text = ""
        for _ in range(draw.randrange(1, 9)):
            own = draw.choice(notices)
            start = draw.choice([0, 0, 0, draw.randrange(len(own))])
            part = draw.choice([own[start:], own[start:], own[: draw.randrange(len(own)) + 1], draw.choices(words, k=3)])
            gap = draw.choice([" ", " ", "\n", "\n * ", ", ", "-", "\x00"])
            text += gap.join(part) + draw.choice([" ", "\n", ". ", ""])
        texts.append(draw.choice([text, text, text.upper(), text.lower()]))
    return texts


def try_every_rule(text):
    """(words, places of phrases, base labels, all labels, score)"""
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", text or "")
    line = "".join(f" {word}" for word in words).translate({upper: upper + 32 for upper in range(65, 91)}) + " "
    starts = {0: 0} | {hit.end(): k + 1 for k, hit in enumerate(re.finditer(" [^ ]+", line))}
    phrases = [(starts[hit.start()], label) for phrase, label in licenses.PHRASES.items() for hit in re.finditer(f"(?= {phrase} )", line)]
    finds = sorted(
        (starts[hit.start() - 1], -starts[hit.end()], rank, label)
        for rank, label, _, form in licenses.rules()
        for hit in re.finditer(f"(?<= )(?:{form})(?= )", line)
    )
    kept = [
        find for k, find in enumerate(finds)
        if not any(other[1] <= find[1] and other[2] <= find[2] for other in finds[:k])  # these start no later
    ]
    base = {label for _, label in phrases}
    best = [licenses.CITATIONS[rank][0] for _, _, rank, _ in kept] + [licenses.PHRASE_SCORE] * bool(base) + [0.0]
    at = [place for place, _ in phrases]
    return (
        len(words), len(phrases), min(at, default=None), max(at, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | {label for *_, label in kept})), max(best),
    )


def test_licenses_equal_every_rule_on_every_text(spark):
    texts = made_up_texts()
    rows = licenses.label_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {row["doc_id"]: tuple(row)[1:] for row in rows}
    assert len({labels for *_, labels, _ in got.values()}) > 50
    for i, text in enumerate(texts):
        assert got[i] == try_every_rule(text), text
