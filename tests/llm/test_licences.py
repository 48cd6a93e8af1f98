"""Licence sentences in random order against a plain look-up, and headers of more licences."""

from __future__ import annotations

import random

from ratingflow.llm import license_scan
from tests.llm.test_copies import docs

HEADERS = {
    "GPL-2.0-or-later": """/*
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */""",
    "LGPL-2.1-or-later": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "GPL-3.0": """ Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.""",
    "Apache-2.0": """   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.

      "Licensor" shall mean the copyright owner or entity authorized by
      the copyright owner that is granting the License.""",
    "Zlib": """This software is provided 'as-is', without any express or implied
warranty.  In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "BSD-3-Clause": "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}",
}


def test_headers_of_more_licences(spark):
    found = license_scan.scan_licenses(docs(spark, list(HEADERS.values()))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(HEADERS))


def test_random_sentences_match_a_plain_look_up(spark):
    draw = random.Random(5)
    rule_sentences = [ids for _, ids in license_scan.RULES]
    texts, expected = [], []
    for doc_id in range(60):
        ids = [key for rule in draw.sample(rule_sentences, draw.randrange(4)) for key in rule]
        if doc_id % 3 == 0:
            draw.shuffle(ids)
        lines = []
        for key in ids:
            words = license_scan.SENTENCES[key].split()
            cut = draw.randrange(1, len(words))
            lines += [f"Other text {doc_id}.", " ".join(words[:cut]), "  # " + " ".join(words[cut:])]
        texts.append("\n".join([*lines, "The end."]))
        found = [
            (name, rule)
            for name, rule in license_scan.RULES
            if any(ids[i : i + len(rule)] == rule for i in range(len(ids)))
        ]
        expected += [
            (doc_id, name, rule)
            for name, rule in found
            if not any(rule != o and any(o[i : i + len(rule)] == rule for i in range(len(o))) for _, o in found)
        ]
    result = license_scan.scan_licenses(docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"], r["sentence_ids"]) for r in result) == sorted(expected)


def test_no_known_sentence_starts_inside_another():
    known = {license_scan.normalised(s) for s in license_scan.SENTENCES.values()}
    assert len(known) == len(license_scan.SENTENCES)
    assert all(len(s.split()) >= license_scan.FIRST_WORDS for s in known)
    for sentence in license_scan.SENTENCES.values():
        words = sentence.split()
        for i in range(1, len(words)):
            if words[i][0].isupper() or words[i - 1][-1] in ".:;":
                assert license_scan.normalised(" ".join(words[i:])) not in known


def test_no_rows_repeated_rows_and_clashing_columns(spark):
    notice = "Licensed under CC BY 4.0"
    rows = spark.createDataFrame([(1, notice, "x"), (1, notice, "x"), (2, None, None)], "doc_id long, text string, license string")
    assert [(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(rows).collect()] == [(1, "CC-BY-4.0")] * 2
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0
