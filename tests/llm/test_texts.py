"""Tokens, languages, quality, licences, benchmark leaks and secrets, on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ratingflow.llm import bpe, decontaminate, language_id, license_scan, quality, secret_scan
from ratingflow.sources.tables import read_table
from tests.llm.test_copies import docs, invented


@pytest.fixture(scope="module")
def tokenizer_json():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))


def test_tokens_equal_the_librarys(spark, tokenizer_json):
    tokenizer = bpe.load_tokenizer(tokenizer_json)
    rng = random.Random(2)
    signs = ["abcde", "aaab", "éß日本", "!?'.", "012", "  \n\t", " \x1c"]
    texts = [None, "", " ", "<|endoftext|>a b", "a" * 500, "!" * 99 + "'ll" * 50, "\n" * 80 + "x" * 80]
    texts += ["".join(rng.choice(rng.choice(signs)) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    codec = bpe.BpeCodec(spark, tokenizer_json, piece_chars=24)
    encoded = codec.encode(docs(spark, texts).withColumn("text_row", F.lit(0)))
    rows = encoded.withColumn("decoded", codec.decode(F.col("token_ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark, sf001):
    table = read_table(spark, sf001, "documents")
    held_out = F.pmod("doc_id", F.lit(3)) == 1
    model = language_id.fit(table.filter(~held_out))
    right = language_id.predict(table.filter(held_out), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = language_id.predict(docs(spark, [None, "", "12 !", "é", "the " * 200_000]).withColumn("score", F.lit("old")), model)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in odd.collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert got[3][0] in model.languages and got[4][0] == "en" and all(0 <= s <= 1 for _, s in got.values())


def test_quality_uses_text_and_site(spark):
    good, bad = [invented(i) for i in range(60)], [" ".join(["###"] * 20 + [invented(i, 5)]) for i in range(60)]
    table = docs(spark, [*good, *bad, None, ""]).withColumn("host", F.when(F.col("doc_id") < 60, "a").otherwise("b"))
    labels = table.filter("doc_id < 120 and doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    scored = quality.score_quality(table, labels, F.col("host"), F.lit(None).cast("string")).collect()
    got = {r["doc_id"]: r["quality"] for r in scored}
    assert len(scored) == 122 and all(0 <= q <= 1 for q in got.values())
    assert all((got[i] > 0.5) == (i < 60) for i in range(120))
    shares = {r["host"]: r["site_share"] for r in scored}
    assert shares["a"] > 0.7 > 0.3 > shares["b"]


def test_licences_by_ordered_sentences(spark):
    bsd = [license_scan.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    mit = license_scan.SENTENCES["mit-grant"].replace(" to deal ", "\n# to deal ")
    texts = [
        "Text.\nReleased under the MIT License.\nMore",
        "\n".join(bsd),
        "\n".join(bsd[:3]),
        "\n".join(reversed(bsd)),
        f"# {mit}\n#\n# {license_scan.SENTENCES['mit-condition']}",
        "A licence is not here", None, "",
        "LICENSED under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
    ]
    found = license_scan.scan_licenses(docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [
        (0, "MIT"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (4, "MIT"), (8, "Apache-2.0"), (8, "CC-BY-NC-4.0"),
    ]
    for sentence in license_scan.SENTENCES.values():
        assert any(marker in sentence.lower() for marker in license_scan.MARKERS)


HEADERS = {
    "Apache-2.0": """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "CC-BY-SA-4.0": """This work is licensed under a Creative Commons
Attribution-ShareAlike 4.0 International License.""",
}
HEADERS["BSD-2-Clause"] = HEADERS["BSD-3-Clause"].partition("3. Neither")[0]


def test_licences_by_their_original_headers(spark):
    texts = [f"Copyright (c) A. Writer\n\n{header}\n\nMore" for header in HEADERS.values()]
    texts += [" ".join(text.replace("\n *", "\n").split()) for text in texts]
    found = license_scan.scan_licenses(docs(spark, [t.replace("Writer ", "Writer. ") for t in texts])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate([*HEADERS, *HEADERS]))


def test_every_licence_rule_is_found(spark):
    texts = ["\n".join(license_scan.SENTENCES[s] for s in ids) for _, ids in license_scan.RULES]
    texts.append("This work is licensed under the GNU General Public License, version 3\nor later.")
    found = license_scan.scan_licenses(docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"], r["sentence_ids"]) for r in found) == [
        (i, name, ids) for i, (name, ids) in enumerate(license_scan.RULES)
    ]


def test_leaks_match_brute_force(spark):
    items = [(i, invented(100 + i, 12 + i), invented(200 + i, 3)) for i in range(40)]
    texts = [None, "", "no words in common"]
    for i in range(40):
        question = items[i][1].split()
        part = question if i % 4 else question[: len(question) // 2]
        texts.append(" ".join([invented(i, 37 * (i % 5)), *part, items[i][2] if i % 3 else "", invented(i + 50, 90)]).upper())
    benchmark = spark.createDataFrame([*items, (90, None, None), (91, "", "")], "item_id long, question string, answer string")
    found = decontaminate.with_leaks(docs(spark, texts), benchmark, question_col="question", answer_col="answer")
    got = {(r["doc_id"], leak["item_id"]) for r in found.collect() for leak in r["leaks"]}
    want = set()
    for n, text in enumerate(texts):
        words = decontaminate.words_of(text)
        for item, question, answer in items:
            parts = [decontaminate.words_of(question), decontaminate.words_of(answer)]
            if all(decontaminate.overlap(p, words) >= 0.8 for p in parts):
                want.add((n, item))
    assert got == want and len(want) >= 18
    assert all(not r["leaks"] for r in decontaminate.with_leaks(docs(spark, texts), benchmark.limit(0), question_col="question").collect())


def test_forest_drops_false_positives(spark):
    # Keys and numbers here are made up for the test.
    rng = random.Random(4)
    texts, labels = [None, ""], []
    for i in range(120):
        secret = i % 2 == 0
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40)) if secret else "".join(rng.choice("0123456789") for _ in range(16))
        texts.append(f'the {"token =" if secret else "of and"} "{value}" words')
        labels.append((i + 2, 3, secret))
    table = docs(spark, texts).withColumn("path", F.lit("src/a"))
    labelled = spark.createDataFrame(labels[:80], "doc_id long, word_no int, is_secret boolean")
    found = {r["doc_id"] for r in secret_scan.scan(table, labelled).collect()}
    assert found == {i for i, _, secret in labels if secret}


def test_decoding_any_ids_equals_the_librarys(spark, tokenizer_json):
    tokenizer = bpe.load_tokenizer(tokenizer_json)
    size = tokenizer.get_vocab_size()
    rng = random.Random(9)
    rows = [[], [size + 7, -1], list(range(size))] + [[rng.randrange(size + 2) for _ in range(rng.randint(1, 9))] for _ in range(300)]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, ids array<int>")
    decoded = bpe.BpeCodec(spark, tokenizer_json).decode(F.col("ids"))
    for row in table.select("id", decoded.alias("text")).collect():
        assert row["text"] == tokenizer.decode([i for i in rows[row["id"]] if 0 <= i < size], skip_special_tokens=False)
