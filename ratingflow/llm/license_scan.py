"""Licence detection by sentence rules.

Sentences are normalised and looked up among known licence sentences. What is left of a
document is a short sequence of sentence identifiers, and a licence is found where that
sequence contains one of the licence's ordered rules.

``licenses.json`` holds the sentences of licence texts and file headers with their rules.
One-line notices ("Released under the MIT License.") and SPDX tags are made from the
licences' names.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN = json.loads(Path(__file__).with_name("licenses.json").read_text(encoding="utf-8"))
# How a one-line notice may begin; the licence's name follows.
NOTICES = {
    "licensed": "Licensed under",
    "released": "Released under",
    "distributed": "Distributed under",
    "work": "This work is licensed under",
    "project": "This project is licensed under",
    "software": "This software is licensed under",
    "code": "This code is licensed under",
}
# Sentences by identifier.
SENTENCES = {
    **KNOWN["sentences"],
    **{f"{name['id']}-{key}": f"{start} {name['text']}." for name in KNOWN["names"] for key, start in NOTICES.items()},
    **{f"spdx-{license}": f"SPDX-License-Identifier: {license}" for license in KNOWN["spdx"]},
}
# (licence, sentence identifiers that must follow one another in this order)
RULES = [
    *[(rule["license"], rule["sentences"]) for rule in KNOWN["rules"]],
    *[(name["license"], [f"{name['id']}-{key}"]) for name in KNOWN["names"] for key in NOTICES],
    *[(license, [f"spdx-{license}"]) for license in KNOWN["spdx"]],
]
# Every known sentence holds one of these, so texts without any need no splitting.
MARKERS = ("licen", "permission", "distribut", "warranty", "copyright", "released under", "public domain", "advertising")
# Comment signs at the start of a line, and line breaks that are surely inside a sentence.
COMMENT_SIGN = r"(?m)^[ \t]*(?:#+|\*+|//+|--)[ \t]*"
WRAP = r"(?<![.:;!?\s])[ \t]*\r?\n[ \t]*(?=[a-z(\"])"
# A tag ends with its licence, though code may follow on the next line.
SPDX_TAG = r"(SPDX-License-Identifier:\s*[\w.+-]+)"
# A sentence may end at its closing sign; "v. 2" doesn't end one.
SENTENCE_END = r"(?<=[^\s][^\s][.:;!?])\s+"
# The number of a list item, as in "1. Redistributions" or "(a) Redistributions".
ITEM_NUMBER = r"(?<=\n)(\d{1,2}|[ivx]{1,4}|[a-z]) "
# Known sentences are looked up by so many first words, and must have as many.
FIRST_WORDS = 3


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, everything between them one blank."""
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def text_pieces(text: Column) -> Column:
    """The normalised pieces of a text between line breaks, sentence ends and list numbers."""
    tagged = F.regexp_replace(F.regexp_replace(text, COMMENT_SIGN, ""), SPDX_TAG, "$1. ")
    words = F.regexp_replace(tagged, WRAP, " ")
    words = F.regexp_replace(F.lower(F.regexp_replace(words, SENTENCE_END, "\n")), r"[^\p{L}\p{N}\n]+", " ")
    words = F.regexp_replace(F.concat(F.lit("\n"), words), r" ?\n[ \n]*", "\n")
    return F.split(F.trim(F.regexp_replace(words, ITEM_NUMBER, "$1\n")), r"\n")


def sentence_ids(text: Column, sentences: dict[str, str]) -> Column:
    """The identifiers of the known sentences in a text, in its order.

    A known sentence starts and ends with a piece of the text and may run over several:
    lines are wrapped anywhere, and ";" or ":" may be inside it. Of several that start at
    one place, the longest counts. Pieces are looked up by their first words in a hash
    set, so the time for a text hardly depends on the number of sentences.
    """
    known: dict[str, list[dict[str, str]]] = {}
    for key, words in sorted(((key, normalised(s)) for key, s in sentences.items()), key=lambda s: -len(s[1])):
        known.setdefault(" ".join(words.split()[:FIRST_WORDS]), []).append({"words": words, "key": key})
    by_first_words = F.from_json(F.lit(json.dumps(known)), "map<string, array<struct<words: string, key: string>>>")
    most_words = max(len(normalised(s).split()) for s in sentences.values())
    most_chars = max(len(normalised(s)) for s in sentences.values())

    # Single pieces are read here, as slice() copies the whole array each time.
    def first_words(pieces: Column, place: Column) -> Column:
        return F.substring_index(F.concat_ws(" ", *[F.get(pieces, place + i) for i in range(FIRST_WORDS)]), " ", FIRST_WORDS)

    def longest_known(pieces: Column, place: Column) -> Column:
        # No piece is empty, so as many pieces as words hold the longest sentence.
        next_pieces = F.transform(F.sequence(place, place + most_words - 1), lambda i: F.get(pieces, i))
        following = F.substring(F.concat(F.array_join(next_pieces, "\n"), F.lit("\n")), 1, most_chars + 1)
        return F.get(
            F.filter(
                by_first_words[first_words(pieces, place)],
                lambda s: F.translate(following, "\n", " ").startswith(s.words)
                & (F.substring(following, F.length(s.words) + 1, F.lit(1)) == "\n"),
            ),
            F.lit(0),
        ).key

    def all_known(pieces: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: first_words(pieces, i).isin(list(known)))
        return F.array_compact(F.transform(places, lambda i: longest_known(pieces, i)))

    return once(text_pieces(text), all_known)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """One row per document and licence found: ``id_col``, ``license``, ``sentence_ids``.

    ``sentence_ids`` is the matched rule. Where one matched rule is part of another, only
    the longer one counts. Case, punctuation, comment signs, list numbers and line wrapping
    don't matter. Null and empty texts have no licence; every one of several equal rows gets
    its own result. Own ``sentences`` must each hold one of ``MARKERS`` and at least three
    words, and none may end with another one that starts with a capital letter. No row is
    shuffled: each text is matched where it is read. A copy of a GNU licence doesn't say
    whether later versions may be used, so it is reported without "only" or "or later". Of
    several licences in one SPDX tag, the first is reported.
    """
    text = F.col(text_col)
    lower = F.lower(text)
    marked = lower.contains(MARKERS[0])
    for marker in MARKERS[1:]:
        marked = marked | lower.contains(marker)

    def chain(ids: list[str]) -> str:
        return "|" + "|".join(ids) + "|"

    table = F.from_json(
        F.lit(json.dumps([{"license": name, "chain": chain(ids)} for name, ids in rules])),
        "array<struct<license: string, chain: string>>",
    )
    sequence = F.concat(F.lit("|"), F.array_join(sentence_ids(text, sentences), "|"), F.lit("|"))
    matched = once(sequence, lambda ids: F.filter(table, lambda r: ids.contains(r.chain)))
    longest = once(
        matched,
        lambda rules: F.filter(rules, lambda r: ~F.exists(rules, lambda o: (o.chain != r.chain) & o.chain.contains(r.chain))),
    )
    return (
        docs.filter(marked)
        .select(F.col(id_col).alias("id"), F.explode(longest).alias("rule"))
        .select(
            F.col("id").alias(id_col),
            F.col("rule.license").alias("license"),
            F.split(F.trim(F.translate("rule.chain", "|", " ")), " ").alias("sentence_ids"),
        )
    )
