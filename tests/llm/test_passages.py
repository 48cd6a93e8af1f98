"""Repeated passages of short sentences and of text without blanks, on small made-up texts."""

from __future__ import annotations

from ratingflow.llm import line_dedup
from tests.llm.test_copies import docs, invented


def left_of(spark, texts):
    rows = docs(spark, texts)
    left = line_dedup.without_units(rows, line_dedup.repeated_units(rows, min_words=6, min_line_words=6)).collect()
    return [r["text"] for r in sorted(left, key=lambda r: r["doc_id"])]


def test_short_sentences_of_a_repeated_passage_go(spark):
    passage = "He ran. She sat. We ate.\nThey all slept. Good night."
    texts = [f"{invented(i, 9)}.\n{passage}\n{invented(i + 9, 9)}." for i in range(3)] + ["He ran. No one else did."]
    left = left_of(spark, texts)
    assert left[0] == texts[0] and left[3] == texts[3]
    assert [t.split() for t in left[1:3]] == [t.replace(passage, "").split() for t in texts[1:3]]


def test_repeated_text_without_blanks_goes(spark):
    chinese, thai = "这个网站使用缓存来改善您的浏览体验。", "เว็บไซต์นี้ใช้คุกกี้เพื่อปรับปรุงการใช้งานของคุณ"
    texts = [f"今天天气很好我们去公园。{chinese}\n{thai}", f"{chinese}明天会下雨所以带上雨伞吧。\n{thai}", "好。", "好。"]
    assert left_of(spark, texts) == [texts[0], "明天会下雨所以带上雨伞吧。\n", "好。", "好。"]


def test_only_long_lines_and_passages_go(spark):
    line = f"{invented(50, 8)}. {invented(51, 8)}."
    texts = [f"{invented(i, 30)}\n{line}\n{invented(i + 9, 9)}. {invented(60, 14)}. {invented(i + 20, 30)}" for i in range(2)]
    rows = docs(spark, texts)
    got = line_dedup.repeated_units(rows).collect()
    assert [texts[r["doc_id"]][r["start"] : r["start"] + r["length"]].strip() for r in got] == [line]


def test_long_passages_inside_lines_go(spark):
    passage = ". ".join(invented(i, 9) for i in range(70, 76))
    texts = [f"{invented(i, 30)}. {passage}. {invented(i + 9, 30)}." for i in range(3)]
    rows = docs(spark, texts)
    left = line_dedup.without_units(rows, line_dedup.repeated_units(rows)).collect()
    assert sorted(passage in r["text"] for r in left) == [False, False, True]
