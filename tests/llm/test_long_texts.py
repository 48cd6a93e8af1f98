"""The language of long texts that hold encoded data."""

from __future__ import annotations

import base64
import random

from pyspark.sql import functions as F

from ratingflow.llm import language_id
from ratingflow.sources.tables import read_table


def test_encoded_data_does_not_hide_the_language(spark, sf001):
    table = read_table(spark, sf001, "documents")
    held_out = F.pmod("doc_id", F.lit(3)) == 1
    model = language_id.fit(table.filter(~held_out))
    # The encoded data is random, made up for the test.
    rng, rows = random.Random(8), []
    for lang in model.languages:
        prose = [r["text"] for r in table.filter(held_out & (F.col("lang") == lang)).select("text").collect() if r["text"]]
        for _ in range(5):
            rng.shuffle(prose)
            rows.append((lang, "\n".join(prose)[:100_000] + "\n" + base64.b64encode(rng.randbytes(225_000)).decode()))
    texts = spark.createDataFrame(rows, "lang string, text string")
    assert language_id.predict(texts, model).filter("lang <> lang_pred").count() == 0
