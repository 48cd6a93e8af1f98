"""Several secrets in one word."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratingflow.llm import secret_scan
from tests.llm.test_copies import docs


def test_every_secret_in_a_word_is_found(spark):
    # Keys, names and numbers here are made up for the test.
    rng = random.Random(6)
    texts, labels, secrets = [], [], set()
    for i in range(120):
        keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(2)]
        number = "".join(rng.choice("0123456789") for _ in range(16))
        texts.append(f'see {{"path":"/srv/application/settings","token":"{keys[0]}","count":"{number}","secret":"{keys[1]}"}} here')
        labels += [(i, 1, n, n in (1, 3)) for n in range(4)]
        secrets |= {(i, 1, 1, keys[0]), (i, 1, 3, keys[1])}
    table = docs(spark, texts).withColumn("path", F.lit("src/a"))
    labelled = spark.createDataFrame(labels[:240], "doc_id long, word_no int, match_no int, is_secret boolean")
    found = secret_scan.scan(table, labelled).collect()
    assert {(r["doc_id"], r["word_no"], r["match_no"], r["secret"]) for r in found} == secrets
