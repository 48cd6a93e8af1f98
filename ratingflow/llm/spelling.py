"""Spelling variants of words, grouped by permuterm rotations.

A word with an end mark behind it is turned in every possible way, so that each place of
the word comes last once. Words that differ only in that last sign then stand together in
sorted order: the prefix before it skips the edited place. A word that lacks the sign
altogether has the same prefix as one of its own rotations. Each group of equal prefixes
is scanned once. It holds at most one word for each sign of the alphabet, and every word
takes from it the number of its neighbours and the most frequent one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.exact_dedup import normalised
from ratingflow.operators.materialize import stage

LETTERS = r"A-Za-zÀ-ÿ"
END = "\u0000"
# A word's rotations take the square of its length; longer words are compared by their halves.
ROTATED_LENGTH = 128


def letter_runs(docs: DataFrame, id_col: str, text_col: str, least_length: int) -> DataFrame:
    """``id`` and ``word`` for every longest run of Latin letters in the whole texts that has ``least_length`` letters.

    Only A-Z are lower-cased. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run")).select("id", normalised(F.col("run")).alias("word"))


def _rank(n: Column, word: Column) -> Column:
    """Smallest for the most frequent word, and for the first in code-point order among equally frequent ones."""
    return F.struct((-n).alias("negative"), word.alias("word"))


def _rotated_neighbours(counts: DataFrame) -> DataFrame:
    """``word``, the number of its neighbours within one group (``near``) and the best of them (``best``)."""
    at = F.col("at")
    before = F.substr("word", F.lit(1), at)
    turned = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))
    whole = turned.select(F.concat(F.substr("word", at + 1), F.lit(END), before).alias("prefix"), F.lit("").alias("last"), "n")
    skipped = turned.filter(at < F.char_length("word")).select(
        F.concat(F.substr("word", at + 2), F.lit(END), before), F.substr("word", at + 1, F.lit(1)), "n"
    )
    group = Window.partitionBy("prefix")
    scan = group.orderBy("last")
    # Only rotations are shuffled; turned back, they give the word again.
    word = F.concat(F.substring_index("prefix", END, -1), "last", F.substring_index("prefix", END, 1))
    rank = _rank(F.col("n"), word)
    longer = F.col("last") != ""
    # Dropping any of several equal signs in a row gives the same word; only the last of them counts.
    counted = longer & ~F.startswith("prefix", "last")
    others = F.least(
        F.min(rank).over(scan.rowsBetween(Window.unboundedPreceding, -1)), F.min(rank).over(scan.rowsBetween(1, Window.unboundedFollowing))
    )
    replaced = F.count_if(longer).over(group) - 1
    shortened = F.when(counted, F.count_if(~longer).over(group)).otherwise(0)
    near = F.when(longer, replaced + shortened).otherwise(F.count_if(counted).over(group))
    return whole.union(skipped).select(word.alias("word"), near.alias("near"), others.alias("best"))


def _halved_neighbours(counts: DataFrame, rotated_length: int) -> DataFrame:
    """The same for pairs with a word above ``rotated_length``, one row for each neighbour.

    One edit leaves the first or the last half of the shorter word as it is.
    """
    long_words = counts.filter(F.char_length("word") >= rotated_length)
    size = F.char_length("word")
    keyed = long_words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).select(
        "word",
        "n",
        F.explode(
            F.array(
                F.sha2(F.concat(F.lit("<"), "shorter", F.lit(" "), F.substr("word", F.lit(1), F.floor(F.col("shorter") / 2).cast("int"))), 256),
                F.sha2(F.concat(F.lit(">"), "shorter", F.lit(" "), F.expr("right(word, int(shorter / 2))")), 256),
            )
        ).alias("half"),
    )
    other = keyed.select("half", F.col("word").alias("other"), F.col("n").alias("other_n"))
    differs_once = (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    above = F.greatest(F.char_length("word"), F.char_length("other")) > rotated_length
    pairs = keyed.join(other, "half").filter(above & differs_once).select("word", "other", "other_n").distinct()
    return pairs.select("word", F.lit(1).cast("long").alias("near"), _rank(F.col("other_n"), F.col("other")).alias("best"))


def _with_roots(forms: DataFrame, most: int, ratio: float) -> DataFrame:
    """``word`` and ``root`` for all rows of ``forms`` (``word``, ``form``). The steps to a root double in each round."""
    roots = forms.select("word", F.col("form").alias("root"))
    steps = max(1, int(math.log(max(most, 2), ratio)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next_root"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next_root", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(
    words: DataFrame,
    word_col: str = "word",
    least_length: int = 7,
    least_count: int = 2,
    ratio: int = 10,
    rotated_length: int = ROTATED_LENGTH,
) -> DataFrame:
    """One row for each different word that is long and frequent enough, with the form it is likely a variant of.

    ``words`` has a row for every occurrence. Returns ``word``, ``form``, ``root``, ``n``
    (occurrences), ``n_near`` (words that differ by exactly one inserted, deleted or replaced
    code point) and ``form_n``. The form is the most frequent of these near words, or the
    first in code-point order of several, if it is at least ``ratio`` times as frequent as
    the word, and else null. ``root`` follows the forms to the last one, and is the word
    itself where there is none. Null words are left out, and no words give an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or words could be forms of each other")
    counts = stage(
        words.select(F.col(word_col).alias("word"))
        .filter(F.char_length("word") >= least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least_count),
        "word-counts",
    )
    near = _rotated_neighbours(counts.filter(F.char_length("word") <= rotated_length)).union(_halved_neighbours(counts, rotated_length))
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    best_n = -F.col("best.negative")
    grown = best_n >= ratio * F.col("n")
    result = stage(
        counts.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(grown, F.col("best.word")).alias("form"),
            F.when(grown, best_n).alias("form_n"),
        ),
        "word-forms",
    )
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = _with_roots(result.filter("form is not null"), most, ratio)
    return result.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
