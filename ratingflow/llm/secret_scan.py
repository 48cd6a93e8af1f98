"""Secret scanning with a random forest that removes false positives.

Every long run of key-like characters is a candidate. A random forest, trained from
labelled findings, tells secrets from identifiers, numbers and long words by their
length, their transitions between kinds of characters, how much of them common words
cover, the path they were found in and the words beside them.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.materialize import stage
from ratingflow.session import scratch_path

CANDIDATE = r"[A-Za-z0-9_/+=\-]{16,}"
CREDENTIAL_WORD = r"(?i)token|secret|passw|api.?key|auth|credential|private|access.?key"
EXAMPLE_PATH = r"(?i)test|example|sample|fixture|mock|doc"
DICTIONARY_WORDS = 200
FEATURES = [
    "length", "transitions", "digits", "upper", "distinct", "dictionary", "path_depth", "example_path",
    "credential_word", "assigned", "quoted", "next_is_word",
]


def candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """``id``, ``word_no``, ``match_no``, ``candidate``, the ``word`` around it, two words before and one after, and ``path``.

    A word may hold several candidates, as in JSON without blanks. ``match_no`` counts them
    from 0, and ``word`` is then the part from the candidate before to the sign after. Only
    the first one has words before it, and only the last one has a word after it.
    """
    # Texts without any candidate, nearly all, are not split.
    words = docs.filter(F.col(text_col).rlike(CANDIDATE)).select(
        F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.split(text_col, r"\s+").alias("words")
    )
    places = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.char_length(F.get("words", i)) >= 16) & F.get("words", i).rlike(CANDIDATE),
    )
    found = F.transform(
        places,
        lambda i: F.struct(
            i.alias("word_no"),
            F.get("words", i).alias("word"),
            F.coalesce(F.get("words", i - 1), F.lit("")).alias("before"),
            F.coalesce(F.get("words", i - 2), F.lit("")).alias("before_that"),
            F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"),
        ),
    )
    last = F.col("match_no") == F.size("matches") - 1
    between = F.split("f.word", CANDIDATE)
    tail = F.get("between", F.col("match_no") + 1)
    nothing = F.lit("")
    return (
        words.select("id", "path", F.explode(found).alias("f"))
        .select("id", "path", "f.*", between.alias("between"), F.regexp_extract_all("f.word", F.lit(CANDIDATE), F.lit(0)).alias("matches"))
        .select("*", F.posexplode("matches").alias("match_no", "candidate"))
        .select(
            "id",
            "path",
            "word_no",
            "match_no",
            "candidate",
            F.concat(
                F.coalesce(F.get("matches", F.col("match_no") - 1), nothing),
                F.get("between", "match_no"),
                "candidate",
                F.when(last, tail).otherwise(F.substring(tail, 1, 1)),
            ).alias("word"),
            *[F.when(F.col("match_no") == 0, F.col(c)).otherwise(nothing).alias(c) for c in ("before", "before_that")],
            F.when(last, F.col("after")).otherwise(nothing).alias("after"),
        )
    )


def common_words(docs: DataFrame, text_col: str, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three to eight letters, in lower case, in the whole corpus."""
    words = docs.select(F.explode(F.split(text_col, " ")).alias("word")).filter(F.octet_length("word").between(3, 8))
    top = words.groupBy("word").count().filter(F.col("word").rlike("^[a-z]+$")).orderBy(F.desc("count"), "word").limit(count)
    return [r["word"] for r in top.collect()]


def features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the columns named in ``FEATURES``, all numbers."""
    text, size = F.col("candidate"), F.char_length("candidate")

    def share_of(pattern: str) -> Column:
        return (size - F.char_length(F.regexp_replace(text, pattern, ""))) / size

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    covered = "(?i)" + "|".join(sorted(dictionary, key=len, reverse=True)) if dictionary else "(?!)"
    path = F.coalesce("path", F.lit(""))
    values = {
        "length": size,
        "transitions": (F.char_length(kinds) - 1) / size,
        "digits": share_of("[0-9]"),
        "upper": share_of("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size,
        "dictionary": share_of(covered),
        "path_depth": F.regexp_count(path, F.lit("/")),
        "example_path": path.rlike(EXAMPLE_PATH),
        "credential_word": F.concat_ws(" ", "before_that", "before", "word").rlike(CREDENTIAL_WORD),
        "assigned": F.col("before").rlike("[=:]$") | F.col("word").rlike(r"^[\w.]+[=:]|\w[\"'][=:]"),
        "quoted": F.col("word").rlike("[\"'`]"),
        "next_is_word": F.col("after").rlike(r"^\p{L}+[.,]?$"),
    }
    return found.withColumns({name: value.cast("double") for name, value in values.items()})


def _label_counts(findings: DataFrame) -> dict[bool, int]:
    return {r["is_secret"]: r["count"] for r in findings.groupBy("is_secret").count().collect()}


def train(findings: DataFrame, per_kind: int = 20_000, trees: int = 30, depth: int = 8) -> RandomForestClassificationModel:
    """A forest fitted on about ``per_kind`` findings of each label (``is_secret``); both labels must occur."""
    counts = _label_counts(findings)
    share = F.when(F.col("is_secret"), per_kind / counts[True]).otherwise(per_kind / counts[False])
    picked = findings.filter(F.pmod(F.xxhash64("id", "word_no", "match_no"), F.lit(1_000_000)) < share * 1_000_000)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(picked)
    rows = stage(rows.select("features", F.col("is_secret").cast("double").alias("label")), "secret-findings")
    path = scratch_path(findings.sparkSession, "secret-forest")
    RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(rows).write().save(path)
    # A model read back holds no training summary, which would tie it to this session's state.
    return RandomForestClassificationModel.load(path)


def scan(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "path",
    least_probability: float = 0.5,
) -> DataFrame:
    """The findings that are likely secrets: ``id_col``, ``word_no``, ``match_no``, ``secret``, ``probability``.

    ``labelled`` has earlier findings' ``id_col``, ``word_no`` (from 0, by white space),
    ``match_no`` (from 0, within the word; 0 where the column is missing) and ``is_secret``;
    null labels are left out. Null and empty texts have no findings, a null
    path counts as empty, and repeated rows give repeated findings. Where all labels are
    the same, all findings get that label: each is a secret with probability 1, or none is.
    Without labelled findings or documents the result is empty.
    """
    found = stage(
        features(candidates(docs, id_col, text_col, path_col), common_words(docs, text_col)), "secret-candidates"
    )
    match_no = F.col("match_no") if "match_no" in labelled.columns else F.lit(0)
    known = labelled.filter("is_secret is not null").select(
        F.col(id_col).alias("id"), "word_no", match_no.alias("match_no"), "is_secret"
    )
    findings = found.join(known.distinct(), ["id", "word_no", "match_no"])
    kinds = set(_label_counts(findings))
    if kinds == {True, False}:
        scored = train(findings).transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
        scored = scored.withColumn("likely", vector_to_array("probability")[1])
    else:
        scored = found.filter(F.lit(kinds == {True})).withColumn("likely", F.lit(1.0))
    return (
        scored.filter(F.col("likely") >= least_probability)
        .select(
            F.col("id").alias(id_col), "word_no", "match_no", F.col("candidate").alias("secret"), F.col("likely").alias("probability")
        )
    )
