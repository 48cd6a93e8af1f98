"""Regression, classification, clustering, spam filtering and word vectors.

Models come from ``pyspark.ml``; splits are keyed hashes of the row id so they
do not depend on data layout; metrics are aggregates over the scored rows.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, PolynomialExpansion, StandardScaler, VectorAssembler, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.functions.random import uniform
from ratingflow.operators.materialize import stage, write_table
from ratingflow.operators.topk import top_k
from ratingflow.session import scratch_path
from ratingflow.sources.messages import labelled_messages, parse_messages
from ratingflow.sources.reviews import review_texts
from ratingflow.sources.tables import read_table

log = logging.getLogger(__name__)

SPLIT_SEED = 123
MODEL_SEED = 42


def holdout(df: DataFrame, key: str, train_share: float = 0.7, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded train/test split decided by a hash of ``key``."""
    u = uniform(seed, key)
    return df.where(u < F.lit(train_share)), df.where(u >= F.lit(train_share))


# ---------------------------------------------------------------- regression


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curve_points").where(F.col("x").isNotNull() & F.col("y").isNotNull())


def least_squares(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: unregularized least-squares ``intercept, slope, row_count`` in one aggregate pass."""
    return points.agg(
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.count(F.lit(1)).alias("row_count"),
    )


def ml_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of y on x over the curve points."""
    return least_squares(_curve(spark, data_dir))


def line_mse(points: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """``mse, row_count`` of the least-squares line of ``fit_rows`` on ``points``."""
    fit = least_squares(fit_rows)
    a = fit.select("intercept").scalar()
    b = fit.select("slope").scalar()
    err = F.col("y") - a - b * F.col("x")
    return points.agg(F.avg(err * err).alias("mse"), F.count(F.lit(1)).alias("row_count"))


def ml_regression_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the least-squares line on the rows it was fitted on."""
    pts = _curve(spark, data_dir)
    return line_mse(pts, pts)


def ml_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-2 variance regression tree of y on x; each row with its leaf and prediction."""
    pts = VectorAssembler(inputCols=["x"], outputCol="features").transform(_curve(spark, data_dir))
    tree = DecisionTreeRegressor(
        featuresCol="features", labelCol="y", maxDepth=2, maxBins=32, impurity="variance", seed=MODEL_SEED, leafCol="leaf"
    ).fit(pts)
    return tree.transform(pts).select(
        "point_id", "x", "y", F.col("leaf").cast("int").alias("leaf"), F.col("prediction").cast("double")
    )


def _poly_stages(degree: int) -> list:
    return [
        VectorAssembler(inputCols=["x"], outputCol="x_vec"),
        PolynomialExpansion(degree=degree, inputCol="x_vec", outputCol="poly"),
        StandardScaler(withMean=True, withStd=True, inputCol="poly", outputCol="scaled"),
    ]


def ml_polynomial_features(spark: SparkSession, data_dir: str, degree: int = 10) -> DataFrame:
    """Powers 1..degree of x for every curve point with a non-null x."""
    pts = read_table(spark, data_dir, "curve_points").where(F.col("x").isNotNull())
    expanded = Pipeline(stages=_poly_stages(degree)[:2]).fit(pts).transform(pts)
    return expanded.select("point_id", vector_to_array("poly").alias("features"))


def ml_standard_scale(spark: SparkSession, data_dir: str, degree: int = 10) -> DataFrame:
    """Z-scores of the polynomial features (mean, sample deviation; 0 where the deviation is 0)."""
    pts = _curve(spark, data_dir)
    scaled = Pipeline(stages=_poly_stages(degree)).fit(pts).transform(pts)
    return scaled.select("point_id", vector_to_array("scaled").alias("scaled"))


def ml_polynomial_ridge(
    spark: SparkSession, data_dir: str, degree: int = 10, reg: float = 0.001, output_dir: str | None = None
) -> DataFrame:
    """Ridge fit on scaled powers of x, trained on 70% of points and scored on the rest.

    Scaling statistics come from the training rows only. The test MSE of the
    ridge model and of the plain line on the same rows are written beside it.
    """
    out = output_dir or scratch_path(spark, "ml_polynomial_ridge")
    train, test = holdout(_curve(spark, data_dir), "point_id")
    lr = LinearRegression(featuresCol="scaled", labelCol="y", regParam=reg, elasticNetParam=0.0, solver="normal")
    model = Pipeline(stages=_poly_stages(degree) + [lr]).fit(train)
    scored = write_table(model.transform(test).select("point_id", "y", "prediction", "x"), f"{out}/scored")
    ridge = scored.agg(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)).alias("ridge_mse"))
    line = line_mse(scored, train).select(F.col("mse").alias("line_mse"))
    ridge.select("ridge_mse", line.scalar().alias("line_mse")).write.parquet(f"{out}/test_mse")
    return scored.select("point_id", "y", "prediction")


# ---------------------------------------------------------------- classification and clustering


def _class_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = read_table(spark, data_dir, "class_points").where(F.col("x0").isNotNull() & F.col("x1").isNotNull())
    return VectorAssembler(inputCols=["x0", "x1"], outputCol="features").transform(pts)


def fit_logistic(train: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=100,
    ).fit(train)


def _positive_probability(col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(col)), 1)


def ml_logistic_regression(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Logistic classifier of the class points, scored on a 30% hold-out; the model is saved."""
    out = output_dir or scratch_path(spark, "ml_logistic_regression")
    train, test = holdout(_class_points(spark, data_dir), "point_id")
    fit_logistic(train).write().save(f"{out}/model")
    # The model read back has no training summary, which would tie scoring to the state of this session.
    scored = LogisticRegressionModel.load(f"{out}/model").transform(test)
    return scored.select("point_id", "label", _positive_probability().alias("probability"), F.col("prediction"))


def _cluster_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, data_dir, "cluster_points")
    ok = F.col("features").isNotNull() & (F.size("features") == 3) & F.forall("features", lambda v: v.isNotNull())
    valid = raw.where(ok).select("point_id", array_to_vector("features").alias("features"))
    return valid, raw.where(~ok | F.col("features").isNull())


def fit_kmeans(points: DataFrame, k: int = 3, max_iter: int = 10) -> KMeansModel:
    return KMeans(k=k, maxIter=max_iter, seed=MODEL_SEED, initMode="k-means||", featuresCol="features").fit(points)


def ml_kmeans(spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None) -> DataFrame:
    """Three Euclidean clusters; each valid point with its cluster and centre. Excluded rows are counted."""
    out = output_dir or scratch_path(spark, "ml_kmeans")
    valid, excluded = _cluster_points(spark, data_dir)
    model = fit_kmeans(valid, k)
    model.write().save(f"{out}/model")
    excluded.agg(F.count(F.lit(1)).alias("excluded_rows")).write.parquet(f"{out}/excluded")
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    return model.transform(valid).select(
        "point_id", F.col("prediction").cast("int").alias("cluster"), F.get(centres, F.col("prediction")).alias("centre")
    )


def ml_model_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the logistic and k-means models, load them back, and count differing predictions."""
    out = output_dir or scratch_path(spark, "ml_model_roundtrip")
    points = _class_points(spark, data_dir)
    train, _ = holdout(points, "point_id")
    logistic = fit_logistic(train)
    logistic.write().save(f"{out}/logistic")
    valid, _ = _cluster_points(spark, data_dir)
    kmeans = fit_kmeans(valid)
    kmeans.write().save(f"{out}/kmeans")

    fresh = spark.newSession()
    loaded_lr = LogisticRegressionModel.read().session(fresh).load(f"{out}/logistic")
    loaded_km = KMeansModel.read().session(fresh).load(f"{out}/kmeans")

    # The fitted model's own decision: the positive class where its linear score is above 0.
    w0, w1 = (float(w) for w in logistic.coefficients)
    score = F.col("x0") * w0 + F.col("x1") * w1 + float(logistic.intercept)
    lr_both = (
        loaded_lr.setPredictionCol("p2")
        .transform(points)
        .withColumn("prediction", (score > 0).cast("double"))
    )
    km_both = loaded_km.setPredictionCol("p2").transform(kmeans.transform(valid))
    lr_row = lr_both.agg(
        F.lit("logistic").alias("model"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col("prediction") != F.col("p2")).alias("mismatches"),
    )
    km_row = km_both.agg(
        F.lit("kmeans").alias("model"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col("prediction") != F.col("p2")).alias("mismatches"),
    )
    return lr_row.unionByName(km_row)


# ---------------------------------------------------------------- messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def sms_message_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tagged lines parsed into label, text and lower-cased tokens; NO_TEXT lines quarantined."""
    out = output_dir or scratch_path(spark, "sms_message_records")
    msgs = _messages(spark, data_dir)
    parsed = parse_messages(msgs.withColumn("raw", F.col("line")))
    parsed.where(F.col("status") != "CORRECT").select("msg_id", F.col("raw").alias("line")).write.parquet(
        f"{out}/quarantine"
    )
    return parsed.select("msg_id", "status", "label", "text", "tokens")


def class_baseline(rows: DataFrame) -> DataFrame:
    """Accuracy of always answering class 0."""
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.avg((F.col("label") == 0).cast("double")).alias("accuracy")
    )


def ml_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ham among messages with a text field."""
    return class_baseline(labelled_messages(_messages(spark, data_dir)))


def hashing_tf(num_features: int = 10000) -> HashingTF:
    return HashingTF(numFeatures=num_features, binary=True, inputCol="tokens", outputCol="features")


def ml_hashing_tf(spark: SparkSession, data_dir: str, num_features: int = 10000) -> DataFrame:
    """Binary presence vectors of hashed lower-case tokens: ``msg_id, label, features``."""
    rows = labelled_messages(_messages(spark, data_dir))
    return hashing_tf(num_features).transform(rows).select("msg_id", "label", "features")


def spam_filter_naive_bayes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on hashed token presence; trained on 70%, scored on 30%.

    Accuracy, the always-ham baseline and the ROC and PR areas of the spam
    probability on the test rows are written beside the saved model.
    """
    out = output_dir or scratch_path(spark, "spam_filter_naive_bayes")
    rows = labelled_messages(_messages(spark, data_dir))
    train, test = holdout(rows, "msg_id")
    model = Pipeline(stages=[hashing_tf(), NaiveBayes(smoothing=1.0, modelType="multinomial")]).fit(train)
    model.write().save(f"{out}/model")
    scored = write_table(
        model.transform(test).select(
            "msg_id", "label", _positive_probability().alias("probability"), F.col("prediction"), "rawPrediction"
        ),
        f"{out}/scored",
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0)
    roc = evaluator.setMetricName("areaUnderROC").evaluate(scored)
    pr = evaluator.setMetricName("areaUnderPR").evaluate(scored)
    metrics = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0).cast("double")).alias("baseline"),
    ).select("accuracy", "baseline", F.lit(roc).alias("roc_area"), F.lit(pr).alias("pr_area"))
    metrics.write.parquet(f"{out}/metrics")
    return scored.select("msg_id", "label", "probability", "prediction")


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC and PR areas of a score against a 0/1 label.

    Rows are first reduced to one row per distinct score with its positive and
    negative counts; the running sums over scores then touch one row per
    distinct score, not per input row.
    """
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.col(label)).cast("double").alias("pos"),
        F.sum(1 - F.col(label)).cast("double").alias("neg"),
    )
    # Sums over the scores above: of all higher ranges of scores first, then within the range.
    ranges = stage(per_score.repartitionByRange(F.desc("s")).withColumn("range", F.spark_partition_id()), "score-ranges")
    higher = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).select(
        "range", F.coalesce(F.sum("p").over(higher), F.lit(0.0)).alias("p"), F.coalesce(F.sum("n").over(higher), F.lit(0.0)).alias("n")
    )
    within = Window.partitionBy("range").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranges.join(offsets, "range").select(
        "pos", "neg", (F.col("p") + F.sum("pos").over(within)).alias("tp"), (F.col("n") + F.sum("neg").over(within)).alias("fp")
    )
    p_total = ranges.agg(F.sum("pos")).scalar()
    n_total = ranges.agg(F.sum("neg")).scalar()
    before = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    curve = cum.select(
        "pos", "neg", "tp", "fp",
        (F.col("tp") / p_total).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    ).select(
        "*",
        ((F.col("tp") - F.col("pos")) / p_total).alias("prev_recall"),
        F.when(before > 0, (F.col("tp") - F.col("pos")) / F.nullif(before, F.lit(0.0))).otherwise(F.col("precision")).alias("prev_precision"),
    )
    return curve.agg(
        # ham rows at a score: spam strictly above beat them, spam at the same score tie.
        (F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + 0.5 * F.col("pos"))) / (p_total * n_total)).alias("roc_area"),
        F.sum((F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2).alias("pr_area"),
    )


def ml_binary_metrics(spark: SparkSession, data_dir: str, cut: int = 100) -> DataFrame:
    """ROC and PR areas of message length as a spam score, plus accuracy of ``length > cut``."""
    rows = labelled_messages(_messages(spark, data_dir)).select(
        F.length("text").alias("score"), F.col("label").cast("int").alias("label")
    )
    acc = rows.agg(F.avg(((F.col("score") > cut).cast("int") == F.col("label")).cast("double"))).scalar()
    return binary_metrics(rows).select("roc_area", "pr_area", acc.alias("accuracy"))


# ---------------------------------------------------------------- word vectors


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts split on single spaces (case kept)."""
    texts = review_texts(read_table(spark, data_dir, "review_lines"))
    return texts.select(F.split(F.col("review_text"), " ", -1).alias("words"))


def fit_word2vec(sentences: DataFrame, vector_size: int = 100, min_count: int = 5, partitions: int | None = None):
    """Vectors trained in ``partitions`` tasks at once (as many as the session has cores by default)."""
    partitions = partitions or sentences.sparkSession.sparkContext.defaultParallelism
    return Word2Vec(
        vectorSize=vector_size, windowSize=5, minCount=min_count, maxIter=1, numPartitions=partitions,
        seed=MODEL_SEED, inputCol="words", outputCol="vec",
    ).fit(sentences)


def ml_word2vec(
    spark: SparkSession, data_dir: str, vector_size: int = 100, min_count: int = 5, partitions: int | None = None
) -> DataFrame:
    """Skip-gram vectors of every review word seen at least ``min_count`` times."""
    model = fit_word2vec(review_sentences(spark, data_dir), vector_size, min_count, partitions)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def nearest_words(vectors: DataFrame, word: str, n: int = 5) -> DataFrame:
    """The ``n`` words most cosine-similar to ``word`` (itself excluded), computed on executors."""
    found = vectors.where(F.col("word") == word).select("vector").limit(1).collect()
    if not found:
        return vectors.sparkSession.createDataFrame([], "rank int, word string, similarity double")
    # One vector (bounded by the vector size) becomes a literal for every executor.
    target = F.array(*[F.lit(float(v)) for v in found[0]["vector"]])
    sim = F.try_divide(_dot(F.col("vector"), target), F.sqrt(_dot(F.col("vector"), F.col("vector"))) * F.sqrt(_dot(target, target)))
    scored = vectors.where(F.col("word") != word).select("word", sim.alias("similarity")).where(
        F.col("similarity").isNotNull()
    )
    return top_k(scored, [F.desc("similarity"), F.asc("word")], n).select(
        F.col("rank").cast("int"), "word", "similarity"
    )


def ml_synonyms(spark: SparkSession, data_dir: str, word: str = "cable", n: int = 5) -> DataFrame:
    """The ``n`` nearest words to ``word`` by cosine similarity of the learned vectors."""
    vectors = write_table(ml_word2vec(spark, data_dir), scratch_path(spark, "ml_synonyms"))
    return nearest_words(vectors, word, n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEAST_SQUARES_SQL = """
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, CAST(count(*) AS BIGINT) AS row_count
FROM curve_points WHERE x IS NOT NULL AND y IS NOT NULL
"""

LINE_MSE_SQL = f"""
WITH f AS ({LEAST_SQUARES_SQL})
SELECT avg((y - f.intercept - f.slope * x) * (y - f.intercept - f.slope * x)) AS mse,
       CAST(count(*) AS BIGINT) AS row_count
FROM curve_points, f WHERE x IS NOT NULL AND y IS NOT NULL
"""

POLYNOMIAL_FEATURES_SQL = """
SELECT point_id, [x, x*x, x*x*x, x*x*x*x, x*x*x*x*x, x*x*x*x*x*x, x*x*x*x*x*x*x,
                  x*x*x*x*x*x*x*x, x*x*x*x*x*x*x*x*x, x*x*x*x*x*x*x*x*x*x] AS features
FROM curve_points WHERE x IS NOT NULL
"""

CLASS_BASELINE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       avg(CASE WHEN split_part(line, chr(9), 1) = 'ham' THEN 1.0 ELSE 0.0 END) AS accuracy
FROM sms_messages WHERE strpos(line, chr(9)) > 0
"""

MESSAGE_RECORDS_SQL = r"""
SELECT msg_id,
       CASE WHEN strpos(line, chr(9)) > 0 THEN 'CORRECT' ELSE 'NO_TEXT' END AS status,
       CASE WHEN strpos(line, chr(9)) = 0 THEN NULL
            WHEN split_part(line, chr(9), 1) = 'ham' THEN 0.0 ELSE 1.0 END AS label,
       CASE WHEN strpos(line, chr(9)) > 0 THEN string_split(line, chr(9))[2] END AS text,
       CASE WHEN strpos(line, chr(9)) > 0 THEN
            list_transform(regexp_extract_all(string_split(line, chr(9))[2], '[^\t-\r\x1c-\x1f\x85\p{Z}]+'),
                           lambda t: lower(t)) END AS tokens
FROM sms_messages
"""
