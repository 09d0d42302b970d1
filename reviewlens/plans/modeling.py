"""Runnable classifier views: training, tuning, prediction, comparison, persistence.

Each takes ``(spark, data_dir)``.  Grid searches are the expensive step, so a
tuned model is fitted once per Spark application and shared by the views that
report on it, for as long as the review files keep their sizes and times.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import binary_label, encode_sentiment, sentiment_from_probability, ternary_label
from reviewlens.operators import explanations, scoring, training
from reviewlens.operators.cleaning import drop_incomplete
from reviewlens.operators.evaluation import majority_baseline, majority_label_of, weighted_f1, weighted_f1_from_counts
from reviewlens.operators.features import DEFAULT_VOCABULARY_SIZE
from reviewlens.operators.reports import utc_year
from reviewlens.operators.sampling import train_valid_test_split, undersample
from reviewlens.plans import sql_common, tables
from reviewlens.session import new_output_dir
from reviewlens.sources import read_reviews
from reviewlens.sources.sinks import file_versions

_lock = threading.Lock()
_tuned: dict = {}


def prepared_rows(spark: SparkSession, data_dir: str, keep_text: bool = False) -> DataFrame:
    """Complete reviews with label, filtered tokens and split."""
    return training.training_rows(tables.reviews(spark, data_dir), keep_text)


def model_rows(spark: SparkSession, data_dir: str, balance: str = "train") -> DataFrame:
    """Rows a model is trained and evaluated on.

    ``balance="train"`` (the default) leaves validation and test rows as they
    are and balances only what the model trains on.  ``balance="all"``
    balances every complete review before the split, so validation and test
    rows are balanced too, which is the older order of the steps and scores a
    model on a class mix it will not meet in production.
    """
    return balanced_rows(prepared_rows(spark, data_dir), balance)


def balanced_rows(rows: DataFrame, balance: str = "train") -> DataFrame:
    """Prepared rows, balanced before their split if asked (see :func:`model_rows`)."""
    if balance == "all":
        return undersample(rows, "label")
    if balance != "train":
        raise ValueError(f"balance must be 'train' or 'all', not {balance!r}")
    return rows


#: Maximum iterations and regularisation strengths that a search tries; None for the full grid.
Grid = tuple[list[int], list[float]] | None


def fit_tuned(
    rows: DataFrame, kind: str, vocabulary_size: int = DEFAULT_VOCABULARY_SIZE, balance: str = "train", grid: Grid = None
) -> training.TunedModel:
    """Tune the ``'tfidf'`` (balanced training rows) or ``'count'`` SVM on prepared rows."""
    if kind == "tfidf":
        train = training.balanced_train(rows) if balance == "train" else rows.where(F.col("split") == "train")
        stages = training.tfidf_features()
    elif kind == "count":
        train = rows.where(F.col("split") == "train")
        stages = training.count_features(vocabulary_size)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    iterations, strengths = grid or (None, None)
    return training.tune_svm(train, stages, max_iter_grid=iterations, reg_param_grid=strengths)


def tuned_model(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    balance: str = "train",
    grid: Grid = None,
) -> training.TunedModel:
    """:func:`tuned_on_file` for the reviews of a folder."""
    return tuned_on_file(spark, tables.table_path(data_dir, "reviews"), kind, vocabulary_size, balance, grid)


def tuned_on_file(
    spark: SparkSession,
    path: str,
    kind: str,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    balance: str = "train",
    grid: Grid = None,
) -> training.TunedModel:
    """:func:`fit_tuned` on a review file, fitted once per application while the file stays the same."""
    files = file_versions(spark, path)
    key = (spark.sparkContext.applicationId, files, kind, vocabulary_size, balance, str(grid))
    with _lock:
        if key in _tuned:
            return _tuned[key]
    rows = balanced_rows(training.training_rows(tables.spread(read_reviews(spark, path))), balance if kind == "tfidf" else "train")
    tuned = fit_tuned(rows, kind, vocabulary_size, balance, grid)
    with _lock:
        _tuned[key] = tuned
    return tuned


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).where(F.col("split").isin("validation", "test"))


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the TF-IDF SVM (regParam 0.01, 100 iterations) on balanced training rows."""
    train = training.balanced_train(prepared_rows(spark, data_dir))
    model = training.fit_stages(train, [*training.tfidf_features(), training.svm(100, 0.01)])
    return training.svm_coefficients(spark, model)


def tune_svm(spark: SparkSession, data_dir: str, grid: Grid = None) -> DataFrame:
    """Mean cross-validated F1 per grid setting, with the winner marked."""
    tuned = tuned_model(spark, data_dir, "tfidf", grid=grid)
    rows = [
        (int(mi), float(rp), float(f1), i == tuned.best_index)
        for i, ((mi, rp), f1) in enumerate(zip(tuned.settings, tuned.mean_f1))
    ]
    return spark.createDataFrame(rows, "max_iter int, reg_param double, mean_f1 double, best boolean")


def predict_svm(spark: SparkSession, data_dir: str, grid: Grid = None) -> DataFrame:
    """Validation and test rows scored by the tuned TF-IDF SVM."""
    model = tuned_model(spark, data_dir, "tfidf", grid=grid).model
    return training.predict(model, _held_out(spark, data_dir)).select(
        "review_id", "split", "label", F.col("prediction").cast("double")
    )


def svm_confusion_matrix(spark: SparkSession, data_dir: str, grid: Grid = None) -> DataFrame:
    """Test-row counts per (true label, SVM prediction)."""
    test = predict_svm(spark, data_dir, grid).where(F.col("split") == "test")
    return test.groupBy("label", F.col("prediction").cast("int").alias("prediction")).count()


def explain_errors_job(spark: SparkSession, data_dir: str, grid: Grid = None) -> DataFrame:
    """Test rows that the tuned TF-IDF SVM gets wrong, with the terms that misled it."""
    model = tuned_model(spark, data_dir, "tfidf", grid=grid).model
    return explanations.explain_errors(model, prepared_rows(spark, data_dir).where(F.col("split") == "test"))


def majority_baseline_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of always predicting the training majority label on the test rows."""
    return majority_baseline(prepared_rows(spark, data_dir).select("label", "split"))


def compare_models(spark: SparkSession, data_dir: str, grid: Grid = None) -> DataFrame:
    """Held-out weighted F1 of the count SVM, the TF-IDF SVM and the majority baseline."""
    rows = prepared_rows(spark, data_dir)
    held_out = rows.where(F.col("split").isin("validation", "test"))
    majority = majority_label_of(rows.where(F.col("split") == "train"))
    # The two grid searches are independent; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        count_future = pool.submit(tuned_model, spark, data_dir, "count", grid=grid)
        tfidf_future = pool.submit(tuned_model, spark, data_dir, "tfidf", grid=grid)
        count_model, tfidf_model = count_future.result().model, tfidf_future.result().model
    predictions = [
        training.predict(count_model, held_out)
        .select("split", "label", F.col("prediction").cast("int").alias("prediction"))
        .withColumn("model", F.lit("count_svm")),
        training.predict(tfidf_model, held_out)
        .select("split", "label", F.col("prediction").cast("int").alias("prediction"))
        .withColumn("model", F.lit("tfidf_svm")),
        held_out.select("split", "label", F.lit(majority).alias("prediction")).withColumn(
            "model", F.lit("majority")
        ),
    ]
    combined = predictions[0].unionByName(predictions[1]).unionByName(predictions[2])
    return weighted_f1(combined, [0, 1], group_by=["model", "split"]).select("model", "split", "f1")


def persist_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the raw-text-to-prediction model, save it, reload it and score the test rows.

    The reloaded model's predictions are checked against the fitted model's,
    row for row; a difference is an error.
    """
    rows = prepared_rows(spark, data_dir, keep_text=True)
    train = training.balanced_train(rows).select("text", "label")
    model = training.fit_stages(train, training.text_to_prediction_pipeline().getStages())
    path = new_output_dir(spark, "sentiment_model")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    test = rows.where(F.col("split") == "test").select("review_id", "text")
    before = model.transform(test).select("review_id", F.col("prediction").alias("before"))
    after = reloaded.transform(test).select("review_id", F.col("prediction").alias("prediction"))
    mismatches = (
        before.distinct()
        .join(after.distinct(), "review_id", "full_outer")
        .where(~F.col("before").eqNullSafe(F.col("prediction")))
        .limit(1)
        .count()
    )
    if mismatches:
        raise AssertionError("reloaded model predicts differently from the fitted model")
    return after.select("review_id", F.col("prediction").cast("double"))


def _embedding_logistic_weights(spark: SparkSession, data_dir: str) -> tuple[np.ndarray, float]:
    """Weights of a logistic model on review embeddings, fitted on the training rows."""
    rows = prepared_rows(spark, data_dir, keep_text=True).where(F.col("split") == "train")
    embedded = scoring.embed_documents(rows.select("review_id", "text", "label"))
    train, persisted = training.sized_for_fitting(training.compact_vectors(embedded).select("features", "label"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    try:
        fitted = lr.fit(train)
    finally:
        persisted.unpersist()
    return fitted.coefficients.toArray(), float(fitted.intercept)


def logistic_predict_fn(weights: np.ndarray, intercept: float):
    """A ``make_predict_fn`` for a NumPy logistic model (weights shipped with the closure)."""

    def make_predict_fn():
        w = np.asarray(weights, dtype=np.float64)

        def predict(batch: np.ndarray) -> np.ndarray:
            x = np.asarray(batch, dtype=np.float64)
            return 1.0 / (1.0 + np.exp(-(x @ w + intercept)))

        return predict

    return make_predict_fn


def score_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review through the batch job with a supplied NumPy model.

    The supplied model here is a logistic model over the offline sentence
    embedding, fitted on the training rows and handed to the job as a plain
    NumPy function; the job calls it on Arrow batches like any external model.
    """
    from reviewlens.plans.jobs import pretrained_sentiment

    weights, intercept = _embedding_logistic_weights(spark, data_dir)
    scorer = scoring.batch_model_scorer(logistic_predict_fn(weights, intercept))
    result = pretrained_sentiment(
        tables.reviews(spark, data_dir),
        tables.businesses(spark, data_dir),
        scorer,
        new_output_dir(spark, "supplied_model_scoring"),
    )
    return result["scored"]


def train_on_embeddings(
    reviews: DataFrame, scorer: scoring.Scorer, make_encoder: Callable | None = None, threshold: float = 0.7, max_iter: int = 50, reg_param: float = 0.01
) -> DataFrame:
    """Train a three-class classifier on sentence embeddings and compare it with a scorer.

    ``make_encoder`` supplies the sentence encoder, as in
    :func:`reviewlens.operators.scoring.embed_documents`; without one, the
    offline encoder embeds the texts.  The encoder sees raw texts, and the
    classifier learns from the training rows alone.

    Returns one row about the test rows: ``test_rows`` and the weighted F1 of
    the classifier, of the scorer, and of always predicting the most frequent
    training label (the higher one on a tie).  Training rows of fewer than two
    labels are an error.
    """
    labelled = drop_incomplete(reviews).select("review_id", "text", ternary_label("stars").alias("label"))
    rows = train_valid_test_split(labelled)

    def embedded(split: str) -> DataFrame:
        return scoring.embed_documents(rows.where(F.col("split") == split), make_encoder=make_encoder)

    frequent = rows.where(F.col("split") == "train").groupBy("label").count().orderBy(F.desc("count"), F.desc("label")).collect()
    if len(frequent) < 2:
        raise ValueError(f"training needs reviews of two labels or more, found {len(frequent)}")
    train, persisted = training.sized_for_fitting(training.compact_vectors(embedded("train")).select("features", "label"))
    try:
        model = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param).fit(train)
    finally:
        persisted.unpersist()

    predicted = scorer(model.transform(embedded("test").withColumn("features", array_to_vector("embedding"))).select("text", "label", F.col("prediction").cast("int").alias("classifier")))
    sentiment = encode_sentiment(sentiment_from_probability("p_positive", threshold))
    counts = predicted.groupBy("label", "classifier", sentiment.alias("scorer")).count()
    # At most one row for each combination of three labels.
    spark = reviews.sparkSession
    counts = spark.createDataFrame(counts.collect(), counts.schema).withColumn("majority", F.lit(frequent[0]["label"]))
    f1 = {name: weighted_f1_from_counts(counts, [0, 1, 2], prediction=name).first() for name in ("classifier", "scorer", "majority")}
    values = [f1["majority"]["rows"] or 0, *[f1[name]["f1"] or 0.0 for name in ("classifier", "scorer", "majority")]]
    return spark.createDataFrame([values], "test_rows bigint, classifier_f1 double, scorer_f1 double, majority_f1 double")


def train_on_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A three-class classifier on review embeddings against the lexicon scorer, on the same test reviews."""
    return train_on_embeddings(tables.reviews(spark, data_dir), scoring.lexicon_scorer(tables.lexicon(spark, data_dir)))


def model_ageing(reviews: DataFrame, cutoff: int = 2020, max_iter: int = 100, reg_param: float = 0.01) -> DataFrame:
    """Train on reviews written before the year ``cutoff`` and evaluate on each year from then on.

    Balancing, IDF weights and the SVM see the earlier reviews alone.  Returns
    ``year, reviews, f1, majority_f1`` for every year that has complete reviews;
    ``majority_f1`` belongs to always predicting the label most frequent before
    the cutoff (1 on a tie).  Fewer than two labels before it are an error.
    """
    year = utc_year("date", reviews.sparkSession.conf.get("spark.sql.session.timeZone"))
    complete = drop_incomplete(reviews).select("review_id", year.alias("year"), binary_label("stars").alias("label"), training.filtered_tokens("text").alias("filtered"))
    earlier = complete.where(F.col("year") < cutoff)
    model = training.fit_stages(undersample(earlier, "label"), [*training.tfidf_features(), training.svm(max_iter, reg_param)])
    later = training.predict(model, complete.where(F.col("year") >= cutoff))
    counts = later.groupBy("year", "label", F.col("prediction").cast("int").alias("prediction")).count()
    # Both measures come from the few counts of each year, so later reviews are scored once.
    both = counts.withColumn("majority", F.lit(majority_label_of(earlier))).select(
        "year", "label", "count", F.explode(F.create_map(F.lit("f1"), "prediction", F.lit("majority_f1"), "majority")).alias("measure", "prediction"))
    by_year = weighted_f1_from_counts(both, [0, 1], group_by=["year", "measure"])
    measured = by_year.groupBy("year").agg(F.first("rows").alias("reviews"), *[F.max(F.when(F.col("measure") == m, F.col("f1"))).alias(m) for m in ("f1", "majority_f1")])
    return measured.select("year", "reviews", "f1", "majority_f1")


def model_ageing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a classifier trained on reviews from before 2020 does in each later year."""
    return model_ageing(tables.reviews(spark, data_dir))


# Reference SQL (DuckDB over the same tables) for the majority baseline.

MAJORITY_BASELINE_F1_SQL = f"""
WITH s AS ({sql_common.SPLIT_ROWS}),
     m AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 0) > count(*) FILTER (WHERE label = 1)
                  THEN 0 ELSE 1 END AS majority_label FROM s WHERE split = 'train'),
     counts AS (SELECT s.label, m.majority_label AS prediction, count(*) AS count
                FROM s, m WHERE s.split = 'test' GROUP BY s.label, m.majority_label)
SELECT CAST((SELECT majority_label FROM m) AS INTEGER) AS majority_label, f1
FROM ({sql_common.weighted_f1("SELECT * FROM counts", [0, 1])}) f
"""
