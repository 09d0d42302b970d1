"""End-to-end jobs that read inputs, write their tables and return their metrics.

Each job has a DataFrame-level function that writes under an output folder
(which must not exist yet) and a ``(spark, data_dir)`` runner that reads the
folder of tables and writes under a fresh folder in the shared root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import encode_sentiment, ternary_label
from reviewlens.operators import cleaning, reports, scoring, training
from reviewlens.operators.evaluation import weighted_f1
from reviewlens.operators.features import DEFAULT_VOCABULARY_SIZE
from reviewlens.plans import reporting, sql_common, tables
from reviewlens.plans.modeling import Grid, balanced_rows, fit_tuned, model_rows, tuned_model, tuned_on_file
from reviewlens.session import new_output_dir
from reviewlens.sources import read_metrics_csv, read_reviews, write_single_csv, write_table
from reviewlens.sources.sinks import path_exists

THRESHOLD = 0.7


def _claim(spark: SparkSession, out_dir: str) -> None:
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")


def _metrics(spark: SparkSession, values: list[tuple[str, float]]) -> DataFrame:
    """A long metrics table from a handful of named values."""
    return spark.createDataFrame([(k, float(v)) for k, v in values], "metric string, value double")


# ---------------------------------------------------------------- profile


def profile(reviews: DataFrame, businesses: DataFrame, out_dir: str) -> DataFrame:
    """Row and distinct-key counts of both inputs, plus category and state tables.

    Writes ``category_counts``, ``businesses_by_state`` and ``metrics`` under
    ``out_dir`` and returns the metrics (metric, value bigint).
    """
    spark = reviews.sparkSession
    _claim(spark, out_dir)
    complete = cleaning.drop_incomplete(reviews)
    review_stats = complete.agg(
        F.count("*").alias("complete_review_rows"),
        F.count_distinct("business_id").alias("distinct_business_ids_in_reviews"),
    )
    business_stats = businesses.agg(
        F.count("*").alias("business_rows"),
        (
            F.count_distinct("business_id")
            + F.max(F.col("business_id").isNull().cast("int"))
        ).alias("distinct_business_ids_in_businesses"),
    )
    metric_names = [
        "business_rows",
        "complete_review_rows",
        "distinct_business_ids_in_reviews",
        "distinct_business_ids_in_businesses",
    ]
    wide = review_stats.unionByName(business_stats, allowMissingColumns=True).agg(
        *[F.max(c).cast("bigint").alias(c) for c in metric_names]
    )
    metrics = wide.unpivot([], metric_names, "metric", "value")
    write_table(reports.category_counts(businesses), f"{out_dir}/category_counts")
    write_table(reports.businesses_by_state(businesses), f"{out_dir}/businesses_by_state")
    write_single_csv(metrics, f"{out_dir}/metrics")
    return spark.read.schema("metric string, value bigint").option("header", True).csv(
        f"{out_dir}/metrics"
    )


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both inputs; writes the category and state tables and returns the metrics."""
    return profile(
        tables.reviews(spark, data_dir),
        tables.businesses(spark, data_dir),
        new_output_dir(spark, "profile"),
    )


# ---------------------------------------------------------------- scoring job


def pretrained_sentiment(
    reviews: DataFrame,
    businesses: DataFrame,
    scorer: scoring.Scorer,
    out_dir: str,
    threshold: float = THRESHOLD,
) -> dict[str, DataFrame]:
    """Score every review once, report businesses and states, and evaluate.

    The scored reviews are written once to ``out_dir/scored_reviews`` and every
    report reads that table, so the scorer runs a single time and a lost
    executor re-reads files instead of re-scoring.  Writes the two top-10
    business tables, the state pivot and ``metrics`` (one CSV file with a
    header holding ``f1_score``).  Refuses an existing ``out_dir``.
    """
    spark = reviews.sparkSession
    _claim(spark, out_dir)
    scored_path = f"{out_dir}/scored_reviews"
    write_table(scoring.score_reviews(reviews, scorer, threshold), scored_path)
    scored = spark.read.parquet(scored_path)

    # One compact row per business feeds all three reports.
    per_business = reports.label_counts_per_business(scored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(
            reports.top_businesses(per_business, businesses, "positive"),
            f"{out_dir}/top_positive_businesses",
        )
        write_table(
            reports.top_businesses(per_business, businesses, "negative"),
            f"{out_dir}/top_negative_businesses",
        )
        write_table(
            reports.state_label_counts(per_business, businesses), f"{out_dir}/state_sentiment_pivot"
        )
    finally:
        per_business.unpersist()

    labelled = scored.select(
        ternary_label("stars").alias("label"), encode_sentiment("sentiment").alias("prediction")
    )
    f1 = weighted_f1(labelled, [0, 1, 2])
    metrics = f1.select(F.lit("f1_score").alias("metric"), F.col("f1").alias("value"))
    write_single_csv(metrics, f"{out_dir}/metrics")
    return {
        "metrics": read_metrics_csv(spark, f"{out_dir}/metrics"),
        "scored": scored,
        "top_positive_businesses": spark.read.parquet(f"{out_dir}/top_positive_businesses"),
        "top_negative_businesses": spark.read.parquet(f"{out_dir}/top_negative_businesses"),
        "state_sentiment_pivot": spark.read.parquet(f"{out_dir}/state_sentiment_pivot"),
    }


def pretrained_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon-scored batch job; returns its metrics."""
    result = pretrained_sentiment(
        tables.reviews(spark, data_dir),
        tables.businesses(spark, data_dir),
        scoring.lexicon_scorer(tables.lexicon(spark, data_dir)),
        new_output_dir(spark, "pretrained_sentiment"),
    )
    return result["metrics"]


def write_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring job's metrics as one CSV file and read them back."""
    metrics = pretrained_sentiment_job(spark, data_dir)
    path = new_output_dir(spark, "metrics_csv")
    write_single_csv(metrics, path)
    return read_metrics_csv(spark, path)


# ---------------------------------------------------------------- validation


def validate(reviews: DataFrame, businesses: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write usable reviews to ``out_dir/passing`` and the others to ``out_dir/quarantine``; return both."""
    spark = reviews.sparkSession
    _claim(spark, out_dir)
    passing, quarantine = cleaning.validate_reviews(reviews, businesses)
    write_table(passing, f"{out_dir}/passing")
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/passing"), spark.read.parquet(f"{out_dir}/quarantine")


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable reviews with their first failing reason; returns the quarantine."""
    _, quarantine = validate(
        tables.raw_reviews(spark, data_dir),
        tables.businesses(spark, data_dir),
        new_output_dir(spark, "validate_reviews"),
    )
    return quarantine.select("review_id", "reason")


# ---------------------------------------------------------------- SVM jobs


#: Names of the reported metrics: best regularisation, best iterations, test F1.
SVM_METRICS = {
    "count": ("best_cv_regParam", "best_cv_maxIter", "cv_f1_score"),
    "tfidf": ("best_tfidf_regParam", "best_tfidf_maxIter", "tfidf_f1_score"),
}


def _svm_metrics(tuned: training.TunedModel, predictions: DataFrame, kind: str) -> list[tuple[str, float]]:
    """The chosen parameters and the F1 on the test rows among the predictions."""
    test = predictions.where(F.col("split") == "test").select(
        "label", F.col("prediction").cast("int").alias("prediction")
    )
    f1 = weighted_f1(test, [0, 1]).first()["f1"]
    return list(zip(SVM_METRICS[kind], (tuned.best_reg_param, tuned.best_max_iter, f1 or 0.0), strict=True))


def _report_svm(tuned: training.TunedModel, rows: DataFrame, kind: str, out_dir: str) -> DataFrame:
    """Write a tuned model's held-out predictions and its metrics; return the metrics."""
    spark = rows.sparkSession
    _claim(spark, out_dir)
    held_out = rows.where(F.col("split").isin("validation", "test"))
    predictions = training.predict(tuned.model, held_out).select(
        "review_id", "split", "label", F.col("prediction").cast("double")
    )
    write_table(predictions, f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    write_single_csv(_metrics(spark, _svm_metrics(tuned, scored, kind)), f"{out_dir}/metrics")
    return read_metrics_csv(spark, f"{out_dir}/metrics")


def train_sentiment_svm(
    reviews: DataFrame,
    out_dir: str,
    kind: str = "tfidf",
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    balance: str = "train",
    grid: Grid = None,
) -> DataFrame:
    """Tune a sentiment SVM on any reviews and write predictions and metrics under ``out_dir``.

    ``kind`` is ``'count'`` (counts of ``vocabulary_size`` terms, unbalanced
    training rows) or ``'tfidf'`` (hashed terms, balanced as ``balance`` says).
    """
    rows = balanced_rows(training.training_rows(reviews), balance if kind == "tfidf" else "train")
    return _report_svm(fit_tuned(rows, kind, vocabulary_size, balance, grid), rows, kind, out_dir)


def count_svm_job(
    spark: SparkSession, data_dir: str, vocabulary_size: int = DEFAULT_VOCABULARY_SIZE, grid: Grid = None
) -> DataFrame:
    """Tune the count-vector SVM on unbalanced training rows; report parameters and test F1."""
    tuned = tuned_model(spark, data_dir, "count", vocabulary_size, grid=grid)
    return _report_svm(tuned, model_rows(spark, data_dir), "count", new_output_dir(spark, "count_svm"))


def tfidf_svm_job(spark: SparkSession, data_dir: str, balance: str = "train", grid: Grid = None) -> DataFrame:
    """Tune the TF-IDF SVM on balanced training rows; report parameters and test F1.

    ``balance="all"`` balances before the split instead (see
    :func:`reviewlens.plans.modeling.model_rows`).
    """
    tuned = tuned_model(spark, data_dir, "tfidf", balance=balance, grid=grid)
    return _report_svm(tuned, model_rows(spark, data_dir, balance), "tfidf", new_output_dir(spark, "tfidf_svm"))


def train_from_file(
    spark: SparkSession, reviews_path: str, out_path: str, vocabulary_size: int = DEFAULT_VOCABULARY_SIZE, grid: Grid = None
) -> DataFrame:
    """Train and test both classifiers on a review file and write all their metrics to ``out_path``.

    The file is Parquet or JSON Lines, by its extension; JSON records may leave
    out fields that are NULL.  Writes the six metrics of :data:`SVM_METRICS` as
    one CSV file with a header.  An existing ``out_path`` is an error, raised
    before anything is trained.
    """
    _claim(spark, out_path)
    rows = training.training_rows(tables.spread(read_reviews(spark, reviews_path)))

    def measured(kind: str) -> list[tuple[str, float]]:
        tuned = tuned_on_file(spark, reviews_path, kind, vocabulary_size if kind == "count" else DEFAULT_VOCABULARY_SIZE, grid=grid)
        return _svm_metrics(tuned, training.predict(tuned.model, rows.where(F.col("split") == "test")), kind)

    # The two searches are independent and consist of many short jobs, so they run side by side.
    with ThreadPoolExecutor(len(SVM_METRICS)) as pool:
        metrics = [metric for found in pool.map(measured, SVM_METRICS) for metric in found]
    write_single_csv(_metrics(spark, metrics), out_path)
    return read_metrics_csv(spark, out_path)


def train_from_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test both classifiers on the folder's review file; returns the six metrics."""
    return train_from_file(spark, tables.table_path(data_dir, "reviews"), new_output_dir(spark, "both_svms"))


# Reference SQL (DuckDB over the same tables) stating what each job returns.

PROFILE_METRICS_SQL = f"""
SELECT 'business_rows' AS metric, count(*) AS value FROM businesses
UNION ALL SELECT 'complete_review_rows', count(*) FROM ({sql_common.COMPLETE_REVIEWS}) c
UNION ALL SELECT 'distinct_business_ids_in_reviews', count(DISTINCT business_id)
          FROM ({sql_common.COMPLETE_REVIEWS}) c
UNION ALL SELECT 'distinct_business_ids_in_businesses',
          count(DISTINCT business_id) + max(CASE WHEN business_id IS NULL THEN 1 ELSE 0 END) FROM businesses
"""

SCORING_METRICS_SQL = f"SELECT 'f1_score' AS metric, f1 AS value FROM ({reporting.WEIGHTED_F1_SQL}) f"

VALIDATION_QUARANTINE_SQL = """
SELECT review_id, reason FROM (
  SELECT r.review_id,
         CASE WHEN r.text IS NULL THEN 'null_text'
              WHEN regexp_replace(r.text, '[ \\t\\r\\n]', '', 'g') = '' THEN 'blank_text'
              WHEN r.stars IS NULL THEN 'null_stars'
              WHEN r.stars NOT IN (1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_grid_stars'
              WHEN r.business_id IS NULL THEN 'null_business'
              WHEN NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
                THEN 'unknown_business'
         END AS reason
  FROM reviews r) v
WHERE reason IS NOT NULL
"""
