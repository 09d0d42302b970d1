"""Linear SVM sentiment classifiers: training rows, tuning, prediction, persistence.

Training rows are complete reviews with the two-class star label and the
stop-word-filtered tokens of the cleaned text, split 64/16/20 by the keyed
draw.  Feature stages are fitted inside the estimator, so cross-validation
refits the vocabulary or IDF weights on each fold's training part and no
held-out row ever shapes a model.  MLlib fits single models; a search fits
all its models together (:mod:`reviewlens.operators.hinge`).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.feature import CountVectorizerModel, IDFModel, RegexTokenizer, SQLTransformer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import binary_label
from reviewlens.functions.text import clean_text, clean_text_sql, remove_stop_words, tokenize
from reviewlens.operators import hinge
from reviewlens.operators.cleaning import drop_incomplete
from reviewlens.operators.features import (
    DEFAULT_VOCABULARY_SIZE,
    NUM_HASH_FEATURES,
    TopTermsVectorizer,
    hashing_tf,
    idf,
)
from reviewlens.operators.sampling import assign_folds, train_valid_test_split, undersample

# Rows per partition of a training set: enough work per task that each solver
# iteration is not dominated by task scheduling, small enough to spread a
# large training set over the whole cluster.
ROWS_PER_TRAINING_PARTITION = 50_000
PARTITIONS_PER_CORE = 3

# The tuning grid: maximum iterations (outer) by regularisation (inner).
MAX_ITER_GRID = [10, 100, 1000]
REG_PARAM_GRID = [0.01, 0.1]
NUM_FOLDS = 3


def filtered_tokens(text_col: str = "text"):
    """Cleaned, tokenised, stop-word-filtered text as one expression."""
    return remove_stop_words(tokenize(clean_text(text_col)))


def training_rows(reviews: DataFrame, keep_text: bool = False) -> DataFrame:
    """Complete reviews with ``label``, ``filtered`` tokens and ``split``.

    NULL in any column drops a review, as the training jobs always required.
    """
    complete = drop_incomplete(reviews)
    cols = [
        "review_id",
        binary_label("stars").alias("label"),
        filtered_tokens("text").alias("filtered"),
    ]
    if keep_text:
        cols.append("text")
    return train_valid_test_split(complete.select(*cols))


def sized_for_fitting(
    df: DataFrame, rows_per_partition: int = ROWS_PER_TRAINING_PARTITION
) -> tuple[DataFrame, DataFrame]:
    """Persist a training set and give it one partition per ``rows_per_partition`` rows.

    Every solver iteration is a job over all partitions, so a small training
    set split into many partitions pays task scheduling on every iteration,
    while a large one must still spread over the cluster, with a few partitions
    for each core at most.  The row count runs
    once over the persisted rows; shrinking uses ``coalesce`` (no shuffle), and
    rows that are spread wider are shuffled once and persisted in their new places.
    Returns ``(sized, persisted)``; unpersist ``persisted`` when done.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.count()
    most = PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    target = min(most, max(1, -(-rows // rows_per_partition)))
    current = cached.rdd.getNumPartitions()
    if target < current:
        return cached.coalesce(target), cached
    if target > current:
        wider = cached.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
        wider.count()
        cached.unpersist()
        return wider, wider
    return cached, cached


def svm(max_iter: int = 100, reg_param: float = 0.01) -> LinearSVC:
    """Hinge-loss linear SVM with intercept and per-feature standardisation."""
    return LinearSVC(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param
    )


def count_features(vocabulary_size: int = DEFAULT_VOCABULARY_SIZE) -> list:
    return [TopTermsVectorizer("filtered", "features", vocabulary_size)]


def tfidf_features(num_features: int = NUM_HASH_FEATURES) -> list:
    return [hashing_tf("filtered", "tf", num_features), idf("tf", "features")]


def split_stages(stages: list) -> tuple[list, list]:
    """The leading stages that learn nothing from the rows, and the rest."""
    ready = list(takewhile(lambda stage: isinstance(stage, Transformer), stages))
    return ready, stages[len(ready):]


def fit_stages(train: DataFrame, stages: list) -> PipelineModel:
    """Fit feature stages and a classifier, reading the texts of the training rows once.

    Between the passes of the later stages, only what the stages that learn
    nothing give is kept: hashed term counts take a fraction of the tokens' room.
    """
    ready, learned = split_stages(stages)
    prepared = PipelineModel(stages=ready).transform(train).select(learned[0].getInputCol(), "label")
    sized, persisted = sized_for_fitting(prepared)
    try:
        fitted = Pipeline(stages=learned).fit(sized)
    finally:
        persisted.unpersist()
    return PipelineModel(stages=[*ready, *fitted.stages])


def compact_vectors(df: DataFrame, array_col: str = "embedding", output_col: str = "features") -> DataFrame:
    """Add an array column as vectors, sparse ones where these are smaller."""
    vectors = df.withColumn("_vector", array_to_vector(array_col))
    return VectorAssembler(inputCols=["_vector"], outputCol=output_col).transform(vectors).drop("_vector")


@dataclass
class TunedModel:
    """Outcome of a grid search: per-setting mean F1 and the refitted winner."""

    settings: list[tuple[int, float]]
    mean_f1: list[float]
    best_index: int
    model: PipelineModel

    @property
    def best_max_iter(self) -> int:
        return self.settings[self.best_index][0]

    @property
    def best_reg_param(self) -> float:
        return self.settings[self.best_index][1]


def counted_terms(models: list[PipelineModel], counts_col: str) -> tuple[Transformer | None, list[np.ndarray], list[np.ndarray]]:
    """What several fitted feature models have in common: term counts.

    Returns the stage that counts the terms of all of them (None if the input
    column holds counts), and per model the column and the scale of each feature.
    """
    learned = [model.stages[-1] for model in models]
    if all(isinstance(model, IDFModel) for model in learned):
        scales = [model.idf.toArray() for model in learned]
        return None, [np.arange(len(scale)) for scale in scales], scales
    terms = sorted({term for model in learned for term in model.vocabulary})
    places = {term: place for place, term in enumerate(terms)}
    columns = [np.array([places[term] for term in model.vocabulary]) for model in learned]
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol=counts_col, outputCol="_counts")
    return counter, columns, [np.ones(len(of_model)) for of_model in columns]


def svm_model(coefficients: np.ndarray, intercept: float) -> LinearSVCModel:
    """MLlib's model with the given weights."""
    name = "org.apache.spark.ml.classification.LinearSVCModel"
    return LinearSVCModel._create_from_java_class(name, f"LinearSVC_{uuid.uuid4().hex[:12]}", Vectors.dense(coefficients), float(intercept))


def f1_of_counts(counts: np.ndarray) -> float:
    """Support-weighted F1 from the row counts by label and prediction."""
    support, predicted = counts.sum(axis=1), counts.sum(axis=0)
    return float(sum(2.0 * counts[c, c] / (support[c] + predicted[c]) * support[c] for c in (0, 1) if support[c]) / counts.sum())


def tune_svm(
    train: DataFrame,
    feature_stages: list,
    folds: int = NUM_FOLDS,
    max_iter_grid: list[int] | None = None,
    reg_param_grid: list[float] | None = None,
) -> TunedModel:
    """Cross-validate the SVM grid on keyed folds and refit the best setting on all of ``train``.

    ``train`` needs ``review_id``, ``label`` and the stages' input column.  The
    best mean F1 wins; on a tie the earlier grid entry wins.

    The last feature stage weights term counts (``IDF``) or chooses the terms to
    count (``TopTermsVectorizer``).  Each fold's features are learned from the
    other folds.  The SVMs of all settings and folds, and those on all rows, are
    fitted side by side, so that each solver step of all of them reads the rows once.
    """
    limits, strengths = max_iter_grid or MAX_ITER_GRID, reg_param_grid or REG_PARAM_GRID
    ready, learned = split_stages(feature_stages)
    input_col = learned[0].getInputCol()
    prepared = PipelineModel(stages=ready).transform(assign_folds(train, folds))
    with_folds, persisted = sized_for_fitting(prepared.select(input_col, "label", "fold"))
    left_out = [-1, *range(folds)]

    def side_by_side(work, items) -> list:
        with ThreadPoolExecutor(len(left_out)) as pool:
            return list(pool.map(work, items))

    def fit_features(fold: int) -> PipelineModel:
        fitting = with_folds.where(F.col("fold") != fold)
        if fitting.isEmpty() or (fold >= 0 and with_folds.where(F.col("fold") == fold).isEmpty()):
            raise ValueError(f"too few rows for {folds} folds: fold {fold} leaves none to fit on or to validate on")
        return Pipeline(stages=learned).fit(fitting)

    blocks = None
    try:
        models = side_by_side(fit_features, left_out)
        counter, columns, scales = counted_terms(models, input_col)
        counts_col = counter.getOutputCol() if counter else input_col
        counted = counter.transform(with_folds) if counter else with_folds

        def summarise(fold: int):
            summary = Summarizer.metrics("count", "mean", "std", "numNonZeros").summary(F.col(counts_col))
            return counted.where(F.col("fold") != fold).select(summary.alias("s")).first().s

        summaries = side_by_side(summarise, left_out)
        # Blocks hold the columns from the most frequent term on.
        ranks = np.argsort(np.argsort(-summaries[0].numNonZeros.toArray(), kind="stable"))
        row_sets = [
            hinge.RowSet(fold, s["count"], ranks[own], scale, s["mean"].toArray()[own], s["std"].toArray()[own])
            for fold, s, own, scale in zip(left_out, summaries, columns, scales, strict=True)
        ]
        blocks = hinge.count_blocks(counted, counts_col, ranks)
        blocks.count()
        persisted.unpersist()
        points = hinge.fit_together(blocks, len(ranks), row_sets, strengths, limits)
        settings = [(limit, strength) for limit in limits for strength in strengths]
        tried = [(rows, limit, strength) for limit, strength in settings for rows in row_sets[1:]]
        weights, offsets = zip(*[rows.on_counts(points[rows.left_out, strength, limit], len(ranks)) for rows, limit, strength in tried], strict=True)
        held_out = np.array([rows.left_out for rows, _, _ in tried])
        counts = hinge.confusion_counts(blocks, np.stack(weights, axis=1), np.array(offsets), held_out)
    finally:
        if blocks is not None:
            blocks.unpersist()
        persisted.unpersist()
    by_fold = [f1_of_counts(of_fit) for of_fit in counts]
    metrics = [sum(by_fold[i : i + folds]) / folds for i in range(0, len(by_fold), folds)]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    limit, strength = settings[best]
    winner, everything = points[-1, strength, limit], row_sets[0]
    svc = svm_model(winner[:-1] * everything.inverse, winner[-1] - winner[:-1] @ everything.centre)
    return TunedModel(settings, metrics, best, PipelineModel(stages=[*ready, *models[0].stages, svc]))


def balanced_train(rows: DataFrame) -> DataFrame:
    """The 'train' rows balanced by keyed undersampling of the majority class."""
    return undersample(rows.where(F.col("split") == "train"), "label")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``prediction`` (1.0 when the margin is above 0, else 0.0)."""
    return model.transform(rows)


def text_to_prediction_pipeline(
    max_iter: int = 100,
    reg_param: float = 0.01,
    num_features: int = NUM_HASH_FEATURES,
    text_col: str = "text",
) -> Pipeline:
    """Every step from raw text to prediction as persistable MLlib stages.

    Cleaning is a ``SQLTransformer`` holding the same expression as
    :func:`reviewlens.functions.text.clean_text`, so a saved model scores raw
    text with no library code on the scoring side.
    """
    cleaner = SQLTransformer(
        statement=f"SELECT *, {clean_text_sql(text_col)} AS clean FROM __THIS__"
    )
    tokenizer = RegexTokenizer(inputCol="clean", outputCol="tokens", pattern="[^a-z]+", toLowercase=True)
    stop = StopWordsRemover(inputCol="tokens", outputCol="filtered")
    return Pipeline(
        stages=[
            cleaner,
            tokenizer,
            stop,
            hashing_tf("filtered", "tf", num_features),
            idf("tf", "features"),
            svm(max_iter, reg_param),
        ]
    )


def svm_coefficients(spark, model: PipelineModel) -> DataFrame:
    """One row per feature with its coefficient, and feature -1 for the intercept.

    The coefficient vector is part of the fitted model on the driver; its length
    is the number of features, not the number of rows.
    """
    svc = model.stages[-1]
    weights = svc.coefficients.toArray().tolist()
    rows = [(i, float(w)) for i, w in enumerate(weights)] + [(-1, float(svc.intercept))]
    return spark.createDataFrame(rows, "feature int, coefficient double")
