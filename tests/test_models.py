"""The classifier views and jobs, with a small grid so that each search takes seconds."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.__main__ import _find_query
from reviewlens.operators import scoring, training
from reviewlens.plans import jobs, modeling, tables, text_prep
from reviewlens.sources.sinks import data_files

GRID = ([5], [0.01, 0.1])


@pytest.fixture(scope="module")
def held_out(spark, sf0001):
    rows = modeling.prepared_rows(spark, sf0001).where("split <> 'train'")
    return {r.review_id: (r.split, r.label) for r in rows.select("review_id", "split", "label").collect()}


def test_tuning_marks_one_best_setting(spark, sf0001):
    rows = modeling.tune_svm(spark, sf0001, GRID).collect()
    assert sorted((r.max_iter, r.reg_param) for r in rows) == [(5, 0.01), (5, 0.1)]
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].mean_f1 == max(r.mean_f1 for r in rows)


def test_predictions_cover_the_held_out_rows_and_agree_with_the_matrix(spark, sf0001, held_out):
    rows = modeling.predict_svm(spark, sf0001, GRID).collect()
    assert {r.review_id: (r.split, r.label) for r in rows} == held_out
    assert {r.prediction for r in rows} <= {0.0, 1.0}
    counts = {(r.label, r.prediction): r["count"] for r in modeling.svm_confusion_matrix(spark, sf0001, GRID).collect()}
    test = [(r.label, int(r.prediction)) for r in rows if r.split == "test"]
    assert counts == {pair: test.count(pair) for pair in set(test)}


def test_jobs_report_the_f1_that_the_comparison_shows(spark, sf0001):
    compared = {(r.model, r.split): r.f1 for r in modeling.compare_models(spark, sf0001, GRID).collect()}
    count = {r.metric: r.value for r in jobs.count_svm_job(spark, sf0001, grid=GRID).collect()}
    tfidf = {r.metric: r.value for r in jobs.tfidf_svm_job(spark, sf0001, grid=GRID).collect()}
    assert count["cv_f1_score"] == pytest.approx(compared["count_svm", "test"])
    assert tfidf["tfidf_f1_score"] == pytest.approx(compared["tfidf_svm", "test"])
    assert compared["tfidf_svm", "test"] > compared["majority", "test"]


def test_any_reviews_train_with_two_terms(spark, sf0001, tmp_path):
    metrics = jobs.train_sentiment_svm(tables.raw_reviews(spark, sf0001), str(tmp_path / "out"), "count", 2, grid=([2], [0.1]))
    assert {r.metric for r in metrics.collect()} == set(jobs.SVM_METRICS["count"])


def test_coefficients_and_reloaded_model(spark, sf0001):
    coefficients = {r.feature for r in modeling.train_svm(spark, sf0001).collect()}
    assert coefficients == set(range(-1, 10_000))
    test_rows = modeling.prepared_rows(spark, sf0001).where("split = 'test'").count()
    assert modeling.persist_sentiment_model(spark, sf0001).count() == test_rows


def test_supplied_model_scores_every_review_with_text(spark, sf0001):
    scored = modeling.score_with_supplied_model(spark, sf0001)
    assert scored.count() == tables.raw_reviews(spark, sf0001).where(F.col("text").isNotNull()).count()
    assert scored.where("p_positive < 0 OR p_positive > 1").isEmpty()


def test_training_partitions_follow_the_cores(spark):
    most = training.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    sized, persisted = training.sized_for_fitting(spark.range(most * 5), rows_per_partition=1)
    assert sized.rdd.getNumPartitions() == most
    persisted.unpersist()


def test_changed_reviews_are_not_served_an_old_model(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    reviews = tables.raw_reviews(spark, sf0001)
    reviews.write.parquet(f"{folder}/reviews.parquet")
    first = modeling.tuned_model(spark, folder, "count", 5, grid=([1], [0.1]))
    assert modeling.tuned_model(spark, folder, "count", 5, grid=([1], [0.1])) is first
    reviews.write.mode("append").parquet(f"{folder}/reviews.parquet")
    assert modeling.tuned_model(spark, folder, "count", 5, grid=([1], [0.1])) is not first


def test_command_finds_the_view_and_not_the_column_function():
    assert _find_query("ternary_label") is text_prep.ternary_label
    with pytest.raises(SystemExit):
        _find_query("DataFrame")


def test_one_run_reports_both_models_from_either_file_format(spark, sf0001, tmp_path):
    # The JSON export leaves out NULL fields.
    tables.raw_reviews(spark, sf0001).coalesce(1).write.option("ignoreNullFields", True).json(str(tmp_path / "reviews.json"))
    found = {}
    for path in (tables.table_path(sf0001, "reviews"), str(tmp_path / "reviews.json")):
        out = str(tmp_path / f"out{len(found)}")
        found[path] = {r.metric: r.value for r in jobs.train_from_file(spark, path, out, 50, GRID).collect()}
        assert len(data_files(spark, out)) == 1
    from_parquet, from_json = found.values()
    own = [*jobs.count_svm_job(spark, sf0001, 50, GRID).collect(), *jobs.tfidf_svm_job(spark, sf0001, grid=GRID).collect()]
    assert from_parquet == pytest.approx({r.metric: r.value for r in own})
    assert from_json == pytest.approx(from_parquet)
    with pytest.raises(FileExistsError):
        jobs.train_from_file(spark, path, out, 50, GRID)


def test_both_searches_of_one_run_go_on_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    both_begun, search = threading.Barrier(2, timeout=60), jobs.tuned_on_file

    def waiting_search(*args, **options):
        both_begun.wait()
        return search(*args, **options)

    monkeypatch.setattr(jobs, "tuned_on_file", waiting_search)
    metrics = jobs.train_from_file(spark, tables.table_path(sf0001, "reviews"), str(tmp_path / "out"), 5, ([1], [0.1]))
    assert metrics.count() == 6


def test_only_the_classifier_depends_on_the_encoder(spark, sf0001):
    def lengths():
        """An encoder that knows nothing but how long a text is."""
        return lambda texts: np.array([[len(str(t)) % 7, 1.0] for t in texts], dtype=np.float32)

    reviews, scorer = tables.reviews(spark, sf0001), scoring.lexicon_scorer(tables.lexicon(spark, sf0001))
    offline = modeling.train_on_embeddings_job(spark, sf0001).first()
    other = modeling.train_on_embeddings(reviews, scorer, lengths).first()
    assert (offline.test_rows, offline.scorer_f1, offline.majority_f1) == (other.test_rows, other.scorer_f1, other.majority_f1)
    assert offline.classifier_f1 > other.classifier_f1 >= other.majority_f1 - 0.05
    test = text_prep.train_valid_test_split(spark, sf0001).where("split = 'test'")
    assert offline.test_rows == test.count()
    with pytest.raises(ValueError):
        modeling.train_on_embeddings(reviews.where("stars = 5"), scorer)


def test_later_reviews_never_shape_the_aged_model(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    years = {r.year: r for r in modeling.model_ageing(reviews, 2018).collect()}
    complete = {r.year: r["count"] for r in reviews.dropna().groupBy(F.year("date").alias("year")).count().collect()}
    assert {y: r.reviews for y, r in years.items()} == {y: n for y, n in complete.items() if y >= 2018}
    total = sum(r.reviews for r in years.values())
    assert sum(r.reviews * (r.f1 - r.majority_f1) for r in years.values()) / total > -0.05
    last = max(years)
    cut = {r.year: r for r in modeling.model_ageing(reviews.where(F.year("date") < last), 2018).collect()}
    assert set(cut) == set(years) - {last}
    assert all(tuple(r) == pytest.approx(tuple(years[y])) for y, r in cut.items())
    with pytest.raises(ValueError):
        modeling.model_ageing(reviews.where("stars = 5"), 2018)


def test_errors_are_explained_by_the_terms_that_pushed_the_wrong_way(spark, sf0001):
    model = modeling.tuned_model(spark, sf0001, "tfidf", grid=GRID).model
    weights, idf, buckets = model.stages[-1].coefficients, model.stages[1].idf, model.stages[0].indexOf
    test = {r.review_id: r for r in modeling.prepared_rows(spark, sf0001).where("split = 'test'").collect()}
    wrong = modeling.svm_confusion_matrix(spark, sf0001, GRID).where("label <> prediction").agg(F.sum("count")).first()[0] or 0
    rows = modeling.explain_errors_job(spark, sf0001, GRID).collect()
    assert len(rows) == wrong > 0
    for row in rows:
        place = {term: buckets(term) for term in test[row.review_id].filtered}
        held = [place[term] for term in test[row.review_id].filtered]
        push = {term: float(weights[b]) * (held.count(b) * float(idf[b])) * (1 if row.label == 0 else -1) for term, b in place.items()}
        assert row.terms == sorted((t for t in push if push[t] > 0), key=lambda t: (-push[t], t))[:5]
        assert (row.margin > 0) == (row.label == 0)
