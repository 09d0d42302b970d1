import pickle

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from reviewlens.operators import features, hinge, training
from reviewlens.operators.evaluation import weighted_f1


@pytest.fixture(scope="module")
def reviews(spark):
    # Made-up review texts for the test; the words carry the label with some noise.
    good = ["great food and friendly staff", "loved it, we'll be back", "excellent value, great service"]
    bad = ["rude staff and awful food", "terrible, I won't return", "cold food and a dirty table"]
    rows = []
    for i in range(240):
        positive = i % 3 != 0
        noisy = i % 17 == 0
        text = (good if positive != noisy else bad)[i % 3] + f" visit {i % 7}"
        rows.append((f"r{i:04d}", "u", "b", 5.0 if positive else 1.0, 0, 0, 0, text, None))
    from reviewlens.sources.schemas import REVIEW_SCHEMA

    return spark.createDataFrame(rows, REVIEW_SCHEMA).withColumn("date", F.current_timestamp())


def test_vocabulary_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(["b", "a", "c", "d"],), (["d", "c"],)], "filtered array<string>")
    vocab = [(r["index"], r.term, r["count"]) for r in features.fit_vocabulary(df, 3).orderBy("index").collect()]
    assert vocab == [(0, "c", 2), (1, "d", 2), (2, "a", 1)]
    model = features.TopTermsVectorizer("filtered", "v", 3).fit(df)
    assert model.vocabulary == ["c", "d", "a"]


def test_long_form_vectors_sum_to_token_counts(spark):
    df = spark.createDataFrame([("x", ["food", "food", "great"]), ("y", [])], "review_id string, filtered array<string>")
    tf = features.hashing_tf("filtered", "tf").transform(df)
    long = features.vector_entries(tf, "tf", "bucket", "count", ["review_id"]).collect()
    assert sorted((r.review_id, r.bucket, r["count"]) for r in long) == [("x", 750, 1.0), ("x", 8653, 2.0)]


def test_svm_beats_majority_and_survives_reload(spark, reviews, tmp_path):
    rows = training.training_rows(reviews, keep_text=True).select("review_id", "text", "label", "split")
    train, persisted = training.sized_for_fitting(training.balanced_train(rows).select("text", "label"))
    model = training.text_to_prediction_pipeline(max_iter=50).fit(train)
    persisted.unpersist()
    path = str(tmp_path / "model")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    before = model.transform(rows).select("review_id", "label", "prediction")
    after = reloaded.transform(rows).select("review_id", F.col("prediction").alias("again"))
    joined = before.join(after, "review_id")
    assert joined.where(F.col("prediction") != F.col("again")).count() == 0
    f1 = weighted_f1(before.withColumn("prediction", F.col("prediction").cast("int")), [0, 1]).first().f1
    p = rows.where("label = 1").count() / rows.count()
    assert f1 > 2 * p * p / (1 + p)

    from reviewlens.operators.scoring import svm_scorer

    scored = svm_scorer(reloaded)(rows.select("review_id", "text")).join(before, "review_id")
    assert scored.where((F.col("p_positive") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert "rawPrediction" not in scored.columns


def test_rows_spread_wider_stay_in_their_new_places(spark):
    sized, persisted = training.sized_for_fitting(spark.range(0, 40, 1, 2), rows_per_partition=10)
    assert sized.rdd.getNumPartitions() == 4
    assert sized.storageLevel.useMemory
    persisted.unpersist()


def test_tuning_picks_best_with_earliest_tie(spark, reviews):
    rows = training.training_rows(reviews)
    train = rows.where("split = 'train'")
    tuned = training.tune_svm(train, training.tfidf_features(), max_iter_grid=[5, 20], reg_param_grid=[0.01, 0.1])
    assert tuned.settings == [(5, 0.01), (5, 0.1), (20, 0.01), (20, 0.1)]
    best = max(tuned.mean_f1)
    assert tuned.best_index == tuned.mean_f1.index(best)
    assert all(0.0 <= m <= 1.0 for m in tuned.mean_f1)
    coefficients = training.svm_coefficients(spark, tuned.model)
    assert coefficients.count() == features.NUM_HASH_FEATURES + 1


@pytest.mark.parametrize("kind", ["tfidf", "count"])
def test_search_gives_the_models_of_single_fits(spark, reviews, kind):
    stages = training.tfidf_features() if kind == "tfidf" else training.count_features(12)
    train = training.assign_folds(training.training_rows(reviews).where("split = 'train'")).persist()
    tuned = training.tune_svm(train.drop("fold"), stages, max_iter_grid=[2, 5], reg_param_grid=[0.01])

    def single(rows, setting):
        return Pipeline(stages=[*stages, training.svm(*setting)]).fit(rows)

    for setting, mean_f1 in zip(tuned.settings, tuned.mean_f1, strict=True):
        by_fold = []
        for fold in range(3):
            held_out = single(train.where(F.col("fold") != fold), setting).transform(train.where(F.col("fold") == fold))
            by_fold.append(weighted_f1(held_out.select("label", F.col("prediction").cast("int")), [0, 1]).first().f1)
        assert mean_f1 == pytest.approx(sum(by_fold) / 3)
    expected, found = single(train, tuned.settings[tuned.best_index]).stages[-1], tuned.model.stages[-1]
    assert np.allclose(found.coefficients.toArray(), expected.coefficients.toArray(), atol=1e-9)
    assert found.intercept == pytest.approx(expected.intercept)
    train.unpersist()


def test_all_settings_and_folds_share_each_pass_over_the_rows(spark, reviews, monkeypatch):
    passes, sums = [], hinge.hinge_sums

    def counted(blocks, weights, *args):
        passes.append(weights.shape[1])
        return sums(blocks, weights, *args)

    monkeypatch.setattr(hinge, "hinge_sums", counted)
    train = training.training_rows(reviews).where("split = 'train'")
    training.tune_svm(train, training.tfidf_features(), max_iter_grid=[6], reg_param_grid=[0.01, 0.1])
    alone, passes[:] = list(passes), []
    training.tune_svm(train, training.tfidf_features(), max_iter_grid=[2, 4, 6], reg_param_grid=[0.01, 0.1])
    assert passes == alone
    # Two strengths, each on all rows and without one of three folds.
    assert passes[0] == 8


def test_sums_of_several_tasks_are_those_of_one(spark):
    rows = [(["a"] * (i % 5) + ["b", f"t{i % 400}"], i % 2, i % 3) for i in range(900)]
    counted = features.hashing_tf("filtered", "tf").transform(spark.createDataFrame(rows, "filtered array<string>, label int, fold int"))
    weights, offsets, left_out = np.random.default_rng(1).normal(size=(10_000, 2)), np.array([0.1, -0.1]), np.array([-1, 1])
    ranks = np.arange(10_000)
    one, several = (hinge.hinge_sums(hinge.count_blocks(counted.repartition(n), "tf", ranks), weights, offsets, left_out) for n in (1, 5))
    for model in (0, 1):
        assert one[model][0] == pytest.approx(several[model][0])
        assert (one[model][1] == several[model][1]).all()


def test_passes_move_counts_without_zeros(spark):
    rows = [([f"t{i % 300}", f"t{i % 7}", "b", "b"], i % 2, i % 3) for i in range(900)]
    counted = features.hashing_tf("filtered", "tf").transform(spark.createDataFrame(rows, "filtered array<string>, label int, fold int").coalesce(1)).persist()
    blocks = hinge.count_blocks(counted, "tf", np.arange(10_000)[::-1])
    assert sum(len(pickle.dumps(block, protocol=5)) for block in blocks.collect()) < 900 * hinge.TABLE_COLUMNS / 4

    weights, offsets = np.random.default_rng(2).normal(size=(10_000, 2)), np.array([0.2, -0.3])
    found = hinge.hinge_sums(blocks, weights, offsets, np.array([-1, 2]))
    taken = counted.collect()
    counts = np.array([row.tf.toArray()[::-1] for row in taken])
    signs, folds = np.array([2 * row.label - 1 for row in taken]), np.array([row.fold for row in taken])
    for model, left_out in enumerate([-1, 2]):
        slack = 1 - signs * (counts @ weights[:, model] + offsets[model])
        short = (slack > 0) & (folds != left_out)
        assert found[model][0] == pytest.approx(slack[short].sum())
        assert (found[model][1] == np.append(-signs[short] @ counts[short], -signs[short].sum())).all()
    counted.unpersist()


def test_count_features_fit_per_fold(spark, reviews):
    rows = training.training_rows(reviews)
    tuned = training.tune_svm(
        rows.where("split = 'train'"), training.count_features(5), max_iter_grid=[5], reg_param_grid=[0.01]
    )
    assert len(tuned.model.stages[0].vocabulary) == 5


def test_vocabulary_only_sees_training_rows(spark, sf0001):
    from reviewlens.plans import tables, text_prep

    vocab = {r.term for r in text_prep.fit_vocabulary(spark, sf0001).collect()}
    rows = training.training_rows(tables.reviews(spark, sf0001))
    train_terms = {
        r.term for r in rows.where("split = 'train'").select(F.explode("filtered").alias("term")).distinct().collect()
    }
    held_out_only = {
        r.term for r in rows.where("split <> 'train'").select(F.explode("filtered").alias("term")).distinct().collect()
    } - train_terms
    assert vocab <= train_terms
    assert held_out_only and not (vocab & held_out_only)


def test_balance_before_split_option(spark, sf0001):
    from reviewlens.plans import modeling

    default = modeling.model_rows(spark, sf0001)
    balanced = modeling.model_rows(spark, sf0001, balance="all")
    counts = {r.label: r["count"] for r in balanced.groupBy("label").count().collect()}
    minority = min(r["count"] for r in default.groupBy("label").count().collect())
    assert min(counts.values()) == minority
    assert {r.split for r in balanced.select("split").distinct().collect()} == {"train", "validation", "test"}
    with pytest.raises(ValueError):
        modeling.model_rows(spark, sf0001, balance="some")
