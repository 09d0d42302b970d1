import pytest

from reviewlens.functions.keyed import keyed_uniform
from reviewlens.operators import sampling


@pytest.fixture
def labelled(spark):
    # 300 reviews, a third of them negative, with every tenth review delivered twice.
    rows = [(f"id{i:04d}", 0 if i % 3 == 0 else 1) for i in range(300)]
    rows += [r for i, r in enumerate(rows) if i % 10 == 0]
    return spark.createDataFrame(rows, "review_id string, label int")


def test_keyed_uniform_known_value(spark):
    df = spark.createDataFrame([("abc",)], "review_id string")
    u = df.select(keyed_uniform("split", "review_id")).first()[0]
    assert u == pytest.approx(1345522274 / 2**32)


def test_splits_cover_and_ignore_partitioning(spark, labelled):
    a = sampling.train_valid_test_split(labelled).collect()
    b = sampling.train_valid_test_split(labelled.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert len(a) == labelled.count()
    assert {r.split for r in a} == {"train", "validation", "test"}
    tt = {r.review_id: r.split for r in sampling.train_test_split(labelled).collect()}
    for r in a:
        assert (r.split == "test") == (tt[r.review_id] == "test")
    by_id = {}
    for r in a:
        by_id.setdefault(r.review_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_id.values())


def test_sample_is_monotone_in_fraction(spark, labelled):
    small = {r.review_id for r in sampling.sample_rows(labelled, 0.2).collect()}
    large = {r.review_id for r in sampling.sample_rows(labelled, 0.5).collect()}
    assert small <= large


def test_class_counts_minority_and_tie(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1)], "review_id string, label int")
    got = {r.label: r.minority for r in sampling.class_counts(df).collect()}
    assert got == {0: True, 1: False}


def test_undersample_keeps_every_minority_row(spark, labelled):
    out = sampling.undersample(labelled)
    minority = labelled.where("label = 0").count()
    assert out.where("label = 0").count() == minority
    assert abs(out.where("label = 1").count() - minority) < minority * 0.5


def test_undersample_rejects_one_class(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "review_id string, label int")
    with pytest.raises(ValueError):
        sampling.undersample(df)
    with pytest.raises(ValueError):
        sampling.undersample_exact(df.where("false"))


def test_equal_classes_keep_everything(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0), ("d", 1)], "review_id string, label int")
    assert sampling.undersample(df).count() == 4
    assert sampling.undersample_exact(df).count() == 4


@pytest.mark.parametrize("bits", [2, 16])
def test_undersample_exact_matches_brute_force(spark, labelled, bits):
    got = sampling.undersample_exact(labelled, bits=bits)
    minority = labelled.where("label = 0").count()
    majority = sorted(
        ((r.u, r.review_id) for r in labelled.where("label = 1").select(
            "review_id", keyed_uniform("sample", "review_id").alias("u")).collect())
    )[:minority]
    want = sorted([r.review_id for r in labelled.where("label = 0").collect()] + [k for _, k in majority])
    assert sorted(r.review_id for r in got.collect()) == want
    assert got.where("label = 1").count() == minority


def test_folds_in_range(spark, labelled):
    folds = {r.fold for r in sampling.assign_folds(labelled).collect()}
    assert folds == {0, 1, 2}


def test_undersample_exact_with_a_hot_copy_group_at_the_cut(spark):
    # The majority review with the lowest draw is delivered 40 times, so the
    # cut for a minority of 5 falls inside its copies.
    ids = [f"m{i:03d}" for i in range(60)]
    draws = {r.review_id: r.u for r in spark.createDataFrame([(i,) for i in ids], "review_id string")
             .select("review_id", keyed_uniform("sample", "review_id").alias("u")).collect()}
    hot = min(ids, key=lambda i: (draws[i], i))
    rows = [(i, 1) for i in ids] + [(hot, 1)] * 39 + [(f"n{i}", 0) for i in range(5)]
    df = spark.createDataFrame(rows, "review_id string, label int")
    got = sorted(r.review_id for r in sampling.undersample_exact(df).collect())
    assert got == sorted([f"n{i}" for i in range(5)] + [hot] * 5)
    # A minority larger than the hot group takes all its copies and the next draws.
    rows = [(i, 1) for i in ids] + [(hot, 1)] * 39 + [(f"n{i}", 0) for i in range(45)]
    df = spark.createDataFrame(rows, "review_id string, label int")
    majority = sorted([(draws[i], i) for i in ids] + [(draws[hot], hot)] * 39)[:45]
    got = sorted(r.review_id for r in sampling.undersample_exact(df).where("label = 1").collect())
    assert got == sorted(i for _, i in majority)
