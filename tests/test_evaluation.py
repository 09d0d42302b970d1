import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from reviewlens.operators.evaluation import confusion_matrix, majority_baseline, weighted_f1


def _pairs(spark, counts):
    rows = [(l, p) for (l, p), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label int, prediction int")


def test_weighted_f1_worked_example(spark):
    df = _pairs(spark, {(0, 0): 55, (0, 1): 14, (1, 0): 39, (1, 1): 103})
    f1 = weighted_f1(df, [0, 1]).first().f1
    assert f1 == pytest.approx(0.755955, abs=1e-6)


def test_weighted_f1_matches_mllib(spark):
    df = _pairs(spark, {(0, 0): 5, (0, 2): 3, (1, 1): 4, (1, 0): 2, (2, 2): 9, (2, 1): 1})
    ours = weighted_f1(df, [0, 1, 2]).first().f1
    mllib = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        df.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    )
    assert ours == pytest.approx(mllib, abs=1e-12)


def test_never_predicted_class_adds_zero(spark):
    df = _pairs(spark, {(0, 1): 3, (1, 1): 7})
    assert weighted_f1(df, [0, 1]).first().f1 == pytest.approx(0.7 * 2 * 7 / 17)


def test_confusion_counts_sum(spark):
    df = _pairs(spark, {(0, 0): 2, (1, 0): 1})
    got = {(r.label, r.prediction): r["count"] for r in confusion_matrix(df).collect()}
    assert got == {(0, 0): 2, (1, 0): 1}


def test_grouped_f1(spark):
    df = _pairs(spark, {(0, 0): 1, (1, 1): 1}).withColumn("g", F.lit("a")).unionByName(
        _pairs(spark, {(0, 1): 1}).withColumn("g", F.lit("b"))
    )
    got = {r.g: (r.rows, r.f1) for r in weighted_f1(df, [0, 1], group_by=["g"]).collect()}
    assert got == {"a": (2, 1.0), "b": (1, 0.0)}


def test_majority_baseline_formula(spark):
    rows = [("train", 1)] * 5 + [("train", 0)] * 3 + [("test", 1)] * 6 + [("test", 0)] * 4
    df = spark.createDataFrame(rows, "split string, label int")
    out = majority_baseline(df).first()
    p = 0.6
    assert out.majority_label == 1
    assert out.f1 == pytest.approx(2 * p * p / (1 + p))
