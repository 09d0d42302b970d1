"""Why a classifier got reviews wrong."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators import features, training
from reviewlens.operators.arrays import explode_array
from reviewlens.session import new_output_dir


def explain_errors(model: PipelineModel, rows: DataFrame, k: int = 5) -> DataFrame:
    """Rows that a TF-IDF SVM gets wrong, with the ``k`` terms that pushed most towards the wrong class.

    ``rows`` holds ``review_id, label, filtered``.  A term pushes by the weight
    of its hash bucket times the row's value there, so terms that share a bucket
    push alike.  Terms that push the right way are never listed.  Copies of a
    review are explained once and returned as often as they came.
    """
    spark = rows.sparkSession
    predicted = training.predict(model, rows).where(F.col("prediction") != F.col("label"))
    folder = new_output_dir(spark, "errors")
    predicted.groupBy("review_id").agg(
        F.first("label").alias("label"), F.first(F.get(vector_to_array("rawPrediction"), F.lit(1))).alias("margin"),
        F.first("filtered").alias("filtered"), F.count("*").alias("copies"),
    ).write.parquet(folder)
    wrong = spark.read.parquet(folder)

    hashing, weighting = model.stages[0], model.stages[1]
    terms = explode_array(wrong, "filtered", "term", ["review_id", "label"]).groupBy("review_id", "label", "term").count()
    hashed = hashing.transform(terms.withColumn(hashing.getInputCol(), F.array("term")))
    placed = features.vector_entries(hashed, hashing.getOutputCol(), "feature", "_one", ["review_id", "label", "term", "count"])
    # One weight per hash bucket, however many reviews there are.
    weights = training.svm_coefficients(spark, model).join(features.idf_table(spark, weighting).withColumnRenamed("bucket", "feature"), "feature")
    value = F.sum("count").over(Window.partitionBy("review_id", "feature")) * F.col("idf")
    pushes = placed.join(F.broadcast(weights), "feature").withColumn("push", F.col("coefficient") * value)
    misled = pushes.withColumn("push", F.when(F.col("label") == 0, F.col("push")).otherwise(-F.col("push"))).where("push > 0")
    strongest = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("push")).alias("order"), "term"))), 1, k)
    listed = misled.groupBy("review_id").agg(strongest["term"].alias("terms"))
    explained = wrong.join(listed, "review_id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return explained.select("review_id", "label", "margin", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
