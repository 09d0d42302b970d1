"""Reviews worth quoting in a business's report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.membership import split_by_keys
from reviewlens.session import new_output_dir


def business_quotes(scored: DataFrame, reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """The most useful positive and negative review of each known business, with its whole text.

    ``scored`` holds ``review_id, business_id, sentiment, useful, date``.  Ties
    go to the latest review, then to the lowest id; reviews without votes or
    date come last.  Reviews are chosen by these narrow columns, combined in
    every task, and only the texts of chosen ones are shuffled.
    """
    spark = scored.sparkSession
    names = businesses.select("business_id", "name").dropDuplicates(["business_id"])
    worth = F.struct(F.col("useful").isNull(), -F.col("useful"), F.col("date").isNull(), -F.unix_micros("date"), F.col("review_id").alias("review_id"))
    # Conditional aggregates, as a filter on the sentiment would be pushed into the scan and score every text twice.
    best = scored.groupBy("business_id").agg(*[F.min(F.when(F.col("sentiment") == s, worth))["review_id"].alias(s) for s in ("positive", "negative")])
    chosen = best.unpivot("business_id", ["positive", "negative"], "sentiment", "review_id").where(F.col("review_id").isNotNull())
    folder = new_output_dir(spark, "quotes")
    chosen.join(names, "business_id").write.parquet(folder)
    chosen = spark.read.parquet(folder)
    quoted = split_by_keys(reviews.select("review_id", "useful", "date", "text"), chosen, "review_id")[1].dropDuplicates(["review_id"])
    return chosen.join(quoted, "review_id").select("business_id", "name", "sentiment", "review_id", "useful", "date", "text")
