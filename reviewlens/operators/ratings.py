"""Business ratings corrected for harsh and generous reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_output_dir
from reviewlens.sources.sinks import remove_folder

#: Ratings that reviewers can give; other values are errors.
RATING_STEPS = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
#: The search ends when the remaining error has shrunk to this share of the first.
TOLERANCE = 1e-10
MAX_STEPS = 1_000


def _through_reviewers(pairs: DataFrame, value: Column, strength: float) -> DataFrame:
    """``business_id, shared``: what each business's reviewers take over of the summed ``value`` of their ratings."""
    reviewers = pairs.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + strength)).alias("offset"))
    return pairs.join(reviewers, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("offset")).alias("shared"))


def adjusted_business_ratings(reviews: DataFrame, businesses: DataFrame, strength: float = 5.0) -> DataFrame:
    """Rate known businesses as if all reviewers were equally strict.

    A rating is taken as the mean of all ratings plus an offset of the business
    plus an offset of the reviewer.  The offsets minimise the squared errors
    plus ``strength`` times the squared offsets, so few ratings move a business
    little.  Ratings off the half-star grid take no part.

    Reviewers' offsets follow from those of the businesses, which leaves one
    linear system over the businesses.  It is solved by conjugate gradients:
    each step passes the businesses' values to their reviewers and back, as two
    aggregations over the distinct pairs of business and reviewer.  Every step is
    written, so a lost executor repeats at most one.
    """
    if strength <= 0:
        raise ValueError("strength must be above 0")
    spark = reviews.sparkSession
    folder = new_output_dir(spark, "ratings")
    names = businesses.select("business_id", "name").dropDuplicates(["business_id"])
    rated = reviews.where(F.col("stars").isin(RATING_STEPS)).groupBy("business_id", "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    rated.join(names, "business_id", "left_semi").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    total = pairs.agg(F.sum("stars").alias("stars"), F.sum("n").alias("n")).first()
    mean = total.stars / total.n if total.n else 0.0

    damped = F.col("n") + F.lit(float(strength))
    excess = F.col("stars") - mean * F.col("n")
    first = pairs.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    first = first.join(_through_reviewers(pairs, excess, strength), "business_id").withColumn("rest", excess - F.col("shared"))
    first.select("business_id", "n", "stars", F.lit(0.0).alias("offset"), "rest", (F.col("rest") / damped).alias("direction")).write.parquet(f"{folder}/step-0")
    state = spark.read.parquet(f"{folder}/step-0")

    def error(of: DataFrame) -> float:
        return of.agg(F.sum(F.col("rest") * F.col("rest") / damped)).first()[0] or 0.0

    left = start = error(state)
    step = 0
    while left > start * TOLERANCE**2:
        step += 1
        if step > MAX_STEPS:
            raise RuntimeError(f"business offsets did not settle in {MAX_STEPS} steps")
        values = pairs.join(state.select("business_id", "direction"), "business_id")
        shared = _through_reviewers(values, F.col("n") * F.col("direction"), strength)
        state.join(shared, "business_id").withColumn("image", damped * F.col("direction") - F.col("shared")).drop("shared").write.parquet(f"{folder}/step-{step}")
        remove_folder(spark, f"{folder}/step-{step - 1}")
        written = spark.read.parquet(f"{folder}/step-{step}")
        length = left / written.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = written.select("business_id", "n", "stars", "direction", (F.col("offset") + length * F.col("direction")).alias("offset"),
                               (F.col("rest") - length * F.col("image")).alias("rest"))
        before, left = left, error(moved)
        state = moved.withColumn("direction", F.col("rest") / damped + (left / before) * F.col("direction"))
    return state.join(names, "business_id").select(
        "business_id", "name", F.col("n").alias("ratings"), (F.col("stars") / F.col("n")).alias("mean_stars"), (F.col("offset") + mean).alias("adjusted_stars"))
