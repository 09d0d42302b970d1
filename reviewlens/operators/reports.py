"""Business, state, category and month reports over scored reviews.

Scored reviews are large and skewed (one business can hold a large share of
all reviews); businesses are much smaller but still grow with the data.  Every
report that only needs counts therefore aggregates the scored reviews per
``(business_id, ...)`` first.  That aggregation is partial on the map side, so
a hot business costs one combined row per task, and only the compact counts
meet the business table in the join.  Reports that must return one row per
review (``join_reviews_businesses``) keep the plain join and rely on adaptive
execution to split a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import SENTIMENTS
from reviewlens.operators.arrays import explode_array
from reviewlens.operators.ranking import top_k_per_group


def explode_categories(businesses: DataFrame) -> DataFrame:
    """One row per listed category, split at every ", "; empty pieces are kept."""
    return explode_array(
        businesses.where(F.col("categories").isNotNull()),
        F.split(F.col("categories"), ", ", -1),
        "category",
        ["business_id"],
    )


def category_counts(businesses: DataFrame) -> DataFrame:
    """Occurrences of each exact category string, most frequent first."""
    return (
        explode_categories(businesses)
        .groupBy("category")
        .count()
        .orderBy(F.desc("count"), F.asc("category"))
    )


def businesses_by_state(businesses: DataFrame) -> DataFrame:
    """Business records per state as stored (NULL one group), most first."""
    return (
        businesses.groupBy("state")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("state"))
    )


def business_sentiment_counts(scored: DataFrame) -> DataFrame:
    """Scored reviews per (business_id, sentiment); NULL and unknown ids included."""
    return scored.groupBy("business_id", "sentiment").count()


def label_counts_per_business(scored: DataFrame) -> DataFrame:
    """One row per business_id (NULL one row): reviews and a count column per label.

    This is the compact table every business, state and category report is
    built from.  The aggregation is partial per task, so a hot business is
    combined map-side, and its output is hash-partitioned by business_id, so
    a sort-merge join with businesses needs no second shuffle of this side.
    """
    return scored.groupBy("business_id").agg(
        F.count("*").alias("reviews"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).alias(s) for s in SENTIMENTS],
    )


def _long_form(wide: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., sentiment, count) rows with count at least 1 from per-label columns."""
    return (
        wide.unpivot(keys, SENTIMENTS, "sentiment", "count")
        .where(F.col("count") > 0)
        .select(*keys, "sentiment", F.col("count").cast("bigint"))
    )


def _top_named(per_business: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    top = (
        per_business.where(F.col("count") > 0)
        .orderBy(F.desc("count"), F.asc_nulls_first("business_id"))
        .limit(k)
    )
    names = businesses.select("business_id", F.col("name").alias("business_name"))
    # Only the few chosen rows move to one task to be sorted; the scan of
    # businesses and the join before it stay parallel.
    return (
        names.join(F.broadcast(top), "business_id", "inner")
        .select("business_id", "business_name", "count")
        .repartition(1)
        .sortWithinPartitions(F.desc("count"), F.asc("business_id"))
    )


def top_businesses(label_counts: DataFrame, businesses: DataFrame, sentiment: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most reviews of ``sentiment``, named.

    ``label_counts`` is :func:`label_counts_per_business`.  The top ``k``
    groups are chosen first (ties by business_id, NULL first) and only then
    joined to businesses, so NULL or unknown ids leave gaps and a business
    stored twice appears twice.  The chosen side holds at most ``k`` rows, so
    it is the one broadcast.  Labels are counted with conditional aggregates
    rather than a filter, so the optimizer has no predicate on the computed
    sentiment to push below the aggregation into the scoring scan.
    """
    per_business = label_counts.select("business_id", F.col(sentiment).alias("count"))
    return _top_named(per_business, businesses, k)


def top_positive_businesses(scored: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    return top_businesses(label_counts_per_business(scored), businesses, "positive", k)


def top_negative_businesses(scored: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    return top_businesses(label_counts_per_business(scored), businesses, "negative", k)


def join_reviews_businesses(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each scored review with its business's state (inner join on business_id)."""
    return scored.select("review_id", "business_id", "sentiment").join(
        businesses.select("business_id", "state"), "business_id", "inner"
    ).select("review_id", "business_id", "state", "sentiment")


def state_label_counts(label_counts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per state as stored (NULL one group): a count column per label, 0 where absent.

    A business stored in k identical rows counts its reviews k times, as the
    row-level join does.
    """
    return (
        label_counts.where(F.col("business_id").isNotNull())
        .join(businesses.select("business_id", "state"), "business_id", "inner")
        .groupBy("state")
        .agg(*[F.sum(s).cast("bigint").alias(s) for s in SENTIMENTS])
    )


def state_sentiment_table(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per state with fixed negative, neutral and positive columns."""
    return state_label_counts(label_counts_per_business(scored), businesses)


def state_sentiment_counts(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Joined reviews per (state, sentiment), computed from per-business counts."""
    return _long_form(state_sentiment_table(scored, businesses), ["state"])


def state_sentiment_pivot(state_counts: DataFrame) -> DataFrame:
    """Pivot long (state, sentiment, count) rows to fixed label columns (0 when absent)."""
    return (
        state_counts.groupBy("state")
        .pivot("sentiment", SENTIMENTS)
        .agg(F.sum("count"))
        .fillna(0, subset=SENTIMENTS)
        .select("state", *[F.col(s).cast("bigint").alias(s) for s in SENTIMENTS])
    )


def business_sentiment_summary(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per known business: name, state, review count, counts per label and positive share."""
    per_business = label_counts_per_business(scored).where(F.col("business_id").isNotNull())
    names = businesses.select("business_id", "name", "state").dropDuplicates(["business_id"])
    return per_business.join(names, "business_id", "inner").select(
        "business_id",
        "name",
        "state",
        "reviews",
        "positive",
        "neutral",
        "negative",
        (F.col("positive") / F.col("reviews")).alias("positive_share"),
    )


def listed_categories(businesses: DataFrame) -> DataFrame:
    """``business_id, listed``: the different categories of each business that has any."""
    known = businesses.where(F.col("categories").isNotNull()).dropDuplicates(["business_id"])
    return known.select("business_id", F.array_distinct(F.split(F.col("categories"), ", ", -1)).alias("listed"))


def distinct_categories(businesses: DataFrame) -> DataFrame:
    """``business_id, category``: every category of each business once."""
    return explode_array(listed_categories(businesses), "listed", "category", ["business_id"])


def category_sentiment_counts(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Scored reviews per (category, sentiment); a review counts once per category of its business."""
    categories = distinct_categories(businesses)
    per_business = label_counts_per_business(scored).where(F.col("business_id").isNotNull())
    per_category = (
        per_business.join(categories, "business_id", "inner")
        .groupBy("category")
        .agg(*[F.sum(s).alias(s) for s in SENTIMENTS])
    )
    return _long_form(per_category, ["category"])


def utc_month(ts_col: str, session_time_zone: str) -> F.Column:
    """'YYYY-MM' of a timestamp's UTC calendar month, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(F.col(ts_col), session_time_zone), "yyyy-MM")


def category_complaint_terms(reviews: DataFrame, businesses: DataFrame, k: int = 10, tokens_col: str = "filtered") -> DataFrame:
    """The ``k`` terms of each category that most set its negative reviews apart from its positive ones.

    ``reviews`` holds ``business_id``, ``label`` (0 negative, 1 positive) and
    tokens.  A term's shares are those of a category's negative and positive
    reviews that hold it.  Terms are ranked by the difference, ties by term, and
    only terms more frequent in negative reviews count.  Within a category all
    differences have the same denominator, so their numerators, which are whole
    numbers, rank them exactly.

    Each review meets the categories of its business as one row, and its terms
    are counted per category at once: tasks hold counts for the terms of each
    category, which recur, and not for those of each business, which rarely do.
    """
    sums = [F.count_if(F.col("label") == 0).alias("negative"), F.count_if(F.col("label") == 1).alias("positive")]
    listed = reviews.select("business_id", "label", F.array_distinct(tokens_col).alias("terms")).join(listed_categories(businesses), "business_id")
    held = explode_array(explode_array(listed, "listed", "category", ["label", "terms"]), "terms", "term", ["category", "label"])
    terms = held.groupBy("category", "term").agg(*sums).where("negative > 0")
    per_business = reviews.groupBy("business_id").agg(*sums).join(distinct_categories(businesses), "business_id")
    totals = per_business.groupBy("category").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive")).where("negative > 0 AND positive > 0")
    totals = totals.select("category", F.col("negative").alias("negatives"), F.col("positive").alias("positives"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("negative", "positive", "negatives", "positives")}
    lead = wide["negative"] * wide["positives"] - wide["positive"] * wide["negatives"]
    ranked = top_k_per_group(terms.join(totals, "category").withColumn("lead", lead).where("lead > 0"), ["category"], [F.desc("lead"), F.asc("term")], k, salt_col="term")
    return ranked.select("category", "rank", "term", (F.col("negative") / F.col("negatives")).alias("negative_share"), (F.col("positive") / F.col("positives")).alias("positive_share"))


def utc_year(ts_col: str, session_time_zone: str) -> F.Column:
    """A timestamp's UTC calendar year, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(F.col(ts_col), session_time_zone))


def business_sentiment_trend(scored: DataFrame, businesses: DataFrame, date_col: str = "date") -> DataFrame:
    """Each known business's reviews and share of positive ones per UTC year of writing.

    ``change`` compares the share with that of the latest earlier year with
    reviews, however long ago; it is NULL in the first.  The window runs over a
    business's years, never over its reviews.
    """
    year = utc_year(date_col, scored.sparkSession.conf.get("spark.sql.session.timeZone"))
    per_year = scored.where(F.col("business_id").isNotNull()).groupBy("business_id", year.alias("year")).agg(
        F.count("*").alias("reviews"), (F.count_if(F.col("sentiment") == "positive") / F.count("*")).alias("positive_share"))
    names = businesses.select("business_id", "name").dropDuplicates(["business_id"])
    before = F.lag("positive_share").over(Window.partitionBy("business_id").orderBy("year"))
    return per_year.join(names, "business_id").select("business_id", "name", "year", "reviews", "positive_share", (F.col("positive_share") - before).alias("change"))


def monthly_sentiment_counts(scored: DataFrame, date_col: str = "date") -> DataFrame:
    """Scored reviews per (UTC month of writing, sentiment)."""
    tz = scored.sparkSession.conf.get("spark.sql.session.timeZone")
    return (
        scored.withColumn("month", utc_month(date_col, tz))
        .groupBy("month", "sentiment")
        .count()
    )


def reviews_of_unknown_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose non-NULL business_id matches no business record.

    The business side is reduced to its distinct ids first (a partial
    aggregation), so repeated business records never enlarge the join.
    """
    return (
        reviews.where(F.col("business_id").isNotNull())
        .select("review_id", "business_id")
        .join(businesses.select("business_id").distinct(), "business_id", "left_anti")
        .select("review_id", "business_id")
    )


def preview(df: DataFrame, n: int = 20, order_by: str = "review_id", columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-n and a merge of ``n`` rows
    per task; the rank is numbered over those ``n`` rows only.
    """
    cols = columns or df.columns
    head = df.select(*cols).orderBy(F.asc_nulls_first(order_by)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_first(order_by)))
    return head.select(rank.cast("int").alias("rank"), *cols)


def sentiment_by_star_rating(scored: DataFrame) -> DataFrame:
    """Per stored star rating (NULL and off-grid values included): label counts and mean p_positive.

    Shows how far the text scorer agrees with what reviewers rated.
    """
    return scored.groupBy("stars").agg(
        F.count("*").alias("reviews"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).alias(s) for s in ("positive", "neutral", "negative")],
        F.avg("p_positive").alias("mean_p_positive"),
    )


def business_rating_agreement(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per known business: its overall stars against its reviews' stars and positive share.

    Reviews are aggregated per business before the join, so a hot business
    is combined map-side; businesses are taken once per id.
    """
    per_business = (
        scored.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("stars").alias("mean_review_stars"),
            (F.count(F.when(F.col("sentiment") == "positive", 1)) / F.count("*")).alias("positive_share"),
        )
    )
    info = businesses.select("business_id", "name", F.col("stars").alias("business_stars")).dropDuplicates(
        ["business_id"]
    )
    return per_business.join(info, "business_id", "inner").select(
        "business_id", "name", "business_stars", "reviews", "mean_review_stars", "positive_share"
    )


def reviewer_activity(scored: DataFrame) -> DataFrame:
    """Per reviewer: reviews written, distinct businesses reviewed and positive share."""
    return scored.groupBy("user_id").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
        (F.count(F.when(F.col("sentiment") == "positive", 1)) / F.count("*")).alias("positive_share"),
    )
