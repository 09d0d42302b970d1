"""Runnable reports over the review tables: each takes ``(spark, data_dir)``.

Scoring uses the default lexicon scorer with the 0.7 confidence threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import binary_label, encode_sentiment, ternary_label
from reviewlens.operators import aspects, cleaning, quotes, ratings, reports, scoring
from reviewlens.operators.evaluation import confusion_matrix as confusion_counts
from reviewlens.operators.evaluation import weighted_f1 as weighted_f1_of
from reviewlens.operators.evaluation import weighted_f1_from_counts
from reviewlens.operators.training import filtered_tokens
from reviewlens.plans import sql_common, tables

THRESHOLD = 0.7


def scored_reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Every review with non-NULL text, scored by the lexicon and thresholded."""
    scorer = scoring.lexicon_scorer(tables.lexicon(spark, data_dir))
    return scoring.score_reviews(tables.reviews(spark, data_dir), scorer, THRESHOLD, columns)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review records with the declared schema, unchanged."""
    return tables.raw_reviews(spark, data_dir)


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business records with the declared schema, unchanged."""
    return tables.businesses(spark, data_dir)


def drop_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a value in every column."""
    return cleaning.drop_incomplete(tables.raw_reviews(spark, data_dir))


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review_id."""
    return cleaning.deduplicate_reviews(tables.raw_reviews(spark, data_dir))


def preview_reviews(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` reviews by review_id, ranked."""
    return reports.preview(
        tables.raw_reviews(spark, data_dir), n, "review_id", ["review_id", "business_id", "stars", "text"]
    )


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed category of each business record (split at ", ", empty pieces kept)."""
    return reports.explode_categories(tables.businesses(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact category string is listed across business records, most first."""
    return reports.category_counts(tables.businesses(spark, data_dir))


def businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records per state as stored (NULL one group), most first."""
    return reports.businesses_by_state(tables.businesses(spark, data_dir))


def reviews_of_unknown_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose business id matches no business record; the inner joins drop them."""
    return reports.reviews_of_unknown_businesses(
        tables.raw_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def score_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon hit counts and p_positive per review with text."""
    scored = scoring.score_sentiment_lexicon(
        tables.reviews(spark, data_dir).select("review_id", "text"), tables.lexicon(spark, data_dir)
    )
    return scored.select("review_id", "positive_hits", "negative_hits", "p_positive")


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with text labelled positive, neutral or negative by the lexicon scorer."""
    return scored_reviews(spark, data_dir)


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's raw text as one document span for the scoring stages."""
    return scoring.assemble_documents(tables.reviews(spark, data_dir))


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 512-wide normalised hashed-token embedding per review with text."""
    docs = tables.reviews(spark, data_dir).where(F.col("text").isNotNull()).select("review_id", "text")
    return scoring.embed_documents(docs).select("review_id", "embedding")


def business_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reviews per business id and label, unknown and NULL ids included."""
    return reports.business_sentiment_counts(scored_reviews(spark, data_dir))


def top_positive_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses with the most positive reviews, by raw count, named."""
    return reports.top_positive_businesses(
        scored_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def top_negative_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses with the most negative reviews, by raw count, named."""
    return reports.top_negative_businesses(
        scored_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def join_reviews_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored review with its business's state."""
    return reports.join_reviews_businesses(
        scored_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def state_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined reviews per state and label."""
    return reports.state_sentiment_counts(
        scored_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def state_sentiment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state with fixed negative, neutral and positive counts."""
    return reports.state_sentiment_table(scored_reviews(spark, data_dir), tables.businesses(spark, data_dir))


def business_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known business: name, state, label counts and positive share."""
    return reports.business_sentiment_summary(
        scored_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def category_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reviews per business category and label."""
    return reports.category_sentiment_counts(
        scored_reviews(spark, data_dir), tables.businesses(spark, data_dir)
    )


def monthly_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reviews per UTC month of writing and label."""
    scored = scored_reviews(spark, data_dir, ["review_id", "business_id", "stars", "date"])
    return reports.monthly_sentiment_counts(scored)


def business_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known business's share of positive reviews from year to year, with its change."""
    scored = scored_reviews(spark, data_dir, ["review_id", "business_id", "date"])
    return reports.business_sentiment_trend(scored, tables.businesses(spark, data_dir))


def category_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms of each category that most set its negative reviews apart from its positive ones."""
    complete = cleaning.drop_incomplete(tables.reviews(spark, data_dir))
    labelled = complete.select("business_id", binary_label("stars").alias("label"), filtered_tokens("text").alias("filtered"))
    return reports.category_complaint_terms(labelled, tables.businesses(spark, data_dir))


def adjusted_business_ratings_job(spark: SparkSession, data_dir: str, strength: float = 5.0) -> DataFrame:
    """Each known business's mean stars, and its stars after correcting for strict and generous reviewers."""
    return ratings.adjusted_business_ratings(tables.raw_reviews(spark, data_dir), tables.businesses(spark, data_dir), strength)


def aspect_sentiment_job(spark: SparkSession, data_dir: str, aspect_words: list[str] | None = None) -> DataFrame:
    """What customers praise and criticise at each known business, by the sentences that mention it."""
    scorer = scoring.lexicon_scorer(tables.lexicon(spark, data_dir))
    return aspects.aspect_sentiment(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir), tables.lemmas(spark, data_dir), scorer, aspect_words, THRESHOLD)


def business_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most useful positive and negative review of each known business, to quote in its report."""
    scored = scored_reviews(spark, data_dir, ["review_id", "business_id", "useful", "date"])
    return quotes.business_quotes(scored, tables.raw_reviews(spark, data_dir), tables.businesses(spark, data_dir))


def labelled_predictions(scored: DataFrame) -> DataFrame:
    """Three-class star label against the encoded predicted sentiment."""
    return scored.select(
        "business_id",
        ternary_label("stars").alias("label"),
        encode_sentiment("sentiment").alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-derived three-class labels against the scorer's labels."""
    return confusion_counts(labelled_predictions(scored_reviews(spark, data_dir)))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the scorer against star-derived three-class labels."""
    return weighted_f1_of(labelled_predictions(scored_reviews(spark, data_dir)), [0, 1, 2]).select("f1")


def lexicon_f1_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class weighted F1 of the scorer per business state.

    Predictions are counted per (business, label, prediction) first, so the
    join with businesses sees compact counts and the hot business is combined
    map-side.
    """
    per_business = (
        labelled_predictions(scored_reviews(spark, data_dir))
        .where(F.col("business_id").isNotNull())
        .groupBy("business_id", "label", "prediction")
        .count()
    )
    per_state = (
        per_business.join(tables.businesses(spark, data_dir).select("business_id", "state"), "business_id")
        .groupBy("state", "label", "prediction")
        .agg(F.sum("count").alias("count"))
    )
    return weighted_f1_from_counts(per_state, [0, 1, 2], group_by=["state"]).select("state", "rows", "f1")


def sentiment_by_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorer label counts and mean p_positive per stored star rating."""
    return reports.sentiment_by_star_rating(scored_reviews(spark, data_dir))


def business_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known business's overall stars against its reviews' stars and positive share."""
    return reports.business_rating_agreement(scored_reviews(spark, data_dir), tables.businesses(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, distinct businesses and positive share per reviewer."""
    scored = scored_reviews(spark, data_dir, ["review_id", "user_id", "business_id", "stars"])
    return reports.reviewer_activity(scored)


# Reference SQL (DuckDB over the same tables) stating what each report returns.

READ_REVIEWS_SQL = f"SELECT {sql_common.REVIEW_COLUMNS} FROM reviews"

READ_BUSINESSES_SQL = "SELECT * FROM businesses"

DROP_INCOMPLETE_REVIEWS_SQL = f"SELECT {sql_common.REVIEW_COLUMNS} FROM ({sql_common.COMPLETE_REVIEWS}) c"

DEDUPLICATE_REVIEWS_SQL = f"SELECT DISTINCT {sql_common.REVIEW_COLUMNS} FROM reviews"

PREVIEW_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS rank, review_id, business_id, stars, text
FROM (SELECT * FROM reviews ORDER BY review_id LIMIT 20) h
"""

EXPLODE_CATEGORIES_SQL = """
SELECT business_id, unnest(string_split(categories, ', ')) AS category
FROM businesses WHERE categories IS NOT NULL
"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS count FROM ({EXPLODE_CATEGORIES_SQL}) e
GROUP BY category ORDER BY count DESC, category
"""

BUSINESSES_BY_STATE_SQL = """
SELECT state, count(*) AS count FROM businesses GROUP BY state ORDER BY count DESC, state NULLS FIRST
"""

REVIEWS_OF_UNKNOWN_BUSINESSES_SQL = """
SELECT r.review_id, r.business_id FROM reviews r
WHERE r.business_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
"""

SCORE_SENTIMENT_LEXICON_SQL = f"""
SELECT review_id, positive_hits, negative_hits, p_positive FROM ({sql_common.SCORED_LABELLED}) s
"""

SCORE_REVIEWS_SQL = f"""
SELECT review_id, business_id, stars, p_positive, sentiment FROM ({sql_common.SCORED_LABELLED}) s
"""

ASSEMBLE_DOCUMENTS_SQL = """
SELECT review_id, text AS document, 0 AS begin, CAST(length(text) - 1 AS INTEGER) AS "end"
FROM reviews WHERE text IS NOT NULL
"""

BUSINESS_SENTIMENT_COUNTS_SQL = f"""
SELECT business_id, sentiment, count(*) AS count FROM ({sql_common.SCORED_LABELLED}) s
GROUP BY business_id, sentiment
"""


def _top_businesses_sql(sentiment: str) -> str:
    return f"""
SELECT t.business_id, b.name AS business_name, t.count
FROM (SELECT business_id, count FROM ({BUSINESS_SENTIMENT_COUNTS_SQL}) c
      WHERE sentiment = '{sentiment}'
      ORDER BY count DESC, business_id NULLS FIRST LIMIT 10) t
JOIN businesses b ON b.business_id = t.business_id
ORDER BY t.count DESC, t.business_id
"""


TOP_POSITIVE_BUSINESSES_SQL = _top_businesses_sql("positive")

TOP_NEGATIVE_BUSINESSES_SQL = _top_businesses_sql("negative")

JOIN_REVIEWS_BUSINESSES_SQL = f"""
SELECT s.review_id, s.business_id, b.state, s.sentiment
FROM ({sql_common.SCORED_LABELLED}) s JOIN businesses b ON b.business_id = s.business_id
"""

STATE_SENTIMENT_COUNTS_SQL = f"""
SELECT state, sentiment, count(*) AS count FROM ({JOIN_REVIEWS_BUSINESSES_SQL}) j
GROUP BY state, sentiment
"""

STATE_SENTIMENT_PIVOT_SQL = f"""
SELECT state,
       CAST(sum(CASE WHEN sentiment = 'negative' THEN count ELSE 0 END) AS BIGINT) AS negative,
       CAST(sum(CASE WHEN sentiment = 'neutral' THEN count ELSE 0 END) AS BIGINT) AS neutral,
       CAST(sum(CASE WHEN sentiment = 'positive' THEN count ELSE 0 END) AS BIGINT) AS positive
FROM ({STATE_SENTIMENT_COUNTS_SQL}) c GROUP BY state
"""

BUSINESS_SENTIMENT_SUMMARY_SQL = f"""
SELECT b.business_id, b.name, b.state, count(*) AS reviews,
       count(*) FILTER (WHERE s.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE s.sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE s.sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE s.sentiment = 'positive') / count(*) AS positive_share
FROM ({sql_common.SCORED_LABELLED}) s
JOIN (SELECT DISTINCT business_id, name, state FROM businesses) b ON b.business_id = s.business_id
GROUP BY b.business_id, b.name, b.state
"""

CATEGORY_SENTIMENT_COUNTS_SQL = f"""
WITH cats AS (
  SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category
  FROM businesses WHERE categories IS NOT NULL
)
SELECT c.category, s.sentiment, count(*) AS count
FROM ({sql_common.SCORED_LABELLED}) s JOIN cats c ON c.business_id = s.business_id
GROUP BY c.category, s.sentiment
"""

MONTHLY_SENTIMENT_COUNTS_SQL = f"""
SELECT strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS month, sentiment, count(*) AS count
FROM ({sql_common.SCORED_LABELLED}) s GROUP BY 1, 2
"""

LABELLED_PREDICTIONS_SQL = f"""
SELECT business_id, {sql_common.TERNARY_LABEL} AS label,
       CAST(CASE WHEN sentiment = 'negative' THEN 0 WHEN sentiment = 'neutral' THEN 1 ELSE 2 END AS INTEGER)
         AS prediction
FROM ({sql_common.SCORED_LABELLED}) s
"""

CONFUSION_MATRIX_SQL = f"""
SELECT label, prediction, count(*) AS count FROM ({LABELLED_PREDICTIONS_SQL}) p GROUP BY label, prediction
"""

WEIGHTED_F1_SQL = f"SELECT f1 FROM ({sql_common.weighted_f1(CONFUSION_MATRIX_SQL, [0, 1, 2])}) f"

LEXICON_F1_BY_STATE_SQL = sql_common.weighted_f1(
    f"""
SELECT b.state, p.label, p.prediction, count(*) AS count
FROM ({LABELLED_PREDICTIONS_SQL}) p JOIN businesses b ON b.business_id = p.business_id
GROUP BY b.state, p.label, p.prediction
""",
    [0, 1, 2],
    group="state",
)

SENTIMENT_BY_STAR_RATING_SQL = f"""
SELECT stars, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       avg(p_positive) AS mean_p_positive
FROM ({sql_common.SCORED_LABELLED}) s GROUP BY stars
"""

BUSINESS_RATING_AGREEMENT_SQL = f"""
SELECT b.business_id, b.name, b.business_stars, count(*) AS reviews, avg(s.stars) AS mean_review_stars,
       count(*) FILTER (WHERE s.sentiment = 'positive') / count(*) AS positive_share
FROM ({sql_common.SCORED_LABELLED}) s
JOIN (SELECT DISTINCT business_id, name, stars AS business_stars FROM businesses) b
  ON b.business_id = s.business_id
GROUP BY b.business_id, b.name, b.business_stars
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM ({sql_common.SCORED_LABELLED}) s GROUP BY user_id
"""

BUSINESS_SENTIMENT_TREND_SQL = f"""
WITH y AS (SELECT business_id, CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS reviews,
                  count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
           FROM ({sql_common.SCORED_LABELLED}) s WHERE business_id IS NOT NULL GROUP BY ALL)
SELECT b.business_id, b.name, y.year, y.reviews, y.positive_share,
       y.positive_share - lag(y.positive_share) OVER (PARTITION BY b.business_id ORDER BY y.year) AS change
FROM y JOIN (SELECT DISTINCT business_id, name FROM businesses) b ON b.business_id = y.business_id
"""

CATEGORY_COMPLAINT_TERMS_SQL = f"""
WITH c AS (SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category FROM businesses),
     r AS (SELECT c.category, {sql_common.BINARY_LABEL} AS label, list_distinct({sql_common.filtered()}) AS terms
           FROM ({sql_common.COMPLETE_REVIEWS}) v JOIN c ON c.business_id = v.business_id),
     n AS (SELECT category, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives
           FROM r GROUP BY category),
     t AS (SELECT category, term, count(*) FILTER (WHERE label = 0) AS negative, count(*) FILTER (WHERE label = 1) AS positive
           FROM (SELECT category, label, unnest(terms) AS term FROM r) u GROUP BY category, term),
     d AS (SELECT *, negative::HUGEINT * positives - positive::HUGEINT * negatives AS lead
           FROM t JOIN n USING (category) WHERE negatives > 0 AND positives > 0)
SELECT category, CAST(rank AS INTEGER) AS rank, term, negative / negatives AS negative_share, positive / positives AS positive_share
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY lead DESC, term) AS rank FROM d WHERE lead > 0) k
WHERE rank <= 10
"""

BUSINESS_QUOTES_SQL = f"""
WITH s AS (SELECT DISTINCT review_id, business_id, sentiment FROM ({sql_common.SCORED_LABELLED}) l WHERE sentiment <> 'neutral'),
     q AS (SELECT s.business_id, s.sentiment, r.review_id, r.useful, r.date, r.text,
                  row_number() OVER (PARTITION BY s.business_id, s.sentiment
                                     ORDER BY r.useful DESC NULLS LAST, r.date DESC NULLS LAST, r.review_id) AS place
           FROM s JOIN (SELECT DISTINCT review_id, useful, date, text FROM reviews) r ON r.review_id = s.review_id)
SELECT q.business_id, b.name, q.sentiment, q.review_id, q.useful, CAST(q.date AT TIME ZONE 'UTC' AS TIMESTAMP) AS date, q.text
FROM q JOIN (SELECT DISTINCT business_id, name FROM businesses) b ON b.business_id = q.business_id WHERE q.place = 1
"""

_ASPECTS_LIST = "[" + ", ".join(f"'{aspect}'" for aspect in aspects.DEFAULT_ASPECTS) + "]"

ASPECT_SENTIMENT_SQL = f"""
WITH parts AS (SELECT business_id, unnest(string_split(regexp_replace(text, '([.!?])([ \\t\\r])', '\\1' || chr(10) || '\\2', 'g'), chr(10))) AS text
               FROM reviews WHERE text IS NOT NULL),
     sentences AS (SELECT row_number() OVER () AS n, business_id, regexp_extract_all(lower(text), '[a-z]+') AS terms FROM parts),
     words AS (SELECT n, business_id, unnest(terms) AS word FROM sentences),
     hits AS (SELECT n, sum(polarity) AS lead FROM words JOIN sentiment_lexicon ON term = word GROUP BY n),
     named AS (SELECT n, business_id, word AS aspect FROM words WHERE list_contains({_ASPECTS_LIST}, word)
               UNION SELECT n, business_id, l.lemma FROM words JOIN lemma_dictionary l ON l.word = words.word WHERE list_contains({_ASPECTS_LIST}, l.lemma)),
     scored AS (SELECT named.*, 1.0 / (1.0 + exp(-coalesce(lead, 0))) AS p FROM named LEFT JOIN hits ON hits.n = named.n)
SELECT b.business_id, b.name, aspect, count(*) AS mentions, count(*) FILTER (WHERE p >= 0.7) AS positive,
       count(*) FILTER (WHERE p < 0.7 AND 1.0 - p < 0.7) AS neutral, count(*) FILTER (WHERE 1.0 - p >= 0.7) AS negative
FROM scored JOIN (SELECT DISTINCT business_id, name FROM businesses) b ON b.business_id = scored.business_id
GROUP BY b.business_id, b.name, aspect
"""
