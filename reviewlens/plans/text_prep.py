"""Runnable text, label, sampling and feature views: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import binary_label as binary_label_of
from reviewlens.functions.labels import ternary_label as ternary_label_of
from reviewlens.functions import text
from reviewlens.operators import approx, features, lemmas, sampling
from reviewlens.operators.arrays import explode_array
from reviewlens.operators.cleaning import drop_incomplete
from reviewlens.operators.ranking import top_k_per_group
from reviewlens.operators.training import filtered_tokens, training_rows
from reviewlens.plans import sql_common, tables

SAMPLE_FRACTION = 0.1
TOP_TERMS = 20


def _with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.reviews(spark, data_dir).where(F.col("text").isNotNull())


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review text with contractions expanded."""
    return _with_text(spark, data_dir).select("review_id", text.expand_contractions("text").alias("expanded"))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned text the classifiers read."""
    return _with_text(spark, data_dir).select("review_id", text.clean_text("text").alias("clean"))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each review's cleaned text."""
    return _with_text(spark, data_dir).select(
        "review_id", text.tokenize(text.clean_text("text")).alias("tokens")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    return _with_text(spark, data_dir).select(
        "review_id", filtered_tokens("text").alias("filtered")
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered tokens mapped to base forms with the lemma dictionary."""
    filtered = remove_stop_words(spark, data_dir)
    return lemmas.lemmatize(filtered, tables.lemmas(spark, data_dir), "filtered", "lemmas").select(
        "review_id", "lemmas"
    )


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-class label of every review's rating."""
    return tables.reviews(spark, data_dir).select("review_id", "stars", binary_label_of("stars").alias("label"))


def ternary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-class label of every review's rating."""
    return tables.reviews(spark, data_dir).select("review_id", "stars", ternary_label_of("stars").alias("label"))


def _labelled_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = drop_incomplete(tables.reviews(spark, data_dir))
    return complete.select("review_id", binary_label_of("stars").alias("label"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews per two-class label, with the minority class marked."""
    return sampling.class_counts(_labelled_complete(spark, data_dir))


def sample_reviews(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A reproducible 10% Bernoulli sample of complete reviews."""
    return sampling.sample_rows(drop_incomplete(tables.reviews(spark, data_dir)), fraction)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews balanced by keyed sampling of the majority class."""
    return sampling.undersample(_labelled_complete(spark, data_dir)).select("review_id", "label")


def undersample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews balanced exactly: as many majority rows as minority rows."""
    return sampling.undersample_exact(_labelled_complete(spark, data_dir)).select("review_id", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80/20 train/test assignment of every complete review."""
    complete = drop_incomplete(tables.reviews(spark, data_dir)).select("review_id")
    return sampling.train_test_split(complete)


def train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64/16/20 train/validation/test assignment of every complete review."""
    complete = drop_incomplete(tables.reviews(spark, data_dir)).select("review_id")
    return sampling.train_valid_test_split(complete)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three cross-validation folds over the training reviews."""
    train = train_valid_test_split(spark, data_dir).where(F.col("split") == "train")
    return sampling.assign_folds(train).select("review_id", "fold")


def _complete_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = drop_incomplete(tables.reviews(spark, data_dir))
    return complete.select(
        "review_id", binary_label_of("stars").alias("label"), filtered_tokens("text").alias("filtered")
    )


def top_terms_by_sentiment(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The twenty most frequent cleaned terms of each two-class label."""
    counts = explode_array(_complete_tokens(spark, data_dir), "filtered", "term", ["label"]).groupBy("label", "term").count()
    top = top_k_per_group(counts, ["label"], [F.desc("count"), F.asc("term")], k, salt_col="term")
    return top.select("label", "rank", "term", F.col("count").cast("bigint"))


def _train_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(tables.reviews(spark, data_dir)).where(F.col("split") == "train")


def fit_vocabulary(spark: SparkSession, data_dir: str, size: int = features.DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """The count-vector vocabulary learned from training reviews."""
    return features.fit_vocabulary(_train_tokens(spark, data_dir), size)


def count_vectors(spark: SparkSession, data_dir: str, size: int = features.DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Vocabulary term counts of every complete review, in long form."""
    model = features.count_vectorizer_model(fit_vocabulary(spark, data_dir, size), "filtered", "cv")
    vectors = model.transform(_complete_tokens(spark, data_dir))
    return features.vector_entries(vectors, "cv", "index", "count", ["review_id"])


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (10,000 buckets) of every complete review, in long form."""
    vectors = features.hashing_tf("filtered", "tf").transform(_complete_tokens(spark, data_dir))
    return features.vector_entries(vectors, "tf", "bucket", "count", ["review_id"])


def _fitted_idf(spark: SparkSession, data_dir: str):
    tf = features.hashing_tf("filtered", "tf")
    return features.idf("tf", "tfidf").fit(tf.transform(_train_tokens(spark, data_dir)))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency per hash bucket, learned from training reviews."""
    return features.idf_table(spark, _fitted_idf(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of every complete review, in long form."""
    model = _fitted_idf(spark, data_dir)
    tf = features.hashing_tf("filtered", "tf").transform(_complete_tokens(spark, data_dir))
    vectors = model.transform(tf)
    return features.vector_entries(vectors, "tfidf", "bucket", "weight", ["review_id"])


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent cleaned terms across complete reviews."""
    return approx.frequent_terms(_complete_tokens(spark, data_dir), "filtered", k)


def approx_distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of the profile's distinct business id counts."""
    complete = drop_incomplete(tables.reviews(spark, data_dir))
    in_reviews = complete.agg(approx.approx_distinct("business_id").alias("value")).select(
        F.lit("distinct_business_ids_in_reviews").alias("metric"), "value"
    )
    biz = tables.businesses(spark, data_dir)
    in_businesses = biz.agg(
        approx.approx_distinct("business_id", null_as_value=True).alias("value")
    ).select(F.lit("distinct_business_ids_in_businesses").alias("metric"), "value")
    return in_reviews.unionByName(in_businesses)


# Reference SQL (DuckDB over the same tables) stating what each view returns.

EXPAND_CONTRACTIONS_SQL = f"""
SELECT review_id, {sql_common.expanded()} AS expanded FROM reviews WHERE text IS NOT NULL
"""

CLEAN_REVIEW_TEXT_SQL = f"""
SELECT review_id, {sql_common.cleaned()} AS clean FROM reviews WHERE text IS NOT NULL
"""

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, {sql_common.tokens()} AS tokens FROM reviews WHERE text IS NOT NULL
"""

REMOVE_STOP_WORDS_SQL = f"""
SELECT review_id, {sql_common.filtered()} AS filtered FROM reviews WHERE text IS NOT NULL
"""

LEMMATIZE_TOKENS_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, review_id, filtered FROM ({REMOVE_STOP_WORDS_SQL}) s),
     t AS (SELECT rid, unnest(filtered) AS word, unnest(range(len(filtered))) AS pos FROM f),
     l AS (SELECT t.rid, list(coalesce(d.lemma, t.word) ORDER BY t.pos) AS lemmas
           FROM t LEFT JOIN lemma_dictionary d ON d.word = t.word GROUP BY t.rid)
SELECT f.review_id, coalesce(l.lemmas, CAST([] AS VARCHAR[])) AS lemmas
FROM f LEFT JOIN l ON l.rid = f.rid
"""

BINARY_LABEL_SQL = f"SELECT review_id, stars, {sql_common.BINARY_LABEL} AS label FROM reviews"

TERNARY_LABEL_SQL = f"SELECT review_id, stars, {sql_common.TERNARY_LABEL} AS label FROM reviews"

_LABELLED_COMPLETE = f"SELECT review_id, {sql_common.BINARY_LABEL} AS label FROM ({sql_common.COMPLETE_REVIEWS}) c"

CLASS_COUNTS_SQL = f"""
SELECT label, count, row_number() OVER (ORDER BY count, label) = 1 AS minority
FROM (SELECT label, count(*) AS count FROM ({_LABELLED_COMPLETE}) l GROUP BY label) c
"""

SAMPLE_REVIEWS_SQL = f"""
SELECT {sql_common.REVIEW_COLUMNS} FROM ({sql_common.COMPLETE_REVIEWS}) c WHERE {sql_common.keyed_u('sample')} < 0.1
"""

UNDERSAMPLE_MAJORITY_SQL = f"""
WITH l AS ({_LABELLED_COMPLETE}),
     cc AS ({CLASS_COUNTS_SQL}),
     mn AS (SELECT label, count FROM cc WHERE minority),
     mj AS (SELECT label, count FROM cc WHERE NOT minority)
SELECT l.review_id, l.label FROM l, mn, mj
WHERE l.label = mn.label OR (l.label = mj.label AND {sql_common.keyed_u('sample', 'l.review_id')} < mn.count / mj.count)
"""

UNDERSAMPLE_EXACT_SQL = f"""
WITH l AS ({_LABELLED_COMPLETE}),
     cc AS ({CLASS_COUNTS_SQL}),
     mn AS (SELECT label, count FROM cc WHERE minority),
     mj AS (SELECT label, count FROM cc WHERE NOT minority),
     ranked AS (
       SELECT l.review_id, l.label,
              row_number() OVER (ORDER BY {sql_common.keyed_u('sample', 'l.review_id')}, l.review_id) AS r
       FROM l, mj WHERE l.label = mj.label)
SELECT l.review_id, l.label FROM l, mn WHERE l.label = mn.label
UNION ALL
SELECT ranked.review_id, ranked.label FROM ranked, mn WHERE ranked.r <= mn.count
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id, CASE WHEN {sql_common.keyed_u('split')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({sql_common.COMPLETE_REVIEWS}) c
"""

TRAIN_VALID_TEST_SPLIT_SQL = f"SELECT review_id, split FROM ({sql_common.SPLIT_ROWS}) s"

ASSIGN_FOLDS_SQL = f"""
SELECT review_id, CAST(floor(3 * {sql_common.keyed_u('fold')}) AS INTEGER) AS fold
FROM ({sql_common.SPLIT_ROWS}) s WHERE split = 'train'
"""

_COMPLETE_TOKENS = f"""
SELECT review_id, {sql_common.BINARY_LABEL} AS label, {sql_common.filtered()} AS filtered
FROM ({sql_common.COMPLETE_REVIEWS}) c
"""

TOP_TERMS_BY_SENTIMENT_SQL = f"""
SELECT label, CAST(rank AS INTEGER) AS rank, term, count FROM (
  SELECT label, term, count, row_number() OVER (PARTITION BY label ORDER BY count DESC, term) AS rank
  FROM (SELECT label, term, count(*) AS count
        FROM (SELECT label, unnest(filtered) AS term FROM ({_COMPLETE_TOKENS}) t) e
        GROUP BY label, term) c) r
WHERE rank <= 20
"""

FIT_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS index, term, count FROM (
  SELECT term, count(*) AS count
  FROM (SELECT unnest(filtered) AS term FROM ({sql_common.SPLIT_ROWS}) s WHERE split = 'train') e
  GROUP BY term ORDER BY count DESC, term LIMIT 10000) v
"""

COUNT_VECTORS_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, review_id, filtered FROM ({_COMPLETE_TOKENS}) t),
     toks AS (SELECT rid, review_id, unnest(filtered) AS term FROM rows)
SELECT toks.review_id, v.index, CAST(count(*) AS DOUBLE) AS count
FROM toks JOIN ({FIT_VOCABULARY_SQL}) v ON v.term = toks.term
GROUP BY toks.rid, toks.review_id, v.index
"""


def _bucket_sql(terms: str) -> str:
    """MurmurHash3 x86 32 (seed 42) of each ASCII term, non-negative modulo 10,000."""
    return f"""
WITH terms AS ({terms}),
a AS (SELECT term, length(term) AS n, list_transform(range(0, length(term), 4), lambda i:
        (list_sum(list_transform(range(least(4, length(term) - i)), lambda j: ascii(substr(term, i + j + 1, 1))::HUGEINT << (8 * j)))
         * 3432918353) % 4294967296) AS ks FROM terms),
b AS (SELECT term, n, list_transform(ks, lambda k: ((((k << 15) | (k >> 17)) % 4294967296) * 461845907) % 4294967296) AS ks FROM a),
c AS (SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1:n // 4]), lambda h, k:
        ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296),
        coalesce(ks[n // 4 + 1], 0)), n) AS h FROM b),
d AS (SELECT term, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM c),
e AS (SELECT term, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM d),
f AS (SELECT term, xor(h, h >> 16) AS h FROM e)
SELECT term, CAST(((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 10000 + 10000) % 10000 AS INT) AS bucket FROM f
"""


_ROW_TERMS = f"""
SELECT rid, review_id, unnest(filtered) AS term
FROM (SELECT row_number() OVER () AS rid, review_id, filtered FROM ({_COMPLETE_TOKENS}) t) r
"""

HASHING_TF_SQL = f"""
WITH rt AS ({_ROW_TERMS}),
     bk AS ({_bucket_sql("SELECT DISTINCT term FROM rt")})
SELECT rt.review_id, bk.bucket, CAST(count(*) AS DOUBLE) AS count
FROM rt JOIN bk ON bk.term = rt.term GROUP BY rt.rid, rt.review_id, bk.bucket
"""

FIT_IDF_SQL = f"""
WITH tr AS (SELECT row_number() OVER () AS rid, filtered FROM ({sql_common.SPLIT_ROWS}) s WHERE split = 'train'),
     rt AS (SELECT rid, unnest(filtered) AS term FROM tr),
     bk AS ({_bucket_sql("SELECT DISTINCT term FROM rt")}),
     df AS (SELECT bucket, count(DISTINCT rid) AS doc_freq FROM rt JOIN bk ON bk.term = rt.term GROUP BY bucket),
     n AS (SELECT count(*) AS n FROM tr)
SELECT CAST(g.bucket AS INTEGER) AS bucket, CAST(coalesce(df.doc_freq, 0) AS BIGINT) AS doc_freq,
       ln((n.n + 1.0) / (coalesce(df.doc_freq, 0) + 1.0)) AS idf
FROM (SELECT range AS bucket FROM range(10000)) g CROSS JOIN n LEFT JOIN df ON df.bucket = g.bucket
"""

TFIDF_VECTORS_SQL = f"""
SELECT h.review_id, h.bucket, h.count * i.idf AS weight
FROM ({HASHING_TF_SQL}) h JOIN ({FIT_IDF_SQL}) i ON i.bucket = h.bucket
"""
