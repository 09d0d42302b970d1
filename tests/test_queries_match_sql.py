"""Every report with a reference SQL statement returns exactly what the SQL returns."""

import os

import pytest

from oracle import compare
from reviewlens.plans import ingestion, jobs, modeling, reporting, text_prep

CASES = {
    "read_reviews": (reporting.read_reviews, reporting.READ_REVIEWS_SQL),
    "read_businesses": (reporting.read_businesses, reporting.READ_BUSINESSES_SQL),
    "drop_incomplete_reviews": (reporting.drop_incomplete_reviews, reporting.DROP_INCOMPLETE_REVIEWS_SQL),
    "deduplicate_reviews": (reporting.deduplicate_reviews, reporting.DEDUPLICATE_REVIEWS_SQL),
    "validate_reviews": (jobs.validate_reviews, jobs.VALIDATION_QUARANTINE_SQL),
    "preview_reviews": (reporting.preview_reviews, reporting.PREVIEW_REVIEWS_SQL),
    "explode_categories": (reporting.explode_categories, reporting.EXPLODE_CATEGORIES_SQL),
    "category_counts": (reporting.category_counts, reporting.CATEGORY_COUNTS_SQL),
    "businesses_by_state": (reporting.businesses_by_state, reporting.BUSINESSES_BY_STATE_SQL),
    "reviews_of_unknown_businesses": (reporting.reviews_of_unknown_businesses, reporting.REVIEWS_OF_UNKNOWN_BUSINESSES_SQL),
    "profile_job": (jobs.profile_job, jobs.PROFILE_METRICS_SQL),
    "binary_label": (text_prep.binary_label, text_prep.BINARY_LABEL_SQL),
    "ternary_label": (text_prep.ternary_label, text_prep.TERNARY_LABEL_SQL),
    "expand_contractions": (text_prep.expand_contractions, text_prep.EXPAND_CONTRACTIONS_SQL),
    "clean_review_text": (text_prep.clean_review_text, text_prep.CLEAN_REVIEW_TEXT_SQL),
    "tokenize_reviews": (text_prep.tokenize_reviews, text_prep.TOKENIZE_REVIEWS_SQL),
    "remove_stop_words": (text_prep.remove_stop_words, text_prep.REMOVE_STOP_WORDS_SQL),
    "lemmatize_tokens": (text_prep.lemmatize_tokens, text_prep.LEMMATIZE_TOKENS_SQL),
    "top_terms_by_sentiment": (text_prep.top_terms_by_sentiment, text_prep.TOP_TERMS_BY_SENTIMENT_SQL),
    "class_counts": (text_prep.class_counts, text_prep.CLASS_COUNTS_SQL),
    "sample_reviews": (text_prep.sample_reviews, text_prep.SAMPLE_REVIEWS_SQL),
    "undersample_majority": (text_prep.undersample_majority, text_prep.UNDERSAMPLE_MAJORITY_SQL),
    "undersample_exact": (text_prep.undersample_exact, text_prep.UNDERSAMPLE_EXACT_SQL),
    "train_test_split": (text_prep.train_test_split, text_prep.TRAIN_TEST_SPLIT_SQL),
    "train_valid_test_split": (text_prep.train_valid_test_split, text_prep.TRAIN_VALID_TEST_SPLIT_SQL),
    "assign_folds": (text_prep.assign_folds, text_prep.ASSIGN_FOLDS_SQL),
    "fit_vocabulary": (text_prep.fit_vocabulary, text_prep.FIT_VOCABULARY_SQL),
    "count_vectors": (text_prep.count_vectors, text_prep.COUNT_VECTORS_SQL),
    "hashing_tf": (text_prep.hashing_tf, text_prep.HASHING_TF_SQL),
    "fit_idf": (text_prep.fit_idf, text_prep.FIT_IDF_SQL),
    "tfidf_vectors": (text_prep.tfidf_vectors, text_prep.TFIDF_VECTORS_SQL),
    "score_sentiment_lexicon": (reporting.score_sentiment_lexicon, reporting.SCORE_SENTIMENT_LEXICON_SQL),
    "score_reviews": (reporting.score_reviews, reporting.SCORE_REVIEWS_SQL),
    "assemble_documents": (reporting.assemble_documents, reporting.ASSEMBLE_DOCUMENTS_SQL),
    "business_sentiment_counts": (reporting.business_sentiment_counts, reporting.BUSINESS_SENTIMENT_COUNTS_SQL),
    "top_positive_businesses": (reporting.top_positive_businesses, reporting.TOP_POSITIVE_BUSINESSES_SQL),
    "top_negative_businesses": (reporting.top_negative_businesses, reporting.TOP_NEGATIVE_BUSINESSES_SQL),
    "join_reviews_businesses": (reporting.join_reviews_businesses, reporting.JOIN_REVIEWS_BUSINESSES_SQL),
    "state_sentiment_counts": (reporting.state_sentiment_counts, reporting.STATE_SENTIMENT_COUNTS_SQL),
    "state_sentiment_pivot": (reporting.state_sentiment_pivot, reporting.STATE_SENTIMENT_PIVOT_SQL),
    "business_sentiment_summary": (reporting.business_sentiment_summary, reporting.BUSINESS_SENTIMENT_SUMMARY_SQL),
    "category_sentiment_counts": (reporting.category_sentiment_counts, reporting.CATEGORY_SENTIMENT_COUNTS_SQL),
    "monthly_sentiment_counts": (reporting.monthly_sentiment_counts, reporting.MONTHLY_SENTIMENT_COUNTS_SQL),
    "confusion_matrix": (reporting.confusion_matrix, reporting.CONFUSION_MATRIX_SQL),
    "weighted_f1": (reporting.weighted_f1, reporting.WEIGHTED_F1_SQL),
    "lexicon_f1_by_state": (reporting.lexicon_f1_by_state, reporting.LEXICON_F1_BY_STATE_SQL),
    "sentiment_by_star_rating": (reporting.sentiment_by_star_rating, reporting.SENTIMENT_BY_STAR_RATING_SQL),
    "business_rating_agreement": (reporting.business_rating_agreement, reporting.BUSINESS_RATING_AGREEMENT_SQL),
    "reviewer_activity": (reporting.reviewer_activity, reporting.REVIEWER_ACTIVITY_SQL),
    "pretrained_sentiment_job": (jobs.pretrained_sentiment_job, jobs.SCORING_METRICS_SQL),
    "write_metrics_csv": (jobs.write_metrics_csv, jobs.SCORING_METRICS_SQL),
    "business_sentiment_trend": (reporting.business_sentiment_trend, reporting.BUSINESS_SENTIMENT_TREND_SQL),
    "category_complaint_terms": (reporting.category_complaint_terms, reporting.CATEGORY_COMPLAINT_TERMS_SQL),
    "business_quotes_job": (reporting.business_quotes_job, reporting.BUSINESS_QUOTES_SQL),
    "aspect_sentiment_job": (reporting.aspect_sentiment_job, reporting.ASPECT_SENTIMENT_SQL),
    "ingest_reviews_job": (ingestion.ingest_reviews_job, ingestion.ACCEPTED_REVIEWS_SQL),
    "majority_baseline_f1": (modeling.majority_baseline_f1, modeling.MAJORITY_BASELINE_F1_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf0001, name):
    run, sql = CASES[name]
    ok, message = compare(run(spark, sf0001), sf0001, sql)
    assert ok, message


@pytest.mark.parametrize("name", ["score_reviews", "state_sentiment_pivot", "top_positive_businesses", "undersample_exact", "validate_reviews", "lemmatize_tokens", "business_sentiment_summary", "business_sentiment_trend", "category_complaint_terms", "ingest_reviews_job", "business_quotes_job", "aspect_sentiment_job"])
def test_matches_reference_sql_on_messy_tables(spark, test_data_dir, name):
    """The same check on a copy of the tables with extra NULLs, repeated rows and repeated keys."""
    odd = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no messy copy of the tables next to the scale folders")
    run, sql = CASES[name]
    ok, message = compare(run(spark, odd), odd, sql)
    assert ok, message
