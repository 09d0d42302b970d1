"""Runnable streaming reports: each streams the reviews table to the end and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import tables
from reviewlens.session import new_output_dir
from reviewlens.sources import table_path
from reviewlens.streaming import queries


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every review through the scorer into an append-only table and read it back."""
    out = new_output_dir(spark, "stream_scored")
    stream = queries.review_stream(spark, table_path(data_dir, "reviews"))
    query = queries.start_scoring(stream, tables.lexicon(spark, data_dir), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_state_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every review into running per-state counts and return the last published table."""
    out = new_output_dir(spark, "stream_state_counts")
    stream = queries.review_stream(spark, table_path(data_dir, "reviews"))
    query = queries.start_state_counts(
        stream,
        tables.lexicon(spark, data_dir),
        tables.businesses(spark, data_dir),
        f"{out}/table",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return queries.latest_state_counts(spark, f"{out}/table")


def stream_monthly_sentiment_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every review into monthly counts; returns the months closed by the watermark."""
    out = new_output_dir(spark, "stream_monthly")
    stream = queries.review_stream(spark, table_path(data_dir, "reviews"))
    query = queries.start_monthly_counts(
        stream, tables.lexicon(spark, data_dir), f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema("month string, sentiment string, count bigint").parquet(f"{out}/table")
