"""Loading the review tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import read_businesses, read_lemmas, read_lexicon, read_reviews, table_path


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that would leave most task slots idle over more tasks.

    A Parquet file written as one row group scans as one task, which would run
    all the per-review text work on one core.  Only a scan with fewer splits
    than half the session's parallelism is repartitioned; large inputs scan as
    many splits and pass through unchanged, so no shuffle of raw text is added
    at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews as scanned, for work that is light on text or shuffles the rows anyway."""
    return read_reviews(spark, table_path(data_dir, "reviews"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews spread over the session's cores, for work on their texts."""
    return spread(raw_reviews(spark, data_dir))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_businesses(spark, table_path(data_dir, "businesses"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lexicon(spark, table_path(data_dir, "sentiment_lexicon"))


def lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lemmas(spark, table_path(data_dir, "lemma_dictionary"))
