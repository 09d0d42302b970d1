import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import scoring, training
from reviewlens.plans import jobs, tables
from reviewlens.sources.sinks import data_files


def test_scoring_job_writes_every_table_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "scoring")
    result = jobs.pretrained_sentiment(
        tables.reviews(spark, sf0001),
        tables.businesses(spark, sf0001),
        scoring.lexicon_scorer(tables.lexicon(spark, sf0001)),
        out,
    )
    assert sorted(os.listdir(out)) == [
        "metrics",
        "scored_reviews",
        "state_sentiment_pivot",
        "top_negative_businesses",
        "top_positive_businesses",
    ]
    assert len(data_files(spark, f"{out}/metrics")) == 1
    metrics = result["metrics"].collect()
    assert [m.metric for m in metrics] == ["f1_score"] and 0.0 <= metrics[0].value <= 1.0
    pivot_total = result["state_sentiment_pivot"].agg(F.sum(F.col("negative") + F.col("neutral") + F.col("positive"))).first()[0]
    joined = tables.reviews(spark, sf0001).where("text IS NOT NULL").join(
        tables.businesses(spark, sf0001).select("business_id"), "business_id"
    ).count()
    assert pivot_total == joined
    with pytest.raises(FileExistsError):
        jobs.pretrained_sentiment(
            tables.reviews(spark, sf0001),
            tables.businesses(spark, sf0001),
            scoring.lexicon_scorer(tables.lexicon(spark, sf0001)),
            out,
        )


def test_profile_job_side_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "profile")
    metrics = {m.metric: m.value for m in jobs.profile(tables.reviews(spark, sf0001), tables.businesses(spark, sf0001), out).collect()}
    assert metrics["distinct_business_ids_in_businesses"] <= metrics["business_rows"]
    assert metrics["distinct_business_ids_in_reviews"] <= metrics["complete_review_rows"]
    assert spark.read.parquet(f"{out}/category_counts").count() > 0
    assert spark.read.parquet(f"{out}/businesses_by_state").agg(F.sum("count")).first()[0] == metrics["business_rows"]


def test_spread_and_training_partitions(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    assert reviews.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    sized, persisted = training.sized_for_fitting(reviews, rows_per_partition=100)
    try:
        assert sized.rdd.getNumPartitions() == -(-reviews.count() // 100)
        assert sized.count() == reviews.count()
    finally:
        persisted.unpersist()


def test_validation_job_quarantines_and_passes(spark, sf0001, tmp_path):
    out = str(tmp_path / "validation")
    reviews = tables.reviews(spark, sf0001)
    passing, quarantine = jobs.validate(reviews, tables.businesses(spark, sf0001), out)
    assert passing.count() + quarantine.count() == reviews.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantine.count()
    assert passing.columns == reviews.columns
    with pytest.raises(FileExistsError):
        jobs.validate(reviews, tables.businesses(spark, sf0001), out)


def test_command_line_scoring(spark, sf0001, tmp_path, capsys):
    from reviewlens.__main__ import main

    out = str(tmp_path / "cli")
    main([
        "score",
        "--reviews", f"{sf0001}/reviews.parquet",
        "--businesses", f"{sf0001}/businesses.parquet",
        "--lexicon", f"{sf0001}/sentiment_lexicon.parquet",
        "--out", out,
    ])
    assert "f1_score" in capsys.readouterr().out
    assert len(data_files(spark, f"{out}/metrics")) == 1
    main(["ingest", "--reviews", f"{sf0001}/reviews.parquet", "--businesses", f"{sf0001}/businesses.parquet", "--store", str(tmp_path / "store")])
    assert "null_text" in capsys.readouterr().out
    main(["query", "state_sentiment_pivot", "--data", sf0001, "--show", "3"])
    assert "positive" in capsys.readouterr().out
