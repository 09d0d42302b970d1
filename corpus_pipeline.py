"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps, with the
columns of ``docs``; the last returns the packed sequences.  ``run`` writes each
stage's result and hands the written table to the next.

Columns besides those that a stage works on pass through unchanged, whatever
their names.  NULL and empty texts are scored like others and leave at the
quality rules at the latest, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import packing, quality_divergence, quality_ranking, secret_scan, shingle_join
from reviewlens.session import new_output_dir


#: Columns that stages add for themselves; no document has columns of these names.
SCORE, KEY = "_pipeline_score", "_pipeline_key"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a ranker learned from the labels scores below 0.3."""
    ranker = quality_ranking.learn_ranker(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_ranking.score_documents(docs, ranker, score_col=SCORE).where(F.col(SCORE) >= 0.3).drop(SCORE)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key that tells texts with the same id apart and is never NULL; keys are ordered by id, NULL ids last."""
    return docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "lang", F.xxhash64("text").alias("digest")))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't read like their language."""
    rejected = quality_divergence.judge_documents(_keyed(docs), id_col=KEY).where("NOT kept").select(F.col("doc_id").alias(KEY))
    return _keyed(docs).join(rejected, KEY, "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by 80% of common five-word shingles; repeated rows stay once."""
    linked = shingle_join.link_documents(_keyed(docs), width=5, percent=80, id_col=KEY)
    folder = new_output_dir(spark, "copies")
    counted = linked.groupBy(F.col("doc_id").alias(KEY)).agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("n"))
    counted.where("copy OR n > 1").write.parquet(folder)
    found = spark.read.parquet(folder)
    single = _keyed(docs).join(found, KEY, "left_anti")
    repeated = _keyed(docs).join(found.where("NOT copy"), KEY, "left_semi").dropDuplicates([KEY])
    return single.union(repeated).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts by a mark."""
    masked = secret_scan.redact_secrets(docs, secret_scan.false_discovery_limits(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them, with their token ids, into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
