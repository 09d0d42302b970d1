"""A store of usable reviews that takes one delivery after another.

A store is a folder of three Parquet tables: ``accepted`` holds each usable
review once, ``quarantine`` the ids of the others with their reason, and
``released`` the ids of quarantined reviews that were accepted later, for
instance when their business became known.  Tables only grow, and what a
delivery adds depends on the ids already stored, so a delivery that failed half
way is completed by delivering it again.  Deliveries to one store must follow
one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.membership import split_by_keys
from reviewlens.plans import jobs, sql_common, tables
from reviewlens.session import new_output_dir
from reviewlens.sources.schemas import REVIEW_SCHEMA
from reviewlens.sources.sinks import path_exists

QUARANTINE_SCHEMA = "review_id string, reason string"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def accepted_reviews(spark: SparkSession, store: str) -> DataFrame:
    """Every usable review delivered so far, once."""
    return _stored(spark, f"{store}/accepted", REVIEW_SCHEMA)


def quarantined_reviews(spark: SparkSession, store: str) -> DataFrame:
    """``review_id, reason`` of every review that was delivered but never usable, once."""
    held = _stored(spark, f"{store}/quarantine", QUARANTINE_SCHEMA)
    return held.join(_stored(spark, f"{store}/released", "review_id string"), "review_id", "left_anti")


def ingest(delivery: DataFrame, businesses: DataFrame, store: str) -> None:
    """Add a delivery of raw reviews to the store in folder ``store``, which need not exist yet.

    A review is usable unless :func:`reviewlens.operators.cleaning.validate_reviews`
    gives a reason.  Reviews are known by ``review_id``, which every record
    carries; records with equal ids are copies.  Delivering a review again
    changes nothing, so neither the order of deliveries nor the way they are cut
    matters.

    Of the store, only ids are read.  Texts are shuffled only for reviews whose
    id may be stored or may occur twice in the delivery.
    """
    spark = delivery.sparkSession
    passing, failing = jobs.validate(delivery, businesses, new_output_dir(spark, "delivery"))
    delivered = delivery.groupBy("review_id").count()

    def stored_ids() -> DataFrame:
        """Ids of this delivery that are in the store by now."""
        return split_by_keys(accepted_reviews(spark, store).select("review_id"), delivered, "review_id")[1]

    known = stored_ids()
    new, doubtful = split_by_keys(passing, known.union(delivered.where("count > 1").select("review_id")), "review_id")
    once = doubtful.join(known, "review_id", "left_anti").dropDuplicates(["review_id"])
    new.unionByName(once).write.mode("append").parquet(f"{store}/accepted")

    known = stored_ids()
    held = quarantined_reviews(spark, store)
    failed = failing.select("review_id", "reason").dropDuplicates(["review_id"])
    added = failed.join(known, "review_id", "left_anti").join(held.select("review_id"), "review_id", "left_anti")
    added.write.mode("append").parquet(f"{store}/quarantine")
    held.select("review_id").join(known, "review_id", "left_semi").write.mode("append").parquet(f"{store}/released")


def ingest_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the reviews to a new store and return what it accepted."""
    store = new_output_dir(spark, "review_store")
    ingest(tables.raw_reviews(spark, data_dir), tables.businesses(spark, data_dir), store)
    return accepted_reviews(spark, store)


# Reference SQL (DuckDB over the same tables) for the accepted reviews.

ACCEPTED_REVIEWS_SQL = f"""
SELECT DISTINCT {sql_common.REVIEW_COLUMNS} FROM reviews
WHERE review_id NOT IN (SELECT review_id FROM ({jobs.VALIDATION_QUARANTINE_SQL}) q)
"""
